"""A table that a stream keeps current: groups of rows, each replaced whole by its latest version.

Rows are only ever added. Each batch writes its rows to a folder of its own and then
publishes them with one small file that names the versions it brings. Until that file is
there, readers see the table as it was; from then on, all of the batch at once. No file
that a reader may be using is changed or removed, and a batch reads none of the table's rows.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    """Rows in groups by ``key``; of a group's versions the one highest in ``order`` is in force."""

    def __init__(self, path: str, key: str, order: list[str]):
        self.path, self.key, self.order = path.rstrip("/"), key, order

    def _versions(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(f"{self.path}/versions")
        except AnalysisException:  # nothing is published yet
            return None

    def publish(self, rows: DataFrame, versions: DataFrame, batch_id: int) -> None:
        """Add a batch: its rows, and one row of key and order for each group, also for empty ones.

        A batch that is published already is left alone, so a replay changes nothing.
        """
        known = self._versions(rows.sparkSession)
        if known is not None and known.where(F.col("batch_id") == batch_id).limit(1).count():
            return
        part = f"b{batch_id}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/rows/part={part}")
        named = versions.select(self.key, *self.order).withColumns({"batch_id": F.lit(batch_id).cast("long"), "part": F.lit(part)})
        # One file, so that it appears whole.
        named.coalesce(1).write.mode("append").parquet(f"{self.path}/versions")

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows in force, with the columns they were published with."""
        latest = self._versions(spark).groupBy(self.key).agg(F.max(F.struct(*self.order, "part"))["part"].alias("part"))
        rows = spark.read.parquet(f"{self.path}/rows")
        return rows.join(latest, [self.key, "part"], "left_semi").drop("part")
