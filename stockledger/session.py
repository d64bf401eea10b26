"""Where jobs keep the tables they write between steps.

Intermediate tables go below the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor can read them and a lost executor
does not lose them. On a local master with no folder configured, a fresh
temporary folder is used, since there the local disk is the shared disk.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session (or the checkpoint folder
    already set on the SparkContext). When neither is set on a local master,
    sets a fresh temporary folder as the checkpoint folder and returns it; on
    a cluster an unset folder is an error.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share; "
            "stockledger writes its intermediate tables there."
        )
    # spark.checkpoint.dir cannot change at run time; the SparkContext's folder can.
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stockledger-"))
    return sc.getCheckpointDir().rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder below :func:`work_dir` for a table called ``name``."""
    return f"{work_dir(spark)}/stockledger/{name}-{uuid.uuid4().hex}"


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return it read back.

    Reading the written table cuts the lineage, so later steps neither
    recompute the inputs nor depend on cached blocks of lost executors.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


@contextmanager
def passing_table(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` saved and read back for use within the block; the table is removed at its end."""
    spark = df.sparkSession
    path = new_table_path(spark, name)
    try:
        yield save_table(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
