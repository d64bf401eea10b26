"""Apply statement deliveries from a stream to the ledger, the company values and the reports.

A delivery arrives as rows that carry its file record (``file_id``,
``depot``, ``file_path``, ``arrived_at``, ``size_bytes``, ``checksum``) and
one of its lines each (``line_id``, ``line_no`` and the ten cells); an empty
file arrives as one row whose ``line_id`` is null. All rows of a delivery
must land in the same file, so that a micro-batch always holds whole
deliveries. The stream is read with Structured Streaming and each
micro-batch is applied in ``foreachBatch``.

Tables kept by the stream are versioned (see :mod:`stockledger.streaming.versions`):
a delivery's rows are a version of its path, and the latest delivery (``arrived_at``,
then ``file_id``) is in force, whichever batch brought it. So a reader never finds a path
missing, and the result does not depend on how the stream was cut into batches: after a
restart, the checkpoint replays at most the last batch, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockledger.operators import reports
from stockledger.operators.cleaning import clean_statement_lines
from stockledger.operators.matching import attach_companies
from stockledger.plans.report_writing import write_all_reports
from stockledger.schema import LEDGER_COLUMNS, RAW_CELLS, STATEMENT_FILES_SCHEMA, VALUES
from stockledger.session import passing_table, work_dir
from stockledger.sources.deliveries import (
    latest_deliveries,
    raw_statement_lines,
    rejection_reason,
    statement_month,
)
from stockledger.streaming.versions import VersionedTable

DELIVERY_SCHEMA = T.StructType(
    STATEMENT_FILES_SCHEMA.fields
    + [T.StructField("line_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in RAW_CELLS]
)
FILE_COLUMNS = [f.name for f in STATEMENT_FILES_SCHEMA.fields]


def delivery_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Deliveries as stream rows: each file record with each of its lines, or once with
    null line columns when it has none."""
    line_cols = lines.select("file_id", "line_id", "line_no", *RAW_CELLS)
    # Two joins, since an outer join would shuffle all lines even for a handful of files.
    empty = files.join(lines.select("file_id").distinct(), "file_id", "left_anti")
    return line_cols.join(files, "file_id").select(*DELIVERY_SCHEMA.fieldNames()).unionByName(
        empty.select(*FILE_COLUMNS), allowMissingColumns=True)


def read_delivery_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of delivery rows from Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def newest_deliveries(batch: DataFrame) -> DataFrame:
    """The latest delivery of each path in a batch, with the ``reason`` if it is rejected.
    Checkpointed, as every table that the batch changes needs it."""
    work_dir(batch.sparkSession)
    newest = latest_deliveries(batch.select(*FILE_COLUMNS).distinct()).drop("first_arrived_at")
    return newest.withColumn("reason", rejection_reason(F.col("file_path"))).checkpoint()


def _accepted(newest: DataFrame) -> DataFrame:
    return newest.where("reason is null").select(
        "file_path", "file_id", "arrived_at", statement_month(F.col("file_path")).alias("inventory_month"))


def _once(lines: DataFrame) -> DataFrame:
    """``lines`` with each ``line_id`` once. The lines themselves are only shuffled where ids repeat."""
    repeated = lines.groupBy("line_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("line_id").checkpoint()
    if repeated.isEmpty():
        return lines
    return lines.join(repeated, "line_id", "left_anti").unionByName(
        lines.join(repeated, "line_id", "left_semi").dropDuplicates(["line_id"]))


def _cleaned(batch: DataFrame, newest: DataFrame) -> DataFrame:
    """Ledger lines of the batch's accepted deliveries, with ``file_id`` and ``file_path``."""
    lines = batch.where(F.col("line_id").isNotNull()).select("line_id", "depot", "file_id", "line_no", *RAW_CELLS)
    return clean_statement_lines(raw_statement_lines(_accepted(newest), _once(lines)))


def quarantine(newest: DataFrame, batch: DataFrame, path: str, batch_id: int) -> None:
    """Record rejected deliveries of this batch (idempotent per batch id)."""
    rejected = newest.where(F.col("reason").isNotNull())
    if rejected.isEmpty():
        return
    counts = batch.where(F.col("line_id").isNotNull()).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("line_count")
    )
    out = rejected.join(counts, "file_id", "left").select(
        "file_path",
        "file_id",
        "depot",
        "reason",
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        "arrived_at",
        F.lit(batch_id).cast("long").alias("batch_id"),
    )
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def _by_path(path: str) -> VersionedTable:
    return VersionedTable(path, "file_path", ["arrived_at", "file_id"])


class LedgerUpsert:
    """``foreachBatch`` handler that keeps the ledger table current."""

    def __init__(self, table_path: str, quarantine_path: str):
        self.table = _by_path(table_path)
        self.quarantine_path = quarantine_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        newest = newest_deliveries(batch)
        quarantine(newest, batch, self.quarantine_path, batch_id)
        self.table.publish(_cleaned(batch, newest).select("file_path", *LEDGER_COLUMNS), _accepted(newest), batch_id)


def read_ledger_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The ledger a stream keeps: the lines of the deliveries in force."""
    return _by_path(table_path).read(spark).select(*LEDGER_COLUMNS)


def _by_month(base_path: str) -> VersionedTable:
    return VersionedTable(f"{base_path}/company_values", "inventory_month", ["batch_id"])


class CompanyValuesUpsert:
    """``foreachBatch`` handler that keeps company-month values current.

    Each accepted delivery's contribution (its matched value sums per company
    and month, and its quantity sums per company and item) is a version of its path,
    so a new delivery of the path retracts the earlier contribution. The months that
    the batch touches are then summed again and published together.
    """

    def __init__(self, catalog: DataFrame, base_path: str, reports_dir: str | None = None):
        self.catalog = catalog
        self.contributions = _by_path(f"{base_path}/contributions")
        self.items = _by_path(f"{base_path}/item_contributions")
        self.values = _by_month(base_path)
        self.quarantine_path = f"{base_path}/quarantine"
        self.reports_dir = reports_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = newest_deliveries(batch)
        quarantine(newest, batch, self.quarantine_path, batch_id)
        accepted = _accepted(newest)
        # The calendar months of one batch, few however many deliveries it has.
        months = [r[0] for r in accepted.select("inventory_month").distinct().collect()]
        if not months:
            return
        matched = attach_companies(_cleaned(batch, newest), self.catalog)
        per_item = reports.item_stock_sums(
            matched, ["file_path", "inventory_month", "company_name", "item"], *[F.sum(v).alias(v) for v in VALUES])
        with passing_table(per_item, "delivery_sums") as per_item:  # the lines are read once for both tables
            sums = per_item.groupBy("file_path", "company_name", "inventory_month").agg(
                *[F.sum(v).cast(per_item.schema[v].dataType).alias(v) for v in VALUES])
            self.contributions.publish(sums.sortWithinPartitions("inventory_month"), accepted, batch_id)
            self.items.publish(per_item.drop("inventory_month", *VALUES), accepted, batch_id)
        touched = self.contributions.read(spark).where(F.col("inventory_month").isin(months))
        listed = accepted.select("inventory_month").distinct().withColumn("batch_id", F.lit(batch_id).cast("long"))
        self.values.publish(reports.company_monthly_values(touched), listed, batch_id)
        if self.reports_dir:
            with passing_table(reports.company_month_sums(self.contributions.read(spark)), "company_month_sums") as sums:
                write_all_reports(sums, reports.dsi_from_partial_sums(self.items.read(spark)), self.reports_dir)


def read_company_values(spark: SparkSession, base_path: str) -> DataFrame:
    """Company-month values a stream keeps."""
    return _by_month(base_path).read(spark).select("company_name", "inventory_month", "month", *VALUES)


def run_until_caught_up(
    stream: DataFrame, handler, checkpoint_dir: str, name: str | None = None
) -> StreamingQuery:
    """Apply every delivery available now, batch by batch, recording progress in
    ``checkpoint_dir``, and wait until done."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def start_stream(
    stream: DataFrame, handler, checkpoint_dir: str, interval: str = "1 minute", name: str | None = None
) -> StreamingQuery:
    """Keep applying deliveries as they land, one micro-batch every ``interval``,
    recording progress in ``checkpoint_dir``. Returns the running query."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(processingTime=interval).start()
