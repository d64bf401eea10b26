"""Which delivery of each statement path is in force, and the lines it holds.

A later delivery of a path replaces the earlier ones, as when a file is
overwritten in a folder. A path is a monthly statement when its name ends in
``.csv`` (case-sensitive), does not start with ``_`` or ``.``, and its stem is a
date written as ``yyyy-MM-dd``; that date is the statement month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions.dates import stem_date
from stockledger.functions.text import blank_to_null, file_name
from stockledger.schema import RAW_CELLS


def rejection_reason(path: Column) -> Column:
    """Why a path is not a monthly statement: 'suffix', 'hidden' or 'month'; null when it is one."""
    name = file_name(path)
    stem = F.regexp_replace(name, r"\.csv$", "")
    return (
        F.when(~name.endswith(".csv"), F.lit("suffix"))
        .when(name.startswith("_") | name.startswith("."), F.lit("hidden"))
        .when(stem_date(stem).isNull(), F.lit("month"))
    )


def statement_month(path: Column) -> Column:
    """The month a statement path names (null for a path that is not a statement)."""
    return stem_date(F.regexp_replace(file_name(path), r"\.csv$", ""))


def latest_deliveries(files: DataFrame) -> DataFrame:
    """The delivery in force for every path: latest ``arrived_at``, ties to the larger ``file_id``.

    One hash aggregate with a partial (map-side) step, so a path delivered
    many times costs no more than its rows; no sort of all deliveries.
    """
    latest = F.max(F.struct("arrived_at", "file_id", "depot", "checksum", "size_bytes"))
    return (
        files.groupBy("file_path")
        .agg(latest.alias("d"), F.min("arrived_at").alias("first_arrived_at"))
        .select(
            "file_path",
            F.col("d.file_id").alias("file_id"),
            F.col("d.depot").alias("depot"),
            F.col("d.arrived_at").alias("arrived_at"),
            F.col("d.checksum").alias("checksum"),
            F.col("d.size_bytes").alias("size_bytes"),
            "first_arrived_at",
        )
    )


def current_statement_files(files: DataFrame) -> DataFrame:
    """Accepted statement paths with their current delivery and statement month."""
    return (
        latest_deliveries(files)
        .where(rejection_reason(F.col("file_path")).isNull())
        .select(
            "file_path",
            "file_id",
            "depot",
            statement_month(F.col("file_path")).alias("inventory_month"),
            "arrived_at",
        )
    )


def rejected_statement_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Current deliveries that are not monthly statements, with the first failing test
    and the number of lines the delivery holds."""
    rejected = (
        latest_deliveries(files)
        .withColumn("reason", rejection_reason(F.col("file_path")))
        .where(F.col("reason").isNotNull())
        .select("file_path", "file_id", "depot", "reason")
    )
    # Count the lines of the rejected deliveries only.
    ids = rejected.select("file_id")
    counts = (
        lines.join(ids, "file_id", "left_semi").groupBy("file_id").agg(F.count(F.lit(1)).alias("line_count"))
    )
    return rejected.join(counts, "file_id", "left").select(
        "file_path",
        "file_id",
        "depot",
        "reason",
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
    )


def raw_statement_lines(current_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line of the current accepted statements as ten text cells.

    Stamped with depot, path and statement month; an empty cell becomes null
    and all other text is kept unchanged. Spark broadcasts the accepted deliveries
    (one row per statement file) while they are small, else shuffles both sides.
    """
    accepted = current_files.select("file_id", "file_path", "inventory_month")
    return lines.join(accepted, "file_id", "inner").select(
        "line_id",
        "file_id",
        "depot",
        "file_path",
        "line_no",
        "inventory_month",
        *[blank_to_null(F.col(c)).alias(c) for c in RAW_CELLS],
    )


def stack_statements(frames: dict[str, DataFrame]) -> DataFrame:
    """Raw statement lines from one DataFrame of ten text cells per month.

    ``frames`` maps a file name or stem such as ``2023-04-01.csv`` to that
    month's lines; each is stamped with its name and month and the frames are
    stacked with their duplicates kept. Names that are not statement months
    are left out, as rejected files are. The result can be cleaned with
    :func:`stockledger.operators.cleaning.statement_ledger`.
    """
    stacked = None
    for name, df in frames.items():
        path = name if name.endswith(".csv") else f"{name}.csv"
        stamped = df.select(
            F.lit(path).alias("file_path"),
            F.xxhash64(F.lit(path)).alias("file_id"),
            F.lit(None).cast("string").alias("depot"),
            F.lit(None).cast("int").alias("line_no"),
            statement_month(F.lit(path)).alias("inventory_month"),
            *[blank_to_null(F.col(c)).alias(c) for c in RAW_CELLS],
        ).where(rejection_reason(F.lit(path)).isNull())
        stacked = stamped if stacked is None else stacked.unionByName(stamped)
    if stacked is None:
        raise ValueError("no statement frames given")
    return stacked.withColumn("line_id", F.monotonically_increasing_id())
