"""Stratified random samples of ledger lines for physical stock audits.

Every line gets a uniform pseudo-random key from a hash of its id and the
seed; a stratum of n lines keeps the ceil(f * n) lines with the smallest
keys, which is a uniform draw without replacement. To find them without
sorting a whole stratum in one task, keys are first counted in buckets (a
stratum of n lines gets about n / bucket_rows buckets); lines in buckets
wholly below the cut are kept at once, and only the one bucket that holds
the cut is ranked.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.session import work_dir

STRATA = ["depot", "inventory_month"]


def uniform_key(id_col: str, seed: int) -> F.Column:
    """A uniform number in [0, 1) derived from a hash of the id and the seed."""
    h = F.xxhash64(F.col(id_col), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return h.cast("double") / F.lit(float(2**63))


def audit_sample_lines(
    ledger: DataFrame, fraction: float = 0.01, seed: int = 0, bucket_rows: int = 100_000
) -> DataFrame:
    """Exactly ceil(fraction * n) lines from each depot-month stratum of n lines."""
    columns = ledger.columns
    work_dir(ledger.sparkSession)
    # Read three times below (stratum sizes, histogram, selection): materialise once.
    keyed = ledger.withColumn("_u", uniform_key("line_id", seed)).checkpoint(eager=True)
    f = F.lit(Decimal(repr(fraction))).cast("decimal(20,18)")
    strata = keyed.groupBy(*STRATA).agg(F.count(F.lit(1)).alias("_n")).select(
        *STRATA,
        F.ceil(f * F.col("_n")).cast("long").alias("_k"),
        F.greatest(F.lit(1), F.ceil(F.col("_n") / bucket_rows)).cast("long").alias("_nb"),
    )
    # One row per stratum: broadcast when small, so the lines are not shuffled by stratum.
    bucketed = keyed.join(strata, STRATA).withColumn(
        "_b", F.least(F.floor(F.col("_u") * F.col("_nb")), F.col("_nb") - 1).cast("long")
    )
    hist = bucketed.groupBy(*STRATA, "_b", "_k").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*STRATA).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cut = (
        hist.withColumn("_cum", F.sum("_c").over(upto))
        .where((F.col("_cum") - F.col("_c") < F.col("_k")) & (F.col("_k") <= F.col("_cum")))
        .select(*STRATA, F.col("_b").alias("_cut"), (F.col("_k") - F.col("_cum") + F.col("_c")).alias("_need"))
    )
    located = bucketed.join(cut, STRATA)
    below = located.where(F.col("_b") < F.col("_cut"))
    edge = located.where(F.col("_b") == F.col("_cut"))
    rank = F.row_number().over(Window.partitionBy(*STRATA).orderBy("_u", "line_id"))
    at_cut = edge.withColumn("_r", rank).where(F.col("_r") <= F.col("_need")).drop("_r")
    return below.unionByName(at_cut).select(*columns)
