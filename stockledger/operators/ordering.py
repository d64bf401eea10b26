"""Running totals in a global order without sending the table through one task.

A running total over a whole table is a window with no partition, which
Spark runs in a single task. Here the rows are range-partitioned by the
order instead, so each range holds a contiguous slice of it. The slices are
checkpointed once so that every later step sees the same assignment. Each
slice is summed; a table with one row per slice, bounded by the number of
slices, gives the total of all earlier slices; and a running sum inside each
slice, plus that offset, gives the running total of each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.session import work_dir

RANGE = "_range"


def running_total(
    df: DataFrame,
    value: Column,
    order: list[Column],
    name: str,
    ranges: int | None = None,
    total: str | None = None,
) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over this row and all rows before it in ``order``.

    ``order`` must be a total order (unique per row) for the running total
    of tied rows to be defined. ``ranges`` is the number of slices; by
    default the session's shuffle partition count. With ``total``, a column
    of that name carries the sum over all rows, taken from the slice sums.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Materialise the input once: sampling the range bounds and slicing both read it.
    source = df.withColumn("_value", value).checkpoint(eager=True)
    sliced = (
        source.repartitionByRange(n, *order)
        .withColumn(RANGE, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = sliced.groupBy(RANGE).agg(F.sum("_value").alias("_slice_total"))
    before = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        RANGE,
        F.coalesce(F.sum("_slice_total").over(before), F.lit(0)).alias("_offset"),
        F.sum("_slice_total").over(Window.partitionBy()).alias("_grand_total"),
    )
    within = Window.partitionBy(RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = sliced.join(F.broadcast(offsets), RANGE).withColumn(
        name, F.col("_offset") + F.sum("_value").over(within)
    )
    if total:
        out = out.withColumnRenamed("_grand_total", total)
    return out.drop(RANGE, "_value", "_offset", "_grand_total")
