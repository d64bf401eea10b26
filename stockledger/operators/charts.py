"""Chart-ready tables for the stock dashboard.

Whole-table statistics (a minimum or maximum over a report) enter each row
as scalar subqueries, which Spark evaluates once as a separate one-row job,
so no report is collected to prepare a chart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.schema import VALUES
from stockledger.session import work_dir


def dsi_positive_shift(dsi: DataFrame) -> DataFrame:
    """Adds ``days_sales_of_inventory_adjusted``: shifted so its smallest value is 1
    when any value is 0 or below, unchanged otherwise; for a size scale."""
    work_dir(dsi.sparkSession)
    dsi = dsi.checkpoint()  # read twice, computed once
    x = F.col("days_sales_of_inventory")
    m = dsi.select(F.min(x)).scalar()
    return dsi.withColumn(
        "days_sales_of_inventory_adjusted", F.when(m <= 0, x + F.abs(m) + 1).otherwise(x)
    )


def company_values_scaled(values: DataFrame) -> DataFrame:
    """Each of the four values scaled to 0-100 by the largest absolute value of its column."""
    work_dir(values.sparkSession)
    values = values.checkpoint()  # read twice, computed once
    stats = values.agg(*[F.max(F.abs(v)).alias(v) for v in VALUES])
    scaled = [
        (F.try_divide(F.abs(v), stats.select(v).scalar()) * 100).cast("double").alias(f"{v}_scaled")
        for v in VALUES
    ]
    return values.select("company_name", "inventory_month", *VALUES, *scaled)


def company_list(series: DataFrame, order: str = "first_month") -> DataFrame:
    """Companies for the chart selector, ordered by first month then name (or by name
    alone with ``order="name"``); position 1 is the default selection.

    The numbering runs over one row per company, which is bounded by the
    number of companies, not by the data.
    """
    firsts = series.groupBy("company_name").agg(F.min("inventory_month").alias("first_month"))
    keys = ["company_name"] if order == "name" else ["first_month", "company_name"]
    w = Window.orderBy(*keys)
    return firsts.withColumn("position", F.row_number().over(w).cast("long"))


def company_menus(series: DataFrame) -> DataFrame:
    """The company menus of the two per-company charts; the company at position 1 is shown first.

    The turnover chart lists companies by name, the moving-average chart by first
    month and name. ``series`` is any company report: all have the same companies.
    """
    firsts = series.groupBy("company_name").agg(F.min("inventory_month").alias("first_month"))
    position = F.row_number().over
    return (
        firsts.select(
            "company_name",
            position(Window.orderBy("company_name")).cast("long").alias("turnover"),
            position(Window.orderBy("first_month", "company_name")).cast("long").alias("moving_average"))
        .unpivot("company_name", ["turnover", "moving_average"], "chart", "position")
        .select("chart", "company_name", "position", (F.col("position") == 1).alias("is_default"))
    )


def company_series(rolling: DataFrame, company: str) -> DataFrame:
    """One company's rows of a company report, selected by exact name."""
    return rolling.where(F.col("company_name") == F.lit(company))


def turnover_threshold_span(turnover: DataFrame, threshold: float = 1.0) -> DataFrame:
    """First and last month of the turnover series, with a constant benchmark ratio."""
    return turnover.agg(
        F.min("inventory_month").alias("first_month"),
        F.max("inventory_month").alias("last_month"),
    ).withColumn("threshold", F.lit(float(threshold)))


def company_value_measures(values: DataFrame) -> DataFrame:
    """Company-month values as one long table of measure name and value."""
    return values.unpivot(
        ["company_name", "inventory_month"], VALUES, "measure", "value"
    ).select("company_name", "inventory_month", "measure", F.col("value").cast("double"))
