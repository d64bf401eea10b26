"""The eight stock reports and the aggregates behind them.

Every report reads a table with ``company_name``, ``inventory_month`` and the
four value columns: either the matched fact itself or its company-month sums
(:func:`company_month_sums`). Sums of exact decimals do not depend on the
grouping order, so both give the same results, and a job that builds many
reports computes the company-month sums once.

Windows count rows, not calendar months: a missing month is skipped. The
month-level windows run over one row per month and the company windows over
one partition per company, so none of them holds more than the months of one
series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.dates import month_name
from stockledger.functions.numbers import div_round, div_round_whole, round_money, widen
from stockledger.schema import VALUE_SUFFIX, VALUES

MONTH = "inventory_month"
COMPANY = "company_name"
DSI_DAYS = 365


def _value_sums() -> list[Column]:
    return [F.sum(v).alias(v) for v in VALUES]


def company_month_sums(fact: DataFrame) -> DataFrame:
    """Exact, unrounded sums of the four values per company and month."""
    return fact.groupBy(COMPANY, MONTH).agg(*_value_sums())


def month_sums(values: DataFrame) -> DataFrame:
    """Exact, unrounded sums of the four values per month."""
    return values.groupBy(MONTH).agg(*_value_sums())


def _turnover(issue: Column, opening: Column, closing: Column) -> Column:
    """issue / ((opening + closing) / 2), rounded; null on a zero denominator."""
    return div_round(issue * 2, opening + closing)


def company_monthly_values(values: DataFrame) -> DataFrame:
    """Rounded value totals per company and month, with the month name."""
    sums = company_month_sums(values)
    return sums.select(
        COMPANY,
        MONTH,
        month_name(F.col(MONTH)).alias("month"),
        *[round_money(F.col(v)).alias(v) for v in VALUES],
    )


def monthly_totals(values: DataFrame) -> DataFrame:
    """Rounded value totals per month: the base of the growth and moving-average reports."""
    sums = month_sums(values)
    return sums.select(
        MONTH,
        month_name(F.col(MONTH)).alias("month"),
        *[round_money(F.col(v)).alias(f"total_{v}") for v in VALUES],
    )


def monthly_turnover(values: DataFrame) -> DataFrame:
    """Turnover ratio per month from unrounded sums; null when opening + closing is 0."""
    sums = month_sums(values)
    return sums.select(
        MONTH,
        month_name(F.col(MONTH)).alias("month"),
        _turnover(F.col("issue_value"), F.col("opening_value"), F.col("closing_value")).alias(
            "inventory_turnover_ratio"
        ),
    )


def company_turnover(values: DataFrame) -> DataFrame:
    """Turnover ratio per company and month beside its rounded value totals."""
    sums = company_month_sums(values)
    return sums.select(
        COMPANY,
        MONTH,
        month_name(F.col(MONTH)).alias("month"),
        round_money(F.col("opening_value")).alias("total_opening_value"),
        round_money(F.col("issue_value")).alias("total_issue_value"),
        round_money(F.col("closing_value")).alias("total_closing_value"),
        _turnover(F.col("issue_value"), F.col("opening_value"), F.col("closing_value")).alias(
            "inventory_turnover_ratio"
        ),
    )


def _rounded_totals(sums: DataFrame, keys: list[str]) -> DataFrame:
    return sums.select(*keys, *[F.round(F.col(v), 2).alias(v) for v in VALUES])


def monthly_growth(values: DataFrame) -> DataFrame:
    """Month-on-month growth in percent of each rounded monthly total.

    The previous month is the previous row; growth is null on the first row
    and when the previous total is 0.
    """
    totals = _rounded_totals(month_sums(values), [MONTH])
    w = Window.orderBy(MONTH)
    cols = [MONTH, month_name(F.col(MONTH)).alias("month")]
    for v in VALUES:
        prev = F.lag(v).over(w)
        cols.append(F.col(v).cast("double").alias(f"total_{v}"))
        cols.append(
            div_round((F.col(v) - prev) * 100, prev).alias(f"MoM_growth_percent_{VALUE_SUFFIX[v]}")
        )
    return totals.select(*cols)


def company_monthly_growth(values: DataFrame) -> DataFrame:
    """Month-on-month growth in percent of each company's rounded monthly totals.

    The previous month is the company's previous present month; growth is
    null on its first month and when the previous total is 0.
    """
    totals = _rounded_totals(company_month_sums(values), [COMPANY, MONTH])
    w = Window.partitionBy(COMPANY).orderBy(MONTH)
    cols = [COMPANY, MONTH, month_name(F.col(MONTH)).alias("month")]
    for v in VALUES:
        prev = F.lag(v).over(w)
        cols.append(F.col(v).cast("double").alias(f"total_{v}"))
        cols.append(
            div_round((F.col(v) - prev) * 100, prev).alias(f"MoM_growth_percent_{VALUE_SUFFIX[v]}")
        )
    return totals.select(*cols)


def _trailing_mean_columns(w: Window) -> list[Column]:
    cols = []
    for v in VALUES:
        m = v.removesuffix("_value")
        cols.append(F.col(v).cast("double").alias(f"total_{v}"))
        cols.append(div_round(F.sum(v).over(w), F.count(v).over(w)).alias(f"avg_{m}_value"))
    return cols


def monthly_moving_average(values: DataFrame, periods: int = 3) -> DataFrame:
    """Trailing mean over this and up to ``periods - 1`` earlier months of each rounded total."""
    totals = _rounded_totals(month_sums(values), [MONTH])
    w = Window.orderBy(MONTH).rowsBetween(-(periods - 1), 0)
    return totals.select(MONTH, month_name(F.col(MONTH)).alias("month"), *_trailing_mean_columns(w))


def company_moving_average(values: DataFrame, periods: int = 3) -> DataFrame:
    """Trailing mean of each company's rounded monthly totals over its own months."""
    totals = _rounded_totals(company_month_sums(values), [COMPANY, MONTH])
    w = Window.partitionBy(COMPANY).orderBy(MONTH).rowsBetween(-(periods - 1), 0)
    return totals.select(
        COMPANY, MONTH, month_name(F.col(MONTH)).alias("month"), *_trailing_mean_columns(w)
    )


def company_rolling_turnover(values: DataFrame, periods: int = 3) -> DataFrame:
    """Each company's monthly turnover beside a turnover over a trailing window of months.

    The rolling ratio divides the window's summed issues by the mean of its
    summed opening and closing values (a ratio of sums). Both ratios are 0,
    not null, on a zero denominator.
    """
    sums = company_month_sums(values)
    w = Window.partitionBy(COMPANY).orderBy(MONTH).rowsBetween(-(periods - 1), 0)
    o, i, c = (F.col(x) for x in ("opening_value", "issue_value", "closing_value"))
    ro, ri, rc = (F.sum(x).over(w) for x in ("opening_value", "issue_value", "closing_value"))
    return sums.select(
        COMPANY,
        MONTH,
        F.coalesce(_turnover(i, o, c), F.lit(0.0)).alias("inventory_turnover_ratio"),
        F.coalesce(_turnover(ri, ro, rc), F.lit(0.0)).alias("avg_inventory_turnover_ratio"),
    )


def item_stock_sums(fact: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """Per group: row count, summed opening + closing quantity, summed issues, zero-stock rows and the sums in ``more``."""
    stock = widen("opening_quantity") + widen("closing_quantity")
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(stock).alias("stock_sum"),
        F.sum(widen("issue_quantity")).alias("total_issues"),
        F.count_if(stock == 0).alias("zero_inventory_count"),
        *more,
    )


def mean_stock_from_sums() -> Column:
    """Mean of (opening + closing) / 2 over a group, from :func:`item_stock_sums` columns."""
    return F.try_divide(
        F.col("stock_sum").cast("decimal(24,4)"), (F.col("n_rows") * 2).cast("decimal(24,4)")
    ).cast("double")


def dsi_from_sums(days: int) -> Column:
    """Rounded days sales of inventory from :func:`item_stock_sums` columns:
    average_inventory / total_issues * days = stock_sum * days / (2 * n_rows * total_issues)."""
    wide = F.lit(2).cast("decimal(1,0)") * F.col("n_rows").cast("decimal(14,0)")
    return div_round_whole(F.col("stock_sum").cast("decimal(20,0)") * days, wide * F.col("total_issues").cast("decimal(19,0)"))


def item_stock_profile(fact: DataFrame) -> DataFrame:
    """Per company and item over all months and depots: mean stock quantity,
    total issues and rows with no stock."""
    sums = item_stock_sums(fact, [COMPANY, "item"])
    return sums.select(
        COMPANY,
        "item",
        mean_stock_from_sums().alias("average_inventory"),
        "total_issues",
        "zero_inventory_count",
    )


def days_sales_of_inventory(fact: DataFrame, days: int = DSI_DAYS) -> DataFrame:
    """Days sales of inventory per company and item: mean stock over total issues, times ``days``.

    ``days`` is 365 whatever the number of months in the history, so the
    figure is in true days only for an item with twelve monthly rows. Items
    whose issues sum to 0 are dropped; zero and negative results stay.
    """
    return _dsi_rows(item_stock_sums(fact, [COMPANY, "item"]), days)


def dsi_from_partial_sums(parts: DataFrame, days: int = DSI_DAYS) -> DataFrame:
    """Days sales of inventory from partial :func:`item_stock_sums` (for example one per
    statement file), summed per company and item first."""
    sums = parts.groupBy(COMPANY, "item").agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "stock_sum", "total_issues", "zero_inventory_count")]
    )
    return _dsi_rows(sums, days)


def _dsi_rows(sums: DataFrame, days: int) -> DataFrame:
    sums = sums.where(F.col("total_issues") != 0)
    return sums.select(
        "item",
        COMPANY,
        dsi_from_sums(days).alias("days_sales_of_inventory"),
        "zero_inventory_count",
    )
