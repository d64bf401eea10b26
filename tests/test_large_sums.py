"""Ratios of sums far beyond 64 bits stay exact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockledger.functions.numbers import div_round_whole
from stockledger.operators.reports import dsi_from_partial_sums


def test_days_sales_of_a_very_hot_item(spark):
    # A billion rows with a hundred billion issues: the denominator has 21 digits.
    parts = spark.createDataFrame(
        [("A", "x", 10**9, 4 * 10**17, 10**11, 0)],
        "company_name string, item string, n_rows long, stock_sum long, total_issues long, zero_inventory_count long")
    row = dsi_from_partial_sums(parts).first()
    assert row["days_sales_of_inventory"] == 0.73


def test_rounding_is_half_away_from_zero(spark):
    rows = spark.createDataFrame([(1, 200), (-1, 200), (1, -200), (1, 201), (5, 0), (0, 7)], "a long, b long")
    assert [r[0] for r in rows.select(div_round_whole(F.col("a"), F.col("b"))).collect()] == [0.01, -0.01, -0.01, 0.0, None, 0.0]
