"""Values as known over time, stock by age and transfers between depots, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from stockledger.plans import jobs
from stockledger.schema import LEDGER_COLUMNS, VALUES
from stockledger.sources.tables import read_statement_files

LEDGER = ("line_id long, depot string, inventory_month date, item string, opening_quantity int, opening_value decimal(18,2), "
          "receipt_quantity int, receipt_value decimal(18,2), issue_quantity int, issue_value decimal(18,2), closing_quantity int, "
          "closing_value decimal(18,2), stale_stock int")


def ledger_of(spark, rows):
    """A made-up ledger from (depot, month, item, receipts, issues, closing) with a value of 2 a piece."""
    full = [(i, d, dt.date(2023, m, 1), item, 0, None, r, None, s, None, c, None, 0) for i, (d, m, item, r, s, c) in enumerate(rows)]
    return spark.createDataFrame(full, LEDGER).withColumn("closing_value", (F.col("closing_quantity") * 2).cast("decimal(18,2)"))


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_values_as_known(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    found = {(r.inventory_month, r.arrival_month): r for r in jobs.month_values_as_known(spark, tables_dir).collect()}
    latest = {}
    for month, arrival in found:
        latest[month] = max(arrival, latest.get(month, arrival))
    sums = jobs.statement_ledger(spark, tables_dir).groupBy("inventory_month").agg(*[F.sum(v).alias(v) for v in VALUES])
    sums = {r.inventory_month: r for r in sums.collect()}
    for month, arrival in latest.items():
        assert all(found[month, arrival][v] == (sums[month][v] if month in sums else 0) for v in VALUES)
    # Two earlier states, rebuilt from what had arrived by then.
    early = sorted(k for k in found if k[1] < latest[k[0]])
    files = read_statement_files(spark, tables_dir)
    for month, arrival in (early[0], early[-1]):
        end = (arrival + dt.timedelta(days=32)).replace(day=1)
        before = dt.datetime(end.year, end.month, 1) - dt.timedelta(microseconds=1)
        known = jobs.ledger_as_of(spark, tables_dir, as_of=before).where(F.col("inventory_month") == F.lit(month))
        expected = known.agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(v) for v in VALUES]).first()
        assert [found[month, arrival][v] for v in VALUES] == list(expected)
        arrived = files.where((F.col("arrived_at") <= F.lit(before)) & F.col("file_path").rlike(rf"(^|/){month}\.csv$"))
        assert found[month, arrival]["statements"] == arrived.select("file_path").distinct().count()
        assert sum(r.deliveries for (m, a), r in found.items() if m == month and a <= arrival) == arrived.count()


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_ages_add_up_to_the_stock(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    aged = defaultdict(int)
    for r in jobs.stock_ageing(spark, tables_dir).collect():
        assert r.quantity > 0
        aged[r.depot, r.item] += r.quantity
    held = {(r.depot, r.item): r.closing_quantity for r in jobs.depot_days_of_cover(spark, tables_dir).collect() if r.closing_quantity > 0}
    assert aged == held


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_no_depot_gives_or_gets_too_much(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    gives, takes, moved = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in jobs.stock_transfer_plan(spark, tables_dir).collect():
        gives[r.item, r.from_depot] += r.quantity
        takes[r.item, r.to_depot] += r.quantity
        moved[r.item] += r.quantity
    excess, lack = defaultdict(int), defaultdict(int)
    for r in jobs.depot_days_of_cover(spark, tables_dir).collect():
        use = max(r.issue_quantity, 0) / r.days
        spare, missing = r.closing_quantity - math.ceil(use * 90), math.ceil(use * 30) - max(r.closing_quantity, 0)
        assert gives.get((r.item, r.depot), 0) <= max(spare, 0) and takes.get((r.item, r.depot), 0) <= max(missing, 0)
        excess[r.item] += max(spare, 0)
        lack[r.item] += max(missing, 0)
    assert moved and all(moved[item] == min(excess[item], lack[item]) for item in lack)


def test_ledger_columns_match(spark):
    assert ledger_of(spark, []).columns == LEDGER_COLUMNS
