"""Margins, growth effects, cover, printed totals and menus against exact plain versions."""

from __future__ import annotations

import calendar
import re
import tempfile
from collections import defaultdict
from fractions import Fraction

import pytest

from stockledger.plans import jobs
from stockledger.schema import MEASURES
from tests.fixture import write_fixture


@pytest.fixture(scope="module")
def hand(spark) -> str:
    return write_fixture(spark, tempfile.mkdtemp(prefix="hand-"))


def rounded(x: Fraction | None) -> float | None:
    """To 2 places, halves away from zero."""
    if x is None:
        return None
    return (1 if x >= 0 else -1) * int(abs(x) * 100 + Fraction(1, 2)) / 100


def ratio(a, b):
    return Fraction(a) / Fraction(b) if b else None


def by_key(df, n):
    rows = {tuple(r[:n]): tuple(r[n:]) for r in df.collect()}
    assert len(rows) == df.count()
    return rows


@pytest.mark.parametrize("tables", ["small", "odd", "hand"])
def test_gross_margin(spark, request, tables):
    tables_dir, groups = request.getfixturevalue(tables), defaultdict(list)
    for r in jobs.matched_ledger(spark, tables_dir).collect():
        groups[r.company_name, r.inventory_month].append(r)
    expected = {}
    for key, rows in groups.items():
        costed = [r for r in rows if r.opening_quantity + r.receipt_quantity > 0]
        sales = sum(Fraction(r.issue_value) for r in costed)
        margin = sales - sum(
            r.issue_quantity * Fraction(r.opening_value + r.receipt_value) / (r.opening_quantity + r.receipt_quantity) for r in costed)
        share, held = ratio(margin, sales), ratio(margin, sum(r.opening_value + r.closing_value for r in rows))
        expected[key] = (len(rows) - len(costed), float(sales), rounded(margin),
                         rounded(share and share * 100), rounded(held and held * 2))
    assert by_key(jobs.company_gross_margin(spark, tables_dir), 2) == expected


@pytest.mark.parametrize("tables", ["small", "odd", "hand"])
def test_growth_decomposition(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    states = defaultdict(lambda: defaultdict(lambda: defaultdict(lambda: [0, Fraction(0)])))
    for r in jobs.matched_ledger(spark, tables_dir).collect():
        state = states[r.company_name][r.inventory_month][r.item]
        state[0] += r.closing_quantity
        state[1] += Fraction(r.closing_value)
    expected = {}
    for company, months in states.items():
        for before, month in zip(sorted(months), sorted(months)[1:]):
            old, new, effect = months[before], months[month], Fraction(0)
            for item in {*old, *new}:
                (q0, v0), (q1, v1) = old.get(item, (0, 0)), new.get(item, (0, 0))
                effect += (q1 - q0) * v0 / q0 if q0 else v1 - v0
            v0, v1 = (sum(v for _, v in m.values()) for m in (old, new))
            quantity = Fraction(str(rounded(effect)))
            unit = v1 - v0 - quantity
            percents = [rounded(x * 100 / v0) if v0 else None for x in (quantity, unit)]
            expected[company, month] = (before, float(v0), float(v1), float(quantity), float(unit), *percents)
    assert by_key(jobs.company_growth_decomposition(spark, tables_dir), 2) == expected


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_days_of_cover(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    lines = jobs.statement_ledger(spark, tables_dir).collect()
    months, sums = defaultdict(set), defaultdict(lambda: [None, 0])
    for r in lines:
        months[r.depot].add(r.inventory_month)
    for r in lines:
        window = sorted(months[r.depot])[-3:]
        if r.inventory_month in window:
            found = sums[r.depot, r.item]
            found[1] += r.issue_quantity
            if r.inventory_month == window[-1]:
                found[0] = (found[0] or 0) + r.closing_quantity
    expected = {}
    for (depot, item), (closing, issued) in sums.items():
        if closing is not None:
            window = sorted(months[depot])[-3:]
            days = sum(calendar.monthrange(m.year, m.month)[1] for m in window)
            expected[depot, item] = (window[-1], closing, issued, days, pytest.approx(closing * days / issued) if issued > 0 else None)
    assert by_key(jobs.depot_days_of_cover(spark, tables_dir), 2) == expected


def test_printed_totals(spark, hand):
    rows = by_key(jobs.statement_total_reconciliation(spark, hand), 2)
    assert len(rows) == 4 * len(MEASURES)
    january = {m: rows["D00001/2023-01-01.csv", m][2:] for m in MEASURES}
    assert january["opening_quantity"] == (17, 17, 0) and january["closing_value"] == (205, 205, 0)
    assert january["issue_value"] == (108, 108, 0) and january["stale_stock"] == (1, 1, 0)
    assert rows["D00001/2023-02-01.csv", "opening_quantity"][2:] == (None, 22, None)


def test_totals_of_all_files_add_up_to_the_ledger(spark, odd):
    rows = jobs.statement_total_reconciliation(spark, odd).groupBy("measure").sum("lines_total").collect()
    ledger = jobs.statement_ledger(spark, odd).groupBy().sum(*MEASURES).first()
    assert {r[0]: r[1] for r in rows} == dict(zip(MEASURES, ledger))
    assert jobs.statement_total_reconciliation(spark, odd).count() == 9 * jobs.current_statement_files(spark, odd).count()


def test_menus(spark, hand):
    rows = jobs.dashboard_company_menus(spark, hand).orderBy("chart", "position").collect()
    # SIGMA SPRAY of CORVID comes in April, but its DELTA KIT is there from January.
    names = ["ACME", "BOREAL", "CORVID", "DUNE"]
    assert [tuple(r) for r in rows] == [(c, n, i + 1, i == 0) for c in ("moving_average", "turnover") for i, n in enumerate(names)]


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_match_by_month(spark, request, tables):
    tables_dir, entries = request.getfixturevalue(tables), defaultdict(list)
    for e in spark.read.parquet(f"{tables_dir}/product_list_history.parquet").collect():
        name = re.sub(" +", " ", " ".join(p for p in (e.item_code, e.item_description) if p is not None))
        if (e.company or "").strip(" "):
            entries[name].append(e)
    expected = [
        (r.line_id, e.entry_id, e.company)
        for r in jobs.statement_ledger(spark, tables_dir).collect() for e in entries[r.item]
        if (e.valid_from or r.inventory_month) <= r.inventory_month <= (e.valid_to or r.inventory_month)]
    rows = jobs.catalog_match_by_month(spark, tables_dir).select("line_id", "entry_id", "company_name").collect()
    assert expected and sorted(map(tuple, rows)) == sorted(expected)
