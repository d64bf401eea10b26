"""End-to-end results on the hand-made tables, worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from stockledger.plans import jobs
from tests.fixture import write_fixture


@pytest.fixture(scope="module")
def hand(spark) -> str:
    return write_fixture(spark, tempfile.mkdtemp(prefix="hand-"))


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def test_line_counts(spark, hand):
    assert jobs.raw_statement_lines(spark, hand).count() == 19
    assert jobs.statement_ledger(spark, hand).count() == 13
    assert jobs.ledger_with_company(spark, hand).count() == 17
    assert jobs.matched_ledger(spark, hand).count() == 12
    assert jobs.unmatched_ledger(spark, hand).count() == 5
    assert jobs.first_token_candidates(spark, hand).count() == 7
    assert jobs.matched_row_count(spark, hand).collect()[0].total_records == 12
    reasons = {r.reason: r.n for r in jobs.dropped_statement_lines(spark, hand).groupBy("reason").count().withColumnRenamed("count", "n").collect()}
    assert reasons == {"sparse": 2, "marker": 4}


def test_parsed_cells(spark, hand):
    rows = {(r.inventory_month, r.item): r for r in jobs.statement_ledger(spark, hand).collect()}
    alpha = rows[(d("2023-01-01"), "ALPHA DROPS 5ML")]
    assert (alpha.opening_quantity, alpha.closing_value, alpha.stale_stock) == (10, 150, 0)
    feb = rows[(d("2023-02-01"), "ALPHA DROPS 5ML")]
    assert feb.issue_quantity == 10 and feb.receipt_quantity == 0
    beta = rows[(d("2023-02-01"), "BETA GEL 10G")]
    assert (beta.receipt_quantity, beta.receipt_value, beta.stale_stock) == (0, 0, 0)
    issues = {(r.measure, r.issue) for r in jobs.unparseable_measure_cells(spark, hand).collect()}
    assert issues == {("issue_quantity", "truncated"), ("receipt_quantity", "junk"), ("receipt_value", "junk")}


def test_monthly_totals_turnover_growth_average(spark, hand):
    totals = {r.inventory_month: r for r in jobs.monthly_totals(spark, hand).collect()}
    assert [tuple(totals[d(m)][2:]) for m in ("2023-01-01", "2023-02-01", "2023-04-01", "2023-05-01")] == [
        (200, 130, 132, 220),
        (190, 0, 120, 90),
        (50, 200, 204, 80),
        (80, 40, 120, 20),
    ]
    turnover = {r.inventory_month: r.inventory_turnover_ratio for r in jobs.monthly_turnover(spark, hand).collect()}
    assert turnover == {d("2023-01-01"): 0.63, d("2023-02-01"): 0.86, d("2023-04-01"): 3.14, d("2023-05-01"): 2.4}
    growth = {r.inventory_month: r for r in jobs.monthly_growth(spark, hand).collect()}
    g = growth[d("2023-02-01")]
    assert (g.MoM_growth_percent_ov, g.MoM_growth_percent_rv, g.MoM_growth_percent_iv, g.MoM_growth_percent_cv) == (
        -5.0, -100.0, -9.09, -59.09,
    )
    assert growth[d("2023-04-01")].MoM_growth_percent_rv is None
    assert growth[d("2023-01-01")].MoM_growth_percent_ov is None
    avg = {r.inventory_month: r for r in jobs.monthly_moving_average(spark, hand).collect()}
    a = avg[d("2023-05-01")]
    assert (a.avg_opening_value, a.avg_receipt_value, a.avg_issue_value, a.avg_closing_value) == (
        106.67, 80.0, 148.0, 63.33,
    )


def test_company_reports(spark, hand):
    turnover = {(r.company_name, r.inventory_month): r for r in jobs.company_turnover(spark, hand).collect()}
    assert turnover[("BOREAL", d("2023-01-01"))].inventory_turnover_ratio is None
    assert turnover[("CORVID", d("2023-04-01"))].inventory_turnover_ratio == -2.4
    rolling = {(r.company_name, r.inventory_month): r for r in jobs.company_rolling_turnover(spark, hand).collect()}
    assert (rolling[("ACME", d("2023-05-01"))].inventory_turnover_ratio, rolling[("ACME", d("2023-05-01"))].avg_inventory_turnover_ratio) == (2.4, 1.58)
    assert (rolling[("BOREAL", d("2023-01-01"))].inventory_turnover_ratio, rolling[("BOREAL", d("2023-01-01"))].avg_inventory_turnover_ratio) == (0.0, 0.0)
    assert rolling[("CORVID", d("2023-05-01"))].avg_inventory_turnover_ratio == 7.2
    moving = {(r.company_name, r.inventory_month): r.avg_closing_value for r in jobs.company_moving_average(spark, hand).collect()}
    assert moving[("ACME", d("2023-04-01"))] == 126.67
    assert moving[("CORVID", d("2023-05-01"))] == 3.33


def test_days_sales_of_inventory_and_shift(spark, hand):
    dsi = {(r.item, r.company_name): (r.days_sales_of_inventory, r.zero_inventory_count) for r in jobs.days_sales_of_inventory(spark, hand).collect()}
    assert dsi == {
        ("ALPHA DROPS 5ML", "ACME"): (79.84, 0),
        ("GAMMA TAB 10S", "BOREAL"): (0.0, 1),
        ("DELTA KIT", "CORVID"): (547.5, 0),
        ("SIGMA SPRAY 15ML", "CORVID"): (-91.25, 1),
        ("DELTA KIT", "DUNE"): (273.75, 0),
    }
    shifted = {r.item + "|" + r.company_name: r.days_sales_of_inventory_adjusted for r in jobs.dsi_positive_shift(spark, hand).collect()}
    assert shifted["SIGMA SPRAY 15ML|CORVID"] == 1.0
    assert shifted["ALPHA DROPS 5ML|ACME"] == pytest.approx(172.09)


def test_candidates_and_summaries(spark, hand):
    cands = jobs.first_token_candidates(spark, hand).collect()
    wipes = sorted(r.company_name for r in cands if r.item == "ALPHA WIPES 20S")
    assert wipes == ["ACME", "BOREAL"]
    assert not [r for r in cands if r.item == "ZETA PAD 1S"]
    beta = sorted((r.company_name or "") for r in cands if r.item == "BETA GEL 10G")
    assert beta == ["", "", "ACME", "ACME"]
    span = jobs.turnover_threshold_span(spark, hand).collect()[0]
    assert (span.first_month, span.last_month, span.threshold) == (d("2023-01-01"), d("2023-05-01"), 1.0)
    companies = [r.company_name for r in jobs.company_list(spark, hand).orderBy("position").collect()]
    assert companies == ["ACME", "BOREAL", "CORVID", "DUNE"]
    missing = [(r.depot, r.inventory_month) for r in jobs.missing_statement_months(spark, hand).collect()]
    assert missing == [("D00001", d("2023-03-01"))]


def test_company_series(spark, hand):
    corvid = jobs.company_series(spark, hand, "CORVID").collect()
    assert [r.inventory_month for r in sorted(corvid, key=lambda r: r.inventory_month)] == [
        d("2023-01-01"), d("2023-04-01"), d("2023-05-01"),
    ]
    assert jobs.company_series(spark, hand, "corvid").count() == 0
    assert {r.company_name for r in jobs.company_series(spark, hand).collect()} == {"ACME"}
