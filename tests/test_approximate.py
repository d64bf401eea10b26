"""Approximate and random queries meet their stated error bounds."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import functions as F

from stockledger.operators.sampling import audit_sample_lines
from stockledger.plans import jobs


def test_approx_distinct_within_five_percent(spark, medium):
    est = {r.company_name: r.n_items_estimate for r in jobs.approx_distinct_items_by_company(spark, medium).collect()}
    exact = {
        r.company_name: r.n
        for r in jobs.matched_ledger(spark, medium).groupBy("company_name").agg(F.count_distinct("item").alias("n")).collect()
    }
    assert set(est) == set(exact)
    assert all(abs(est[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_dsi_percentiles_by_rank(spark, medium):
    got = {r.company_name: r for r in jobs.dsi_percentiles_by_company(spark, medium).collect()}
    values = {}
    for r in jobs.days_sales_of_inventory(spark, medium).collect():
        values.setdefault(r.company_name, []).append(r.days_sales_of_inventory)
    for company, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[company].n == n
        for q, v in ((0.5, got[company].p50), (0.9, got[company].p90)):
            ok = [i for i in range(1, n + 1) if abs(i - q * n) <= 0.01 * n + 1]
            assert any(xs[i - 1] == v for i in ok), (company, q, v)


def test_heavy_hitters(spark, medium):
    got = {r.item: r.issue_estimate for r in jobs.heavy_hitter_items(spark, medium).collect()}
    totals = {
        r.item: r.t
        for r in jobs.statement_ledger(spark, medium).groupBy("item").agg(F.sum("issue_quantity").alias("t")).collect()
    }
    ranked = sorted(totals.values(), reverse=True)
    t20, total = ranked[19], sum(totals.values())
    assert len(got) == 20
    assert all(totals[i] >= t20 - 0.001 * total for i in got)
    assert all(i in got for i, t in totals.items() if t > t20 + 0.001 * total)
    assert all(abs(got[i] - totals[i]) <= 0.001 * total for i in got)


def test_audit_sample_counts_and_membership(spark, odd):
    ledger = jobs.statement_ledger(spark, odd)
    sizes = {(r.depot, r.inventory_month): r["count"] for r in ledger.groupBy("depot", "inventory_month").count().collect()}
    for bucket_rows in (100_000, 7):
        for fraction in (0.01, 0.3):
            sample = audit_sample_lines(ledger, fraction, seed=7, bucket_rows=bucket_rows)
            got = {(r.depot, r.inventory_month): r["count"] for r in sample.groupBy("depot", "inventory_month").count().collect()}
            assert got == {k: math.ceil(Fraction(repr(fraction)) * n) for k, n in sizes.items()}
            assert sample.select("line_id").distinct().count() == sample.count()
            assert sample.exceptAll(ledger).count() == 0
    a = audit_sample_lines(ledger, 0.05, seed=1).select("line_id").collect()
    b = audit_sample_lines(ledger, 0.05, seed=1).select("line_id").collect()
    c = audit_sample_lines(ledger, 0.05, seed=2).select("line_id").collect()
    assert sorted(a) == sorted(b) and sorted(a) != sorted(c)
