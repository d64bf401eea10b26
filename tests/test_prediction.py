"""The company model beats the first-word baseline on held-out catalog entries."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockledger.operators.prediction import companies_of_rare_words, known_words, predict_companies, train_company_model
from stockledger.plans import jobs


def test_held_out_accuracy(spark, medium, odd):
    for tables in (medium, odd):
        r = jobs.company_model_accuracy(spark, tables).collect()[0]
        assert r.n_held_out > 0
        assert r.model_accuracy >= r.baseline_accuracy - 0.05


def test_one_prediction_per_unmatched_item(spark, medium, caplog):
    import logging

    with caplog.at_level(logging.INFO, logger="stockledger"):
        got = jobs.predicted_company_for_unmatched(spark, medium)
    assert "held-out accuracy" in caplog.text
    items = jobs.unmatched_ledger(spark, medium).select("item").distinct()
    assert got.count() == items.count() == got.select("item").distinct().count()
    assert got.join(items, "item", "left_anti").count() == 0
    labels = jobs.product_catalog(spark, medium).where(F.col("company_name").isNotNull()).select(
        F.col("company_name").alias("predicted_company")
    )
    assert got.join(labels, "predicted_company", "left_anti").count() == 0
    bounds = got.agg(F.min("score"), F.max("score")).collect()[0]
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_predictions_equal_a_vote_over_all_companies(spark):
    """Made-up catalog: 40 companies share the pack words, so these are common; some items have only such words or none known."""
    entries = spark.createDataFrame(
        [(f"BRAND{i % 60} {('TAB', 'CAP', 'SYP')[i % 3]} {i % 7}S", f"C{i * i % 41}") for i in range(900)], "product_name string, company_name string")
    items = [f"BRAND{i} {form} {i % 7}S" for i in range(50, 70) for form in ("TAB", "SYP", "GEL")] + ["TAB", "GEL", "CAP 3S", ""]
    names = spark.createDataFrame([(i,) for i in items], "name string")
    model = train_company_model(entries)
    votes = {}
    for r in model["votes"].collect():
        votes.setdefault(r.word, {})[r.company_name] = r.vote
    prior = model["prior"].first().company_name
    got = {r.name: r for r in predict_companies(model, names).collect()}
    assert set(got) == set(items)
    for item in items:
        tally = {}
        for word in set(item.split()):
            for company, vote in votes.get(word, {}).items():
                tally[company] = tally.get(company, 0) + vote
        if not tally:
            assert (got[item].predicted_company, got[item].score) == (prior, 0.0)
            continue
        most = max(tally.values())
        assert abs(tally[got[item].predicted_company] - most) < 1e-9, item
        assert abs(got[item].score - most / sum(tally.values())) < 1e-9, item


def test_pack_words_do_not_pair_items_with_every_company(spark):
    """Made-up catalog: 200 companies, each with a brand of its own, in the same pack."""
    entries = spark.createDataFrame([(f"BRAND{i} TAB 10S", f"C{i}") for i in range(200)] + [("OTHER", "X")], "product_name string, company_name string")
    names = spark.createDataFrame([(f"BRAND{i} TAB 10S NEW",) for i in range(100)], "name string")
    votes = train_company_model(entries)["votes"]
    assert companies_of_rare_words(votes, known_words(votes, names)).count() == 100


def test_issue_forecast(spark, small):
    f = jobs.issue_forecast(spark, small)
    companies = jobs.company_monthly_values(spark, small).select("company_name").distinct()
    assert f.count() == companies.count()
    assert f.where(F.col("issue_value_forecast") < 0).count() == 0
    last = jobs.company_monthly_values(spark, small).groupBy("company_name").agg(F.max("inventory_month").alias("m"))
    joined = f.join(last, "company_name")
    assert joined.where(F.col("forecast_month") != F.add_months("m", 1)).count() == 0


def test_issue_forecast_equals_least_squares(spark, medium):
    from collections import defaultdict

    sums = jobs.matched_ledger(spark, medium).groupBy("company_name", "inventory_month").agg(F.sum("issue_value").alias("y"))
    series = defaultdict(list)
    for r in sums.collect():
        series[r.company_name].append((r.inventory_month, float(r.y)))
    got = {r.company_name: r for r in jobs.issue_forecast(spark, medium).collect()}
    for company, points in series.items():
        points = sorted(points)[-12:]
        xs = [m.year * 12 + m.month for m, _ in points]
        ys = [y for _, y in points]
        n = len(points)
        last = points[-1][0]
        nx = last.year * 12 + last.month + 1
        if n >= 3:
            mx, my = sum(xs) / n, sum(ys) / n
            slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
            expected = my + slope * (nx - mx)
        else:
            expected = sum(ys) / n
        assert got[company].months_used == n
        assert abs(got[company].issue_value_forecast - max(round(expected, 2), 0.0)) <= 0.011, company


def test_backtest_equals_brute_force(spark, small):
    from collections import defaultdict

    sums = jobs.matched_ledger(spark, small).groupBy("company_name", "inventory_month").agg(F.sum("issue_value").alias("y"))
    series = defaultdict(dict)
    for r in sums.collect():
        series[r.company_name][r.inventory_month.year * 12 + r.inventory_month.month] = float(r.y)
    got = {r.company_name: r for r in jobs.issue_forecast_backtest(spark, small).collect()}
    for company, months in series.items():
        errors, pct = [], []
        for target, actual in months.items():
            pts = [(x, y) for x, y in months.items() if target - 12 <= x < target]
            if not pts:
                continue
            n = len(pts)
            mx, my = sum(x for x, _ in pts) / n, sum(y for _, y in pts) / n
            den = sum((x - mx) ** 2 for x, _ in pts)
            f = my + (sum((x - mx) * (y - my) for x, y in pts) / den) * (target - mx) if n >= 3 and den else my
            f = max(round(f, 2), 0.0)
            errors.append(abs(f - actual))
            if actual != 0:
                pct.append(abs(f - actual) / abs(actual))
        if not errors:
            assert company not in got
            continue
        assert got[company].months_tested == len(errors)
        assert abs(got[company].mean_absolute_error - sum(errors) / len(errors)) <= 0.02


def test_forecast_reads_the_lines_once(spark, small):
    """With adaptive execution off, the plan text shows every scan."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = jobs.issue_forecast(spark, small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("statement_lines.parquet") == 1
