"""Properties that hold on any input: sums add up, joins partition, layouts do not matter."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockledger.operators import reports
from stockledger.operators.catalog import product_catalog
from stockledger.operators.matching import ledger_with_company, matched_ledger, unmatched_ledger
from stockledger.plans import jobs
from stockledger.plans.build import build


def test_company_sums_add_up_to_month_sums(spark, odd):
    fact = jobs.matched_ledger(spark, odd)
    by_company = reports.company_month_sums(fact).groupBy("inventory_month").agg(F.sum("closing_value").alias("c"))
    by_month = reports.month_sums(fact).select("inventory_month", F.col("closing_value").alias("c"))
    assert by_company.exceptAll(by_month).count() == 0


def test_left_match_splits_into_matched_and_unmatched(spark, odd):
    b = build(spark, odd)
    left = ledger_with_company(b.ledger, b.catalog).count()
    assert left == matched_ledger(b.ledger, b.catalog).count() + unmatched_ledger(b.ledger, b.catalog).count()


def test_results_do_not_depend_on_partitioning(spark, small):
    b = build(spark, small)
    one = reports.company_rolling_turnover(matched_ledger(b.ledger.repartition(1), b.catalog))
    many = reports.company_rolling_turnover(matched_ledger(b.ledger.repartition(13, "item"), b.catalog.repartition(5)))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_one_period_average_is_the_total(spark, small):
    fact = jobs.matched_ledger(spark, small)
    avg = reports.company_moving_average(fact, periods=1)
    assert avg.where(F.col("avg_closing_value") != F.col("total_closing_value")).count() == 0


def test_doubled_catalog_entry_doubles_values_and_halves_dsi(spark, small):
    b = build(spark, small)
    item = (
        matched_ledger(b.ledger, b.catalog)
        .groupBy("item", "company_name")
        .agg(F.sum("issue_quantity").alias("t"), F.count("*").alias("n"))
        .where("t > 0")
        .orderBy("item")
        .first()
    )
    raw = b.tables.products
    entry = product_catalog(raw).where((F.col("product_name") == item.item) & (F.col("company_name") == item.company_name)).first()
    doubled_raw = raw.unionByName(raw.where(F.col("sno") == entry.sno).withColumn("sno", F.lit("copy")))
    before = reports.days_sales_of_inventory(matched_ledger(b.ledger, b.catalog))
    after = reports.days_sales_of_inventory(matched_ledger(b.ledger, product_catalog(doubled_raw)))
    key = (F.col("item") == item.item) & (F.col("company_name") == item.company_name)
    x, y = before.where(key).first(), after.where(key).first()
    assert y.zero_inventory_count == 2 * x.zero_inventory_count
    assert abs(y.days_sales_of_inventory - x.days_sales_of_inventory / 2) <= 0.01


def test_results_do_not_depend_on_join_strategy(spark, odd):
    from tests.test_plans import plan

    names = ["company_monthly_values", "days_sales_of_inventory", "first_token_candidates", "match_rate_by_depot_month",
             "rejected_statement_files", "duplicate_item_lines"]
    broadcast = {n: getattr(jobs, n)(spark, odd).collect() for n in names}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(jobs.company_monthly_values(spark, odd))
        assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text
        for n in names:
            assert sorted(map(tuple, getattr(jobs, n)(spark, odd).collect()), key=repr) == sorted(
                map(tuple, broadcast[n]), key=repr
            ), n
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_results_do_not_depend_on_ansi_mode(spark, odd):
    names = ["statement_ledger", "company_rolling_turnover", "days_sales_of_inventory", "unparseable_measure_cells", "abc_classification"]
    strict = {n: getattr(jobs, n)(spark, odd).collect() for n in names}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for n in names:
            lenient = getattr(jobs, n)(spark, odd).collect()
            assert sorted(map(tuple, lenient), key=repr) == sorted(map(tuple, strict[n]), key=repr), n
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_arrival_measures_do_not_depend_on_session_time_zone(spark, small):
    names = ["late_statements", "statement_arrival_lag", "current_statement_files", "missing_statement_months"]
    utc = {n: getattr(jobs, n)(spark, small).collect() for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for n in names:
            assert sorted(map(tuple, getattr(jobs, n)(spark, small).collect()), key=repr) == sorted(
                map(tuple, utc[n]), key=repr
            ), n
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
