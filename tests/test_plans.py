"""Plan shape: built-in expressions only, pushed filters, bounded windows."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from stockledger.plans import jobs


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_no_python_in_report_plans(spark, small):
    for name in ("company_monthly_values", "monthly_growth", "company_rolling_turnover", "days_sales_of_inventory",
                 "stock_value_rollup", "item_fuzzy_catalog_match", "audit_sample_lines"):
        text = plan(getattr(jobs, name)(spark, small))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text, name


def test_one_scan_of_each_table(spark, small):
    text = plan(jobs.company_monthly_values(spark, small))
    assert text.count("statement_lines.parquet]") == 1
    assert text.count("product_list.parquet]") == 1


def test_top_items_limits_before_the_shuffle(spark, small):
    assert "WindowGroupLimit" in plan(jobs.top_items_by_closing_value(spark, small))


def test_as_of_filter_reaches_the_scan(spark, small):
    text = plan(jobs.ledger_as_of(spark, small, "2023-01-01 00:00:00"))
    assert "PushedFilters: [IsNotNull(arrived_at), LessThanOrEqual(arrived_at" in text


def test_columns_pruned_for_delivery_audits(spark, small):
    text = plan(jobs.late_statements(spark, small))
    assert "statement_lines" not in text
    assert "ReadSchema: struct<file_id:bigint,depot:string,file_path:string,arrived_at:timestamp" in text


def test_unpartitioned_window_only_above_the_monthly_aggregate(spark, small):
    buf = io.StringIO()
    with redirect_stdout(buf):
        jobs.monthly_growth(spark, small).explain("simple")
    lines = buf.getvalue().splitlines()
    window = next(i for i, line in enumerate(lines) if "Window [" in line)
    single = next(i for i, line in enumerate(lines) if "SinglePartition" in line)
    final_agg = next(i for i, line in enumerate(lines) if "HashAggregate" in line and i > single)
    assert window < single < final_agg
