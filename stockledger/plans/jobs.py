"""One entry point per stockledger query.

Each function takes a session and the folder holding the input tables
(``statement_files``, ``statement_lines``, ``product_list``), builds the lazy
plan from the operators, and returns the result as a DataFrame; the
operator of the same name describes the result. Only the
jobs whose purpose is to keep a table (the ledger, the matched fact, the
unmatched audit) write one, below the shared folder of
:func:`stockledger.session.work_dir`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators import (
    arrivals,
    charts,
    checks,
    cleaning,
    companies,
    items,
    matching,
    prediction,
    reports,
    sampling,
    similarity,
    stock,
)
from stockledger.operators import catalog as cat
from stockledger.plans import report_run
from stockledger.plans.build import build, build_from_tables, fact
from stockledger.session import new_table_path, save_table, work_dir
from stockledger.sources.report_files import read_report
from stockledger.sources import deliveries
from stockledger.sources.tables import load_tables, read_product_list_history

LOG = logging.getLogger("stockledger")


# Statements and cleaning.
def current_statement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build(spark, tables_dir).current


def rejected_statement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return deliveries.rejected_statement_files(t.files, t.lines)


def raw_statement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build(spark, tables_dir).raw.drop("line_id", "file_id")


def statement_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the ledger and keep it as a Parquet table partitioned by month."""
    ledger = build(spark, tables_dir).ledger
    return save_table(ledger, new_table_path(spark, "statement_ledger"), ["inventory_month"])


def dropped_statement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dropped_statement_lines(build(spark, tables_dir).raw)


def unparseable_measure_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.unparseable_measure_cells(build(spark, tables_dir).raw)


# Catalog and matching.
def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build(spark, tables_dir).catalog


def matched_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the matched fact and keep it as a Parquet table."""
    return save_table(fact(spark, tables_dir), new_table_path(spark, "matched_ledger"))


def catalog_match_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.match_by_month(_ledger(spark, tables_dir), read_product_list_history(spark, tables_dir))


def ledger_with_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = build(spark, tables_dir)
    return matching.ledger_with_company(b.ledger, b.catalog)


def unmatched_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the unmatched lines and keep them as an audit table."""
    b = build(spark, tables_dir)
    return save_table(
        matching.unmatched_ledger(b.ledger, b.catalog), new_table_path(spark, "unmatched_ledger")
    )


def first_token_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = build(spark, tables_dir)
    return matching.first_token_candidates(matching.unmatched_ledger(b.ledger, b.catalog), b.catalog)


def matched_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.matched_row_count(fact(spark, tables_dir))


def unmatched_item_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = build(spark, tables_dir)
    return matching.unmatched_item_summary(b.ledger, b.catalog)


def match_rate_by_depot_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = build(spark, tables_dir)
    return matching.match_rate_by_depot_month(b.ledger, b.catalog)


def catalog_duplicate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_duplicate_products(build(spark, tables_dir).catalog)


def catalog_items_never_stocked(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = build(spark, tables_dir)
    return cat.catalog_items_never_stocked(b.catalog, b.ledger)


def company_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.company_name_variants(build(spark, tables_dir).catalog)


# The eight stock reports and the row count.
def company_monthly_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.company_monthly_values(fact(spark, tables_dir))


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_totals(fact(spark, tables_dir))


def monthly_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_turnover(fact(spark, tables_dir))


def company_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.company_turnover(fact(spark, tables_dir))


def item_stock_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.item_stock_profile(fact(spark, tables_dir))


def days_sales_of_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.days_sales_of_inventory(fact(spark, tables_dir))


def monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_growth(fact(spark, tables_dir))


def monthly_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_moving_average(fact(spark, tables_dir))


def company_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.company_moving_average(fact(spark, tables_dir))


def company_rolling_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.company_rolling_turnover(fact(spark, tables_dir))


# Dashboard tables.
def dsi_positive_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.dsi_positive_shift(days_sales_of_inventory(spark, tables_dir))


def company_values_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.company_values_scaled(company_monthly_values(spark, tables_dir))


def company_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.company_list(company_moving_average(spark, tables_dir))


def company_series(spark: SparkSession, tables_dir: str, company: str | None = None) -> DataFrame:
    """One company's rolling turnover series; without a name, the selector's default company."""
    rolling = reports.company_rolling_turnover(fact(spark, tables_dir))
    if company is not None:
        return charts.company_series(rolling, company)
    work_dir(spark)
    rolling = rolling.checkpoint()  # one pass gives the company list and the series
    default = charts.company_list(rolling)
    first = default.where(F.col("position") == 1).select("company_name")
    return rolling.join(first, "company_name", "left_semi")


def turnover_threshold_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.turnover_threshold_span(monthly_turnover(spark, tables_dir))


def company_value_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.company_value_measures(company_monthly_values(spark, tables_dir))


def dashboard_company_menus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.company_menus(company_monthly_values(spark, tables_dir))


# Company analytics.
def company_gross_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.company_gross_margin(fact(spark, tables_dir))


def company_growth_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.company_growth_decomposition(fact(spark, tables_dir))


def company_share_of_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.company_share_of_stock(fact(spark, tables_dir))


def company_turnover_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.company_turnover_rank(company_turnover(spark, tables_dir))


def company_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.company_year_over_year(company_monthly_values(spark, tables_dir))


def stock_value_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.stock_value_rollup(fact(spark, tables_dir))


def stale_stock_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.stale_stock_by_company(fact(spark, tables_dir))


def company_item_count_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.company_item_count_by_month(fact(spark, tables_dir))


def company_dsi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.company_dsi_summary(days_sales_of_inventory(spark, tables_dir))


def approx_distinct_items_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.approx_distinct_items_by_company(fact(spark, tables_dir))


def dsi_percentiles_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.dsi_percentiles_by_company(days_sales_of_inventory(spark, tables_dir))


# Depot and item stock analytics.
def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build(spark, tables_dir).ledger


def depot_monthly_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.depot_monthly_values(_ledger(spark, tables_dir))


def depot_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.depot_turnover(_ledger(spark, tables_dir))


def depot_item_dsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.depot_item_dsi(_ledger(spark, tables_dir))


def stock_position_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.stock_position_latest(_ledger(spark, tables_dir))


def depot_days_of_cover(spark: SparkSession, tables_dir: str, months: int = 3) -> DataFrame:
    return stock.depot_days_of_cover(_ledger(spark, tables_dir), months)


def stock_ageing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.stock_ageing(_ledger(spark, tables_dir))


def stock_transfer_plan(spark: SparkSession, tables_dir: str, keep_days: int = 90, short_days: int = 30) -> DataFrame:
    return stock.stock_transfer_plan(_ledger(spark, tables_dir), keep_days, short_days)


def month_values_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return arrivals.month_values_as_known(t.files, t.lines)


def item_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.item_lifecycle(_ledger(spark, tables_dir))


def dead_stock_items(spark: SparkSession, tables_dir: str, n: int = 6) -> DataFrame:
    return stock.dead_stock_items(_ledger(spark, tables_dir), n)


def stockout_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.stockout_events(_ledger(spark, tables_dir))


def opening_continuity_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.opening_continuity_breaks(_ledger(spark, tables_dir))


def top_items_by_closing_value(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return items.top_items_by_closing_value(_ledger(spark, tables_dir), k)


def item_movement_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.item_movement_class(days_sales_of_inventory(spark, tables_dir))


def company_monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.company_monthly_growth(fact(spark, tables_dir))


def abc_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.abc_classification(_ledger(spark, tables_dir))


def item_monthly_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.item_monthly_movement(_ledger(spark, tables_dir))


def unit_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.unit_price_changes(_ledger(spark, tables_dir))


def unit_value_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.unit_value_outliers(_ledger(spark, tables_dir))


def heavy_hitter_items(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return items.heavy_hitter_items(_ledger(spark, tables_dir), k)


def audit_sample_lines(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 0
) -> DataFrame:
    return sampling.audit_sample_lines(_ledger(spark, tables_dir), fraction, seed)


# Data-quality checks.
def quantity_balance_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.quantity_balance_breaks(_ledger(spark, tables_dir))


def negative_stock_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.negative_stock_lines(_ledger(spark, tables_dir))


def statement_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = build(spark, tables_dir)
    return checks.statement_total_reconciliation(b.current, b.raw)


def duplicate_item_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.duplicate_item_lines(build(spark, tables_dir).lines)


# Delivery audits.
def redelivered_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrivals.redelivered_statements(load_tables(spark, tables_dir).files)


def reissue_line_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return arrivals.reissue_line_changes(t.files, t.lines)


def late_statements(spark: SparkSession, tables_dir: str, days: int = 45) -> DataFrame:
    return arrivals.late_statements(build(spark, tables_dir).current, days)


def statement_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrivals.statement_arrival_lag(load_tables(spark, tables_dir).files)


def missing_statement_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrivals.missing_statement_months(build(spark, tables_dir).current)


# The whole job, its files and the dashboard.
def stock_report_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the eight stock reports below ``out_dir`` (a fresh folder by default) and
    return each report's row count and the matched row count."""
    out = out_dir or new_table_path(spark, "reports")
    return report_run.run_reports(spark, tables_dir, out)


def report_files_readback(
    spark: SparkSession,
    tables_dir: str,
    report: str = "monthly_values_companywise",
    reports_dir: str | None = None,
) -> DataFrame:
    """Load one written report folder with its declared schema; without ``reports_dir``
    the reports are first written to a fresh folder."""
    if reports_dir is None:
        reports_dir = new_table_path(spark, "reports")
        report_run.run_reports(spark, tables_dir, reports_dir)
    return read_report(spark, f"{reports_dir}/{report}", report)


def dashboard_data_refresh(
    spark: SparkSession, tables_dir: str, reports_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Reload the written reports and derive every chart table in one run."""
    if reports_dir is None:
        reports_dir = new_table_path(spark, "reports")
        report_run.run_reports(spark, tables_dir, reports_dir)
    return report_run.refresh_dashboard(spark, reports_dir, out_dir or new_table_path(spark, "dashboard"))


def ledger_as_of(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """The ledger as it stood at ``as_of`` (a timestamp), from the deliveries that had
    arrived by then; without ``as_of``, from all deliveries."""
    t = load_tables(spark, tables_dir)
    if as_of is not None:
        t = t._replace(files=t.files.where(F.col("arrived_at") <= F.lit(as_of).cast("timestamp")))
    return build_from_tables(t).ledger


# Learning, forecasting and name similarity.
def predicted_company_for_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted company per unmatched item; logs the model's held-out accuracy beside
    the first-word baseline first, so a run shows how far to trust the predictions."""
    b = build(spark, tables_dir)
    score = prediction.company_model_accuracy(b.catalog).first()
    LOG.info(
        "company model held-out accuracy %.4f, first-word baseline %.4f, on %d entries",
        score.model_accuracy or 0.0,
        score.baseline_accuracy or 0.0,
        score.n_held_out,
    )
    unmatched = matching.unmatched_ledger(b.ledger, b.catalog)
    return prediction.predicted_company_for_unmatched(unmatched, b.catalog)


def company_model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction.company_model_accuracy(build(spark, tables_dir).catalog)


def issue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction.issue_forecast(fact(spark, tables_dir))


def issue_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction.issue_forecast_backtest(fact(spark, tables_dir))


def item_fuzzy_catalog_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = build(spark, tables_dir)
    unmatched = matching.unmatched_ledger(b.ledger, b.catalog)
    return similarity.item_fuzzy_catalog_match(unmatched, b.catalog)


def item_name_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.item_name_clusters(_ledger(spark, tables_dir))
