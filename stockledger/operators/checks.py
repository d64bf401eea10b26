"""Data-quality checks on the ledger lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions.numbers import is_decimal_text, parse_quantity, parse_value, trim_white, widen
from stockledger.operators.cleaning import MIN_PRESENT_CELLS, drop_reason, present_cells
from stockledger.schema import MEASURES, MONEY_SUM, QUANTITIES


def quantity_balance_breaks(ledger: DataFrame) -> DataFrame:
    """Lines whose closing quantity is not opening plus receipts minus issues.

    Values are not checked: issues are priced at selling price, so the four
    values are not expected to balance.
    """
    expected = widen("opening_quantity") + widen("receipt_quantity") - widen("issue_quantity")
    return (
        ledger.withColumn("difference", widen("closing_quantity") - expected)
        .where(F.col("difference") != 0)
        .select(
            "line_id",
            "depot",
            "inventory_month",
            "item",
            "opening_quantity",
            "receipt_quantity",
            "issue_quantity",
            "closing_quantity",
            "difference",
        )
    )


def negative_stock_lines(ledger: DataFrame) -> DataFrame:
    """Lines reporting negative closing stock, in quantity or in value."""
    return ledger.where((F.col("closing_quantity") < 0) | (F.col("closing_value") < 0)).select(
        "line_id", "depot", "inventory_month", "item", "closing_quantity", "closing_value"
    )


def duplicate_item_lines(lines: DataFrame) -> DataFrame:
    """Items listed more than once in the same statement file, and whether the repeats agree.

    ``lines`` are the cleaned lines with their ``file_id`` and ``file_path``.
    Equal minimum and maximum of the nine measures means all repeats are identical.
    """
    measures = F.struct(*MEASURES)
    return (
        lines.groupBy("file_path", "item")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("depot").alias("depot"),
            F.min("inventory_month").alias("inventory_month"),
            (F.min(measures) == F.max(measures)).alias("identical"),
            F.array_sort(F.collect_list("line_id")).alias("line_ids"),
        )
        .where(F.col("n_lines") >= 2)
        .select("file_path", "item", "depot", "inventory_month", "n_lines", "identical", "line_ids")
    )


def statement_total_reconciliation(current_files: DataFrame, raw: DataFrame) -> DataFrame:
    """Every statement's printed TOTAL line beside the sum of its stock lines, per measure.

    Of several TOTAL lines the last counts. Statements without one have a null
    ``printed_total``; statements without lines are listed too.
    """
    is_total = (F.trim("item") == "TOTAL") & (present_cells() >= MIN_PRESENT_CELLS)

    def printed(c: str):
        if c not in QUANTITIES:
            return parse_value(F.col(c)).cast(MONEY_SUM)
        # A total can be larger than the quantities it adds up.
        digits = F.when(is_decimal_text(F.col(c)), F.substring_index(trim_white(F.col(c)), ".", 1))
        return F.coalesce(digits.try_cast(MONEY_SUM), F.lit(0)).cast(MONEY_SUM)

    def stated(c: str):
        return parse_quantity(F.col(c)).cast("long") if c in QUANTITIES else parse_value(F.col(c))

    last_total = F.max_by(F.struct(*[printed(c).alias(c) for c in MEASURES]), F.when(is_total, F.col("line_no")))
    sums = raw.groupBy("file_path").agg(
        last_total.alias("printed"), *[F.sum(F.when(drop_reason().isNull(), stated(c))).cast(MONEY_SUM).alias(c) for c in MEASURES])
    measures = F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(f"printed.{c}").alias("printed_total"),
                 F.coalesce(F.col(c), F.lit(0)).cast(MONEY_SUM).alias("lines_total"))
        for c in MEASURES])
    return (
        current_files.join(sums, "file_path", "left")
        .select("file_path", "depot", "inventory_month", F.inline(measures))
        .select("file_path", "measure", "depot", "inventory_month", "printed_total", "lines_total",
                (F.col("printed_total") - F.col("lines_total")).cast(MONEY_SUM).alias("difference"))
    )
