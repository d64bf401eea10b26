"""Clean raw statement lines into a typed stock ledger.

A statement mixes item lines with report furniture: blank lines, company
banners, column headers and total lines. Cleaning drops lines with fewer than
two present cells (blanks and banners), then lines whose item is null or is a
header or total marker, normalises the item text, and parses the nine measure
cells. Junk cells become 0 instead of failing the job. Every step is a
projection or filter on the raw lines, so it runs in one pass inside the scan
stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions.numbers import (
    is_dash_or_null,
    known_quantity,
    known_value,
    parse_quantity,
    parse_value,
    trim_white,
)
from stockledger.functions.text import normalize_item
from stockledger.schema import LEDGER_COLUMNS, MARKER_ITEMS, MEASURES, MONEY, QUANTITIES, RAW_CELLS

MIN_PRESENT_CELLS = 2


def present_cells(cells: list[str] = RAW_CELLS) -> Column:
    """How many of the cells are not null."""
    return sum((F.col(c).isNotNull().cast("int") for c in cells), F.lit(0))


def is_marker_line() -> Column:
    """True for a null item or a header/total marker (case-sensitive, after trimming spaces)."""
    return F.col("item").isNull() | F.trim(F.col("item")).isin(MARKER_ITEMS)


def drop_reason() -> Column:
    """'sparse', 'marker' or null (kept), the sparse test first."""
    return F.when(present_cells() < MIN_PRESENT_CELLS, F.lit("sparse")).when(
        is_marker_line(), F.lit("marker")
    )


def parsed_measures(money: str = "decimal(18,2)") -> list[Column]:
    """The nine measures typed: quantities as int, values as exact cents in ``money``
    (``decimal(18,2)``, or ``double`` for callers that want floating point)."""
    return [
        (parse_quantity(F.col(c)) if c in QUANTITIES else parse_value(F.col(c)).cast(money)).alias(c)
        for c in MEASURES
    ]


def clean_statement_lines(raw: DataFrame, money: str = "decimal(18,2)") -> DataFrame:
    """Kept lines with their typed measures, also carrying ``file_id`` and ``file_path``."""
    return raw.where(drop_reason().isNull()).select(
        "line_id",
        "depot",
        "inventory_month",
        normalize_item(F.col("item")).alias("item"),
        *parsed_measures(money),
        "file_id",
        "file_path",
    )


def statement_ledger(raw: DataFrame, money: str = "decimal(18,2)") -> DataFrame:
    """The typed stock ledger: one row per kept item line, keyed by ``line_id``.

    Values are exact decimals by default, so sums and zero tests do not
    depend on partitioning; ``money="double"`` gives floating-point values.
    """
    return clean_statement_lines(raw, money).select(*LEDGER_COLUMNS)


def dropped_statement_lines(raw: DataFrame) -> DataFrame:
    """Every raw line that cleaning removes, with the reason, so none vanishes silently."""
    return (
        raw.withColumn("reason", drop_reason())
        .where(F.col("reason").isNotNull())
        .select("file_path", "line_no", "depot", "inventory_month", "item", "reason")
    )


def unparseable_measure_cells(raw: DataFrame) -> DataFrame:
    """Measure cells of kept lines that were junk (no number, or one too large), fractional
    quantities or sub-cent values, with what the ledger made of them."""
    kept = raw.where(drop_reason().isNull())
    cells = kept.select(
        "line_id",
        "depot",
        "inventory_month",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("raw")) for c in MEASURES])
        ).alias("cell"),
    ).select("line_id", "depot", "inventory_month", "cell.measure", "cell.raw")
    text = trim_white(F.col("raw"))
    is_quantity = F.col("measure").isin(QUANTITIES)
    known = F.when(is_quantity, known_quantity(F.col("raw")).cast(MONEY)).otherwise(known_value(F.col("raw")))
    issue = (
        F.when(known.isNull(), F.lit("junk"))
        .when(is_quantity & text.rlike(r"\.[0-9]*[1-9]"), F.lit("truncated"))
        .when(~is_quantity & text.rlike(r"\.[0-9]{2}[0-9]*[1-9]"), F.lit("rounded"))
    )
    return (
        cells.where(~is_dash_or_null(F.col("raw")))
        .withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select(
            "line_id",
            "measure",
            "depot",
            "inventory_month",
            "raw",
            "issue",
            F.coalesce(known, F.lit(0).cast(MONEY)).alias("parsed"),
        )
    )
