"""Attach each ledger line's company through the product catalog.

The match is an exact equi-join of ``item`` to ``product_name``. The catalog
is not unique: a line that equals k entries appears k times, so a repeated
entry multiplies that stock in every report, as the statements' owners expect
from their catalog. Spark broadcasts the catalog while its size in bytes is
under ``spark.sql.autoBroadcastJoinThreshold``, so the ledger is not
shuffled and a hot item costs nothing extra; beyond it both sides are
shuffled on the item, with adaptive execution splitting any item that holds
a large share of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions.numbers import div_round
from stockledger.functions.text import first_token
from stockledger.operators.catalog import product_catalog
from stockledger.schema import MEASURES

_FACT_TAIL = ["depot", "inventory_month", "item"] + MEASURES


def _entries(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("product_name").alias("item"), "sno", "company_name")


def attach_companies(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines paired with every catalog entry of equal name that has a company, keeping
    all the lines' columns and adding ``sno`` and ``company_name``."""
    entries = _entries(catalog).where(F.col("company_name").isNotNull())
    return lines.join(entries, "item", "inner")


def matched_ledger(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ledger lines paired with every catalog entry of equal name that has a company."""
    return attach_companies(ledger, catalog).select("line_id", "sno", "company_name", *_FACT_TAIL)


def match_by_month(ledger: DataFrame, history: DataFrame) -> DataFrame:
    """Ledger lines paired with the dated product list entries of equal name that hold in their month.

    An entry holds from ``valid_from`` to ``valid_to``, both included; null sets no
    limit. Entries that overlap give one row each; lines without one are left out.
    """
    entries = product_catalog(history.withColumnRenamed("entry_id", "sno"), "valid_from", "valid_to").select(
        F.col("sno").alias("entry_id"), F.col("product_name").alias("item"), "company_name", "valid_from", "valid_to")
    month, start, end = F.col("inventory_month"), F.col("valid_from"), F.col("valid_to")
    holds = (start.isNull() | (start <= month)) & (end.isNull() | (month <= end))
    return ledger.join(entries.where("company_name is not null"), "item").where(holds).select(
        "line_id", "entry_id", "company_name", *_FACT_TAIL)


def ledger_with_company(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left match: every ledger line, once per equal catalog entry or once with nulls."""
    return ledger.join(_entries(catalog), "item", "left").select(
        "line_id", "sno", "company_name", *_FACT_TAIL
    )


def unmatched_ledger(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows of the left match that reach no company, kept as an audit output."""
    return (
        ledger_with_company(ledger, catalog)
        .where(F.col("company_name").isNull())
        .select("line_id", "sno", *_FACT_TAIL)
    )


def matched_row_count(fact: DataFrame) -> DataFrame:
    """One row: the number of matched rows, catalog fan-out included."""
    return fact.agg(F.count(F.lit(1)).alias("total_records"))


def first_token_candidates(unmatched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Candidate companies for unmatched rows from entries whose name starts with the same word.

    One row per (unmatched row, entry) pair sharing the first token; blank
    companies are included as null.
    """
    left = unmatched.select(
        "line_id",
        F.col("sno").alias("unmatched_sno"),
        "depot",
        "inventory_month",
        "item",
        first_token(F.col("item")).alias("token"),
    )
    right = (
        catalog.select(
            F.col("sno").alias("candidate_sno"),
            F.col("product_name").alias("candidate_product_name"),
            "company_name",
            first_token(F.col("product_name")).alias("token"),
        )
    )
    return left.join(right, "token", "inner").select(
        "line_id",
        "unmatched_sno",
        "candidate_sno",
        "depot",
        "inventory_month",
        "item",
        "candidate_product_name",
        "company_name",
    )


def _name_flags(catalog: DataFrame) -> DataFrame:
    """One row per distinct product name: whether some entry with that name has a company."""
    return (
        catalog.groupBy(F.col("product_name").alias("item")).agg(
            F.max(F.col("company_name").isNotNull()).alias("has_company")
        )
    )


def unmatched_item_summary(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Items missing from the catalog ranked by the stock they hide, one row per item.

    A ledger line is unmatched exactly when no entry with a company has its
    item as product name, so the lines are flagged by a join on the item with
    the distinct catalog names (broadcast when small) rather than by their
    ids; each line counts once, whatever the number of blank-company entries.
    """
    flagged = ledger.join(_name_flags(catalog), "item", "left")
    rows = flagged.where(~F.coalesce(F.col("has_company"), F.lit(False)))
    return rows.groupBy("item").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("depot").alias("n_depots"),
        F.min("inventory_month").alias("first_month"),
        F.max("inventory_month").alias("last_month"),
        F.sum("closing_value").alias("closing_value"),
        F.max(F.col("has_company").isNotNull()).alias("has_entry"),
    )


def match_rate_by_depot_month(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """How much of each depot-month's stated stock the catalog match covers.

    A line is matched when some entry with a company has its item as product
    name, the same test as the matched fact, so no join on line ids is needed.
    """
    flagged = ledger.join(_name_flags(catalog), "item", "left")
    is_matched = F.coalesce(F.col("has_company"), F.lit(False))
    return (
        flagged.groupBy("depot", "inventory_month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(is_matched).alias("matched_lines"),
            F.sum("closing_value").alias("closing_value"),
            F.coalesce(
                F.sum(F.when(is_matched, F.col("closing_value"))), F.lit(0).cast("decimal(28,2)")
            ).alias("matched_closing_value"),
        )
        .withColumn(
            "matched_share",
            div_round(F.col("matched_closing_value") * 100, F.col("closing_value")),
        )
    )
