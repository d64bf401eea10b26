"""The product catalog: product names with their company, and catalog audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions.text import collapse_spaces


def product_catalog(products: DataFrame, *more: str) -> DataFrame:
    """One row per product list entry: ``sno``, ``product_name``, ``company_name`` and the columns in ``more``.

    The product name joins code and pack with one space (a null part is
    skipped), then collapses space runs; it is not trimmed. A company that is
    null or only spaces becomes null. Repeated entries are all kept.
    """
    name = collapse_spaces(F.concat_ws(" ", F.col("item_code"), F.col("item_description")))
    company = F.when(F.trim(F.col("company")) == "", F.lit(None)).otherwise(F.col("company"))
    return products.select("sno", name.alias("product_name"), company.alias("company_name"), *more)


def catalog_duplicate_products(catalog: DataFrame) -> DataFrame:
    """Product names entered more than once, since each repeat multiplies matched stock."""
    return (
        catalog.groupBy("product_name")
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.count_distinct("company_name").alias("n_companies"),
            F.array_sort(F.collect_set("company_name")).alias("companies"),
            F.count_if(F.col("company_name").isNull()).alias("blank_entries"),
        )
        .where(F.col("n_entries") >= 2)
    )


def catalog_items_never_stocked(catalog: DataFrame, ledger: DataFrame) -> DataFrame:
    """Catalog entries with a company whose product name equals no ledger item."""
    items = ledger.select(F.col("item").alias("product_name")).distinct()
    return (
        catalog.where(F.col("company_name").isNotNull())
        .join(items, "product_name", "left_anti")
        .select("sno", "product_name", "company_name")
    )


def company_name_variants(catalog: DataFrame) -> DataFrame:
    """Company names that differ only in case, '.' or ',' and spacing.

    The reports group company names exactly, so such variants split one
    company's stock; this lists every name whose key is shared.
    """
    key = F.trim(F.regexp_replace(F.regexp_replace(F.upper("company_name"), "[.,]", ""), r"\s+", " "))
    names = (
        catalog.where(F.col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(F.count(F.lit(1)).alias("n_entries"))
        .withColumn("key", key)
    )
    per_key = names.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_variants"),
        # Most entries first, then the smallest name: the minimum of (-entries, name).
        F.min(F.struct((-F.col("n_entries")).alias("neg"), F.col("company_name").alias("name"))).alias(
            "best"
        ),
    )
    return (
        names.join(per_key.where(F.col("n_variants") >= 2), "key")
        .select(
            "company_name",
            F.col("best.name").alias("canonical"),
            "n_entries",
            "n_variants",
        )
    )
