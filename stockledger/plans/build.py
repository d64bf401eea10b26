"""Shared construction of the ledger, the catalog and the matched fact from the input tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stockledger.operators.catalog import product_catalog
from stockledger.operators.cleaning import clean_statement_lines
from stockledger.operators.matching import matched_ledger
from stockledger.schema import LEDGER_COLUMNS
from stockledger.sources.deliveries import current_statement_files, raw_statement_lines
from stockledger.sources.tables import Tables, load_tables


class Built(NamedTuple):
    tables: Tables
    current: DataFrame
    raw: DataFrame
    lines: DataFrame  # kept lines with file_id and file_path
    ledger: DataFrame
    catalog: DataFrame


def build_from_tables(tables: Tables) -> Built:
    """Lazy plans for the current statements, raw lines, ledger and catalog."""
    current = current_statement_files(tables.files)
    raw = raw_statement_lines(current, tables.lines)
    lines = clean_statement_lines(raw)
    return Built(
        tables,
        current,
        raw,
        lines,
        lines.select(*LEDGER_COLUMNS),
        product_catalog(tables.products),
    )


def build(spark: SparkSession, tables_dir: str) -> Built:
    return build_from_tables(load_tables(spark, tables_dir))


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = build(spark, tables_dir)
    return matched_ledger(b.ledger, b.catalog)
