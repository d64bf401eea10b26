"""Read the three input tables with their declared schemas.

A folder of tables holds ``statement_files``, ``statement_lines`` and
``product_list`` as Parquet. Declaring the schema keeps the types fixed
whatever the files say, and lets Spark prune columns and push filters into
the scan.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stockledger.schema import (
    PRODUCT_LIST_HISTORY_SCHEMA,
    PRODUCT_LIST_SCHEMA,
    STATEMENT_FILES_SCHEMA,
    STATEMENT_LINES_SCHEMA,
)


class Tables(NamedTuple):
    files: DataFrame
    lines: DataFrame
    products: DataFrame


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_statement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file delivery: id, depot, path, arrival time, size, checksum."""
    return spark.read.schema(STATEMENT_FILES_SCHEMA).parquet(_path(tables_dir, "statement_files"))


def read_statement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per physical line of a delivered file, its ten cells as text."""
    return spark.read.schema(STATEMENT_LINES_SCHEMA).parquet(_path(tables_dir, "statement_lines"))


def read_product_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw product list, columns selected by name."""
    df = spark.read.schema(PRODUCT_LIST_SCHEMA).parquet(_path(tables_dir, "product_list"))
    return df.select("sno", "item_code", "item_description", "company")


def read_product_list_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dated product list: each entry with the first and last day it is valid."""
    return spark.read.schema(PRODUCT_LIST_HISTORY_SCHEMA).parquet(_path(tables_dir, "product_list_history"))


def load_tables(spark: SparkSession, tables_dir: str) -> Tables:
    """Lazy scans of the three input tables in ``tables_dir``."""
    return Tables(
        read_statement_files(spark, tables_dir),
        read_statement_lines(spark, tables_dir),
        read_product_list(spark, tables_dir),
    )
