"""Keep a table's own columns out of the way of those that an operator adds, whatever their names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame) -> DataFrame:
    """``text`` and all other columns as one struct, ``given``."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("given"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The table's columns again, in their order."""
    return rows.select(*[F.col("text") if c == "text" else F.col("given").getField(c).alias(c) for c in columns])
