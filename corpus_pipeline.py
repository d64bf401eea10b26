"""From raw documents to token ids, in stages that each work on what the last one kept.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but
the last return the columns of ``docs``. Run it with
``corpus_pipeline.run(spark, tables_dir)``; ``TOKENIZER_DIR`` names the folder of
vocabulary files, and ``tables_dir`` also holds the toxicity labels. The first stage
sets how many documents the session sends to a Python worker at a time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm import mixing, near_duplicates, repeated_spans, toxicity, trie_bpe
from stockledger.llm.given_columns import packed, unpacked
from stockledger.session import new_table_path


#: Documents that go to a Python worker at a time: they are long, so Spark's default of 10,000 takes much memory.
BATCH_ROWS = 1_000
_BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(spark: SparkSession) -> None:
    """Lower the session's batch size to ``BATCH_ROWS``, unless it is lower already."""
    rows = int(spark.conf.get(_BATCH_KEY))
    spark.conf.set(_BATCH_KEY, str(min(rows, BATCH_ROWS) if rows > 0 else BATCH_ROWS))


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model, learned from all labels, rejects."""
    in_small_batches(spark)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = toxicity.score_toxicity(packed(docs), toxicity.fit_toxicity(docs, labels, F.lit(True)))
    return unpacked(scored.where("predicted = 0"), docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_duplicates.one_of_each_class(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut repeated passages out of the texts; a character that a cut divides goes too."""
    return repeated_spans.without_repeated(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def as_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, source, n_tokens, token_ids``: each text encoded."""
    encoded = trie_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", "source", "n_tokens", "token_ids")


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_by_source),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; each result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_table_path(spark, name.replace(" ", "_"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
