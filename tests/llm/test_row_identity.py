"""Ids that repeat or are missing, and columns named like those that the operators add."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockledger.llm import chat, near_duplicates, repeated_spans


def test_links_do_not_depend_on_ids(documents, words):
    base = words(80, 1)
    texts = [base, words(80, 2), f"{base} more", words(80, 3), f"{base} end", words(80, 4), base]
    expected = sorted((r["n_links"] for r in near_duplicates.near_duplicates(documents(texts)).collect()))
    assert expected == [0, 0, 0, 3, 3, 3, 3]
    for ids in (F.lit(7), F.lit(None), F.when(F.col("doc_id") % 2 == 0, F.col("doc_id") / 4)):
        docs = documents(texts).withColumn("doc_id", ids.cast("long"))
        found = near_duplicates.near_duplicates(docs)
        assert sorted(r["n_links"] for r in found.collect()) == expected
        assert near_duplicates.one_of_each_class(docs).count() == 4
    assert {r["class_id"] for r in found.where("n_links = 3").collect()} == {0}


def test_texts_that_share_an_id_are_cut_apart(documents, words):
    shared, alone = words(60, 9), [words(90, i) for i in range(3)]
    texts = [*alone, f"{alone[0]} {shared}", f"{words(70, 8)} {shared}", "short", None]
    expected = sorted((r["n_removed"], r["n_spans"]) for r in repeated_spans.remove_repeated(documents(texts)).collect())
    assert expected[0] == (0, 0) < expected[-1]
    for ids in (F.lit(7), F.lit(None)):
        found = repeated_spans.remove_repeated(documents(texts).withColumn("doc_id", ids.cast("long")))
        assert sorted((r["n_removed"], r["n_spans"]) for r in found.collect()) == expected


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_the_tables_own_columns(spark, documents, words, labelled):
    names = ["score", "predicted", "_id", "_row", "row", "_copy", "_copies", "copies", "given", "cut", "class_id", "digest", "set"]
    docs = documents([words(40, i) for i in range(12)]).withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, labelled)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names)


def test_turns_without_a_conversation_are_one(spark):
    # Made-up turns.
    turns = spark.createDataFrame([(None, 0, "user", "a"), (None, 1, "assistant", "b"), (1, 0, "user", "c")],
                                  "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r["n_turns"] for r in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    assert found == {None: 2, 1: 1}
