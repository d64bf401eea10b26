"""Quality rules, toxicity and repeated passages against plain versions of the same rules."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockledger.llm import quality, repeated_spans, toxicity

ODD = [None, "", " \n\t ", "one", "é ü\n\né ü\n", "a b c a b c", "x " * 3000, "a\x0bb\x1cc\x85d e #$%&", "same\nsame\nother\nsame"]


def _measured(text):
    words = re.findall(quality.WORD, text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(quality.WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(quality.SYMBOL, text or "")), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_count(documents, words):
    texts = [*ODD, *[words(200, i, 12) for i in range(20)]]
    rows = quality.measure(documents(texts)).orderBy("doc_id").collect()
    assert [tuple(r[m] for m in quality.MEASURES) for r in rows] == [_measured(t) for t in texts]


def test_policies_and_ablation_read_the_ledger_only(documents, words):
    texts = [words(100, 1), "few words", "### " * 80, " ".join(f"{w}$$" for w in words(80, 2).split())]
    ledger = quality.rule_ledger(documents(texts))
    kept = ledger.where(quality.keeps(quality.STRICT)).select("doc_id").collect()
    assert [r[0] for r in kept] == [0]
    report = {r["rule"]: (r["n_failed"], r["n_only"], r["n_dropped"]) for r in quality.ablation(ledger, quality.STRICT).collect()}
    assert report["too_few_words"] == (1, 1, 3)
    assert report["many_symbols"] == (2, 1, 3)
    assert report["repeated_phrases"][0] == 1


def test_empty_tables(documents):
    empty = documents(["x"]).where("false")
    assert quality.quality_verdicts(empty).count() == 0
    assert repeated_spans.remove_repeated(empty).count() == 0


@pytest.mark.parametrize("size, anchor", [(20, 12), (40, 40)])
def test_repeated_strings_are_removed_to_the_byte(documents, words, size, anchor):
    shared = words(12, 99)
    texts = [*ODD, "ab" * 60, "ü" * 50, *[words(30, i) + (shared if i % 2 else "") + words(20, i + 50) for i in range(12)], words(40, 1), words(40, 1)]
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    rows = repeated_spans.remove_repeated(documents(texts), size, anchor).orderBy("doc_id").collect()
    for d, row in zip(data, rows):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - size + 1):
            if starts[d[i:i + size]] > 1:
                gone[i:i + size] = True
        assert bytes(row["kept"]) == bytes(b for b, g in zip(d, gone) if not g)
        assert (row["n_bytes"], row["n_removed"]) == (len(d), gone.sum())
        assert row["n_spans"] == np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)


def test_texts_stay_valid_after_cuts(documents):
    left = repeated_spans.without_repeated(documents([None, "x" + "ü" * 30 + "y", "zz" + "ü" * 30 + "end"]), 21, 15).orderBy("doc_id").collect()
    assert [r["text"] for r in left] == [None, "xy", "zzend"]
    assert left[1]["n_chars"] == 2


def test_texts_are_cut_in_one_python_step(documents, capsys):
    # A second step would give every task a second worker, which keeps its memory after the task.
    repeated_spans.without_repeated(documents(["x" + "ü" * 30 + "y"]), 21, 15).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_both_joins_read_one_shuffle_of_the_texts(spark, documents, words, capsys):
    docs = documents([words(30, i) for i in range(4)]).withColumn("more", F.struct("lang", "source"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        repeated_spans.without_repeated(docs, 21, 15).explain()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert capsys.readouterr().out.count("ReusedExchange") == 1


def test_disguised_words_are_restored_and_scored(spark, documents, words):
    # Made-up texts: every third one holds the insult "blorgo".
    texts = [words(40, i) + (" you blorgo ." if i % 3 == 0 else " .") for i in range(240)]
    disguised = ["you bl0rg0", "you b l o r g o !", "you bloooorgo", "you good friend", None, ""]
    docs = documents(texts + disguised)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") % 5 != 0)
    rows = toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()
    held_out = [r["predicted"] == int(r["doc_id"] % 3 == 0) for r in rows[:240] if r["doc_id"] % 5 == 0]
    assert sum(held_out) >= 0.95 * len(held_out)
    scores = [r["score"] for r in rows[240:]]
    assert min(scores[:3]) > max(scores[3:])
    assert toxicity.Restorer(model.characters).restore("b l o r g o bl0rg0") == "blorgo blorgo"


def test_signs_anywhere_in_a_word_are_read_as_letters(documents, words):
    # Made-up insults, each disguised at the first, a middle, the last and all letters that have a look-alike.
    insults = {"idmot": ["1dmot", "idm0t", "idmo7", "1dm07"], "hate": ["h4te", "hat3", "h473", "h4t3"],
               "shirt": ["5hirt", "sh1rt", "shir7", "5h1r7", "shir+"]}
    restorer = toxicity.Restorer(toxicity.character_model(documents([f"{words(5, i)} idmot hate shirt ." for i in range(200)])))
    for plain, disguised in insults.items():
        assert [restorer.restore(d) for d in disguised] == [plain] * len(disguised)
    whole = "hate!! a$$$ shirt$$ win32 2024 $50"
    assert restorer.restore(whole) == whole


def test_scoring_finds_the_features_that_fitting_does(documents, words):
    # Made-up insults, spaced or disguised beside punctuation.
    texts = ["you d u m b.", 'a "d u m b" one', "so b a d", "b.a d!", "!dmot", "(!dmot)", "(dumb", "dumb!!", "b4d (bad) 1 2 3", "duuumb?", "...idmot", None]
    characters = toxicity.character_model(documents([f"{words(5, i)} idmot dumb bad ." for i in range(200)]))
    restorer = toxicity.Restorer(characters)
    assert [restorer.restore(t) for t in texts[:5]] == ["you dumb.", 'a "dumb" one', "so bad", "bad!", "idmot"]
    for text in texts:
        for feature in (found := toxicity.word_features(restorer.restore(text))):
            # A model of one feature must not depend on what the others begin with.
            alone = toxicity.Scorer(toxicity.ToxicityModel(characters, {feature: 1.0}, 0.0))
            assert alone.score(text) > 0.7, (text, feature)
        others = toxicity.word_features("idmot dumb bad cdumb") - found
        assert toxicity.Scorer(toxicity.ToxicityModel(characters, dict.fromkeys(others, 1.0), 0.0)).score(text) == 0.5


def test_without_labels_nothing_is_toxic(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents(["a text"]), none, F.lit(True))
    assert toxicity.score_toxicity(documents(["a text", None]), model).where("predicted = 1").count() == 0


def test_cut_texts_keep_their_rows(documents, words):
    texts = [*ODD, "ü" * 50, words(40, 1) + " end", words(40, 1)]
    docs = documents(texts).selectExpr("*", "'mine' AS kept", "doc_id AS _size")
    rows = repeated_spans.without_repeated(docs, 21, 12).orderBy("doc_id").collect()
    cut = repeated_spans.remove_repeated(documents(texts), 21, 12).orderBy("doc_id").collect()
    for text, row, left in zip(texts, rows, cut, strict=True):
        assert row["text"] == (None if text is None else left["kept"].decode(errors="ignore"))
        assert row["kept"] == "mine" and row["_size"] == row["doc_id"] and row["n_chars"] in (None, len(row["text"] or ""))
