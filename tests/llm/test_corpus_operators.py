"""Near duplicates, mixing, the language model and fingerprints on small corpora."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from stockledger.llm import language_model as lm
from stockledger.llm import mixing, near_duplicates, prefix_hashes, repeated_spans


def _grams(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_a_comparison_of_all_pairs(documents, words):
    base = words(120, 1).split()
    near = [" ".join(base[:i * 3] + ["new"] + base[i * 3 + 1:]) for i in range(25)]
    texts = [None, "", "", "short text", "Short  text", *near, " ".join(base), " ".join(base), *[words(60, i) for i in range(10)]]
    sets, n = [_grams(t) for t in texts], len(texts)
    linked = [[i != j and bool(sets[i]) and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) for j in range(n)] for i in range(n)]
    classes = list(range(n))
    for _ in range(n):
        classes = [min([classes[i], *[classes[j] for j in range(n) if linked[i][j]]]) for i in range(n)]
    rows = near_duplicates.near_duplicates(documents(texts)).orderBy("doc_id").collect()
    assert [(r["class_id"], r["n_links"]) for r in rows] == [(classes[i], sum(linked[i])) for i in range(n)]
    kept = near_duplicates.one_of_each_class(documents(texts))
    assert {r["doc_id"] for r in kept.collect()} == set(classes)
    assert near_duplicates.near_duplicates(documents(texts).where("false")).count() == 0


def test_one_of_several_equal_rows_keeps_its_text(documents, words):
    docs = documents([words(100, 1), words(100, 2), words(100, 3)])
    nameless = docs.where("doc_id = 2").withColumn("doc_id", F.lit(None).cast("long"))
    rows = docs.where("doc_id < 2").unionByName(docs.where("doc_id = 0")).unionByName(nameless).unionByName(nameless)
    kept = near_duplicates.one_of_each_class(rows)
    assert sorted(r["text"] for r in kept.collect()) == sorted(r["text"] for r in docs.collect())
    left = repeated_spans.without_repeated(kept.where("doc_id is not null"))
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {0: words(100, 1), 1: words(100, 2)}


def test_large_groups_are_compared_in_blocks(documents, words, monkeypatch):
    base = words(60, 5).split()
    texts = [" ".join(base + [f"end{i}"]) for i in range(40)]
    whole = near_duplicates.near_duplicates(documents(texts)).orderBy("doc_id").collect()
    monkeypatch.setattr(near_duplicates, "MOST_SENT", 0)  # the lookup tables are shuffled
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 7)
    assert near_duplicates.near_duplicates(documents(texts)).orderBy("doc_id").collect() == whole
    assert {(r["class_id"], r["n_links"]) for r in whole} == {(0, 39)}


def test_bands_reach_the_recall():
    assert 1 - (1 - 0.8**5) ** near_duplicates.n_bands() >= 0.999 > 1 - (1 - 0.8**5) ** (near_duplicates.n_bands() - 1)


def test_mix_meets_its_targets(documents, words):
    sources = [("a", "b", "c", None)[i % 4] if i < 160 else "a" for i in range(300)]
    texts = [words(5 + i % 90, i) if i % 17 else None for i in range(300)]
    rows = mixing.mix_sources(documents(texts, sources)).collect()
    total, size, taken, target = sum(r["size"] for r in rows), Counter(), Counter(), {}
    for r in rows:
        s = sources[r["doc_id"]]
        size[s] += r["size"]
        taken[s] += r["taken"]
        target[s] = r["target"]
        assert r["size"] == len((texts[r["doc_id"]] or "").split()) and r["taken"] <= 2 * r["size"]
    assert math.isclose(sum(target.values()), 1.5 * total)
    # By hand: weights 5, 2, 1, 5 for a, b, c and null; no source goes above twice its size.
    weights, stopped = {"a": 5, "b": 2, "c": 1, None: 5}, set()
    while True:
        level = (1.5 * total - sum(2 * size[s] for s in stopped)) / sum(w for s, w in weights.items() if s not in stopped)
        above = {s for s, w in weights.items() if s not in stopped and w * level > 2 * size[s]}
        if not above:
            break
        stopped |= above
    for s, w in weights.items():
        assert math.isclose(target[s], 2 * size[s] if s in stopped else w * level)
        assert abs(taken[s] - target[s]) <= 0.02 * target[s]
    mixed = mixing.mixed_documents(documents(texts, sources))
    assert mixed.count() == sum(r["copies"] for r in rows)
    assert mixing.mix_sources(documents(texts).where("false")).count() == 0


def test_likelihood_beats_word_counts_and_counts_are_exact(documents, words):
    # Two made-up languages: in one, every word opens with a Z.
    texts = [None, "", *[" ".join(("Z" if i % 2 else "") + w for w in words(80, i, 40).split()) + " ß" for i in range(500)]]
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    rows = lm.score_documents(documents(texts), held_out).orderBy("doc_id").collect()
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if zlib.crc32(str(i).encode()) % 5 != 1 for w in t)
    n, v = sum(counts.values()), len(counts)
    for t, r in zip(tokens, rows):
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(t), sum(counts[w] > 0 for w in t), n)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in t), rel_tol=1e-9)
    tested = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in tested) > sum(r["base_score"] for r in tested)


def test_documents_without_an_id_are_scored_cut_and_mixed(documents, words):
    texts = [words(60 + i, i) for i in range(40)]
    named = documents(texts)
    docs = named.withColumn("doc_id", F.when(F.col("doc_id") % 4 > 0, F.col("doc_id")))
    scored = lm.score_documents(docs, F.col("doc_id") % 4 == 1).collect()
    assert sorted(r["n_tokens"] for r in scored) == [61 + i for i in range(40)]
    assert sorted(r["n_tokens"] for r in scored if r["doc_id"] is None) == [61 + i for i in range(0, 40, 4)]
    assert {r["held_out"] for r in scored if r["doc_id"] is None} == {False}
    left = repeated_spans.without_repeated(docs)
    assert sorted(r["text"] for r in left.collect()) == sorted(texts)
    copies = Counter({r["size"]: r["copies"] for r in mixing.mix_sources(docs).collect()})
    mixed = Counter(len(r["text"].split()) for r in mixing.mixed_documents(docs).collect())
    assert len(copies) == 40 and mixed == +copies and any(n % 4 == 0 for n in mixed)


def test_gradient_of_the_network():
    draw = np.random.default_rng(0)
    net = lm.Network.fresh(np.ones(lm.CLASSES))
    net.w = {k: w.astype(float) for k, w in net.w.items()}
    inputs, targets, state = draw.integers(0, lm.CLASSES, (6, 3)), draw.integers(0, lm.CLASSES, (6, 3)), draw.normal(size=(3, lm.UNITS))
    slopes, _ = net.slopes(state, inputs, targets)
    loss = lambda: -net.log_shares(net.run(state, inputs)[0])[np.arange(18), targets.ravel()].mean()
    for name, at in (("inputs", (inputs[2, 1], 20)), ("state", (3, 7)), ("out", (5, targets[0, 0])), ("bias", (targets[0, 0],))):
        value, sides = net.w[name][at], []
        for step in (0.01, -0.01):
            net.w[name][at] = value + step
            sides.append(loss())
        net.w[name][at] = value
        assert math.isclose(slopes[name][at], (sides[0] - sides[1]) / 0.02, rel_tol=1e-2, abs_tol=1e-6)


def test_a_long_text_does_not_hold_up_the_others():
    class Counted(lm.Network):
        read = 0

        def step(self, state, classes):
            self.read += len(classes)
            return super().step(state, classes)

    draw, net = np.random.default_rng(0), Counted(lm.Network.fresh(np.ones(lm.CLASSES)).w)
    texts = [draw.integers(0, lm.END, n) for n in (3_000, 0, *range(1, 400))]
    together = net.score(texts)
    assert net.read == sum(len(t) + 1 for t in texts)
    assert np.allclose(together[:20], [net.score([t])[0] for t in texts[:20]], rtol=1e-5)
    assert len(net.score([])) == 0


def test_fingerprints(spark, words):
    a, b = words(300, 1), words(300, 2)
    edited = a[:len(a) // 2] + b[:len(a) // 2]
    one, other = prefix_hashes.PrefixHashes("xxthe same here"), prefix_hashes.PrefixHashes("the same there")
    assert one.common_extension(2, other, 0) == len("the same ")
    assert one.span(2, 10) == other.span(0, 8) != other.span(1, 9)
    rows = spark.createDataFrame([(a, a), (a, edited), (a, b), (None, ""), ("", a)], "x string, y string").select(
        prefix_hashes.fingerprint("x").alias("x"), prefix_hashes.fingerprint("y").alias("y")).select(
        prefix_hashes.likeness("x", "y")).collect()
    same, half, apart, empty, nothing = (r[0] for r in rows)
    assert same == empty == 1 and 0.3 < half < 0.7 and apart < 0.1 and nothing == 0
