"""Collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from stockledger.llm import phrases


def _plain(rows, longest, least, top):
    """All counts by loops over the texts."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(piece)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(piece[i:i + size]) for i in range(len(piece) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in found.items():
            if any(100 * b >= 50 * a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_equal_plain_counts(spark, longest):
    draw = random.Random(longest)
    # Made-up texts of few words, with all marks and odd white space between them.
    known = ["of", "the", "New", "york", "é", "a\xa0b", "x-y", "ß", "İ", "z"]
    between = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r", "; "]
    rows = [(draw.choice(["en", "fr", None]), "".join(draw.choice(known) + draw.choice(between) for _ in range(60))) for _ in range(40)]
    rows += [("en", "copied words that always come together."), ("en", None), (None, ""), ("de", "allein")] * 6
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), longest, 5, 40)
    assert sorted(tuple(r)[:8] for r in found.collect()) == _plain(rows, longest, 5, 40)


def test_paths_show_copied_passages(spark):
    # A made-up passage of seven words, copied, beside a phrase in changing company.
    rows = [("en", "one two three four five six seven")] * 6 + [("en", f"w{i} salt and pepper v{i}") for i in range(6)]
    found = {r["phrase"]: r["path_words"] for r in phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), 3, 5).collect()}
    assert found["two three four"] == found["five six seven"] == 7 and found["salt and pepper"] == 3


def test_no_texts_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
