"""Toxicity scores of texts after undoing disguised spelling.

Writers disguise words with look-alike signs (``1d10t``), spacing (``i d i o t``)
and repetition (``idiooot``). Each disguised piece is a lattice: every sign
may stand for some letters, be a gap, or be noise. The Viterbi path through the
lattice under a character model of the corpus, times the odds of each disguise,
restores the text. A logistic model over word beginnings and whole words,
learned from labels, then scores the restored text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the classifier is fitted on at most, and word features it uses at most.
MOST_LABELLED, MOST_FEATURES = 20_000, 4_000
#: Score from which a document is toxic.
TOXIC_FROM = 0.7

# Letters that each sign can stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
_SIGNS = "".join(re.escape(c) for c in LOOK_ALIKES)
# Three or more single letters; three digits in a row are numbers.
_SPACED = re.compile(r"(?<!\w)(?:(?:[^\W_][ .\-_*]){3,}|(?!\d.\d.\d)(?:[^\W_][ .\-_*]){2})[^\W_](?!\w)")
# Signs that end a word up to the last digit or plus; '!!' and '$$$' after a word are no letters.
_ENDING = rf"[{_SIGNS}]*[01345789+](?!\d)"
# A match starts where a run of letters does, so a very long run is tried once.
_DISGUISED = re.compile(
    rf"(?<![^\W\d_])(?:[^\W\d_]*(?:[{_SIGNS}]+[^\W\d_]+)+(?:{_ENDING})?[{_SIGNS}]?"  # signs among letters
    rf"|[^\W\d_]+{_ENDING}"  # signs after letters
    rf"|[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*)"  # a letter three times or more
)
_STRETCH = re.compile(r"(.)\1\1")
# Marks around a word that are not read as its letters: '!' and '(' are, but only ahead of others.
_OPENING_MARKS, _CLOSING_MARKS = ".,;:?\"')", ".,;:!?\"'()"
_WORD = re.compile(r"[^\W\d_]+")

# Character classes of the model: 0 between words, 1 to 26 letters, 27 bytes of other letters.
_CLASSES = np.zeros(256, np.int64)
_CLASSES[ord("a"):ord("z") + 1] = _CLASSES[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_CLASSES[128:] = 27
N_CLASSES = 28

# Log odds of a disguise: a sign read as a letter, as a gap, as noise; a letter repeated for show.
_AS_LETTER, _GAP, _NOISE, _STRETCHED = math.log(0.5), math.log(0.02), math.log(1e-4), math.log(0.5)

#: Words whose reading a Python worker keeps.
_KEPT = 300_000


def character_model(texts: DataFrame) -> np.ndarray:
    """Log probabilities of a character class after two others, from every text of the column ``text``.

    The counts are a table of fixed size, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_CLASSES**3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                c = _CLASSES[np.frombuffer(f"  {text.as_py() or ''} ".encode(), np.uint8)]
                counts += np.bincount((c[:-2] * N_CLASSES + c[1:-1]) * N_CLASSES + c[2:], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["place", "n"])

    rows = texts.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(N_CLASSES**3, 0.5)
    counts[rows["place"].to_numpy(int)] += rows["n"].to_numpy(float)
    counts = counts.reshape(N_CLASSES, N_CLASSES, N_CLASSES)
    # A tenth for every class alike: a name or foreign word is rare, not impossible.
    return np.log(0.9 * counts / counts.sum(2, keepdims=True) + 0.1 / N_CLASSES)


class Restorer:
    """Undoes disguised spelling with a character model."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()

    def _readings(self, piece: str) -> Iterator[list[tuple[str, float]]]:
        """For each step of the lattice, what it may stand for, with log odds."""
        spaced = len(piece) > 2 and not piece[1].isalnum() and all(not c.isalnum() for c in piece[1::2])
        for run in re.finditer(r"(.)\1*", piece, re.S):
            char, n = run[1], len(run[0])
            if char in LOOK_ALIKES:
                options = [(letter, _AS_LETTER) for letter in LOOK_ALIKES[char]]
                for _ in range(n):
                    yield [*options, (" ", _GAP), ("", _NOISE)]
            elif not char.isalnum():
                yield [("", 0.0 if spaced else _NOISE), (" ", _GAP)]
            elif n > 2:
                yield [(char, _STRETCHED), (char * 2, _STRETCHED)]
            else:
                yield [(run[0], 0.0)]

    def decode(self, piece: str) -> str:
        """The likeliest plain spelling of a disguised piece."""
        paths = {(0, 0): (0.0, "")}
        for options in [*self._readings(piece), [(" ", 0.0)]]:
            further: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (odds, text) in paths.items():
                for letters, cost in options:
                    x, y, total = a, b, odds + cost
                    for letter in letters:
                        z = int(_CLASSES[ord(letter)]) if letter < "\x80" else 27
                        total += self.model[x][y][z]
                        x, y = y, z
                    if (x, y) not in further or total > further[x, y][0]:
                        further[x, y] = (total, text + letters)
            paths = further
        return max(paths.values())[1].strip()

    def chunks(self, text: str | None) -> list[str]:
        """The lower-case text between white space, with spaced letters joined."""
        chunks = (text or "").lower().split()
        line = " ".join(chunks)
        return _SPACED.sub(lambda m: self.decode(m[0]), line).split() if _SPACED.search(line) else chunks

    def plain(self, chunk: str) -> str:
        """A chunk with its disguised pieces decoded."""
        if chunk.isalpha() and not _STRETCH.search(chunk):
            return chunk
        chunk = _SPACED.sub(lambda m: self.decode(m[0]), chunk)
        return _DISGUISED.sub(lambda m: self.decode(m[0]), chunk)

    def restore(self, text: str | None) -> str:
        """The lower-case text with every disguised piece decoded."""
        return " ".join(map(self.plain, self.chunks(text)))


def word_features(text: str) -> set[str]:
    """Beginnings of 3 to 7 letters of the text's words, and whole words with an end mark."""
    words = set(_WORD.findall(text))
    return {w[:n] for w in words for n in range(3, min(7, len(w)) + 1)} | {f"{w}$" for w in words if len(w) > 1}


@dataclass
class ToxicityModel:
    """The character model, the features' weights and the bias; small enough to send to every task."""

    characters: np.ndarray
    weights: dict[str, float]
    bias: float


class Scorer:
    """Scores texts with a model, and remembers what each chunk of text brings."""

    def __init__(self, model: ToxicityModel):
        self.model, self.restorer = model, Restorer(model.characters)
        self.openings = {f.rstrip("$")[:3] for f in model.weights}
        self.nothing: set[str] = set()
        self.found: dict[str, frozenset[str]] = {}

    def score(self, text: str | None) -> float:
        """The probability that a text is toxic: each feature counts once, however often it occurs."""
        features: set[str] = set()
        for chunk in set(self.restorer.chunks(text)) - self.nothing:
            known = self.found.get(chunk)
            if known is None:
                word = chunk.lstrip(_OPENING_MARKS).rstrip(_CLOSING_MARKS)
                if word[:3] not in self.openings and word.isalpha() and not _STRETCH.search(word):
                    continue
                known = frozenset(word_features(self.restorer.plain(chunk)) & self.model.weights.keys())
                if len(self.nothing) + len(self.found) > _KEPT:
                    self.nothing.clear()
                    self.found.clear()
                if known:
                    self.found[chunk] = known
                else:
                    self.nothing.add(chunk)
            features |= known
        total = self.model.bias + math.fsum(self.model.weights[f] for f in features)
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, total))))


def _fit(rows: list[tuple[int, list[int]]], n_features: int, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression with a small ridge penalty, by gradient steps with momentum."""
    toxic = np.array([r[0] for r in rows], float)
    doc = np.repeat(np.arange(len(rows)), [len(r[1]) for r in rows])
    feature = np.array([f for r in rows for f in r[1]], int)
    rate = min(max(toxic.mean(), 1e-3), 1 - 1e-3)
    balance = np.where(toxic > 0, 0.5 / rate, 0.5 / (1 - rate)) / len(rows)
    w, first, second = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, rounds + 1):
        total = w[-1] + np.bincount(doc, w[feature], len(rows))
        error = (1 / (1 + np.exp(-np.clip(total, -500, 500))) - toxic) * balance
        slope = np.append(np.bincount(feature, error[doc], n_features) + 1e-5 * w[:-1], error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column) -> ToxicityModel:
    """Learn from the rows of ``labels`` (``doc_id, toxic``) that meet ``learn_from``.

    The character model reads every text. The classifier is fitted on up to
    ``MOST_LABELLED`` documents in the order of a hash of their id. Without any
    label of either kind every text scores 0.5 or the known kind.
    """
    characters = character_model(docs)
    chosen = labels.where(learn_from & F.col("toxic").isNotNull()).select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(characters)
        for batch in batches:
            # A text has far more features than words, so a few texts at a time.
            for part in (batch.slice(at, 50) for at in range(0, len(batch), 50)):
                found = [sorted(word_features(restorer.restore(t.as_py()))) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int32()), pa.array(found, pa.list_(pa.string()))],
                                                 ["toxic", "features"])

    rows = texts.mapInArrow(features, "toxic int, features array<string>").checkpoint()
    totals = rows.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    n, n_toxic = totals[0], totals[1] or 0
    if n_toxic in (0, n):
        return ToxicityModel(characters, {}, 0.0 if not n else math.copysign(5.0, n_toxic - 0.5))
    counted = rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all"))
    # Features that toxic texts have far more often than others.
    excess = F.col("bad") - F.col("all") * n_toxic / n
    strength = excess / F.sqrt(F.col("all") * n_toxic / n + 0.5)
    picked = [r[0] for r in counted.where("bad > 1").where(excess > 0).orderBy(strength.desc(), "feature").limit(MOST_FEATURES).select("feature").collect()]
    places = F.broadcast(docs.sparkSession.createDataFrame(pd.DataFrame({"feature": picked, "place": range(len(picked))}), "feature string, place int"))
    numbered = rows.withColumn("id", F.monotonically_increasing_id())
    listed = numbered.select("id", "toxic", F.explode("features").alias("feature")).join(places, "feature").groupBy("id", "toxic").agg(
        F.sort_array(F.collect_list("place")).alias("places")).collect()
    sample = sorted((r["toxic"], r["places"]) for r in listed)
    bare_toxic = n_toxic - sum(t for t, _ in sample)
    sample += [(1, [])] * bare_toxic + [(0, [])] * (n - len(sample) - bare_toxic)
    weights, bias = _fit(sample, len(picked))
    return ToxicityModel(characters, dict(zip(picked, weights.tolist())), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``TOXIC_FROM``) for the whole text of every row.

    A null text scores as an empty one.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(model)
        for texts in batches:
            yield pa.array([scorer.score(t.as_py()) for t in texts], pa.float64())

    scored = docs.withColumn("score", score("text"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
