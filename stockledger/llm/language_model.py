"""Likelihood of whole texts under a gated recurrent language model.

A word's probability has two factors: the probability of its class after all
words before it, from a recurrent network, and the word's share of its class in
the training texts, from exact counts. Classes are the commonest word openings
(first two bytes), so every word has one and the network stays small.

Training is data-parallel: in each round every task trains a copy of the
network on its share of the training texts, by truncated backpropagation over
windows with the state carried on, and the copies are averaged. All rounds
together read each training text once. Scoring carries the state through the
whole text, however long.

Words are runs of characters other than space and U+0009 to U+000D, with A-Z
in lower case; each text ends with one end token.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.llm.byte_hashes import prefix_sums, span_hashes, word_edges
from stockledger.session import new_table_path, save_table, work_dir

#: Word classes (the last is the end token), units of the state, steps of a training window, texts side by side.
CLASSES, UNITS, WINDOW, LANES = 128, 16, 32, 256
#: Passes that together read the training texts once. Every task knows the counts of words that make up
#: at least one in so many tokens, so there are no more such words than that.
ROUNDS, FREQUENT = 3, 1_000_000

#: An output weight of the network is at most this far from 0.
MOST_WEIGHT = 5.0

END_WORD, END = 0, CLASSES - 1


def _openings(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and first two bytes of the words."""
    starts, ends = word_edges(data)
    letters = np.frombuffer(data + b"\0", np.uint8)
    second = letters[np.minimum(starts + 1, len(data))] * (ends - starts > 1)
    return starts, ends, letters[starts] * np.int64(256) + second


def openings_of(text: str | None) -> np.ndarray:
    """The first two bytes of each word of a text."""
    return _openings((text or "").encode().lower())[2]


def words_of(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hash (never ``END_WORD``) and the first two bytes of each word of a text."""
    data = (text or "").encode().lower()
    starts, ends, openings = _openings(data)
    return span_hashes(prefix_sums(data), starts, ends).view(np.int64) | 1, openings


def count_words(texts: DataFrame) -> DataFrame:
    """``word, opening, n`` over all rows of the column ``text``, end tokens included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [words_of(t.as_py()) for t in batch.column(0)]
            hashes = np.concatenate([np.full(len(found), END_WORD)] + [f[0] for f in found])
            openings = np.concatenate([np.zeros(len(found), np.int64)] + [f[1] for f in found])
            order = np.argsort(hashes)
            hashes = hashes[order]
            first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
            n = np.diff(first, append=len(hashes))
            yield pa.RecordBatch.from_arrays([pa.array(hashes[first]), pa.array(openings[order[first]]), pa.array(n)], ["word", "opening", "n"])

    return texts.select("text").mapInArrow(count, "word long, opening long, n long").groupBy("word").agg(
        F.first("opening").alias("opening"), F.sum("n").alias("n"))


class Network:
    """A gated recurrent unit over classes, with a softmax over the next class."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = weights

    @classmethod
    def fresh(cls, class_counts: np.ndarray) -> Network:
        """Small random weights; the output starts at the classes' shares."""
        draw, h = np.random.default_rng(1), UNITS
        shares = np.log((class_counts + 0.5) / (class_counts + 0.5).sum())
        sizes = {"inputs": (CLASSES, 3 * h), "state": (h, 3 * h), "out": (h, CLASSES)}
        return cls({k: draw.normal(0, 0.1, s).astype(np.float32) for k, s in sizes.items()} | {"bias": shares.astype(np.float32)})

    def step(self, state: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, ...]:
        """After one class a lane: the state (units, lanes), and what the backward pass needs.

        An end token starts a text, with an empty state.
        """
        h = UNITS
        before = state * (classes != END).astype(np.float32)
        own = self.w["state"].T @ before
        given = np.ascontiguousarray(self.w["inputs"].take(classes, 0).T)
        gates = given[:2 * h]
        gates += own[:2 * h]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        new = gates[:h] * own[2 * h:]
        new += given[2 * h:]
        np.tanh(new, out=new)
        return new + gates[h:] * (before - new), before, own[2 * h:], gates[:h], gates[h:], new

    def run(self, state: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """States after each step (steps, lanes, units), and what the backward pass needs.

        ``inputs`` is (steps, lanes) and ``state`` (lanes, units).
        """
        state, kept = state.T, np.empty((6, len(inputs), UNITS, inputs.shape[1]), np.float32)
        for t, classes in enumerate(inputs):
            parts = self.step(state, classes)
            state = parts[0]
            for k, part in zip(kept, parts):
                k[t] = part
        return kept[0].transpose(0, 2, 1), kept[1:]

    def log_shares(self, states: np.ndarray) -> np.ndarray:
        """Log probabilities of the next class after each state."""
        scores = states.reshape(-1, UNITS) @ self.w["out"] + self.w["bias"]
        return scores - np.log(np.exp(scores).sum(1, keepdims=True))

    def odds(self, state: np.ndarray) -> np.ndarray:
        """What a state multiplies the usual odds of each next class by (classes, lanes)."""
        odds = self.w["out"].T @ state
        return np.exp(odds, out=odds)

    def slopes(self, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradient of the mean loss over one window (steps, lanes), and the state to carry on."""
        h, (steps, lanes) = UNITS, inputs.shape
        states, (before, own, reset, hold, new) = self.run(state, inputs)
        out, each = {k: np.zeros_like(w) for k, w in self.w.items()}, np.arange(lanes)
        # The bias is a factor of each class, applied to the sums and not to every lane.
        usual = np.exp(self.w["bias"])
        back, above = self.w["out"] * usual, np.empty((steps, h, lanes), np.float32)
        for t in range(steps):
            error = self.odds(states[t].T)
            total = usual @ error
            error[targets[t], each] -= total / usual[targets[t]]
            fair = 1 / total / targets.size
            out["out"] += (error @ (states[t].T * fair).T).T
            out["bias"] += error @ fair
            above[t] = (back @ error) * fair
        out["out"] *= usual
        out["bias"] *= usual
        to_new, to_hold, to_reset = (1 - hold) * (1 - new * new), (before - new) * hold * (1 - hold), own * reset * (1 - reset)
        given, d_own, later = np.empty((steps, 3 * h, lanes), np.float32), np.empty((3 * h, lanes), np.float32), np.zeros((h, lanes), np.float32)
        for t in range(steps - 1, -1, -1):
            slope = above[t] + later
            d_new = np.multiply(slope, to_new[t], out=given[t, 2 * h:])
            np.multiply(d_new, to_reset[t], out=given[t, :h])
            np.multiply(slope, to_hold[t], out=given[t, h:2 * h])
            d_own[:2 * h] = given[t, :2 * h]
            np.multiply(d_new, reset[t], out=d_own[2 * h:])
            out["state"] += before[t] @ d_own.T
            later = (slope * hold[t] + self.w["state"] @ d_own) * (inputs[t] != END).astype(np.float32)
        # The slopes of each class's weights, side by side.
        order = np.argsort(inputs.ravel(), kind="stable")
        given = given.transpose(0, 2, 1).reshape(-1, 3 * h)[order]
        ends = np.cumsum(np.bincount(inputs.ravel(), minlength=CLASSES))
        for i, (start, end) in enumerate(zip([0, *ends], ends)):
            out["inputs"][i] = np.ones(end - start, np.float32) @ given[start:end]
        return out, states[-1]

    def train(self, tokens: np.ndarray, moments: dict) -> None:
        """Learn from a stream of texts, each led by an end token, in lanes read side by side."""
        lanes = int(np.clip(len(tokens) // (20 * WINDOW), 1, LANES))
        steps = (len(tokens) - 1) // lanes
        if steps < 1:
            return
        inputs = tokens[:lanes * steps].reshape(lanes, steps).T
        targets = tokens[1:lanes * steps + 1].reshape(lanes, steps).T
        state = np.zeros((lanes, UNITS), np.float32)
        for at in range(0, steps, WINDOW):
            slopes, state = self.slopes(state, inputs[at:at + WINDOW], targets[at:at + WINDOW])
            moments["step"] = moments.get("step", 0) + 1
            for k, slope in slopes.items():
                first, second = moments.get(k, (0.0, 0.0))
                moments[k] = first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope * slope
                fair = np.sqrt(second / (1 - 0.99 ** moments["step"])) + 1e-8
                self.w[k] = (self.w[k] - 0.01 * first / (1 - 0.9 ** moments["step"]) / fair).astype(np.float32)
            # No unit exceeds 1, so the exponential of a class's score stays finite.
            np.clip(self.w["out"], -MOST_WEIGHT, MOST_WEIGHT, out=self.w["out"])

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of the classes of each text, its end token included.

        Texts are laid end to end in lanes of about equal length, longest first. A lane
        that has ended takes no more time, so one long text does not hold up the others.
        """
        if not texts:
            return np.zeros(0)
        lanes = [(0, i, []) for i in range(min(LANES, len(texts)))]
        for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
            size, lane, own = lanes[0]
            own.append(i)
            heapq.heapreplace(lanes, (size + len(texts[i]) + 1, lane, own))
        lanes.sort(reverse=True)
        order = [i for _, _, own in lanes for i in own]
        stream = np.concatenate([x for i in order for x in ([END], texts[i])] + [[END]]).astype(np.uint8)
        sizes = np.array([size for size, _, _ in lanes])
        live = len(sizes) - np.cumsum(np.bincount(sizes))  # lanes longer than so many steps
        usual, each = np.exp(self.w["bias"]), np.arange(len(sizes))
        places = np.cumsum(sizes) - sizes
        found, state = np.empty(len(stream) - 1), np.zeros((UNITS, len(lanes)), np.float32)
        for step in range(sizes[0]):
            places = places[:live[step]]
            state = self.step(state[:, :len(places)], stream[places])[0]
            odds, places = self.odds(state), places + 1
            following = stream[places]
            found[places - 1] = np.log(odds[following, each[:len(places)]] / (usual @ odds)) + self.w["bias"][following]
        totals = np.empty(len(texts))
        totals[order] = np.add.reduceat(found, np.cumsum([0] + [len(texts[i]) + 1 for i in order[:-1]]))
        return totals


@dataclass
class LanguageModel:
    """Everything a task needs to score a text but the counts of rarer words. Its size is fixed."""

    network: Network
    classes: np.ndarray  # class of each opening
    class_totals: np.ndarray  # tokens plus smoothing, by class
    frequent: np.ndarray  # hashes of the commonest words, ascending
    frequent_n: np.ndarray
    train_tokens: int
    distinct: int


def _train_round(texts: DataFrame, network: Network, classes: np.ndarray) -> Network:
    """Train a copy in every task and average the copies by the tokens they have read."""
    names, shapes = list(network.w), [w.shape for w in network.w.values()]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, moments, read = Network(dict(network.w)), {}, 0
        for batch in batches:
            texts = [classes[openings_of(t.as_py())] for t in batch.column(0)]
            tokens = np.concatenate([x for t in texts for x in ([END], t)] + [[END]]).astype(np.uint8)
            own.train(tokens, moments)
            read += len(tokens)
        if read:
            flat = np.concatenate([own.w[k].ravel() for k in names]).astype(float)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat))), pa.array(flat * read), pa.array(np.full(len(flat), read))], ["place", "sum", "n"])

    rows = texts.select("text").mapInArrow(train, "place long, sum double, n long").groupBy("place").agg(
        (F.sum("sum") / F.sum("n")).alias("mean")).orderBy("place").toPandas()
    if rows.empty:
        return network
    parts = np.split(rows["mean"].to_numpy(np.float32), np.cumsum([int(np.prod(s)) for s in shapes])[:-1])
    return Network({k: p.reshape(s) for k, p, s in zip(names, parts, shapes)})


def fit_language_model(texts: DataFrame, counts: DataFrame) -> LanguageModel:
    """Train on all rows of ``texts`` (``doc_id, text``), whose words ``counts`` has counted."""
    openings = counts.where(F.col("word") != END_WORD).groupBy("opening").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).toPandas().sort_values(["n", "opening"], ascending=[False, True])
    classes = np.full(65_536, CLASSES - 2, np.uint8)
    top = openings["opening"].to_numpy(int)[:CLASSES - 2]
    classes[top] = np.arange(len(top))
    ends = counts.where(F.col("word") == END_WORD).agg(F.sum("n")).first()[0] or 0
    place = classes[openings["opening"].to_numpy(int)]
    tokens = np.bincount(place, openings["n"].to_numpy(float), CLASSES)
    distinct = np.bincount(place, openings["distinct"].to_numpy(float), CLASSES)
    tokens[END], distinct[END] = ends, min(ends, 1)
    frequent = counts.where(F.col("n") * FREQUENT >= float(tokens.sum())).select("word", "n").toPandas().sort_values("word")
    network = Network.fresh(tokens)
    for part in range(ROUNDS):
        network = _train_round(texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == part), network, classes)
    return LanguageModel(network, classes, tokens + 0.5 * (distinct + 1), frequent["word"].to_numpy(np.int64),
                         frequent["n"].to_numpy(float), int(tokens.sum()), int(distinct.sum()))


def _scores(model: LanguageModel):
    """A task function: the sums of each text that need no rarer word, and its rarer words."""
    totals, n_frequent = np.log10(model.class_totals), len(model.frequent)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sequences = [], []
            for text in batch.column(1):
                words, openings = words_of(text.as_py())
                sequence = model.classes[openings]
                words = np.append(words, END_WORD)
                at = np.minimum(np.searchsorted(model.frequent, words), max(0, n_frequent - 1))
                known = model.frequent[at] == words if n_frequent else np.zeros(len(words), bool)
                rows.append((len(words), int(known.sum()), float(np.log10(model.frequent_n[at[known]] + 0.5).sum()),
                             float(totals[sequence].sum() + totals[END]), words[~known]))
                sequences.append(sequence)
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), *[pa.array(c, t) for c, t in zip(columns, types)], pa.array(model.network.score(sequences) / np.log(10))],
                ["doc_id", "held_out", "n_tokens", "n_frequent", "log_frequent", "log_totals", "rare", "log_classes"])

    return of_batches


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the rows where ``held_out`` is false or null and score every row.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    ``score`` is the model's log10 probability of the whole text, ``base_score`` that of
    independent words: the sum of log10((c + 0.5) / (N + 0.5 * (V + 1))). A null text is
    its end token alone. Without training texts every word is unknown. Rows without an id,
    and rows that share one, are documents of their own like all others.
    """
    work_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learned = texts.where(~F.col("held_out"))
    counts = count_words(learned).checkpoint()
    model = fit_language_model(learned, counts)
    parts = save_table(texts.mapInArrow(
        _scores(model), "doc_id long, held_out boolean, n_tokens long, n_frequent long, log_frequent double, log_totals double, "
        "rare array<long>, log_classes double").withColumn("_row", F.monotonically_increasing_id()), new_table_path(docs.sparkSession, "scored"))
    rare = parts.select("_row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    log_count = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    rarer = rare.groupBy("_row").agg(F.sum(log_count).alias("log_rare"), F.count("n").alias("n_rare"))
    log_counts = F.col("log_frequent") + F.coalesce("log_rare", F.lit(0.0))
    whole = float(np.log10(model.train_tokens + 0.5 * (model.distinct + 1)))
    return parts.drop("rare").join(rarer, "_row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * whole).alias("base_score"),
        (log_counts - F.col("log_totals") + F.col("log_classes")).alias("score"))
