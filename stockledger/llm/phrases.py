"""Collocations: phrases whose words occur together more often than apart, per language.

All texts of a language form one weighted graph. A node is the beginning of the
longest phrase looked for; an edge adds its last word and joins two nodes that
overlap. Only edges are counted in the texts. Shorter phrases follow from them: each
occurrence of a phrase leaves its node by one edge, or ends with its piece of text, for
which a shorter edge stands. Where every occurrence of a node comes in by one edge and
leaves by one other, the two are one path; its length tells set phrases from copied
passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.operators.components import component_roots
from stockledger.session import new_table_path, save_table

#: Words in a phrase at most, its least count, phrases per language, percentage from which a longer phrase absorbs a shorter one.
LONGEST, LEAST, TOP, ABSORBS = 3, 10, 2_000, 50

#: Bytes of text whose edges are counted before they are sent.
BLOCK_BYTES = 8_000_000

_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
# A-Z in lower case, a line feed for what ends a piece, a space for a tab.
_PLAIN = bytes(10 if b in _PIECE_ENDS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def count_edges(texts: list[str | None], longest: int = LONGEST) -> tuple[pa.Array, np.ndarray]:
    """The distinct runs of ``longest`` words in some texts, and their counts; shorter ones where a piece ends.

    Every word of the texts begins exactly one run.
    """
    data = np.frombuffer("\n".join(t or "" for t in texts).encode().translate(_PLAIN), np.uint8)
    inside = (data != 32) & (data != 10)
    edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    piece = np.cumsum(data == 10, dtype=np.int32)[starts]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_utf8(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
    codes = words.indices.to_numpy().astype(np.int64)
    # Number the runs of one word, then of two, and so on; a missing word counts as -1.
    runs, following = codes, []
    for ahead in range(1, longest):
        word = np.full(len(codes), -1)
        same = np.flatnonzero(piece[ahead:] == piece[:-ahead])
        word[same] = codes[same + ahead]
        following.append(word)
        _, first, runs, counts = np.unique(runs << 32 | word + 1, return_index=True, return_inverse=True, return_counts=True)
    parts = [words.dictionary.take(pa.array(c[first], mask=c[first] < 0)) for c in (codes, *following)]
    return pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_utf8()), null_handling="skip"), counts


def _n_words(phrase: str) -> Column:
    return F.size(F.split(phrase, " "))


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``lang, phrase, n_words, n``: all words, and phrases up to ``longest`` words that occur ``least`` times.

    Upper-case A-Z counts as lower case, and no phrase crosses one of ``.,;:!?`` or a line end.
    A null text is empty and a null language ``und``.
    """

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            upto = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(1)), 0), np.int64))
            cuts = [0, *(np.flatnonzero(np.diff(upto // BLOCK_BYTES)) + 1).tolist(), batch.num_rows]
            for lo, hi in zip(cuts, cuts[1:]):
                part = batch.slice(lo, hi - lo)
                for lang in part.column(0).unique():
                    found, n = count_edges(part.column(1).filter(pc.equal(part.column(0), lang)).to_pylist(), longest)
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(found)), found.cast(pa.string()), pa.array(n, pa.int64())],
                                                     ["lang", "phrase", "n"])

    def passed_on(counted: DataFrame, size: int, *keys: str) -> DataFrame:
        """Let phrases longer than ``size`` words count for their first ``size`` words too; frequent ones stay."""
        begins, own = F.substring_index("phrase", " ", size), F.array("phrase")
        longer = _n_words("phrase") == size + 1
        goes = F.when(longer & (F.col("n") >= least), F.array(F.col("phrase"), begins)).when(longer, F.array(begins)).otherwise(own)
        return counted.select("lang", *keys, "n", F.explode(goes).alias("phrase")).groupBy("lang", *keys, "phrase").agg(F.sum("n").alias("n"))

    if longest < 2:
        raise ValueError("a phrase has two words or more")
    found = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(edges, "lang string, phrase string, n long")
    # All edges of a node meet in one task, so the node's own count needs no further shuffle.
    node = F.substring_index("phrase", " ", longest - 1)
    counted = found.repartition("lang", node).withColumn("node", node).groupBy("lang", "node", "phrase").agg(F.sum("n").alias("n"))
    counted = passed_on(counted, longest - 1, "node").drop("node")
    for size in range(longest - 2, 0, -1):
        counted = passed_on(counted, size)
    return counted.select("lang", "phrase", _n_words("phrase").alias("n_words"), "n")


def unbranched_paths(edges: DataFrame, nodes: DataFrame, size: int = LONGEST) -> DataFrame:
    """``lang, phrase, path_words``: for each edge, the words of the path it lies on.

    Two edges are on one path if all occurrences of the node between them come in by the one and leave
    by the other. ``edges`` and ``nodes`` hold ``lang, phrase, n``: phrases of ``size`` words, and of one less.
    """
    ends = F.array(
        F.struct(F.substring_index("phrase", " ", size - 1).alias("node"), F.col("phrase").alias("leaves"), F.lit(None).cast("string").alias("enters")),
        F.struct(F.substring_index("phrase", " ", 1 - size).alias("node"), F.lit(None).cast("string").alias("leaves"), F.col("phrase").alias("enters")))
    # An edge as frequent as its node is the node's only one on that side.
    at_nodes = edges.select("lang", "n", F.inline(ends)).join(nodes.select("lang", F.col("phrase").alias("node"), "n"), ["lang", "node", "n"])
    passed = at_nodes.groupBy("lang", "node").agg(F.max("enters").alias("enters"), F.max("leaves").alias("leaves")).where(
        "enters is not null and leaves is not null")
    named = (F.concat_ws("\t", "lang", F.col(c)).alias(alias) for c, alias in (("enters", "a"), ("leaves", "b")))
    paths = component_roots(passed.select(*named))
    lengths = paths.groupBy("root").agg(F.count(F.lit(1)).alias("n_edges"))
    name = F.concat_ws("\t", "lang", "phrase")
    return edges.select("lang", "phrase", name.alias("node")).join(paths, "node", "left").join(lengths, "root", "left").select(
        "lang", "phrase", (size - 1 + F.coalesce("n_edges", F.lit(1))).alias("path_words"))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP, absorbs: int = ABSORBS) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score, path_words``.

    ``a`` counts the phrase, ``n`` the words of the language. Cut in two, a phrase scores
    ``floor(1000000 * a * a / (l * r))`` with the counts ``l`` and ``r`` of its parts; its weakest
    cut counts, the first of equal ones. A phrase inside a longer one that has ``absorbs`` percent
    of its count or more is left out. Equal scores rank by ``a``, then by the bytes of the
    phrase. ``path_words`` is the length of the longest text that surrounds the phrase wherever
    it occurs, as far as that is known: about ``longest`` for idioms, far more in copied passages.
    """
    spark = docs.sparkSession
    counts = save_table(phrase_counts(docs, longest, least), new_table_path(spark, "phrase_counts"))
    words = counts.where("n_words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    found = counts.where((F.col("n_words") > 1) & (F.col("n") >= least)).withColumnRenamed("n", "a")
    # Every contiguous part of each phrase that is a phrase itself, with the longer one's count.
    size = F.col("n_words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda at: F.array_join(F.slice(F.split("phrase", " "), at, k), " "))))
    around = found.where("n_words > 2").select("lang", "a", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    free = found.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < absorbs * F.col("a"), F.lit(True))).drop("around")
    cut = free.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).withColumns({
        "left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - n_words)")})
    for side, n in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(16,0)") for c in "alr"}
    cut = cut.withColumns({"over": exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), "under": exact["l"] * exact["r"]})
    scored = cut.withColumn("score", F.expr("over div under")).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    edges, nodes = (counts.where((F.col("n_words") == k) & (F.col("n") >= least)) for k in (longest, longest - 1))
    paths = unbranched_paths(edges, nodes, longest)
    return ranked.join(words, "lang").join(paths, ["lang", "phrase"], "left").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", F.coalesce("path_words", F.size(F.split("phrase", " "))).alias("path_words"))
