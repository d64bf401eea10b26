"""Which tokens of two tokenizers cover the same bytes, and which pairs go together corpus-wide.

Both tokenizations of a text are arrays of byte ends. Where they run side by side,
token for token, entry i of one equals entry i plus a shift of the other: doubling
steps jump along such a stretch and halving steps find its end. Between stretches the
next common end is found token by token, which closes a larger group and gives the
new shift.

Tokens are linked where their bytes overlap. Each block of texts sends its distinct
pairs, with counts, to be summed over the corpus, and gets the sums back to value
its own links; links themselves are never exploded into rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.llm.byte_bpe import ByteVocabulary
from stockledger.session import new_table_path

#: Bytes of text that are aligned at a time, words whose tokens a worker keeps, and words that are encoded together.
BLOCK_BYTES, KEPT_WORDS, WORDS_AT_ONCE = 2_000_000, 400_000, 1_000

# White space ahead of a space, or a space at either end: words can't be encoded one by one there.
_LOOSE = re.compile(r"\s |^ | \Z")
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


def group_ends(ends_a: list[int], ends_b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both texts, whether a group ends with it: whether both end at that byte.

    Both lists ascend and have the same last entry.
    """
    last_a, last_b = np.ones(len(ends_a), bool), np.ones(len(ends_b), bool)
    inner_a, inner_b = [], []
    i, j, n = 0, 0, len(ends_a)
    while i < n:
        step = 1
        while ends_a[i:i + step] == ends_b[j:j + step] and i < n:
            i, j, step = i + step, j + step, 2 * step
        while step > 1:
            step //= 2
            if ends_a[i:i + step] == ends_b[j:j + step]:
                i, j = i + step, j + step
        if i >= n:
            break
        a, b = ends_a[i], ends_b[j]
        while a != b:
            if a < b:
                inner_a.append(i)
                i += 1
                a = ends_a[i]
            else:
                inner_b.append(j)
                j += 1
                b = ends_b[j]
        i, j = i + 1, j + 1
    last_a[inner_a] = False
    last_b[inner_b] = False
    return last_a, last_b


@dataclass
class Block:
    """The aligned tokens of some texts, one text after the other."""

    a: np.ndarray
    b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray
    #: Tokens of each text, groups of each text, links of each text.
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    #: Both ids of every link.
    link_a: np.ndarray
    link_b: np.ndarray


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each run of ``counts`` values."""
    upto = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return upto[ends] - upto[ends - counts]


class Aligner:
    """Encodes texts with both tokenizers and aligns them; keeps the tokens of frequent words."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        self.first = ByteVocabulary(byte_vocabulary, special=False)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        bytes_b = [bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]
        self.tokens = [pa.array(tokens, pa.binary()) for tokens in (self.first.tokens, bytes_b)]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in tokens]) for tokens in (self.first.tokens, bytes_b))
        # No token reaches over the start of a word, so each word's tokens are its own.
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)
        # Each id as text, followed by what comes after it: a further token, or the end of its side.
        self.spelled = pa.array([f"{i}{mark}" for n, marks in ((len(self.sizes_a), ",|"), (len(pieces), ",;"))
                                 for mark in marks for i in range(n)], pa.large_binary())
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        # The tokens of all known words by side, joined, and where each word's begin; the last entry is their end.
        self.known = [np.zeros(0, np.int32)] * 2
        self.begins = [np.zeros(1, np.int64)] * 2

    def _encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
        """Tokens of a space and each text by both tokenizers, and its bytes; no tokens if they don't give it back."""
        for text, b in zip(texts, self.second.encode(texts, num_threads=1)):
            a, data = self.first.encode(f" {text}").astype(np.int32), f" {text}".encode()
            b, nothing = np.array(b, np.int32), np.zeros(0, np.int32)
            same = self._bytes(self.tokens[0], a) == data == self._bytes(self.tokens[1], b)
            yield (a, b, data) if same else (nothing, nothing, data)

    @staticmethod
    def _bytes(tokens: pa.Array, ids: np.ndarray) -> bytes:
        """The bytes of some tokens, joined."""
        return (tokens.take(pa.array(ids)).buffers()[2] or pa.py_buffer(b"")).to_pybytes()

    def _learn(self, words: list[str], apart: bool) -> None:
        """Add the tokens of a space and each word. Words that can stand ``apart`` are encoded many at a time."""
        step, added, refused = WORDS_AT_ONCE if apart else 1, [], []
        parts = [words[at:at + step] for at in range(0, len(words), step)]
        for part, (a, b, data) in zip(parts, self._encode([" ".join(p) for p in parts])):
            if not len(a) and len(part) > 1:
                refused += part
                continue
            starts = np.flatnonzero(np.frombuffer(data, np.uint8) == 32) if len(part) > 1 else np.zeros(1, np.int64)
            borders = np.append(starts[1:], len(data))
            upto = [np.searchsorted(np.cumsum(sizes[ids]), borders, "right") for sizes, ids in zip((self.sizes_a, self.sizes_b), (a, b))]
            added.append((part, a, b, *upto))
        if added:
            parts, a, b, *upto = zip(*added)
            new = [w for part in parts for w in part]
            self.places.update(zip(new, range(len(self.begins[0]) - 1, len(self.begins[0]) + len(new))))
            for side, (ids, ends) in enumerate(zip((a, b), upto)):
                before = self.begins[side][-1] + np.cumsum([0, *map(len, ids[:-1])])
                self.begins[side] = np.concatenate([self.begins[side], *(e + n for e, n in zip(ends, before))])
                self.known[side] = np.concatenate([self.known[side], *ids])
        if refused:
            self._learn(refused, False)

    def _tokens(self, places: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of the words at ``places``, joined, and their numbers."""
        begins = self.begins[side]
        counts = begins[places + 1] - begins[places]
        shifts = np.repeat(begins[places] - np.cumsum(counts) + counts, counts)
        return self.known[side][shifts + np.arange(len(shifts))], counts

    def align(self, texts: list[str | None]) -> Block:
        """Align texts; those that either tokenizer does not give back byte for byte have no tokens."""
        if len(self.places) > KEPT_WORDS:
            self._forget()
        apart = [bool(t) and self.by_word and not _LOOSE.search(t) for t in texts]
        split = [t.split(" ") if cut else [t] if t else [] for t, cut in zip(texts, apart)]
        for cut in (True, False):
            self._learn(list({w for words, own in zip(split, apart) if own == cut for w in words} - self.places.keys()), cut)
        places = np.fromiter(map(self.places.__getitem__, chain.from_iterable(split)), np.int64)
        n_words = np.array([len(words) for words in split], np.int64)
        sound = _sums(self.begins[0][places + 1] > self.begins[0][places], n_words) == n_words
        places, n_words = places[np.repeat(sound, n_words)], np.where(sound, n_words, 0)
        (a, counts_a), (b, counts_b) = self._tokens(places, 0), self._tokens(places, 1)
        n_a, n_b = _sums(counts_a, n_words), _sums(counts_b, n_words)
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        last_a, last_b = group_ends(ends_a.tolist(), ends_b.tolist())
        # Between two neighbouring ends of either side lies one link.
        ends = np.sort(np.concatenate([ends_a, ends_b[~last_b]]), kind="stable")
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        n_groups = _sums(last_a, n_a)
        return Block(a, b, last_a, last_b, n_a, n_b, n_groups, n_a + n_b - n_groups, a[at_a], b[at_b])

    def spell_groups(self, block: Block) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``: ids of the first tokenizer, then of the second."""
        group_a, group_b = np.cumsum(block.last_a) - block.last_a, np.cumsum(block.last_b) - block.last_b
        upto_a, upto_b = np.flatnonzero(block.last_a) + 1, np.concatenate([[0], np.flatnonzero(block.last_b) + 1])
        marked = np.empty(len(block.a) + len(block.b), np.int64)
        sizes = len(self.sizes_a), len(self.sizes_b)
        marked[np.arange(len(block.a)) + upto_b[group_a]] = block.a + sizes[0] * block.last_a
        marked[np.arange(len(block.b)) + upto_a[group_b]] = block.b + 2 * sizes[0] + sizes[1] * block.last_b
        spelled = self.spelled.take(pa.array(marked))
        _, offsets, data = spelled.buffers()
        ends = np.frombuffer(offsets, np.int64)[np.cumsum(block.n_a + block.n_b)] if len(marked) else np.zeros(len(block.n_a), int)
        data, begins = memoryview(data or b""), np.concatenate([[0], ends[:-1]])
        return [bytes(data[lo:max(lo, hi - 1)]) for lo, hi in zip(begins.tolist(), ends.tolist())]


@lru_cache(1)
def _aligner(byte_vocabulary: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_vocabulary, piece_model)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Ids and texts in blocks of bounded size; a longer text is a block of its own."""
    for batch in batches:
        upto = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(1)), 0), np.int64))
        edges = [0, *(np.flatnonzero(np.diff(upto // BLOCK_BYTES)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(edges, edges[1:]):
            yield batch.column(0).slice(lo, hi - lo), batch.column(1).slice(lo, hi - lo).to_pylist()


def _texts_and_aligner(docs: DataFrame, byte_vocabulary_path: str, piece_model_path: str) -> tuple[DataFrame, Callable[[], Aligner]]:
    """The ids and texts, and a function that gives a Python worker its aligner."""
    with open(byte_vocabulary_path, encoding="utf-8") as f, open(piece_model_path, "rb") as g:
        files = f.read(), g.read()
    return docs.select(F.col("doc_id").cast("long"), "text"), lambda: _aligner(*files)


def align_documents(docs: DataFrame, byte_vocabulary_path: str, piece_model_path: str) -> DataFrame:
    """``doc_id, a_ids, b_ids, a_sizes, b_sizes``: the tokens of each text and their numbers in each group.

    ``a`` is the byte-level vocabulary on a space and the text, ``b`` the piece model on
    the text, which adds the space itself. Null and empty texts have no tokens, nor have
    texts that a tokenizer changes. Each row is a text of its own, whatever its id.
    """
    texts, aligner = _texts_and_aligner(docs, byte_vocabulary_path, piece_model_path)

    def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values, pa.int32()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, part in _blocks(batches):
            x = aligner().align(part)
            sizes = (np.diff(np.flatnonzero(last), prepend=-1) for last in (x.last_a, x.last_b))
            yield pa.RecordBatch.from_arrays([ids, lists(x.a, x.n_a), lists(x.b, x.n_b), *(lists(s, x.n_groups) for s in sizes)],
                                             ["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])

    return texts.mapInArrow(align, "doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>")


def _valued(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add up, for the texts of a block, what the corpus-wide counts say of their links."""
    order = np.argsort(pairs["pair"].to_numpy())
    total, best = pairs["total"].to_numpy()[order], pairs["best"].to_numpy(zero_copy_only=False)[order]
    links = [np.frombuffer(x.as_py(), "<i4") for x in docs["links"]]
    return docs.drop_columns(["block", "links"]).append_column(
        "n_best", pa.array([int(best[x].sum()) for x in links], pa.int64())).append_column(
        "count_sum", pa.array([int(total[x].sum()) for x in links], pa.int64()))


def link_report(docs: DataFrame, byte_vocabulary_path: str, piece_model_path: str) -> DataFrame:
    """How well each text's links agree with the whole corpus; rows as in :func:`align_documents`.

    ``n_a, n_b, n_groups, n_links`` count a text's tokens, groups and links;
    ``groups_sha256`` is a digest of its groups, or '' without tokens. A pair of ids counts
    as often as any text links it: ``count_sum`` adds these counts up over the text's links,
    and ``n_best`` tells how many links are their second id's most frequent.
    """
    spark = docs.sparkSession
    texts, aligner = _texts_and_aligner(docs, byte_vocabulary_path, piece_model_path)
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    schema = f"block long, doc_id long, {', '.join(f'{c} long' for c in counts)}, groups_sha256 string, links binary, " \
             "pairs array<struct<pair: long, n: long>>"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, nothing = TaskContext.get().partitionId() << 32, [None]
        for ids, part in _blocks(batches):
            x, n = aligner().align(part), len(part)
            pairs, link, many = np.unique(x.link_a.astype(np.int64) << 32 | x.link_b, return_inverse=True, return_counts=True)
            data, ends = link.astype("<i4").tobytes(), (4 * np.cumsum(x.n_links)).tolist()
            # The last row of a block lists its distinct pairs; links are places in that list.
            listed = pa.StructArray.from_arrays([pa.array(pairs), pa.array(many, pa.int64())], ["pair", "n"])
            yield pa.RecordBatch.from_arrays([
                pa.array([block] * (n + 1)), pa.array(ids.to_pylist() + nothing, pa.int64()),
                *(pa.array(getattr(x, c).tolist() + nothing, pa.int64()) for c in counts),
                pa.array([sha256(g).hexdigest() if g else "" for g in aligner().spell_groups(x)] + nothing, pa.string()),
                pa.array([data[lo:hi] for lo, hi in zip([0, *ends], ends)] + nothing, pa.binary()),
                pa.ListArray.from_arrays(pa.array([None] * n + [0, len(pairs)], pa.int32()), listed)],
                ["block", "doc_id", *counts, "groups_sha256", "links", "pairs"])
            block += 1

    path = new_table_path(spark, "token_links")
    texts.mapInArrow(measure, schema).write.option("compression", "zstd").parquet(path)
    saved = spark.read.schema(schema).parquet(path)
    listed = saved.where("pairs is not null").select("block", F.inline("pairs"))
    totals = listed.groupBy("pair").agg(F.sum("n").alias("total")).withColumn(
        "best", F.col("total") == F.max("total").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))))
    known = listed.join(totals, "pair").select(F.col("block").alias("to_block"), "pair", "total", "best")
    return saved.where("pairs is null").drop("pairs").groupBy("block").cogroup(known.groupBy("to_block")).applyInArrow(
        _valued, f"doc_id long, {', '.join(f'{c} long' for c in counts)}, groups_sha256 string, n_best long, count_sum long").select(
        "doc_id", *counts, "n_best", "count_sum", "groups_sha256")
