"""Remove passages that occur more than once in the corpus, to the byte.

Every string of ``size`` bytes that starts at two places anywhere is repeated,
and each byte that such a string covers is removed. Matches never cross
documents. This is the order of all suffixes, sorted only as deep as ``size``:
equal neighbours are the repeated strings. The sort goes digit by digit and
drops what is already alone:

1. The first digit is the string's anchor, the piece of ``ANCHOR`` bytes with
   the smallest hash in it. Neighbouring strings share an anchor, so one row
   stands for a run of them. Runs whose anchor occurs once are done.
2. The second digit is the text of the whole run. Runs that occur twice are
   repeated throughout.
3. Runs that share an anchor but not their text are sorted string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.llm.byte_hashes import mixed, prefix_sums, span_hashes, window_hashes
from stockledger.llm.given_columns import packed, unpacked
from stockledger.session import work_dir

#: Bytes of a repeated string, and of the anchor within it.
SIZE, ANCHOR = 200, 120

_PLACE = np.uint64((1 << 31) - 1)


def _lowest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` neighbouring hashes lies, the first if several are.

    Running minima from both ends of blocks of ``width`` give every window in two steps.
    """
    n = len(hashes) - width + 1
    keys = np.full(-(-len(hashes) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    keys[:len(hashes)] = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    blocks = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()[width - 1:width - 1 + n]
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()[:n]
    return (np.minimum(ahead, behind) & _PLACE).astype(np.int64)


def _runs(size: int, anchor: int):
    """A task function: the distinct runs of strings with one anchor, for each text.

    Runs that a text repeats within itself are known to be repeated. They are
    marked ``again``, and one of them lists all their places as ``known``, with
    neighbours merged. So a text that repeats one phrase for pages sends few rows.
    """
    places_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, known = [[np.zeros(0, t)] for t in (np.uint64, np.uint64, np.int64, np.int32, np.int32, bool)], []
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                data = (text or "").encode()
                if len(data) < size:
                    continue
                sums = prefix_sums(data)
                pieces = window_hashes(sums, anchor)
                places = _lowest(pieces, size - anchor + 1)
                first = np.flatnonzero(np.diff(places, prepend=-1))
                last = np.append(first[1:], len(places)) - 1
                at = places[first]
                whole = span_hashes(sums, first, last + size) ^ mixed((at - first).astype(np.uint64))
                runs, one, same, times = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
                again, listed = times > 1, [None] * len(runs)
                if again.any():
                    edges = np.diff(again[same].astype(np.int8), prepend=0, append=0)
                    begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
                    listed[int(again.argmax())] = [{"first": a, "last": b} for a, b in zip(first[begins].tolist(), last[ends].tolist())]
                for column, values in zip(found, (pieces[at[one]], runs, np.full(len(runs), doc), first[one], last[one], again)):
                    column.append(values.astype(column[0].dtype))
                known += listed
            columns = [np.concatenate(c) for c in found]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns), pa.array(known, places_type)],
                ["anchor", "run", "doc_id", "first", "last", "again", "known"])

    return of_batches


def _strings(size: int):
    """A task function: the hash of each string in the listed runs of a text."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, firsts, lasts in zip(*batch.columns):
                if not firsts.is_valid:
                    continue
                starts = np.concatenate([np.arange(a, b + 1) for a, b in zip(firsts.as_py(), lasts.as_py())])
                hashes = span_hashes(prefix_sums(row["text"].as_py().encode()), starts, starts + size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(np.full(len(starts), row["doc_id"].as_py())), pa.array(starts.astype(np.int32))],
                    ["string", "doc_id", "first"])

    return of_batches


def repeated_strings(docs: DataFrame, size: int = SIZE, anchor: int = ANCHOR) -> DataFrame:
    """Runs of starts of repeated strings: ``doc_id, first, last``, both ends included."""
    work_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text").where(F.octet_length("text") >= size)
    runs = texts.mapInArrow(
        _runs(size, anchor),
        "anchor long, run long, doc_id long, first int, last int, again boolean, known array<struct<first: int, last: int>>")
    alike, equal = Window.partitionBy("anchor"), Window.partitionBy("anchor", "run")
    repeated = F.col("again") | (F.col("_times") > 1)
    shared = (
        runs.withColumns({"_low": F.min("run").over(alike), "_high": F.max("run").over(alike),
                          "_times": F.count(F.lit(1)).over(equal),
                          "_nth": F.row_number().over(equal.orderBy("doc_id", "first"))})
        .where(repeated | (F.col("_low") != F.col("_high")))
        .select("doc_id", "first", "last", "known", repeated.alias("repeated"),
                ((F.col("_nth") == 1) & (F.col("_low") != F.col("_high"))).alias("unsettled"))
        .checkpoint()
    )
    # Of equal runs one is enough to compare with the others; a text lists few runs.
    unsettled = shared.where("unsettled").groupBy("doc_id").agg(
        F.collect_list("first").alias("_firsts"), F.collect_list("last").alias("_lasts"))
    # With every row and column in it, this join can read the shuffled documents that the cut reads too.
    listed = F.when(F.col("_firsts").isNotNull(), F.struct(*docs.columns))
    strings = docs.join(unsettled, "doc_id", "left").select(listed.alias("row"), "_firsts", "_lasts").mapInArrow(
        _strings(size), "string long, doc_id long, first int")
    times = F.count(F.lit(1)).over(Window.partitionBy("string"))
    single = strings.withColumn("_times", times).where("_times > 1").select("doc_id", "first", F.col("first").alias("last"))
    return (
        shared.where("repeated").select("doc_id", "first", "last")
        .unionByName(shared.where("known is not null").select("doc_id", F.inline("known")))
        .unionByName(single))


def _cut(size: int, characters: bool):
    """A function of a text and its repeated runs: what is ``kept``, as bytes or as whole characters.

    Each Python step of a task has a worker of its own, which keeps its memory for later
    tasks. So the bytes become characters here, not in a second step.
    """
    kept_type = "string" if characters else "binary"

    @F.arrow_udf(f"struct<kept: {kept_type}, n_removed: long, n_spans: long>")
    def cut(texts: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
        rows = []
        for text, first, last in zip(texts, firsts, lasts):
            data, first = (text.as_py() or "").encode(), first.as_py()
            if not first:
                rows.append({"kept": data, "n_removed": 0, "n_spans": 0})
                continue
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, first, 1)
            np.add.at(depth, np.array(last.as_py()) + size, -1)
            removed = np.cumsum(depth)[:-1] > 0
            rows.append({"kept": np.frombuffer(data, np.uint8)[~removed].tobytes(), "n_removed": int(removed.sum()),
                         "n_spans": int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1))})
        if characters:
            for row in rows:
                row["kept"] = row["kept"].decode(errors="ignore")
        return pa.array(rows, pa.struct([("kept", pa.string() if characters else pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    return cut


def _with_cut(docs: DataFrame, size: int, anchor: int, characters: bool = False) -> DataFrame:
    """The :func:`packed` rows with a struct ``cut`` of what is left of each text.

    Rows are told apart by id and text, so neither repeated nor missing ids mix up texts.
    """
    rows = packed(docs).select(F.xxhash64("given.doc_id", "text").alias("doc_id"), "text", "given")
    found = repeated_strings(rows, size, anchor).groupBy("doc_id").agg(
        F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))
    return rows.join(found, "doc_id", "left").select("text", "given", _cut(size, characters)("text", "firsts", "lasts").alias("cut"))


def remove_repeated(docs: DataFrame, size: int = SIZE, anchor: int = ANCHOR) -> DataFrame:
    """Add ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` to every row.

    A null text counts as empty and loses nothing, like any text shorter than
    ``size`` bytes. Rows that repeat an id and text are copies, so all of their
    text goes. A cut can fall inside a character of several bytes.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    own = [F.col("text") if c == "text" else F.col("given").getField(c).alias(c) for c in docs.columns]
    return _with_cut(docs, size, anchor).select(*own, n_bytes, "cut.*")


def without_repeated(docs: DataFrame, size: int = SIZE, anchor: int = ANCHOR) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text``; what a cut leaves of a character goes too.

    A column ``n_chars``, if there is one, gets the new length. A null text stays null.
    """
    left = F.when(F.col("text").isNotNull(), F.when(F.col("cut.n_removed") == 0, F.col("text")).otherwise(F.col("cut.kept")))
    # A column that only one of the two joins needs would have all texts shuffled for each, so the old length stays behind.
    carried = [c for c in docs.columns if c != "n_chars"]
    changed = unpacked(_with_cut(docs.select(*carried), size, anchor, characters=True).withColumn("text", left), carried)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)
