"""Token sequences in a shuffled training order, in shards of fixed stride.

Texts become token ids, cut into sequences of equal length. A keyed permutation
gives each sequence its place in the training order, its slot, without a sort
or a table: a small Feistel network shuffles the numbers below a power of four,
and a number that lands at or above the count is sent through again until it
lands below. Range partitions then build the shards, so that a reader finds
slot s at byte ``(s % per_shard) * stride`` of shard ``s // per_shard`` and can
resume anywhere.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.llm.byte_hashes import mixed
from stockledger.session import new_table_path

#: How the vocabulary's words are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Tokens in a sequence, sequences in a shard.
LENGTH, PER_SHARD = 256, 1024
ROUNDS = 4


def permuted(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slots of the given numbers: a permutation of ``range(count)`` that depends on ``key``."""
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % 2**64) * np.uint64(ROUNDS + 1))
    slots = index.astype(np.uint64)
    walking = np.ones(len(slots), bool)
    while walking.any():
        left, right = slots[walking] >> np.uint64(half), slots[walking] & low
        for k in keys:
            left, right = right, left ^ (mixed(right + k) & low)
        slots[walking] = left << np.uint64(half) | right
        walking = slots >= np.uint64(count)
    return slots.astype(np.int64)


@lru_cache(1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def _encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The text's ids. The encoder refuses very long runs of white space; those are cut, which decodes to the same text."""
    try:
        return encoding.encode_to_numpy(text, disallowed_special=())
    except ValueError:
        parts = re.split(r"(\s{100000})", text)
        return np.concatenate([encoding.encode_to_numpy(part, disallowed_special=()) for part in parts if part])


def token_sequences(docs: DataFrame, ranks_path: str, length: int = LENGTH) -> DataFrame:
    """``task, place, doc_id, part, n_tokens, tokens``: each text's tokens and an end token, ``length`` at a time.

    The end token is the first id that the ranks file leaves free; it also fills up
    the last sequence of a text. Ids take two bytes, so they must lie below 65,536. A null
    text is its end token alone.
    """
    with open(ranks_path, "rb") as f:
        ranks = f.read()
    end = 1 + max(int(line.split()[1]) for line in ranks.splitlines())
    if end >= 2**16:
        raise ValueError("the vocabulary is too large for two-byte ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task, place = _encoding(ranks), TaskContext.get().partitionId(), 0
        for batch in batches:
            docs, parts, sizes, data = [], [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = _encode(encoding, text.as_py() or "")
                n = len(ids) // length + 1
                padded = np.full(n * length, end, "<u2")
                padded[:len(ids)] = ids
                docs += [doc] * n
                parts += range(n)
                sizes += [length] * (n - 1) + [len(ids) + 1 - (n - 1) * length]
                data += [row.tobytes() for row in padded.reshape(n, length)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([task] * len(docs), pa.int64()), pa.array(np.arange(place, place + len(docs))), pa.array(docs, pa.int64()),
                 pa.array(parts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(data, pa.binary())],
                ["task", "place", "doc_id", "part", "n_tokens", "tokens"])
            place += len(docs)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "task long, place long, doc_id long, part long, n_tokens long, tokens binary")


def sequence_shards(docs: DataFrame, ranks_path: str, key: int = 1, length: int = LENGTH, per_shard: int = PER_SHARD) -> DataFrame:
    """One row per shard: ``shard, first_slot, n_sequences, doc_ids, n_tokens, payload``.

    ``payload`` holds the shard's sequences in slot order, ``2 * length`` bytes each;
    ``doc_ids`` and ``n_tokens`` list their documents and filled lengths. The order
    depends on the key and on how the input is divided into tasks; the shards keep it.
    """
    spark = docs.sparkSession
    path = new_table_path(spark, "token_sequences")
    token_sequences(docs, ranks_path, length).write.option("compression", "zstd").parquet(path)
    saved = spark.read.parquet(path)
    # One row per task that tokenised: where its sequences begin among all.
    tasks = saved.groupBy("task").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    count = saved.count()

    @F.arrow_udf("long")
    def slot_of(index: pa.Array) -> pa.Array:
        return pa.array(permuted(index.to_numpy(zero_copy_only=False), count, key))

    slotted = saved.join(F.broadcast(tasks.select("task", before.alias("_before"))), "task").withColumn(
        "slot", slot_of(F.col("_before") + F.col("place"))).withColumn("shard", F.floor(F.col("slot") / per_shard))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rows = None, []

        def packed() -> pa.RecordBatch:
            docs, sizes, data = zip(*rows)
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "first_slot": shard * per_shard, "n_sequences": len(rows), "doc_ids": docs, "n_tokens": sizes,
                "payload": b"".join(data)}], schema)

        for batch in batches:
            for at, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if at != shard and rows:
                    yield packed()
                    rows.clear()
                shard = at
                rows.append(row)
        if rows:
            yield packed()

    longs = pa.list_(pa.int64())
    schema = pa.schema([("shard", pa.int64()), ("first_slot", pa.int64()), ("n_sequences", pa.int64()), ("doc_ids", longs),
                        ("n_tokens", longs), ("payload", pa.binary())])
    return slotted.repartitionByRange("shard").sortWithinPartitions("slot").select("shard", "doc_id", "n_tokens", "tokens").mapInArrow(
        pack, "shard long, first_slot long, n_sequences long, doc_ids array<long>, n_tokens array<long>, payload binary")


def sequences_from(shards: DataFrame, slot: int, length: int = LENGTH, per_shard: int = PER_SHARD) -> DataFrame:
    """``slot, doc_id, n_tokens, tokens`` from a slot on, to resume reading; earlier shards are not read."""
    rows = shards.where(F.col("shard") >= slot // per_shard).select(
        "first_slot", "payload", F.posexplode(F.arrays_zip("doc_ids", "n_tokens")).alias("_at", "_of"))
    stride = 2 * length
    return rows.select((F.col("first_slot") + F.col("_at")).alias("slot"), "_of.doc_ids", "_of.n_tokens",
                       F.substring("payload", F.col("_at") * stride + 1, F.lit(stride)).alias("tokens")).withColumnRenamed(
        "doc_ids", "doc_id").where(F.col("slot") >= slot)
