"""Training sequences without padding: texts cut into pieces of power-of-two length.

A text's tokens are cut into as many full pieces as fit and then into one piece
for each binary digit of what is left. Pieces of equal length share a bucket, a
folder of the table, so a trainer fills batches from one bucket at a time. Every
piece is a sequence of its own: none crosses documents and none is padded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.byte_bpe import ByteVocabulary

#: Most tokens in a sequence, and the id that ends each document.
LENGTH, END = 1024, 0


@lru_cache(1)
def _vocabulary(vocabulary: str) -> ByteVocabulary:
    return ByteVocabulary(vocabulary)


def piece_lengths(n_tokens: int, longest: int = LENGTH) -> list[int]:
    """Lengths of a text's pieces, in order: full ones, then the binary digits of the rest."""
    full, rest = divmod(n_tokens, longest)
    return [longest] * full + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def write_length_buckets(docs: DataFrame, vocabulary_path: str, path: str, longest: int = LENGTH, end: int = END) -> DataFrame:
    """Write the sequences of all texts to ``path``, one folder per length, and return them.

    Columns: ``doc_id, start, doc_tokens, sequence_id, tokens, length``. ``tokens`` holds
    little-endian unsigned 32-bit ids; ``start`` counts the document's ids before the
    piece and ``doc_tokens`` all of them, with the end id. ``sequence_id`` is unique and
    grows in reading order. A null or empty text is its end id alone. Rows without an id
    or with a repeated one are texts of their own. ``longest`` must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = f.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = _vocabulary(vocabulary).encode, TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                docs, starts, totals, lengths, data = [], [], [], [], []
                for doc, text in zip(*(c.slice(at, 1_000) for c in batch.columns)):
                    ids = np.append(encode(text.as_py() or ""), end).astype("<u4")
                    pieces, start = piece_lengths(len(ids), longest), 0
                    for length in pieces:
                        starts.append(start)
                        data.append(ids[start:start + length].tobytes())
                        start += length
                    docs += [doc.as_py()] * len(pieces)
                    totals += [len(ids)] * len(pieces)
                    lengths += pieces
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(starts, pa.int64()), pa.array(totals, pa.int64()),
                     pa.array(range(first, first + len(docs)), pa.int64()), pa.array(data, pa.binary()), pa.array(lengths, pa.int64())],
                    ["doc_id", "start", "doc_tokens", "sequence_id", "tokens", "length"])
                first += len(docs)

    cuts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, doc_tokens long, sequence_id long, tokens binary, length long")
    cuts.write.option("compression", "zstd").partitionBy("length").parquet(path)
    return docs.sparkSession.read.schema(cuts.schema).parquet(path)


def piece_digests(sequences: DataFrame) -> DataFrame:
    """Where each piece of a document lies, with a checksum of its ids in place of the ids."""
    return sequences.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id",
                            F.lit(0).cast("long").alias("offset"))
