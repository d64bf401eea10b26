"""Near-duplicate documents: a Jaccard join on word n-grams by MinHash banding.

1. Each text becomes the set of its n-grams; texts with equal sets are one.
2. Sets that agree on a band of MinHash values meet. Band count and rows per
   band follow from the recall asked for at the similarity asked for. Members
   of a band are linked to its smallest only, so a large band stays cheap.
3. Chains of such links give groups. Within a group every pair of sets is
   compared on the full n-grams, in blocks of bounded size; pairs are counted
   inside the block and never become rows.

Words are runs of characters other than space and U+0009 to U+000D, with A-Z
in lower case. A text of fewer words than an n-gram is one shorter n-gram.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.byte_hashes import mixed, word_hashes
from stockledger.llm.given_columns import packed, unpacked
from stockledger.operators.components import component_roots
from stockledger.session import new_table_path, save_table, work_dir

#: Words in an n-gram, least similarity of a link, share of such links that must meet, values in a band.
WORDS, SIMILARITY, RECALL, BAND_ROWS = 5, 0.8, 0.999, 5

#: Sets and n-grams in a block; two blocks are compared at a time.
BLOCK_SETS, BLOCK_GRAMS = 1_000, 1_000_000

#: Rows of a lookup table, of up to 150 bytes each, that go to every task; beyond that both sides are shuffled.
MOST_SENT = 200_000


def n_bands(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = BAND_ROWS) -> int:
    """Bands needed so that a pair at ``similarity`` shares one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def gram_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """The sorted hashes of a text's distinct n-grams; empty for a text without words."""
    hashes = word_hashes((text or "").encode().lower())
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    grams = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        grams = mixed(grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(hashes) - size + 1 + i])
    return np.unique(grams)


def _band_keys(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of the set's MinHash values."""
    seeds = mixed(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)).astype(np.uint32)
    factors, shifts = (seeds[:bands * rows] | np.uint32(1))[:, None], seeds[bands * rows:][:, None]
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * rows, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, (short[at:at + 4096] * factors + shifts).min(1), out=least)
    keys = np.arange(bands, dtype=np.uint64)
    for column in least.reshape(bands, rows).T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _linked(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Compare the sets of one block, or of two blocks with each other.

    Returns for each set the documents of the sets it links to, and the smallest
    set its links reach here.
    """
    sets = [np.frombuffer(g, np.uint64) for g in group["grams"]]
    sizes, names = np.array([len(x) for x in sets]), group["set"].to_numpy()
    copies, side = group["copies"].to_numpy(), (group["block"] == group["low"]).to_numpy()
    crossing = group["low"].iat[0] != group["high"].iat[0]
    _, gram = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(gram, kind="stable")]
    counts = np.bincount(gram)
    begins, own = np.cumsum(counts) - counts, np.cumsum(sizes) - sizes
    links = np.zeros((len(sets), len(sets)), bool)
    for i, size in enumerate(sizes):
        mine = gram[own[i]:own[i] + size]
        many = counts[mine]
        places = np.repeat(begins[mine] - np.cumsum(many) + many, many) + np.arange(many.sum())
        common = np.bincount(holders[places], minlength=len(sets))
        links[i] = common >= similarity * (size + sizes - common) - 1e-9
        if crossing:
            links[i] &= side != side[i]
    np.fill_diagonal(links, False)
    root = np.full(len(sets), -1)
    for i in np.argsort(names):
        edge = np.array([i]) if root[i] < 0 else np.zeros(0, int)
        while len(edge):
            root[edge] = i
            edge = np.flatnonzero(links[edge].any(0) & (root < 0))
    return pd.DataFrame({"set": names, "n_links": links @ copies, "reached": names[root]})


def _sent_if_small(table: DataFrame) -> DataFrame:
    """A written table, broadcast while it has at most ``MOST_SENT`` rows, so that the texts it is joined to stay in place."""
    return F.broadcast(table) if table.count() <= MOST_SENT else table


def near_duplicates(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, class_id, n_links``.

    ``n_links`` counts the other documents at ``similarity`` or above, copies
    included. Chains of links form a class, named after its smallest id. Texts
    that are null or have no words are alone in their class. Each row is a document of
    its own: ids may repeat, with equal texts or others, or be null; a class without
    any id has a null name.
    """
    spark = docs.sparkSession
    work_dir(spark)
    bands = n_bands(similarity, recall)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes, keys = [], [], []
            for text in batch.column(2):
                grams = gram_set(text.as_py(), words)
                names.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                sizes.append(len(grams))
                keys.append(_band_keys(grams, bands, BAND_ROWS) if len(grams) else [])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(names, pa.binary()), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "digest", "name", "n_grams", "bands"])

    @F.arrow_udf("binary")
    def grams_of(texts: pa.Array) -> pa.Array:
        return pa.array([gram_set(t.as_py(), words).tobytes() for t in texts], pa.binary())

    # A text is found again by a digest and its id, since ids need not tell rows apart and a text can have many copies.
    number = F.col("doc_id").cast("long")
    digest = F.concat(F.unhex(F.md5("text")), F.coalesce(F.unhex(F.hex(number)), F.lit(b"")))
    texts = docs.select(number.alias("doc_id"), digest.alias("digest"), "text")
    sketches = texts.mapInArrow(sketch, "doc_id long, digest binary, name binary, n_grams long, bands array<long>").checkpoint()
    # Copies have equal bands, so any row's will do.
    sets = sketches.where("n_grams > 0").groupBy("name").agg(
        F.min("doc_id").alias("least"), F.min("digest").alias("digest"), F.count(F.lit(1)).alias("copies"),
        F.first("n_grams").alias("n_grams"), F.first("bands").alias("bands")).withColumn("set", F.monotonically_increasing_id()).checkpoint()
    met = sets.select("set", F.explode("bands").alias("band"))
    hubs = met.groupBy("band").agg(F.min("set").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = component_roots(met.join(hubs, "band").select(F.col("set").alias("a"), F.col("hub").alias("b")))
    members = sets.select("set", "digest", "copies", "n_grams").join(groups.withColumnRenamed("node", "set"), "set")
    blocks = members.groupBy("root").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_grams") / BLOCK_GRAMS)).cast("int").alias("n_blocks"))
    members = members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("set"), "n_blocks").cast("int")).drop("n_grams")
    members = _sent_if_small(save_table(members, new_table_path(spark, "similar_sets")))
    # Each set goes once to every pair of blocks that its own is part of.
    pairs = (
        texts.join(members, "digest").dropDuplicates(["set"]).withColumn("grams", grams_of("text")).drop("text")
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")}))
    compared = pairs.select("root", "low", "high", "block", "set", "copies", "grams").groupBy("root", "low", "high").applyInPandas(
        lambda group: _linked(group, similarity), "set long, n_links long, reached long").checkpoint()
    links = compared.groupBy("set").agg(F.sum("n_links").alias("n_links"))
    classes = component_roots(compared.select(F.col("set").alias("a"), F.col("reached").alias("b")))
    placed = sets.select("name", "set", "least", "copies").join(classes.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "root", F.coalesce("root", "set"))
    labels = placed.groupBy("root").agg(F.min("least").alias("class_id"))
    named = placed.join(labels, "root").join(links, "set", "left").select(
        "name", "class_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    own = F.col("n_grams") == 0
    return sketches.select("doc_id", "name", "n_grams").join(named, "name", "left").select(
        "doc_id", F.when(own, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(own, 0).otherwise(F.col("n_links")).cast("long").alias("n_links"))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each class one row stays, one with the smallest id.

    Rows may share an id or have none; each is compared as a document of its own.
    """
    spark = docs.sparkSession
    # Only a written table keeps its row numbers when it is read again.
    rows = save_table(packed(docs).withColumn("row", F.monotonically_increasing_id()), new_table_path(spark, "numbered"))
    classes = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "class_id")
    named = classes.join(rows.select("row", "given.doc_id"), "row").checkpoint()
    stays = named.groupBy("class_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("stays"), F.count(F.lit(1)).alias("n")).where("n > 1")
    extra = _sent_if_small(save_table(named.join(stays, "class_id").where("row != stays").select("row"), new_table_path(spark, "near_copies")))
    return unpacked(rows.join(extra, "row", "left_anti"), docs.columns)
