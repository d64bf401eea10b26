"""Mix sources to target weights by entropy balancing.

Each source gets a number of words to contribute. Of all document rates that
meet it, the ones nearest to one copy each (in entropy, between 0 and 2 copies)
have the form ``2 / (1 + exp(-tilt * size))`` with one tilt per source. Newton
steps on the dual problem find the tilts; each step is one distributed
aggregate over the counts of documents per source and size. Rates are then
rounded to whole copies, handing each document's rounding error to the next.

A document's size is its number of words: runs of characters other than space
and U+0009 to U+000D. A null text has none.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.llm.given_columns import packed, unpacked
from stockledger.operators.ordering import running_total
from stockledger.session import new_table_path, save_table, work_dir

WORD = r"[^\x20\x09-\x0D]+"

#: Weights of the sources in code-point order, repeating; share of all words the mix takes; most copies.
WEIGHTS, SHARE, MOST_COPIES = (5, 2, 1), 1.5, 2

#: A source's rates are settled when they meet its target to this share; documents rounded together.
CLOSE, ROUNDED_TOGETHER = 1e-5, 20_000


def _key(source: str = "source") -> Column:
    """A source's name that is never null, so that null is a source like others."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources share the words by weight. One that would exceed ``MOST_COPIES``
    times its size stops there, and the others share the excess, until none is above.
    """
    ranked = running_total(sizes, F.lit(1), [F.col("source").asc_nulls_last()], "_rank")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.col("_rank") - 1) % len(WEIGHTS) + 1).cast("int"))
    weighted = ranked.withColumns({"_weight": weight, "_most": F.col("source_size") * MOST_COPIES}).checkpoint()
    level, full = 0.0, -1
    while True:
        above = F.col("_most") <= F.col("_weight") * level
        now = weighted.agg(
            F.sum("source_size").alias("all"), F.count_if(above).alias("full"),
            F.sum(F.when(above, F.col("_most"))).alias("stopped"),
            F.sum(F.when(~above, F.col("_weight"))).alias("weights")).first()
        if now["full"] == full or not now["weights"]:
            break
        full = now["full"]
        level = (SHARE * now["all"] - (now["stopped"] or 0)) / now["weights"]
    target = F.least(F.col("_most").cast("double"), F.col("_weight") * F.lit(float(level)))
    return weighted.select("source", "source_size", target.alias("target"))


def _rate(tilt: Column, relative_size: Column) -> Column:
    return MOST_COPIES / (1 + F.exp(-F.least(F.greatest(tilt * relative_size, F.lit(-700.0)), F.lit(700.0))))


def source_tilts(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """Solve the dual: ``_key, tilt, mean`` per source, where a document of a given size has the
    rate ``_rate(tilt, size / mean)``.

    ``counts`` has ``_key, size, n``; ``targets`` has ``_key, source_size, n_docs, target``.
    Newton steps that leave the known bracket are replaced by its middle, so every source settles.
    """
    mean = F.greatest(F.col("source_size") / F.col("n_docs"), F.lit(1.0))
    # At the bracket's ends even a document of one word has the rate 0 or 2.
    state = targets.select("_key", "target", mean.alias("mean"), F.lit(0.0).alias("tilt"), (-50 * mean).alias("low"),
                           (50 * mean).alias("high"), (F.col("target") >= MOST_COPIES * F.col("source_size")).alias("done"))
    state = state.withColumn("tilt", F.when(F.col("done"), F.col("high")).otherwise(F.col("tilt"))).checkpoint()
    while state.where(~F.col("done")).limit(1).count():
        relative, words = F.col("size") / F.col("mean"), F.col("n") * F.col("size")
        rate = _rate(F.col("tilt"), relative)
        sums = counts.join(state.where(~F.col("done")), "_key").groupBy("_key").agg(
            F.sum(words * rate).alias("taken"), F.sum(words * relative * rate * (1 - rate / MOST_COPIES)).alias("slope"))
        gap = F.col("taken") - F.col("target")
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.when(F.col("slope") > 0, F.col("tilt") - gap / F.col("slope"))
        settled = (F.abs(gap) <= CLOSE * F.col("target")) | (high - low < 1e-9)
        moved = F.when(settled, F.col("tilt")).when((step > low) & (step < high), step).otherwise((low + high) / 2)
        known = state.join(sums, "_key", "left")
        going = F.col("taken").isNotNull()
        state = known.select("_key", "target", "mean", *[F.when(going, new).otherwise(F.col(name)).alias(name) for name, new in (
            ("tilt", moved), ("low", low), ("high", high), ("done", settled))]).checkpoint()
    return state.select("_key", "tilt", "mean")


def _rounded(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies whose words add up to those of the rates: from the largest document to the
    smallest, each takes over what rounding has left."""
    group = group.sort_values(["size", "_place", "_text"], ascending=[False, True, True])
    sizes, copies, owed = group["size"].to_numpy(), np.zeros(len(group), np.int64), 0.0
    for i, (size, rate) in enumerate(zip(sizes.tolist(), group["rate"].tolist())):
        owed += size * rate
        if size:
            copies[i] = min(MOST_COPIES, max(0, round(owed / size)))
            owed -= copies[i] * size
    return group.assign(copies=copies)[["_place", "_named", "_row", "size", "copies", "_key"]]


def mix_sources(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies, taken``.

    ``taken`` is ``copies * size``. Documents without words are not taken. Runs on equal
    rows agree, however they are partitioned. Repeated rows and rows without an id count as
    documents of their own.
    """
    return _row_copies(docs.select("doc_id", "text", "source").withColumn("_row", F.monotonically_increasing_id())).drop("_row")


def _row_copies(docs: DataFrame) -> DataFrame:
    """The rows of :func:`mix_sources` with the number ``_row`` that each row of ``docs`` has."""
    work_dir(docs.sparkSession)
    # A text's hash takes the place of a missing id, and orders texts that share one.
    text = F.xxhash64("text")
    sized = docs.select("_row", F.coalesce("doc_id", text).alias("_place"), F.col("doc_id").isNotNull().alias("_named"),
                        text.alias("_text"), "source", _key().alias("_key"), F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    counts = sized.groupBy("_key", "size").agg(F.count(F.lit(1)).alias("n"), F.first("source").alias("source")).checkpoint()
    sources = counts.groupBy("_key").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"),
                                         F.sum("n").alias("n_docs"), F.first("source").alias("source"))
    targets = source_targets(sources).withColumn("_key", _key()).join(sources.select("_key", "n_docs"), "_key").checkpoint()
    tilts = source_tilts(counts, targets)
    slices = F.ceil(F.col("n_docs") / ROUNDED_TOGETHER)
    rated = sized.join(tilts.join(targets.select("_key", "n_docs"), "_key"), "_key").select(
        "_place", "_named", "_row", "_text", "size", "_key", _rate(F.col("tilt"), F.col("size") / F.col("mean")).alias("rate"),
        F.pmod(F.xxhash64("_place"), slices).alias("_slice"))
    # Grouped by the pair as one value, so that a large source is not kept in one task after the join by source.
    copies = rated.groupBy(F.struct("_key", "_slice").alias("_group")).applyInPandas(
        _rounded, "_place long, _named boolean, _row long, size long, copies long, _key string")
    return copies.join(targets, "_key").select(
        "_row", F.when(F.col("_named"), F.col("_place")).alias("doc_id"), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them: each row as often as it has copies, columns unchanged."""
    # Only a written table keeps its row numbers when it is read again.
    rows = save_table(packed(docs).withColumn("_row", F.monotonically_increasing_id()), new_table_path(docs.sparkSession, "numbered"))
    copies = _row_copies(rows.select("_row", "text", "given.doc_id", "given.source")).where("copies > 0").select("_row", "copies")
    return unpacked(rows.join(copies, "_row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs.columns)
