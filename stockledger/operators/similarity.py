"""Edit-distance matching of item names, without comparing every pair.

Two texts within edit distance k share a text obtained by deleting at most
k characters from each (a substitution is one deletion on each side, an
insertion or deletion one on one side). Joining on such deletion variants
therefore finds every pair within distance k, and the exact distance is then
checked with Spark's built-in ``levenshtein``. Variants are built with
higher-order array functions, entirely inside the JVM.

The number of variants grows with a power of the length, so all but short names
are cut into k + 4 pieces instead: k edits touch at most k of them, and what is left
when those are taken out is the same in both texts. Four pieces always count, so names
that share only their pack or strength are not compared.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.text import spelling_form
from stockledger.operators.components import component_roots


#: Longest catalog name that is found by its deletion variants; longer ones are found by their pieces.
SHORT_NAME = 12


def _drop_one(text: str) -> str:
    """SQL for the array of texts made by deleting one character of ``text``."""
    return (
        f"transform(sequence(1, greatest(char_length({text}), 1)), "
        f"i -> concat(substring({text}, 1, i - 1), substring({text}, i + 1)))"
    )


def deletion_variants(c: str, k: int) -> Column:
    """The text and every text made by deleting up to ``k`` (1 or 2) of its characters."""
    one = _drop_one(c)
    if k == 1:
        return F.expr(f"array_distinct(concat(array({c}), {one}))")
    two = f"flatten(transform({one}, t -> {_drop_one('t')}))"
    return F.expr(f"array_distinct(concat(array({c}), {one}, {two}))")


def _without_pieces(text: str, length: Column, pieces: Column, growth: list[Column]) -> Column:
    """Hash of what is left of ``text`` without some ``pieces`` of a text of ``length``, which
    are each longer by their ``growth`` here."""
    n_pieces = len(growth) + 4
    start, shift, left = F.lit(0), F.lit(0), []
    for i, more in enumerate(growth):
        cut = F.floor(pieces[i] * length / n_pieces).cast("int")
        left.append(F.substring(text, start + shift + 1, cut - start))
        start, shift = F.floor((pieces[i] + 1) * length / n_pieces).cast("int"), shift + more
    return F.xxhash64(length, pieces, *left, F.substring(text, start + shift + 1, length))


def own_remainders(df: DataFrame, text: str, k: int) -> DataFrame:
    """``df`` with a row for every way to take ``k`` of the ``k + 4`` pieces out of ``text``; ``v`` stands for the rest."""
    ways = [F.array(*map(F.lit, pieces)) for pieces in combinations(range(k + 4), k)]
    cut = df.withColumn("_pieces", F.explode(F.array(*ways)))
    return cut.withColumn("v", _without_pieces(text, F.char_length(text), F.col("_pieces"), [F.lit(0)] * k)).drop("_pieces")


def remainders_within(df: DataFrame, text: str, k: int) -> DataFrame:
    """``df`` with a row for every remainder ``v`` that a text within ``k`` edits may share with ``text``."""
    changes = [c for c in product(range(-k, k + 1), repeat=k) if sum(map(abs, c)) <= k]
    ways = [F.array(*map(F.lit, pieces + c)) for pieces in combinations(range(k + 4), k) for c in changes]
    growth = [F.col("_way")[k + i] for i in range(k)]
    cut = df.withColumn("_way", F.explode(F.array(*ways)))
    rest = _without_pieces(text, F.char_length(text) - sum(growth), F.slice("_way", 1, k), growth)
    return cut.withColumn("v", rest).drop("_way")


def item_fuzzy_catalog_match(unmatched: DataFrame, catalog: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each unmatched item, the catalog entries (with a company) at the smallest edit
    distance, when that distance is 1 to ``max_distance``."""
    items = unmatched.select("item").distinct()
    entries = catalog.where(F.col("company_name").isNotNull()).select("sno", "product_name", "company_name")
    names = entries.select("product_name").distinct()
    item_length, name_length = F.char_length("item"), F.char_length("product_name")
    # Spark does not foresee how many keys a name gets, and would broadcast them all.
    short = items.where(item_length <= SHORT_NAME + max_distance).withColumn("v", F.explode(deletion_variants("item", max_distance))).join(
        names.where(name_length <= SHORT_NAME).withColumn("v", F.explode(deletion_variants("product_name", max_distance))).hint("merge"), "v")
    long = own_remainders(items.where(item_length > SHORT_NAME - max_distance), "item", max_distance).join(
        remainders_within(names.where(name_length > SHORT_NAME), "product_name", max_distance).hint("merge"), "v")
    # Measured before repeated pairs are dropped, so that only near ones move.
    distance = F.levenshtein("item", "product_name", max_distance)
    near = short.drop("v").unionByName(long.drop("v")).withColumn("distance", distance).where("distance >= 0").distinct()
    best = F.min("distance").over(Window.partitionBy("item"))
    chosen = near.withColumn("best", best).where((F.col("distance") == F.col("best")) & (F.col("best") >= 1))
    return chosen.join(entries, "product_name").select(
        "item", "sno", "product_name", "company_name", F.col("distance").cast("int")
    )


def _one_edit_links(forms: DataFrame) -> DataFrame:
    """Links (a, b) between forms at edit distance exactly 1, as a spanning set: every
    insertion/deletion pair, and each group of same-length forms that differ only at one
    position linked to the group's smallest form."""
    drops = forms.select(
        "form",
        F.posexplode(F.expr(_drop_one("form"))).alias("pos", "variant"),
    ).where(F.char_length("form") > 0)
    # Deleting one character of b gives a: an insertion or deletion link.
    indel = drops.join(forms.select(F.col("form").alias("variant")), "variant").select(
        F.col("variant").alias("a"), F.col("form").alias("b")
    )
    # Same text after deleting the same position: a substitution group, joined in a star
    # to its smallest form (an aggregate, so a large group is never sorted in one task).
    hubs = drops.groupBy("variant", "pos").agg(F.min("form").alias("hub"), F.count(F.lit(1)).alias("n"))
    star = drops.join(hubs.where(F.col("n") > 1), ["variant", "pos"]).where(F.col("form") != F.col("hub"))
    return indel.unionByName(star.select(F.col("hub").alias("a"), F.col("form").alias("b")))


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest label of each node's connected component.

    ``nodes`` has ``node`` and ``label``; ``edges`` has ``a`` and ``b``.
    """
    rooted = nodes.select("node", "label").join(component_roots(edges), "node", "left").select(
        "node", "label", F.coalesce("root", "node").alias("root"))
    labels = rooted.groupBy("root").agg(F.min("label").alias("label"))
    return rooted.select("node", "root").join(labels, "root").select("node", "label")


def item_name_clusters(ledger: DataFrame) -> DataFrame:
    """Clusters of item spellings joined by chains of one-character edits between their
    forms (upper case, tabs and no-break spaces as spaces, spaces collapsed and trimmed)."""
    items = ledger.select("item").distinct().withColumn("form", spelling_form(F.col("item"))).checkpoint(eager=True)
    forms = items.groupBy("form").agg(F.min("item").alias("label"))
    links = _one_edit_links(forms.select("form"))
    labels = connected_labels(forms.select(F.col("form").alias("node"), "label"), links)
    clustered = items.join(labels.withColumnRenamed("node", "form"), "form")
    sizes = clustered.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, "label").select("item", F.col("label").alias("cluster"), "cluster_size")
