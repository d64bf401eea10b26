"""Connected components of a graph given as links, in few rounds.

Each round turns every node's neighbourhood into a star around its smallest
member, first towards larger and then towards smaller neighbours. The depth of
a component shrinks geometrically, so even a chain of a million links needs a
few dozen rounds. A round is two aggregates and two joins over the links, whose
number never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.session import work_dir


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """One step on links (a, b): each node's ``larger`` (or else smaller) neighbours are
    linked to the smallest of the node and its neighbours."""
    if larger:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    hubs = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = around.join(hubs, "a")
    if larger:
        moved = linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            hubs.select("a", F.col("m").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links (a, b): ``root`` is the smallest node that
    chains of links reach. Runs until a round changes nothing; null ends are dropped."""
    work_dir(edges.sparkSession)  # checkpoints need their folder
    edges = edges.select("a", "b").where(F.col("a") != F.col("b")).distinct()

    def state(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := state(links)) != before:
        before = now
        links = _stars(_stars(links, larger=True), larger=False).checkpoint()
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
