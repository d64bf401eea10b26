"""Edit-distance queries against brute force over every pair."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stockledger.operators.components import component_roots
from stockledger.operators.similarity import (
    connected_labels,
    deletion_variants,
    item_fuzzy_catalog_match,
    item_name_clusters,
    own_remainders,
    remainders_within,
)
from stockledger.plans import jobs


def lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_deletion_variants(spark):
    df = spark.createDataFrame([("abc",), ("µa",), ("a",), ("",)], "s string")
    got = {r.s: set(r.v) for r in df.select("s", deletion_variants("s", 2).alias("v")).collect()}
    assert got["abc"] == {"abc", "bc", "ac", "ab", "a", "b", "c"}
    assert got["µa"] == {"µa", "a", "µ", ""}
    assert got["a"] == {"a", ""}


def test_fuzzy_match_equals_brute_force(spark, medium):
    got = {(r.item, r.sno, r.distance) for r in jobs.item_fuzzy_catalog_match(spark, medium).collect()}
    items = {r.item for r in jobs.unmatched_ledger(spark, medium).select("item").distinct().collect()}
    entries = [r for r in jobs.product_catalog(spark, medium).where(F.col("company_name").isNotNull()).collect()]
    expected = set()
    for item in items:
        dists = [(lev(item, e.product_name), e.sno) for e in entries if abs(len(item) - len(e.product_name)) <= 2]
        if not dists:
            continue
        best = min(d for d, _ in dists)
        if 1 <= best <= 2:
            expected |= {(item, sno, d) for d, sno in dists if d == best}
    assert got == expected


def test_short_and_long_names_equal_brute_force(spark):
    """Made-up names around the length where the search changes its way, and very long ones, each with up to three edits."""
    rng = random.Random(5)
    names = ["".join(rng.choice("ABµ ") for _ in range(n)) for n in [1, 2, 3, *range(10, 17), *range(36, 46), 250, 251]]
    items = {"", "A"}
    for name in names:
        for edits in (0, 1, 2, 2, 2, 3):
            text = name
            for _ in range(edits):
                at = rng.choice([0, len(text), rng.randint(0, len(text))])
                text = text[:at] + rng.choice(["", "A", "C"]) + text[at + rng.randint(0, 1):]
            items.add(text)
    catalog = spark.createDataFrame([(str(i), n, "X") for i, n in enumerate(names)], "sno string, product_name string, company_name string")
    found = item_fuzzy_catalog_match(spark.createDataFrame([(i,) for i in items], "item string"), catalog).collect()
    expected = set()
    for item in items:
        near = [(lev(item, n) if abs(len(item) - len(n)) <= 2 else 3, str(i)) for i, n in enumerate(names)]
        best = min(near)[0]
        expected |= {(item, sno, d) for d, sno in near if d == best and 1 <= best <= 2}
    assert {(r.item, r.sno, r.distance) for r in found} == expected
    assert any(len(item) > 200 for item, _, _ in expected)


def test_search_keys_do_not_grow_with_the_length(spark):
    """Made-up names: 36 characters have as few keys as 18, each side of the search."""
    names = spark.createDataFrame([("ABCDEFGHI" * 2,), ("ABCDEFGHI" * 4,)], "s string")
    for keys, most in ((own_remainders, 15), (remainders_within, 195)):
        assert {r["count"] for r in keys(names, "s", 2).groupBy("s").count().collect()} == {most}


def test_names_with_one_pack_are_not_compared(spark):
    """Made-up catalog: 300 names with the same strength and pack, none of them near another."""
    rng = random.Random(3)
    names = spark.createDataFrame([("".join(rng.choices("ABCDEFGH", k=12)) + " 500MG TAB 10S",) for _ in range(300)], "s string")
    pairs = own_remainders(names, "s", 2).join(remainders_within(names.withColumnRenamed("s", "t"), "t", 2), "v")
    assert pairs.where("s <> t").select("s", "t").distinct().count() < 300


def test_search_keys_are_not_broadcast(spark):
    """However small the catalog is believed to be, as its keys are many times larger."""
    items = spark.createDataFrame([("ZENTROFEXLA 10S",)], "item string")
    catalog = spark.createDataFrame([("1", "ZENTROFEXLA 15S", "X")], "sno string, product_name string, company_name string")
    plan = item_fuzzy_catalog_match(items, catalog)._jdf.queryExecution().sparkPlan().toString()
    assert len([line for line in plan.splitlines() if "SortMergeJoin [v#" in line]) == 2


def test_clusters_equal_brute_force(spark, odd):
    items = [r.item for r in jobs.statement_ledger(spark, odd).select("item").distinct().collect()]
    parent = {i: i for i in items}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    spaced = {i: i.upper().replace("\t", " ").replace("\u00a0", " ") for i in items}
    forms = {i: " ".join(x for x in f.split(" ") if x) for i, f in spaced.items()}
    by_len = {}
    for i in items:
        by_len.setdefault(len(forms[i]), []).append(i)
    for i in items:
        for length in (len(forms[i]), len(forms[i]) + 1):
            for j in by_len.get(length, []):
                if i < j and lev(forms[i], forms[j]) <= 1:
                    parent[find(i)] = find(j)
    groups = {}
    for i in items:
        groups.setdefault(find(i), []).append(i)
    expected = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got = {r.item: (r.cluster, r.cluster_size) for r in jobs.item_name_clusters(spark, odd).collect()}
    assert got == expected


def test_connected_labels_chain(spark):
    nodes = spark.createDataFrame([(n, n) for n in "abcdefg"], "node string, label string")
    edges = spark.createDataFrame([("g", "f"), ("f", "e"), ("e", "d"), ("b", "a")], "a string, b string")
    got = {r.node: r.label for r in connected_labels(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "c", "d": "d", "e": "d", "f": "d", "g": "d"}


def test_clusters_of_made_up_spellings(spark):
    # Made-up item names: a chain of one-character edits, a case variant and a stranger.
    rows = [("ABC 10S",), ("ABD 10S",), ("ABD 10",), ("abc  10s",), ("XYZ",)]
    ledger = spark.createDataFrame(rows, "item string")
    got = {r.item: (r.cluster, r.cluster_size) for r in item_name_clusters(ledger).collect()}
    assert got["ABD 10"] == ("ABC 10S", 4)
    assert got["abc  10s"] == ("ABC 10S", 4)
    assert got["XYZ"] == ("XYZ", 1)


def test_long_chains_are_one_component(spark):
    links = spark.range(130).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.root, r["count"]) for r in component_roots(links).groupBy("root").count().collect()} == {(0, 131)}
