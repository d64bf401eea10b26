"""Rule ledger: every quality rule is evaluated once, policies are applied later.

``rule_ledger`` measures each document and stores which rules it fails as bits
of one integer. A policy is then only a mask and a number of tolerated
failures, so policies can be versioned, compared and ablated from the ledger
without reading a text again.

Words are runs of characters other than space and U+0009 to U+000D. A null
text has no words. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

# Each rule is the condition under which a document fails it; its bit is its place in this table.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 14 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}


@dataclass(frozen=True)
class Policy:
    """A version of the filter: the rules it looks at and how many failures it tolerates."""

    name: str
    rules: tuple[str, ...]
    tolerated: int = 0

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("too_few_words", "repeated_phrases"))
STRICT = Policy("strict", tuple(RULES))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _neighbours(values: Column, same: Callable[[Column, Column], Column]) -> Column:
    """The entries of a sorted array that are the ``same`` as the entry before or after."""
    return F.filter(values, lambda x, i: F.coalesce(same(x, F.get(values, i + 1)), F.lit(False))
                    | F.coalesce(same(x, F.get(values, i - 1)), F.lit(False)))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds at least twice.

    Sorting plain numbers is far cheaper than sorting structs. So the windows
    are first sorted as 33 bits of their hash and 31 bits of their place, and
    only those with an equal neighbour are compared by their whole hash.
    """

    def covered(windows: Column) -> Column:
        packed = F.transform(windows, lambda h, i: F.shiftleft(h, 31).bitwiseOR(i.cast("long")))
        alike = _let(F.sort_array(packed), lambda s: _neighbours(s, lambda x, y: F.shiftright(x.bitwiseXOR(y), 31) == 0))
        whole = F.transform(alike, lambda x: _let(x.bitwiseAND(F.lit(2**31 - 1)).cast("int"), lambda i: F.struct(
            windows[i].alias("h"), i.alias("i"))))
        repeated = _let(F.sort_array(whole), lambda s: _neighbours(s, lambda x, y: x["h"] == y["h"]))
        return _let(F.sort_array(F.transform(repeated, lambda x: x["i"])), lambda starts: F.aggregate(
            F.transform(starts, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - x, F.lit(3)))),
            F.lit(0), lambda a, b: a + b))

    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, words[i + 1], words[i + 2]))
    return _let(windows, covered)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of ``MEASURES`` (long) for the whole text of every row."""
    whole = F.coalesce(F.col(text), F.lit(""))
    of_words = _let(F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)), lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.length(F.array_join(w, "")).alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    of_lines = _let(F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD)), lambda lines: F.struct(
        F.size(lines).alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines")))
    measured = docs.withColumns({
        "_words": of_words, "_lines": of_lines, "n_symbols": F.regexp_count(whole, F.lit(SYMBOL)).cast("long")})
    found = {name: F.col("_words")[name].cast("long") for name in ("n_words", "word_chars", "n_repeat_words")}
    found |= {name: F.col("_lines")[name].cast("long") for name in ("n_lines", "n_dup_lines")}
    return measured.withColumns(found).drop("_words", "_lines")


def rule_ledger(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: its key, the measurements and ``failed_rules``, a bit per failed rule.

    A row with a null or empty text fails ``too_few_words`` only. Repeated rows
    stay repeated. Columns of ``docs`` other than the key and text are not used.
    """
    measured = measure(docs.select(F.col(key), F.col(text).alias("_text")), "_text").drop("_text")
    bits = [F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.select(key, *MEASURES, failed.cast("long").alias("failed_rules"))


def keeps(policy: Policy) -> Column:
    """Whether a ledger row passes the policy."""
    return F.bit_count(F.col("failed_rules").bitwiseAND(F.lit(policy.mask))) <= policy.tolerated


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of the policy does: how many rows fail it, and how many only it removes.

    One row per rule: ``rule, n_failed, n_only, n_dropped``; ``n_dropped`` is what
    the whole policy removes. One pass over the ledger.
    """
    if not policy.rules:
        raise ValueError("a policy without rules has nothing to ablate")
    names, dropped, aggregates = list(RULES), ~keeps(policy), []
    for rule in policy.rules:
        bit = 1 << names.index(rule)
        without = Policy(policy.name, tuple(r for r in policy.rules if r != rule), policy.tolerated)
        aggregates += [F.count_if(F.col("failed_rules").bitwiseAND(F.lit(bit)) != 0).alias(f"{rule}_failed"),
                       F.count_if(dropped & keeps(without)).alias(f"{rule}_only")]
    totals = ledger.agg(F.count_if(dropped).alias("n_dropped"), *aggregates)
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"{r}_failed").alias("n_failed"),
                              F.col(f"{r}_only").alias("n_only")) for r in policy.rules])
    return totals.select(F.explode(rows).alias("r"), "n_dropped").select("r.*", "n_dropped")


def quality_verdicts(docs: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """The ledger with ``base_failed`` and ``kept``, the verdict of ``policy`` where the base rules pass."""
    return rule_ledger(docs).withColumns({"base_failed": ~keeps(BASE), "kept": keeps(BASE) & keeps(policy)})
