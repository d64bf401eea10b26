"""Cell parsing and line dropping on made-up printed cells, odd ones included."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from stockledger.functions.numbers import parse_quantity, parse_value
from stockledger.functions.text import first_token, normalize_item, spelling_form
from stockledger.operators.cleaning import drop_reason, unparseable_measure_cells
from stockledger.schema import RAW_CELLS

CELLS = {
    None: (0, "0.00"),
    "-": (0, "0.00"),
    " - ": (0, "0.00"),
    "": (0, "0.00"),
    " 12 ": (12, "12.00"),
    "\t7\t": (7, "7.00"),
    "12.9": (12, "12.90"),
    "-12.9": (-12, "-12.90"),
    "-0.5": (0, "-0.50"),
    "+5": (5, "5.00"),
    "123.455": (123, "123.46"),
    "-123.455": (-123, "-123.46"),
    "123.4549999": (123, "123.45"),
    "0.005": (0, "0.01"),
    "1,2OO": (0, "0.00"),
    "NaN": (0, "0.00"),
    "(12)": (0, "0.00"),
    "#REF!": (0, "0.00"),
    "12-": (0, "0.00"),
    "1e5": (0, "0.00"),
    "12.": (0, "0.00"),
    ".5": (0, "0.00"),
    "99999999999": (0, "99999999999.00"),
}


def test_parse_cells(spark):
    df = spark.createDataFrame([(k,) for k in CELLS], "c string")
    got = {r.c: (r.q, r.v) for r in df.select("c", parse_quantity(F.col("c")).alias("q"), parse_value(F.col("c")).alias("v")).collect()}
    for cell, (q, v) in CELLS.items():
        assert got[cell] == (q, Decimal(v)), cell


def test_oversized_quantities_are_listed(spark):
    cells = {"item": "ZETA PAD 1S", "opening_quantity": "99999999999", "opening_value": "5", "issue_quantity": "12.5"}
    row = ", ".join(f"cast({cells.get(c)!r} as string) AS {c}" if c in cells else f"cast(null as string) AS {c}" for c in RAW_CELLS)
    raw = spark.sql(f"SELECT 1L AS line_id, 'D1' AS depot, DATE'2023-04-01' AS inventory_month, {row}")
    found = {(r.measure, r.issue, r.parsed) for r in unparseable_measure_cells(raw).collect()}
    assert found == {("opening_quantity", "junk", Decimal("0.00")), ("issue_quantity", "truncated", Decimal("12.00"))}


def test_item_text_rules(spark):
    rows = [("  A   B  ",), ("A\tB",), ("A  B",), (" lead",), ("solo",)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(
        "s", normalize_item(F.col("s")).alias("n"), first_token(F.col("s")).alias("t"), spelling_form(F.col("s")).alias("f")
    ).collect()
    by = {r.s: r for r in got}
    assert by["  A   B  "].n == "A B"
    assert by["A\tB"].n == "A\tB" and by["A\tB"].f == "A B"
    assert by["A  B"].n == "A  B" and by["A  B"].f == "A B"
    assert by[" lead"].t == "" and by["solo"].t == "solo"


def test_drop_reasons(spark):
    blank = [None] * 9
    rows = [
        (None, *blank),                       # blank line
        ("ACME LTD", *blank),                 # company banner
        (" TOTAL ", "1", *blank[1:]),          # total line
        ("ITEM DESCRIPTION", "OPENING", *blank[1:]),
        ("itemdescri", "a", *blank[1:]),
        (None, "9", "9", *blank[2:]),          # two cells but no item
        ("Total", "1", *blank[1:]),           # case differs: an item
        ("ITEM  DESCRIPTION", "1", *blank[1:]),  # inner spaces differ: an item
        ("X", "-", *blank[1:]),                # a dash is a present cell
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_CELLS))
    got = [r.reason for r in df.select(drop_reason().alias("reason")).collect()]
    assert got == ["sparse", "sparse", "marker", "marker", "marker", "marker", None, None, None]


def test_stacked_monthly_frames(spark):
    from stockledger.operators.cleaning import statement_ledger
    from stockledger.sources.deliveries import stack_statements

    schema = ", ".join(f"{c} string" for c in RAW_CELLS)
    # Made-up statement lines for two months, plus a frame under a name that is no month.
    jan = spark.createDataFrame([("A 1S", "1", "10", "0", "0", "1", "12", "0", "0", "0"), (" TOTAL ", "1", *[None] * 8)], schema)
    feb = spark.createDataFrame([("A 1S", "0", "0", "2", "20", "1", "12", "1", "10", "-")], schema)
    junk = spark.createDataFrame([("B 1S", "9", *[None] * 8)], schema)
    ledger = statement_ledger(stack_statements({"2023-01-01": jan, "2023-02-01.csv": feb, "Apr 2023": junk}))
    rows = sorted((str(r.inventory_month), r.item, r.closing_quantity) for r in ledger.collect())
    assert rows == [("2023-01-01", "A 1S", 0), ("2023-02-01", "A 1S", 1)]
