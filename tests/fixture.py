"""A hand-made set of input tables with known results.

Four monthly statements of one depot (March missing on purpose) and a
catalog with repeats, a blank company, a trailing space and a missing pack.
The rows are made up for the tests. Cells are given exactly as printed,
including furniture lines, dashes, junk and padded text.
"""

from __future__ import annotations

import datetime as dt

from stockledger.schema import PRODUCT_LIST_SCHEMA, STATEMENT_FILES_SCHEMA, STATEMENT_LINES_SCHEMA

CATALOG = [
    ("1", "ALPHA  DROPS", "5ML", "ACME"),
    ("2", "BETA GEL", "10G", "ACME"),
    ("3", "GAMMA TAB", "10S", "BOREAL"),
    ("4", "DELTA KIT", None, "CORVID"),
    ("5", "DELTA KIT", None, "DUNE"),
    ("6", "DELTA KIT", None, "DUNE"),
    ("7", "OMEGA ", None, "ACME"),
    ("8", "ALPHA FORTE", "5ML", "BOREAL"),
    ("9", "SIGMA SPRAY", "15ML", "CORVID"),
    ("10", "BETA GEL", "10G", " "),
]

N = None
STATEMENTS = {
    "2023-01-01": [
        ("ITEM DESCRIPTION", "OPENING", N, "RECEIPT", N, "ISSUE", N, "CLOSING", N, "DUMP"),
        ("", "", N, N, N, N, N, N, N, N),
        ("ACME", N, N, N, N, N, N, N, N, N),
        ("  ALPHA   DROPS 5ML ", "10", "100", "10", "100", "5", "60", "15", "150", "-"),
        ("BETA GEL 10G", "4", "40", "-", "-", "-", "-", "4", "40", "1"),
        ("GAMMA TAB 10S", "-", "-", "6", "30", "6", "36", "-", "-", "-"),
        ("DELTA KIT", "2", "20", "0", "0", "1", "12", "1", "10", "0"),
        ("ALPHA WIPES 20S", "1", "5", "0", "0", "0", "0", "1", "5", "0"),
        (" TOTAL ", "17", "165", "16", "130", "12", "108", "21", "205", "1"),
    ],
    "2023-02-01": [
        ("itemdescri", "a", "b", "c", "d", "e", "f", "g", "h", "i"),
        ("ALPHA DROPS 5ML", "15", "150", "-", "-", "10.9", "120", "5", "50", "0"),
        ("BETA GEL 10G", "4", "40", "n/a", "1,200", "0", "0", "4", "40", N),
        ("OMEGA", "3", "9", "0", "0", "0", "0", "3", "9", "0"),
        ("", "9", "9", "9", "9", "9", "9", "9", "9", "9"),
    ],
    "2023-04-01": [
        ("ALPHA DROPS 5ML", "5", "50", "20", "200", "15", "180", "10", "100", "0"),
        ("SIGMA SPRAY 15ML", "0", "0", "0", "0", "2", "24", "-2", "-20", "0"),
    ],
    "2023-05-01": [
        ("ALPHA DROPS 5ML", "10", "100", "0", "0", "10", "120", "0", "0", "0"),
        ("SIGMA SPRAY 15ML", "-2", "-20", "4", "40", "0", "0", "2", "20", "0"),
        ("ZETA PAD 1S", "1", "1", "0", "0", "0", "0", "1", "1", "0"),
    ],
}


def write_fixture(spark, folder: str) -> str:
    """Write the three tables as Parquet below ``folder`` and return it."""
    files, lines = [], []
    line_id = 0
    for i, (month, rows) in enumerate(sorted(STATEMENTS.items()), start=1):
        arrived = dt.datetime(2023, 6, 1) + dt.timedelta(days=i)
        files.append((i, "D00001", f"D00001/{month}.csv", arrived, 100, f"{i:032x}"))
        for no, cells in enumerate(rows, start=1):
            line_id += 1
            lines.append((line_id, "D00001", i, no, *cells))
    spark.createDataFrame(files, STATEMENT_FILES_SCHEMA).write.parquet(f"{folder}/statement_files.parquet")
    spark.createDataFrame(lines, STATEMENT_LINES_SCHEMA).write.parquet(f"{folder}/statement_lines.parquet")
    spark.createDataFrame(CATALOG, PRODUCT_LIST_SCHEMA).write.parquet(f"{folder}/product_list.parquet")
    return folder


def _csv_cell(v):
    if v is None:
        return ""
    if any(ch in v for ch in ',"') or v != v.strip(" "):
        return '"' + v.replace('"', '""') + '"'
    return v


def write_fixture_csv(folder: str) -> tuple[str, str]:
    """Write the statements as CSV files in a depot subfolder, plus files that are not
    statements, and the catalog as a CSV with a header. Returns (statements, catalog)."""
    import os

    depot = f"{folder}/statements/D00001"
    os.makedirs(depot)
    for month, rows in STATEMENTS.items():
        with open(f"{depot}/{month}.csv", "w") as fh:
            for cells in rows:
                fh.write(",".join(_csv_cell(c) for c in cells) + "\n")
    with open(f"{depot}/2023-06-01.CSV", "w") as fh:
        fh.write("ALPHA DROPS 5ML,1,1,1,1,1,1,1,1,1\n")
    with open(f"{depot}/notes.txt", "w") as fh:
        fh.write("not a statement\n")
    section = f"{folder}/statements/CW01/S07"
    os.makedirs(section)
    with open(f"{section}/2023-01-01.csv", "w") as fh:
        fh.write("ZETA PAD 1S,1,1,0,0,0,0,1,1,0\n")
    catalog = f"{folder}/catalog.csv"
    with open(catalog, "w") as fh:
        fh.write("SNo.,ITEM CODE,ITEM DESCRIPTION,Company\n")
        for row in CATALOG:
            fh.write(",".join(_csv_cell(c) for c in row) + "\n")
    return f"{folder}/statements", catalog
