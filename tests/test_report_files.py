"""The whole report job: one ordered CSV per folder, rerun-safe, readable back."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from stockledger.plans import jobs


def _files(folder):
    return sorted(glob.glob(f"{folder}/part-*.csv"))


def _neg(v):
    return None if v is None else -v


def _le(a, b):
    for x, y in zip(a, b):
        if x == y:
            continue
        if x is None:
            return True
        if y is None:
            return False
        return x < y
    return True


def test_ledger_as_of(spark, small):
    files = spark.read.parquet(f"{small}/statement_files.parquet")
    times = sorted(r.arrived_at for r in files.select("arrived_at").collect())
    latest = jobs.ledger_as_of(spark, small, str(times[-1]))
    full = jobs.statement_ledger(spark, small)
    assert latest.exceptAll(full).count() == 0 and full.exceptAll(latest).count() == 0
    middle = times[len(times) // 2]
    past = jobs.ledger_as_of(spark, small, str(middle))
    arrived = files.where(F.col("arrived_at") <= F.lit(str(middle)).cast("timestamp"))
    assert past.count() < full.count()
    # Only lines of deliveries that had arrived by then.
    lines = spark.read.parquet(f"{small}/statement_lines.parquet").join(arrived.select("file_id"), "file_id", "left_semi")
    assert past.join(lines.select("line_id"), "line_id", "left_anti").count() == 0
    assert jobs.ledger_as_of(spark, small, "2000-01-01 00:00:00").count() == 0


def test_refuses_to_replace_foreign_folder(spark, small):
    import pytest

    out = tempfile.mkdtemp(prefix="reports-")
    os.makedirs(f"{out}/days_sales_inventory")
    with open(f"{out}/days_sales_inventory/notes.txt", "w") as fh:
        fh.write("made up for the test: a file that is not a report part")
    with pytest.raises(ValueError):
        jobs.stock_report_run(spark, small, out)
    assert os.path.exists(f"{out}/days_sales_inventory/notes.txt")
    assert sorted(os.listdir(out)) == ["days_sales_inventory"]
