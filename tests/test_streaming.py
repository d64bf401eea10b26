"""The streaming jobs equal their batch results whatever the batches and restarts."""

from __future__ import annotations

import tempfile

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from stockledger.operators.catalog import product_catalog
from stockledger.plans import jobs
from stockledger.sources.tables import load_tables
from stockledger.streaming import deliveries as sd
from stockledger.streaming.versions import VersionedTable


def land(spark, tables_dir, landing, chunks, first=0, last=None):
    """Write the deliveries in arrival order as ``chunks`` files (test input)."""
    t = load_tables(spark, tables_dir)
    ranked = t.files.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy("arrived_at", "file_id")) - 1)
    rows = sd.delivery_rows(ranked, t.lines).join(ranked.select("file_id", "_chunk"), "file_id")
    for i in range(first, chunks if last is None else last):
        rows.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(landing)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_ledger_stream_equals_batch_for_any_batch_size(spark, request, tables):
    small = request.getfixturevalue(tables)
    expected = jobs.statement_ledger(spark, small)
    base = tempfile.mkdtemp(prefix="stream-")
    land(spark, small, f"{base}/landing", 5)
    for per_batch in (1, 5):
        run = f"{base}/run{per_batch}"
        handler = sd.LedgerUpsert(f"{run}/ledger", f"{run}/quarantine")
        sd.run_until_caught_up(sd.read_delivery_stream(spark, f"{base}/landing", per_batch), handler, f"{run}/cp")
        assert same(sd.read_ledger_table(spark, f"{run}/ledger"), expected)
        rejected = spark.read.parquet(f"{run}/quarantine").select("file_path").distinct()
        batch_rejected = jobs.rejected_statement_files(spark, small).select("file_path")
        assert same(rejected, batch_rejected)


def test_ledger_stream_survives_restart(spark, small):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, run = f"{base}/landing", f"{base}/run"
    handler = sd.LedgerUpsert(f"{run}/ledger", f"{run}/quarantine")
    land(spark, small, landing, 6, 0, 3)
    sd.run_until_caught_up(sd.read_delivery_stream(spark, landing, 1), handler, f"{run}/cp")
    land(spark, small, landing, 6, 3, 6)
    sd.run_until_caught_up(sd.read_delivery_stream(spark, landing, 2), handler, f"{run}/cp")
    assert same(sd.read_ledger_table(spark, f"{run}/ledger"), jobs.statement_ledger(spark, small))


def test_replayed_batch_changes_nothing(spark, small):
    base = tempfile.mkdtemp(prefix="stream-")
    land(spark, small, f"{base}/landing", 2)
    batch = spark.read.parquet(f"{base}/landing")
    handler = sd.LedgerUpsert(f"{base}/ledger", f"{base}/quarantine")
    handler(batch, 0)
    once = sd.read_ledger_table(spark, f"{base}/ledger").collect()
    handler(batch, 0)
    assert sorted(once) == sorted(sd.read_ledger_table(spark, f"{base}/ledger").collect())


def test_readers_see_a_batch_whole_or_not_at_all(spark):
    """Made-up groups: a reader that has its plan keeps its answer, and an unpublished batch is not seen."""
    path = tempfile.mkdtemp(prefix="versions-")
    table = VersionedTable(path, "k", ["at"])

    def batch(rows, versions):
        return spark.createDataFrame(rows, "k string, v int"), spark.createDataFrame(versions, "k string, at int")

    table.publish(*batch([("a", 1), ("a", 2), ("b", 3)], [("a", 1), ("b", 1)]), 0)
    before = table.read(spark)
    table.publish(*batch([("a", 4)], [("a", 2), ("b", 2)]), 1)
    assert sorted(r.v for r in before.collect()) == [1, 2, 3]
    assert [r.v for r in table.read(spark).collect()] == [4]
    table.publish(*batch([("a", 5)], [("a", 1)]), 2)  # older than what is in force
    table.publish(*batch([("a", 6)], [("a", 3)]), 1)  # a replay
    spark.createDataFrame([("a", 7)], "k string, v int").write.parquet(f"{path}/rows/part=b3-stopped")
    assert [r.v for r in table.read(spark).collect()] == [4]


def test_lines_of_a_batch_are_not_shuffled(spark, small):
    t = load_tables(spark, small)
    batch = sd.delivery_rows(t.files, t.lines)
    newest = sd.newest_deliveries(batch)
    cleaned = sd._cleaned(batch, newest)
    assert "Exchange hashpartitioning(line_id" not in cleaned._jdf.queryExecution().sparkPlan().toString()
    # Made-up accident: everything landed twice.
    assert same(sd._cleaned(batch.unionByName(batch), newest), cleaned)


def test_values_stream_matches_lines_once(spark, small, monkeypatch):
    t = load_tables(spark, small)
    rows = spark.sparkContext.accumulator(0)
    attach = sd.attach_companies

    def counted(batches):
        for b in batches:
            rows.add(b.num_rows)
            yield b

    def attach_counted(lines, catalog):
        matched = attach(lines, catalog)
        return matched.mapInArrow(counted, matched.schema)

    monkeypatch.setattr(sd, "attach_companies", attach_counted)
    handler = sd.CompanyValuesUpsert(product_catalog(t.products), tempfile.mkdtemp(prefix="stream-"))
    handler(sd.delivery_rows(t.files, t.lines), 0)
    assert rows.value == handler.items.read(spark).agg(F.sum("n_rows")).first()[0] > 0


def test_streamed_reports_share_one_table_of_sums(spark, small, monkeypatch):
    t = load_tables(spark, small)
    plans = []
    monkeypatch.setattr(sd, "write_all_reports", lambda sums, *_: plans.append(sums._jdf.queryExecution().optimizedPlan().toString()))
    base = tempfile.mkdtemp(prefix="stream-")
    sd.CompanyValuesUpsert(product_catalog(t.products), f"{base}/state", f"{base}/reports")(sd.delivery_rows(t.files, t.lines), 0)
    assert len(plans) == 1 and "Aggregate" not in plans[0]
