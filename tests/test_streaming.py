"""Streaming jobs: results equal the batch reads, and a restart resumes without repeats."""

from __future__ import annotations

import collections
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cellweave.plans import sparse_profiles, store_reads, table_loads
from cellweave.plans.table_loads import FIXED_TS, SHARE_KEY
from cellweave.spec import LoadSpec
from cellweave.streaming import jobs


def _cells(df):
    return collections.Counter(
        (bytes(r["rowkey"]), r["family"], r["qualifier"], r["ts"], bytes(r["value"])) for r in df.collect()
    )


def test_stream_load_resumes_without_repeats(spark, sf001):
    share = spark.read.parquet(os.path.join(sf001, "share_history.parquet"))
    parts = share.randomSplit([1.0, 1.0, 1.0], seed=7)
    incoming = tempfile.mkdtemp(prefix="arrivals-")
    base = tempfile.mkdtemp(prefix="stream-load-")
    spec = LoadSpec(source="share_history", namespace="stream_resume", table="share_cells", row_key=SHARE_KEY,
                    ts=FIXED_TS, base_dir=base)
    checkpoint = os.path.join(base, "checkpoint")
    parts[0].coalesce(1).write.parquet(os.path.join(incoming, "a"))
    for name in os.listdir(os.path.join(incoming, "a")):
        if name.endswith(".parquet"):
            os.rename(os.path.join(incoming, "a", name), os.path.join(incoming, "first.parquet"))
    stream = jobs.file_stream(spark, incoming, None, share.schema)
    table = jobs.stream_load(spark, stream, spec, checkpoint)
    after_first = spark.table(table).count()
    assert after_first == 13 * parts[0].count()
    for i, part in enumerate(parts[1:], start=2):
        out = os.path.join(incoming, f"p{i}")
        part.coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            if name.endswith(".parquet"):
                os.rename(os.path.join(out, name), os.path.join(incoming, f"arrival{i}.parquet"))
    stream = jobs.file_stream(spark, incoming, None, share.schema)
    jobs.stream_load(spark, stream, spec, checkpoint)
    jobs.stream_load(spark, jobs.file_stream(spark, incoming, None, share.schema), spec, checkpoint)
    stored = spark.table(table)
    loads = sorted(r[0] for r in stored.select("load_id").distinct().collect())
    assert loads == [1, 2, 3]
    full = table_loads.share_full_load(spark, sf001)
    assert _cells(stored) == _cells(full)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_stream_current_cells_equals_batch(spark, request, which):
    folder = request.getfixturevalue(which)
    streamed = jobs.stream_current_cells(spark, folder)
    batch = store_reads.cell_store_current_cells(spark, folder)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_stream_sparse_upsert_equals_batch(spark, request, which):
    folder = request.getfixturevalue(which)
    streamed = jobs.stream_sparse_profile_upsert(spark, folder)
    batch = sparse_profiles.sparse_profile_upsert(spark, folder)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_day_counts_cover_every_landing_day(spark, sf001):
    got = {r["day"]: r["rows"] for r in jobs.stream_day_counts_watermark(spark, sf001).collect()}
    share = spark.read.parquet(os.path.join(sf001, "share_history.parquet")).where(F.col("insert_time").isNotNull())
    assert sum(got.values()) == share.count()


def test_stream_current_cells_resumes_on_new_files(spark, odd_dir):
    from cellweave.operators.cells import STORED_COLUMNS, STORED_SCHEMA
    from cellweave.operators.current import CELL_KEY, read_latest_cells, version_order
    from cellweave.sources.tables import read_cell_table

    stored = read_cell_table(spark, odd_dir)
    loads = sorted(r[0] for r in stored.select("load_id").distinct().collect())
    arrivals = tempfile.mkdtemp(prefix="cell-arrivals-")
    work = tempfile.mkdtemp(prefix="cell-stream-")

    def arrive(load_id):
        out = os.path.join(arrivals, f"load{load_id}")
        stored.where(F.col("load_id") == load_id).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            if name.endswith(".parquet"):
                os.rename(os.path.join(out, name), os.path.join(arrivals, f"load{load_id}.parquet"))

    def follow():
        stream = jobs.file_stream(spark, arrivals, None, STORED_SCHEMA)
        changes = jobs.stream_latest(spark, stream, CELL_KEY, version_order(),
                                     os.path.join(work, "changes"), os.path.join(work, "checkpoint"))
        flat = changes.select(*CELL_KEY, F.col("_best.ts").alias("ts"), F.col("_best.value").alias("value"),
                              F.col("_best.load_id").alias("load_id"))
        return read_latest_cells(flat).select(*STORED_COLUMNS)

    # Later loads arrive first: the result must not depend on arrival order.
    for load_id in reversed(loads[1:]):
        arrive(load_id)
    follow()
    arrive(loads[0])
    final = follow()
    want = read_latest_cells(stored).select(*STORED_COLUMNS)
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, want.collect()))


def test_day_counts_drop_rows_behind_the_watermark(spark):
    import datetime as dt

    # Landing times made up for the test: a first file of late December, then a file with one
    # row within two days of the newest time seen and two rows far behind it.
    arrivals = tempfile.mkdtemp(prefix="day-arrivals-")
    work = tempfile.mkdtemp(prefix="day-counts-")
    utc = dt.timezone.utc

    def arrive(name, times):
        out = os.path.join(arrivals, name)
        spark.createDataFrame([(t,) for t in times], "insert_time TIMESTAMP").coalesce(1).write.parquet(out)
        for f in os.listdir(out):
            if f.endswith(".parquet"):
                os.rename(os.path.join(out, f), os.path.join(arrivals, f"{name}.parquet"))

    first = [dt.datetime(2026, 12, 20, h, tzinfo=utc) for h in (1, 2, 3)] + [dt.datetime(2026, 12, 21, 5, tzinfo=utc)]
    arrive("a", first)
    schema = "insert_time TIMESTAMP"

    def run():
        stream = jobs.file_stream(spark, arrivals, None, schema)
        return jobs.day_counts(stream, os.path.join(work, "counts"), os.path.join(work, "checkpoint"))

    run()
    arrive("b", [dt.datetime(2026, 12, 20, 9, tzinfo=utc), dt.datetime(2026, 12, 1, tzinfo=utc),
                 dt.datetime(2026, 11, 30, tzinfo=utc)])
    got = {r["day"]: r["rows"] for r in run().collect()}
    assert got == {dt.date(2026, 12, 20): 4, dt.date(2026, 12, 21): 1}


def test_current_cells_keep_their_state_on_disk(spark, tmp_path):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.range(9).selectExpr("id % 3 AS k", "id AS v").write.parquet(str(tmp_path / "t.parquet"))
    stream = jobs.file_stream(spark, str(tmp_path), "t", "k BIGINT, v BIGINT")
    newest = jobs.stream_latest(spark, stream, ["k"], F.col("v"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert {(r["k"], r["_best"]) for r in newest.groupBy("k").agg(F.max("_best").alias("_best")).collect()} == {
        (0, 6), (1, 7), (2, 8)
    }
    assert "RocksDB" in next((tmp_path / "checkpoint" / "offsets").glob("0")).read_text()
    assert spark.conf.get(key) == before


SMALL_FILES = {
    "stream_current_cells": (
        "cell_store", "binary(string(id)) AS rowkey", "'c' AS family", "'q' AS qualifier", "id AS ts",
        "binary('v') AS value", "1L AS load_id",
    ),
    "stream_sparse_profile_upsert": (
        "sparse_rows", "lpad(hex(id), 4, '0') AS hex_key", "array(named_struct('name', 'n', 'value', 'v')) AS attrs",
        "timestamp_seconds(id) AS updated_at",
    ),
    "stream_day_counts_watermark": ("share_history", "timestamp_seconds(id) AS insert_time"),
}


@pytest.mark.parametrize("job", SMALL_FILES)
def test_many_small_files_make_one_batch(spark, tmp_path, monkeypatch, job):
    name, *columns = SMALL_FILES[job]
    spark.range(40).selectExpr(*columns).repartition(5).write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr(jobs, "run_dir", lambda *_: str(tmp_path / "run"))
    assert getattr(jobs, job)(spark, str(tmp_path)).count() > 0
    assert [f.name for f in (tmp_path / "run/checkpoint/sources/0").glob("[0-9]*")] == ["0"]


def test_small_files_share_a_batch(spark, tmp_path):
    rows = spark.range(60).select(F.col("id").alias("share_id"), (F.col("id") % 7).alias("user_id"))
    rows.repartition(6).write.parquet(str(tmp_path / "share_history.parquet"))
    stored = jobs.share_stream_load(spark, str(tmp_path))
    assert stored.groupBy("load_id").count().collect() == [(1, 180)]
