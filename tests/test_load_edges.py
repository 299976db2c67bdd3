"""Edges of the load path: session time zones, unusable keys, repeated names, strict JSON, streamed folders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from cellweave.operators.cells import last_entry_per_name
from cellweave.operators.filters import filter_incr_equals, filter_incr_since
from cellweave.operators.keys import ROWKEY, rowkey_expr
from cellweave.operators.ordering import range_partition_rows
from cellweave.plans import table_loads
from cellweave.plans.loads import make_cells
from cellweave.spec import LoadSpec
from cellweave.streaming.jobs import file_stream

ZONES = ["UTC", "America/Los_Angeles", "Asia/Tokyo"]


@pytest.fixture(params=ZONES)
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _instants(spark):
    """Rows at 2024-01-24 23:00, 2024-01-25 00:00 and 2024-01-25 10:00 UTC."""
    micros = [1706137200000000, 1706140800000000, 1706176800000000]
    return spark.createDataFrame([(m,) for m in micros], "m BIGINT").select("m", F.timestamp_micros("m").alias("t"))


def test_since_reads_text_as_utc(spark, zone):
    texts = ["2024-01-24 23:00:00", "2024-01-25 00:00:00", "2024-01-25 10:00:00", "2024-01-25", "no time", None,
             "2024-01-25T02:00:00+01:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = {r["t"] for r in filter_incr_since(rows, "t", "2024-01-25 00:00:00").collect()}
    assert got == {"2024-01-25 10:00:00", "2024-01-25T02:00:00+01:00"}


def test_since_compares_dates_as_utc_days(spark, zone):
    rows = spark.createDataFrame([(dt.date(2024, 1, day),) for day in (24, 25, 26)], "d DATE")
    assert [r["d"].day for r in filter_incr_since(rows, "d", "2024-01-25").collect()] == [26]


def test_equal_instant_and_its_key_text(spark, zone):
    rows = _instants(spark)
    assert [r["m"] for r in filter_incr_equals(rows, "t", "2024-01-25 00:00:00").collect()] == [1706140800000000]
    keys = [r[ROWKEY] for r in rowkey_expr(rows, "t,'_',m").orderBy("m").collect()]
    assert keys[1] == "2024-01-25 00:00:00_1706140800000000"


def test_since_without_a_value_starts_today(spark):
    midnight = dt.datetime.now(dt.timezone.utc).replace(hour=0, minute=0, second=0, microsecond=0)
    start = int(midnight.timestamp() * 1_000_000)
    rows = spark.createDataFrame([(start - 1,), (start,), (start + 1,)], "id BIGINT")
    rows = rows.withColumn("insert_time", F.timestamp_micros("id"))
    spec = LoadSpec(source="rows", namespace="n", table="t", row_key="id", mode="since").validate()
    keys = {r["rowkey"] for r in make_cells(rows, spec).collect()}
    assert keys == {str(start + 1)}


def test_rows_without_a_key_are_spread(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, F.col("id").cast("string")).alias(ROWKEY), "id")
    sizes = range_partition_rows(rows, 8).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 8 and max(r["count"] for r in sizes) < 2 * 20_000 / 8


def test_last_entry_per_name(spark):
    entries = [("b", "1"), ("a", "2"), (None, "3"), ("b", None), ("c", "4"), ("a", "5")]
    rows = spark.createDataFrame([(entries,), ([],), (None,)], "e ARRAY<STRUCT<name STRING, value STRING>>")
    got = [r[0] and [(e["name"], e["value"]) for e in r[0]] for r in rows.select(last_entry_per_name(F.col("e"))).collect()]
    assert got == [[("b", None), ("c", "4"), ("a", "5")], [], None]


@pytest.mark.parametrize("files", [1, 3])
def test_stream_reads_a_file_and_a_folder_of_parts(spark, tmp_path, files):
    rows = spark.range(30)
    rows.repartition(3).write.parquet(str(tmp_path / "parts"))
    if files == 1:
        rows.toPandas().to_parquet(tmp_path / "t.parquet")
    else:
        rows.repartition(files).write.parquet(str(tmp_path / "t.parquet"))
    stream = file_stream(spark, str(tmp_path), "t", rows.schema)
    name = f"streamed_{files}"
    query = stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table(name).count() == 30


def test_events_arrive_in_a_target_that_holds_rows(spark, sf0001):
    before = {row["namespace"] for row in spark.sql("SHOW DATABASES").collect()}
    table_loads.events_since_load(spark, sf0001)
    (new,) = {row["namespace"] for row in spark.sql("SHOW DATABASES").collect()} - before
    loads = {row["load_id"] for row in spark.table(f"{new}.event_cells").select("load_id").distinct().collect()}
    assert loads == {1, 2}
