"""Jobs that build on stored targets: value index, cell history, wide rows, changes only, and migration."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellweave.operators.current import read_cells_as_of, read_latest_cells
from cellweave.plans import (
    bounded_files,
    cell_history,
    changes,
    journal,
    migration,
    point_reads,
    removals,
    value_index,
    wide_rows,
)
from cellweave.plans.loads import run_cell_load, run_load, run_loads
from cellweave.sinks.table import sink_sorted_files
from cellweave.sources.tables import read_cell_table
from cellweave.spec import LoadSpec
from tests.oracle import assert_same, duckdb_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (value_index.secondary_index_build, value_index.SECONDARY_INDEX_SQL),
        (cell_history.cell_history_intervals, cell_history.CELL_HISTORY_INTERVALS_SQL),
        (wide_rows.order_lines_wide_load, wide_rows.ORDER_LINES_WIDE_LOAD_SQL),
        (wide_rows.account_timeline_load, wide_rows.ACCOUNT_TIMELINE_LOAD_SQL),
        (wide_rows.customer_serving_rows_load, wide_rows.CUSTOMER_SERVING_ROWS_LOAD_SQL),
        (journal.current_cell_lineage, journal.CURRENT_CELL_LINEAGE_SQL),
        (migration.warehouse_migration, migration.WAREHOUSE_MIGRATION_SQL),
    ],
)
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_index_finds_the_rows_that_a_scan_finds(spark, sf001):
    stored = read_cell_table(spark, sf001)
    index = value_index.index_cells(stored, "city").cache()
    current = read_latest_cells(stored).where("qualifier = 'city' AND octet_length(value) > 0")
    assert index.count() == current.count()
    for row in current.select("value").distinct().limit(3).collect():
        found = {tuple(r) for r in value_index.rows_with_value(index, bytes(row["value"])).collect()}
        assert found == {tuple(r) for r in current.where(F.col("value") == F.lit(row["value"])).select("family", "rowkey").collect()}


def test_periods_give_what_a_read_as_of_any_time_gives(spark, sf0001):
    stored = read_cell_table(spark, sf0001)
    periods = cell_history.cell_periods(stored).cache()
    times = [r[0] for r in stored.select("ts").distinct().collect()]
    for at in {min(times) - 1, *times, max(times) + 1}:
        held = cell_history.periods_at(periods, at).select("rowkey", "family", "qualifier", "value")
        read = read_cells_as_of(stored, at).select("rowkey", "family", "qualifier", "value")
        assert held.exceptAll(read).isEmpty() and read.exceptAll(held).isEmpty()


def test_only_changes_are_written(spark, tmp_path):
    columns = "id INT, name STRING, at TIMESTAMP"
    first = spark.sql("SELECT * FROM VALUES (1, 'a', TIMESTAMP'2026-01-01'), (2, NULL, NULL), (2, 'b', NULL) t(id, name, at)")
    later = first.union(spark.createDataFrame([(1, "z", None)], columns)).union(
        spark.sql("SELECT 2, '', TIMESTAMP'2026-01-02'")
    )

    def load(rows, load_id):
        spec = LoadSpec(source=None, namespace="changes_ns", table="cells", row_key="id", ts=load_id, load_id=load_id,
                        base_dir=str(tmp_path))
        cells = changes.load_changes(spark, changes.cells_by_newest_row(rows, spec, "at"), spec).cells
        return {(bytes(r["rowkey"]), r["qualifier"], bytes(r["value"])) for r in cells.collect()}

    assert len(load(first, 1)) == 8
    assert load(first, 2) == set()
    assert load(later, 3) == {(b"2", "name", b""), (b"2", "at", b"2026-01-02 00:00:00")}
    assert load(later, 4) == set()
    assert spark.table("changes_ns.cells").where("load_id = 1").count() == 8


def test_changes_are_found_in_one_exchange(spark, tmp_path):
    """Source rows and stored rows are moved once, as rows; neither their cells nor the changed ones move again."""
    spec = LoadSpec(source=None, namespace="one_exchange_ns", table="cells", row_key="id", ts=1, base_dir=str(tmp_path))
    rows = spark.range(50).selectExpr("id", "'a' AS name", "id AS ts")
    with_changes = rows.selectExpr("id", "IF(id = 7, 'b', name) AS name", "ts")
    stored = changes.load_changes(spark, changes.cells_by_newest_row(rows, spec, "ts"), spec).cells
    found = changes.changed_cells(changes.cells_by_newest_row(with_changes, spec, "ts"), stored, spec)
    assert [(bytes(r["rowkey"]), r["qualifier"], r["value"]) for r in found.collect()] == [(b"7", "name", "b")]
    plan = found._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[2]
    assert plan.count("Exchange") == 1 and "Exchange rangepartitioning(rowkey" in plan


def test_removed_rows_can_come_back(spark, tmp_path):
    def spec(load_id):
        return LoadSpec(source=None, namespace="removals_ns", table="cells", row_key="id", ts=load_id, load_id=load_id,
                        base_dir=str(tmp_path))

    def keys(cells):
        return sorted(int(r[0]) for r in cells.select(F.col("rowkey").cast("string")).distinct().collect())

    run_load(spark, spec(1), spark.range(6).union(spark.range(2)))
    files = sorted(spark.table("removals_ns.cells").where("load_id = 1").inputFiles())
    assert keys(removals.remove_vanished(spark, spark.range(4), spec(2)).cells) == [4, 5]
    stored = spark.table("removals_ns.cells")
    assert keys(removals.read_live_cells(stored)) == [0, 1, 2, 3] and keys(removals.read_live_cells(stored, 1)) == list(range(6))
    assert removals.remove_vanished(spark, spark.range(4), spec(3)).cells.count() == 0
    run_load(spark, spec(4), spark.range(5, 6))
    stored = spark.table("removals_ns.cells")
    assert keys(removals.read_live_cells(stored)) == [0, 1, 2, 3, 5]
    assert sorted(stored.where("load_id = 1").inputFiles()) == files


def test_vanished_rows_are_found_by_versions_alone(spark, tmp_path):
    def spec(load_id):
        return LoadSpec(source=None, namespace="versions_ns", table="cells", row_key="id", ts=load_id, load_id=load_id,
                        base_dir=str(tmp_path))

    run_load(spark, spec(1), spark.range(6))
    removals.remove_vanished(spark, spark.range(4), spec(2))
    run_load(spark, spec(3), spark.range(5, 6))
    stored = spark.table("versions_ns.cells")
    live = removals.read_live_cells(stored).select("rowkey", "family").distinct()
    assert sorted(removals.live_rows(stored).collect()) == sorted(live.collect()) and live.count() == 5
    keys = removals.vanished_keys(stored, spark.range(3), spec(4))
    assert sorted(bytes(r["rowkey"]) for r in keys.collect()) == [b"3", b"5"]
    scans = [line for line in keys._jdf.queryExecution().executedPlan().toString().splitlines() if "ReadSchema" in line]
    assert scans and not any("value:" in line for line in scans)


def test_one_row_is_split_over_files(spark, tmp_path):
    cells = spark.range(20_000).select(
        F.lit("all").alias("rowkey"), F.lit("c").alias("family"), F.format_string("%05d", "id").alias("qualifier"),
        F.lit(1).cast("bigint").alias("ts"), F.lit("v").alias("value"),
    )
    spec = LoadSpec(source=None, namespace="split_ns", table="cells", row_key=None, num_files=4, base_dir=str(tmp_path))
    stored = run_cell_load(spark, cells, spec).cells
    files = stored.groupBy(F.input_file_name()).agg(F.min("qualifier").alias("first"), F.max("qualifier").alias("last"))
    ranges = sorted((r["first"], r["last"]) for r in files.collect())
    assert len(ranges) == 4 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert run_cell_load(spark, cells, spec).skipped


def test_number_of_files_follows_the_input(spark, tmp_path):
    settings = {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    files = []
    for number, rows in enumerate((1_000, 100_000, 400_000)):
        path = str(tmp_path / f"rows-{number}")
        spark.range(rows).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")).write.parquet(path)
        spec = LoadSpec(source=f"parquet.`{path}`", namespace="size_ns", table=f"cells_{number}", row_key="id",
                        range_bytes=1 << 18, base_dir=str(tmp_path))
        before = {name: spark.conf.get(name) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            files.append(run_load(spark, spec).cells.select(F.input_file_name()).distinct().count())
        finally:
            for name, value in before.items():
                spark.conf.set(name, value)
    assert files[0] < files[1] < files[2] and files[2] > 8


def test_failed_loads_leave_no_table_and_stop_no_other(spark, tmp_path):
    def load(number, key):
        spec = LoadSpec(source=None, namespace="many_ns", table=f"cells_{number}", row_key=key, base_dir=str(tmp_path))
        return run_load(spark, spec, spark.range(3))

    broken = "raise_error('made up for the test')"
    done = list(run_loads(spark, [lambda n=n: load(n, broken if n == 1 else "id") for n in range(5)], at_once=3))
    assert [isinstance(each, Exception) for each in done] == [False, True, False, False, False]
    assert [spark.catalog.tableExists(f"many_ns.cells_{n}") for n in range(5)] == [True, False, True, True, True]
    assert [each.rows for n, each in enumerate(done) if n != 1] == [3] * 4


def rows_scanned(df) -> int:
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return plan.collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def test_point_reads_skip_row_groups(spark, tmp_path):
    # Every file spans nearly all keys, so only the filters tell which file holds one.
    cells = spark.range(200_000).repartition(10, "id").select(
        F.sha2(F.col("id").cast("string"), 256).cast("binary").alias("rowkey"), F.lit("c").alias("family"),
        F.lit("q").alias("qualifier"), F.lit(1).cast("bigint").alias("ts"), F.lit(b"v").alias("value"),
    )
    key = cells.first()["rowkey"]
    scanned = []
    for filters in (False, True):
        path = sink_sorted_files(cells, str(tmp_path / str(filters)), filters)
        stored = spark.read.parquet(path).where(point_reads.any_of(F.col("rowkey"), [key, bytearray(b"none")]))
        scanned.append(rows_scanned(stored))
        assert stored.count() == 1
    assert scanned[1] <= scanned[0] / 5


@pytest.mark.parametrize("most", [0, 500])
def test_rows_by_key(spark, sf0001, monkeypatch, most):
    monkeypatch.setattr(point_reads, "MOST_IN_SCAN", most)
    stored = read_cell_table(spark, sf0001)
    some = [bytes(r[0]) for r in stored.select("rowkey").distinct().orderBy("rowkey").limit(5).collect()]
    keys = spark.createDataFrame([(key + end,) for key in some for end in (b"", b"\x00")] + [(some[0],), (None,)], "rowkey BINARY")
    found = point_reads.look_up_rows(stored, keys).collect()
    assert {bytes(r["rowkey"]) for r in found if not r["found"]} == {key + b"\x00" for key in some}
    current = read_latest_cells(stored).where(F.col("rowkey").isin([bytearray(key) for key in some])).collect()
    assert {(bytes(r["rowkey"]), r["family"], r["qualifier"], r["ts"], bytes(r["value"])) for r in found if r["found"]} == {
        (bytes(r["rowkey"]), r["family"], r["qualifier"], r["ts"], bytes(r["value"])) for r in current
    }


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd_dir"])
def test_files_keep_their_size(spark, request, which):
    folder = request.getfixturevalue(which)
    files = bounded_files.size_bounded_cell_files(spark, folder).orderBy("file_no").collect()
    sizes = "strlen(CAST(user_id AS VARCHAR)) + strlen(CAST(share_id AS VARCHAR)) + strlen(coalesce(name, ''))"
    rows, total = duckdb_rows(folder, f"SELECT count(*), sum({sizes}) FROM share_history")[0]
    by_key = dict(duckdb_rows(folder, f"SELECT CAST(user_id AS VARCHAR), sum({sizes}) FROM share_history GROUP BY 1"))
    assert [f["file_no"] for f in files] == list(range(len(files))) and len(files) <= 256
    assert (sum(f["cells"] for f in files), sum(f["bytes"] for f in files)) == (rows, total)
    assert all(f["bytes"] * 64 <= 2 * total or f["cells"] == 1 for f in files)
    for one, following in zip(files, files[1:]):
        assert one["last_rowkey"] <= following["first_rowkey"]
        assert one["last_rowkey"] < following["first_rowkey"] or by_key[one["last_rowkey"]] * 64 > total
