"""Operator-level behaviour on small tables built here, including odd rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cellweave.operators.cells import STORED_SCHEMA, cells_to_bytes
from cellweave.operators.current import read_cell_versions, read_latest_cells, read_rows, utc_timestamp_from_text
from cellweave.operators.filters import filter_incr_since
from cellweave.operators.keys import rowkey_concat
from cellweave.operators.ordering import sort_cells
from cellweave.plans.loads import make_cells, run_load
from cellweave.plans.store_reads import read_current_rows
from cellweave.sinks.text import read_text_cells, sink_text
from cellweave.sources.tables import scan_view
from cellweave.spec import LoadSpec

TS = 1_700_000_000_000


def spec(**kw) -> LoadSpec:
    base = dict(source="share_demo", namespace="ns", table="tgt", row_key="id,dt", ts=TS)
    base.update(kw)
    return LoadSpec(**base)


@pytest.fixture()
def demo(spark):
    # A three-row demo table made up for the test.
    df = spark.createDataFrame(
        [(1, "kalo", 20211101), (2, "mivel", 20211102), (3, "sutan", 20211101)], "id INT, name STRING, dt INT"
    )
    return scan_view(df, "share_demo")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_demo_full_load_cells(demo):
    cells = make_cells(demo, spec())
    got = rows_of(cells.select("rowkey", "qualifier", "value"))
    assert len(got) == 12
    assert ("120211101", "rowkey", "120211101") in got
    assert [q for k, q, _ in got if k == "220211102"] == ["dt", "id", "name", "rowkey"]
    assert set(r["family"] for r in cells.collect()) == {"c"}
    assert set(r["ts"] for r in cells.collect()) == {TS}


@pytest.mark.parametrize(
    "field,value,ids",
    [("dt", "20211101", {"1", "3"}), ("dt", "20211102", {"2"}), ("dt", "20211103", set()),
     ("name", "x' or '1'='1", set())],
)
def test_increment_equals(demo, field, value, ids):
    cells = make_cells(demo, spec(mode="incr", incr_field=field, incr_value=value))
    got = {r["value"] for r in cells.where(F.col("qualifier") == "id").collect()}
    assert got == ids
    assert cells.count() == 4 * len(ids)
    assert cells.columns == ["rowkey", "family", "qualifier", "ts", "value"]


def test_increment_value_must_convert(demo):
    with pytest.raises(ValueError):
        make_cells(demo, spec(mode="incr", incr_field="dt", incr_value="not-a-day"))
    with pytest.raises(ValueError):
        make_cells(demo, spec(mode="incr", incr_field="dt", incr_value=""))


def test_increment_filter_reaches_scan(spark):
    folder = tempfile.mkdtemp(prefix="pushdown-")
    path = os.path.join(folder, "t")
    spark.createDataFrame([(1, 20211101), (2, 20211102)], "id INT, dt INT").write.parquet(path)
    cells = make_cells(spark.read.parquet(path), spec(mode="incr", incr_field="dt", incr_value="20211102"))
    plan = cells._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,20211102)]" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_column_key_and_expressions(demo):
    by_id = make_cells(demo, spec(row_key="id", key_kind="column"))
    assert by_id.count() == 9
    assert by_id.where(F.col("qualifier") == "rowkey").count() == 0
    sep = make_cells(demo, spec(row_key="id,'_',dt")).orderBy("rowkey").first()
    assert sep["rowkey"] == "1_20211101"
    salted = make_cells(demo, spec(row_key="substr(md5(cast(id as string)),1,4),'_',id")).orderBy("rowkey")
    assert "c4ca_1" in {r["rowkey"] for r in salted.collect()}


def test_null_and_empty_values_and_keys(spark):
    # Odd rows made up for the test: NULL and empty values, blank, empty and NULL keys.
    df = spark.createDataFrame(
        [("a", "x"), ("b", None), ("c", ""), (" ", "y"), ("", "z"), (None, "w")], "k STRING, v STRING"
    )
    s = spec(row_key="k", key_kind="column")
    cells = make_cells(df, s)
    got = rows_of(cells.select("rowkey", "qualifier", "value"))
    assert len(got) == 8
    assert ("b", "v", "") in got and ("c", "v", "") in got and (" ", "k", " ") in got
    with pytest.raises(Exception):
        make_cells(df, spec(row_key="k", key_kind="column", on_null="error")).collect()
    with pytest.raises(Exception):
        make_cells(df, spec(row_key="k", key_kind="column", on_bad_key="error")).collect()


def test_order_and_collisions(spark):
    keys = ["é", "a", "2", "\U0001F600", "Z", "10", "～"]
    df = spark.createDataFrame([(k,) for k in keys], "k STRING")
    cells = sort_cells(cells_to_bytes(make_cells(df, spec(row_key="k", key_kind="column"))), num_files=3)
    ordered = [bytes(r["rowkey"]).decode() for r in cells.collect()]
    assert ordered == ["10", "2", "Z", "a", "é", "～", "\U0001F600"]
    pairs = spark.createDataFrame([(1, 23), (12, 3)], "a INT, b INT")
    glued = make_cells(pairs, spec(row_key="a,b"))
    assert glued.count() == 6 and {r["rowkey"] for r in glued.collect()} == {"123"}
    apart = make_cells(pairs, spec(row_key="a,'_',b"))
    assert {r["rowkey"] for r in apart.collect()} == {"1_23", "12_3"}
    names = spark.createDataFrame([("1", "a", "b", "c", "d", "e")], "k STRING, `Z` STRING, `a.b` STRING, qualifier STRING, ts STRING, value STRING")
    quals = [r["qualifier"] for r in make_cells(names, spec(row_key="k", key_kind="column")).collect()]
    assert quals == ["Z", "a.b", "k", "qualifier", "ts", "value"]


def test_rowkey_column_in_source_is_refused(spark):
    df = spark.createDataFrame([("1", "x")], "rowkey STRING, v STRING")
    with pytest.raises(ValueError):
        rowkey_concat(df, ["v"])
    assert make_cells(df, spec(row_key="rowkey", key_kind="column")).count() == 2


@pytest.mark.parametrize("as_text", [False, True])
def test_cutoff_boundary(spark, as_text):
    rows = [(1, "2021-11-01 23:59:59"), (2, "2021-11-02 00:00:00"), (3, "2021-11-02 00:00:01"),
            (4, "2021-11-03 08:00:00"), (5, None)]
    df = spark.createDataFrame(rows, "id INT, insert_time STRING")
    if not as_text:
        df = df.withColumn("insert_time", utc_timestamp_from_text(F.col("insert_time")))
    kept = {r["id"] for r in filter_incr_since(df, "insert_time", dt.date(2021, 11, 2)).collect()}
    assert kept == {3, 4}


def test_value_text_by_type(spark):
    row = spark.sql(
        """SELECT 'é' AS s, CAST(-7 AS BIGINT) AS l, true AS b, CAST(1e7 AS DOUBLE) AS d,
                  CAST(0 AS DECIMAL(20,10)) AS m, DATE'2021-11-01' AS dd,
                  make_timestamp(2021, 11, 1, 0, 0, 0.12, 'UTC') AS t, X'00FF' AS bin,
                  array(1, 2) AS arr, map('a', 1) AS mp, named_struct('x', 1, 'y', CAST(NULL AS STRING)) AS st,
                  '1' AS k"""
    )
    cells = {r["qualifier"]: r["value"] for r in make_cells(row, spec(row_key="k", key_kind="column")).collect()}
    assert cells == {
        "s": "é", "l": "-7", "b": "true", "d": "1.0E7", "m": "0.0000000000", "dd": "2021-11-01",
        "t": "2021-11-01 00:00:00.12", "bin": "00FF", "arr": "[1,2]", "mp": '{"a":1}',
        "st": '{"x":1,"y":null}', "k": "1",
    }
    stored = cells_to_bytes(make_cells(row, spec(row_key="k", key_kind="column")))
    assert {bytes(r["value"]) for r in stored.where(F.col("qualifier") == "s").collect()} == {b"\xc3\xa9"}


def test_hex_keys_and_maps(spark):
    df = spark.createDataFrame(
        [("00ff", {"b": "2", "a": "1"}), ("7F", {"a": "3"}), ("80", {"a": "4"}), ("ff", {}), ("fe", None),
         ("abc", {"a": "5"}), ("zz", {"a": "6"})],
        "k STRING, m MAP<STRING,STRING>",
    )
    cells = sort_cells(cells_to_bytes(make_cells(df, spec(row_key="k", key_kind="hex", pairs_column="m"))))
    got = [(bytes(r["rowkey"]).hex().upper(), r["qualifier"], bytes(r["value"]).decode()) for r in cells.collect()]
    assert got == [("00FF", "a", "1"), ("00FF", "b", "2"), ("7F", "a", "3"), ("80", "a", "4")]


def _stored(spark, rows):
    data = [(k.encode(), "c", q, ts, v.encode(), load) for load, k, q, ts, v in rows]
    return spark.createDataFrame(data, STORED_SCHEMA)


REPEATED_LOADS = [
    (1, "1", "name", 1000, "a"), (1, "1", "city", 1000, "x"), (1, "2", "name", 1000, "b"), (1, "3", "name", 1000, "c"),
    (2, "1", "name", 2000, "a2"), (2, "2", "name", 2000, ""), (2, "4", "name", 2000, "d1"), (2, "4", "name", 2000, "d2"),
    (3, "1", "name", 500, "old"), (3, "3", "name", 1000, "a-fix"),
]


def test_repeated_loads_read_as_upsert(spark):
    stored = _stored(spark, REPEATED_LOADS)
    current = read_latest_cells(stored)
    assert current.count() == 5
    rows = {bytes(r["rowkey"]).decode(): (r["name"], r["city"]) for r in read_current_rows(stored, {"name": "string", "city": "string"}).collect()}
    assert rows == {"1": ("a2", "x"), "2": ("", None), "3": ("a-fix", None), "4": ("d2", None)}
    texts = read_rows(current, {"name": "string", "city": "string"})
    assert texts.count() == 4
    versions = read_cell_versions(stored, 3).where(F.col("rowkey") == F.lit(b"1")).where(F.col("qualifier") == "name")
    assert [bytes(r["value"]).decode() for r in versions.orderBy("version").collect()] == ["a2", "a", "old"]


def test_load_attach_and_rerun(spark, demo):
    base = tempfile.mkdtemp(prefix="loads-")
    s = spec(namespace="fixture_ns", table="demo_cells", base_dir=base, load_id=1)
    first = run_load(spark, s, demo)
    assert first.rows == 3 and first.cells.count() == 12
    again = run_load(spark, s, demo)
    assert again.skipped and spark.table(first.table).count() == 12
    incr = run_load(spark, spec(namespace="fixture_ns", table="demo_cells", base_dir=base, load_id=2,
                                mode="incr", incr_field="dt", incr_value="20211102"), demo)
    assert incr.rows == 1
    assert spark.table(first.table).count() == 16
    assert sorted(r[0] for r in spark.table(first.table).select("load_id").distinct().collect()) == [1, 2]


@pytest.mark.parametrize(
    "kw",
    [dict(source=None), dict(namespace=""), dict(table=None), dict(row_key=""), dict(mode="FULL"), dict(mode="delta"),
     dict(mode="incr", incr_field="", incr_value="1"), dict(mode="incr", incr_field="dt", incr_value=None),
     dict(table="../x"), dict(namespace="a b")],
)
def test_invalid_specs_raise_before_writing(spark, demo, kw):
    base = tempfile.mkdtemp(prefix="invalid-")
    with pytest.raises(ValueError):
        run_load(spark, spec(base_dir=base, **kw))
    assert os.listdir(base) == []


def test_text_sink_keeps_values_exact(spark):
    # Awkward values made up for the test: tabs, quotes, line breaks, edge spaces, empty text.
    values = ["plain", "lone\rcr", "tab\there", 'say "hi"', "two\nlines", "cr\r\nlf", "  edges  ", "", "\\back"]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "rowkey STRING, value STRING")
    path = os.path.join(tempfile.mkdtemp(prefix="text-"), "out")
    sink_text(df, path)
    back = read_text_cells(spark, path, "rowkey STRING, value STRING")
    assert sorted((r["rowkey"], r["value"]) for r in back.collect()) == sorted((str(i), v) for i, v in enumerate(values))


def test_decimal_and_float_text(spark):
    df = spark.createDataFrame(
        [("1", decimal.Decimal("-12.5"), 0.0001, float("nan"))], "k STRING, a DECIMAL(18,4), s DOUBLE, n DOUBLE"
    )
    cells = {r["qualifier"]: r["value"] for r in make_cells(df, spec(row_key="k", key_kind="column")).collect()}
    assert cells["a"] == "-12.5000" and cells["s"] == "1.0E-4" and cells["n"] == "NaN"


def test_latest_cells_for_keys(spark):
    from cellweave.operators.current import read_latest_cells_for_keys

    stored = _stored(spark, REPEATED_LOADS)
    keys = spark.createDataFrame([(b"1",), (b"4",)], "rowkey BINARY")
    got = read_latest_cells_for_keys(stored, keys, ["rowkey"])
    rows = sorted((bytes(r["rowkey"]), r["qualifier"], bytes(r["value"])) for r in got.collect())
    assert rows == [(b"1", "city", b"x"), (b"1", "name", b"a2"), (b"4", "name", b"d2")]


def test_load_entry_points_check_mode(spark, demo):
    from cellweave.plans.loads import load_full, load_incremental

    base = tempfile.mkdtemp(prefix="modes-")
    with pytest.raises(ValueError):
        load_full(spark, spec(base_dir=base, mode="incr", incr_field="dt", incr_value="20211101"), demo)
    with pytest.raises(ValueError):
        load_incremental(spark, spec(base_dir=base), demo)
    done = load_incremental(spark, spec(namespace="modes_ns", base_dir=base, mode="incr", incr_field="dt",
                                        incr_value="20211101", load_id=5), demo)
    assert done.rows == 2 and done.cells.count() == 8


def test_text_and_count_operators(spark, demo):
    from cellweave.operators.aggregates import load_row_count
    from cellweave.operators.cells import values_to_text
    from cellweave.operators.keys import rowkey_expr
    from cellweave.operators.ordering import sort_qualifiers

    keyed = rowkey_expr(demo, "id,'_',dt")
    texts = values_to_text(keyed)
    assert [f.dataType.simpleString() for f in texts.schema.fields] == ["string"] * 4
    assert load_row_count(keyed).first()["rows"] == 3
    cells = sort_qualifiers(make_cells(demo, spec()).repartition(1))
    per_key = {}
    for r in cells.collect():
        per_key.setdefault(r["rowkey"], []).append(r["qualifier"])
    assert all(q == sorted(q) for q in per_key.values())


def test_load_plan_has_one_exchange_and_no_python(spark, sf001):
    from cellweave.plans.loads import load_plan
    from cellweave.sources.tables import read_parquet_table

    rows = read_parquet_table(spark, sf001, "share_history")
    ordered, _ = load_plan(rows, spec(row_key="user_id,'_',share_id", mode="incr", incr_field="dt",
                                      incr_value="20261115"))
    plan = ordered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "rangepartitioning(rowkey" in plan
    assert "EqualTo(dt,20261115)" in plan
    assert "Python" not in plan


def test_bad_keys_go_to_quarantine(spark):
    # Hex keys made up for the test: two usable, three not.
    df = spark.createDataFrame(
        [("00ff", {"a": "1"}), ("7F", {"a": "2"}), ("abc", {"a": "3"}), ("zz", {"a": "4"}), (None, {"a": "5"})],
        "k STRING, m MAP<STRING,STRING>",
    )
    base = tempfile.mkdtemp(prefix="quarantine-")
    done = run_load(spark, spec(namespace="quarantine_ns", table="hex_cells", row_key="k", key_kind="hex",
                                pairs_column="m", on_bad_key="quarantine", base_dir=base), df)
    assert done.rows == 2 and done.bad_keys == 3 and done.cells.count() == 2
    bad = {(r["k"], r["reason"]) for r in spark.read.parquet(done.quarantine_path).collect()}
    assert bad == {("abc", "odd_length"), ("zz", "not_hex"), (None, "null")}


def test_recovery_attaches_staged_and_restages_the_rest(spark, demo):
    import glob

    from cellweave.plans.loads import load_plan
    from cellweave.plans.recovery import recover_loads
    from cellweave.sinks.journal import log_event, read_journal
    from cellweave.sinks.table import create_target_table, new_attempt_dir, sink_sorted_files, staging_dir

    base = tempfile.mkdtemp(prefix="recover-")
    journal = os.path.join(base, "journal")
    specs = {
        1: spec(namespace="recover_ns", table="cells", base_dir=base, load_id=1),
        2: spec(namespace="recover_ns", table="cells", base_dir=base, load_id=2, mode="incr", incr_field="dt",
                incr_value="20211101"),
        3: spec(namespace="recover_ns", table="cells", base_dir=base, load_id=3, mode="incr", incr_field="dt",
                incr_value="20211102"),
    }
    # Load 1 completes; load 2 stops after staging; load 3 stops right after starting.
    run_load(spark, specs[1], demo, journal=journal)
    ordered, _ = load_plan(demo, specs[2])
    staged = sink_sorted_files(ordered, new_attempt_dir(base, "recover_ns", "cells", 2))
    log_event(spark, journal, specs[2], "started", staging_dir(base, "recover_ns", "cells", 2))
    log_event(spark, journal, specs[2], "staged", staged)
    log_event(spark, journal, specs[3], "started", staging_dir(base, "recover_ns", "cells", 3))
    table = create_target_table(spark, base, "recover_ns", "cells")
    assert spark.table(table).count() == 12
    files_before = sorted(glob.glob(os.path.join(staged, "*.parquet")))

    plan = recover_loads(spark, journal, lambda load_id: (specs[load_id], demo))
    actions = {r["load_id"]: r["action"] for r in plan.collect()}
    assert actions == {1: "none", 2: "attach", 3: "restage"}
    assert spark.table(table).count() == 12 + 8 + 4
    assert sorted(glob.glob(os.path.join(staged, "*.parquet"))) == files_before

    again = {r["load_id"]: r["action"] for r in recover_loads(spark, journal, lambda i: (specs[i], demo)).collect()}
    assert again == {1: "none", 2: "none", 3: "none"}
    assert spark.table(table).count() == 24
    statuses = {(r["load_id"], r["status"]) for r in read_journal(spark, journal).collect()}
    assert (3, "attached") in statuses and (2, "attached") in statuses
