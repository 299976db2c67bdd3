"""Loads and cell conversions checked against brute-force Python renderings."""

from __future__ import annotations

import collections
import pathlib
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from cellweave.operators import ordering
from cellweave.plans import exports, table_loads
from tests.brute import java_double, value_text


def _source(folder, table):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rel = con.sql(f"SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return rel.columns, [str(t) for t in rel.types], rel.fetchall()


def _cells(folder, table, key, key_cell=True, keep=lambda r: True):
    """Expected text cells of a table: key function over a row dict, one cell per column."""
    cols, types, rows = _source(folder, table)
    out = collections.Counter()
    for row in rows:
        d = dict(zip(cols, row))
        if not keep(d):
            continue
        k = key(d)
        if k is None or k == "":
            continue
        for c, t in zip(cols, types):
            v = value_text(d[c], t)
            out[(k, c, "" if v is None else v)] += 1
        if key_cell:
            out[(k, "rowkey", k)] += 1
    return out


def _got(df, binary=False):
    if binary:
        df = df.select(F.col("rowkey").cast("string").alias("rowkey"), "qualifier", F.col("value").cast("string").alias("value"))
    return collections.Counter((r[0], r[1], r[2]) for r in df.select("rowkey", "qualifier", "value").collect())


def test_java_double_text():
    assert [java_double(x) for x in (1e7, 1e-4, 50.123, 0.001, 12345678.9, -2.5e-10, 100.0)] == [
        "1.0E7", "1.0E-4", "50.123", "0.001", "1.23456789E7", "-2.5E-10", "100.0",
    ]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_share_full_load_cells(spark, request, which):
    folder = request.getfixturevalue(which)
    df = table_loads.share_full_load(spark, folder)
    assert set(r[0] for r in df.select("family").distinct().collect()) == {"c"}
    assert {r[0] for r in df.select("load_id").distinct().collect()} == {1}
    want = _cells(folder, "share_history", lambda d: f"{d['user_id']}_{d['share_id']}")
    assert _got(df, binary=True) == want


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_incremental_day_and_since(spark, request, which):
    import datetime as dt

    folder = request.getfixturevalue(which)
    day = table_loads.share_incremental_load_day(spark, folder)
    assert _got(day, binary=True) == _cells(
        folder, "share_history", lambda d: f"{d['user_id']}_{d['share_id']}", keep=lambda d: d["dt"] == 20261115
    )
    cutoff = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    since = table_loads.share_incremental_load_since(spark, folder)
    assert _got(since, binary=True) == _cells(
        folder, "share_history", lambda d: f"{d['user_id']}_{d['share_id']}",
        keep=lambda d: d["insert_time"] is not None and d["insert_time"] > cutoff,
    )


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_lineitem_and_events(spark, request, which):
    import datetime as dt

    folder = request.getfixturevalue(which)

    def key(d):
        if d["l_orderkey"] is None or d["l_linenumber"] is None:
            return None
        return f"{d['l_orderkey']}_{d['l_linenumber']}"

    want = _cells(folder, "lineitem", key)
    assert _got(table_loads.lineitem_full_load(spark, folder), binary=True) == want
    best = {}
    for (k, q, v), _ in want.items():
        if (k, q) not in best or v.encode() > best[(k, q)].encode():
            best[(k, q)] = v
    got = {(r[0], r[2]): r[4] for r in table_loads.lineitem_current_state(spark, folder).collect()}
    assert got == best
    cutoff = dt.datetime(2024, 1, 25)
    events = _cells(
        folder, "events", lambda d: str(d["event_id"]), key_cell=False,
        keep=lambda d: d["ts"] is not None and d["ts"] > cutoff,
    )
    assert _got(table_loads.events_since_load(spark, folder), binary=True) == events


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_text_exports_round_trip(spark, request, which):
    folder = request.getfixturevalue(which)
    want = _cells(folder, "share_history", lambda d: str(d["share_id"]))
    assert _got(exports.share_cells_text_export(spark, folder)) == want
    con = duckdb.connect()
    stored = con.sql(
        f"SELECT hex(rowkey), family, qualifier, ts, value, load_id FROM read_parquet('{folder}/cell_store.parquet')"
    ).fetchall()
    want_lines = collections.Counter((a, b, c, d, bytes(e).decode("utf-8", "replace"), f) for a, b, c, d, e, f in stored)
    got_lines = collections.Counter(tuple(r) for r in exports.cell_store_text_export(spark, folder).collect())
    assert got_lines == want_lines


def test_sorted_files_do_not_overlap(spark, sf001):
    df = exports.sorted_cell_files(spark, sf001).collect()
    by_file = collections.defaultdict(list)
    for r in df:
        by_file[r["file_name"]].append((r["row_index"], bytes(r["rowkey"]), r["qualifier"]))
    spans = []
    for rows in by_file.values():
        rows.sort()
        keys = [(k, q) for _, k, q in rows]
        assert keys == sorted(keys)
        spans.append((keys[0][0], keys[-1][0]))
    spans.sort()
    for (a_lo, a_hi), (b_lo, b_hi) in zip(spans, spans[1:]):
        assert a_hi < b_lo
    assert len(df) == 13 * 13000


def test_current_state_sorts_no_cells_before_the_shuffle(spark, sf001, monkeypatch):
    monkeypatch.setattr(ordering, "SORTED_BYTES", 50_000)
    plan = table_loads.lineitem_current_state(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    above, exchange, below = plan.partition("Exchange hashpartitioning(rowkey#")
    assert "SortAggregate" in above and exchange and not {"Sort", "SortAggregate", "Exchange"} & set(re.findall(r"\w+", below))


def test_cells_of_a_row_meet_whatever_their_order(spark):
    cells = spark.range(3000).selectExpr(
        "CAST(CAST(id % 7 AS STRING) AS BINARY) AS rowkey", "IF(id % 2 = 0, 'a', 'b') AS family", "id DIV 1000 AS ts",
        "id % 3 AS load_id", "CAST(id % 5 AS STRING) AS qualifier", "CAST(CAST(id AS STRING) AS BINARY) AS value",
    )
    dealt = ordering.partition_cells_by_row(cells, 4)
    assert collections.Counter(dealt.collect()) == collections.Counter(cells.select(dealt.columns).collect())
    places = dealt.select("rowkey", F.spark_partition_id().alias("place")).distinct()
    assert places.count() == 7


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_every_increment_gives_the_full_load(spark, request, which):
    """One load per order status, each its own load id, stores the same cells as one full load
    of the rows that have a status; loading an increment again adds nothing."""
    import tempfile

    from cellweave.plans.loads import run_load
    from cellweave.sources.tables import read_parquet_table
    from cellweave.spec import LoadSpec

    folder = request.getfixturevalue(which)
    orders = read_parquet_table(spark, folder, "orders")
    base = tempfile.mkdtemp(prefix="increments-")
    incr_ns, full_ns = f"incr_{which}", f"full_{which}"
    common = dict(source="orders", row_key="o_custkey,'_',o_orderkey", ts=1_700_000_000_000, base_dir=base)
    statuses = sorted(r[0] for r in orders.select("o_orderstatus").distinct().collect() if r[0] is not None)
    assert len(statuses) > 1
    incr = None
    for i, status in enumerate(statuses, start=1):
        s = LoadSpec(namespace=incr_ns, table="orders_cells", load_id=i, mode="incr",
                     incr_field="o_orderstatus", incr_value=status, **common)
        incr = run_load(spark, s, orders)
        assert not incr.skipped
    again = run_load(spark, LoadSpec(namespace=incr_ns, table="orders_cells", load_id=1, mode="incr",
                                     incr_field="o_orderstatus", incr_value=statuses[0], **common), orders)
    assert again.skipped
    full = run_load(spark, LoadSpec(namespace=full_ns, table="orders_cells", load_id=1, **common),
                    orders.where(F.col("o_orderstatus").isNotNull()))
    assert not full.skipped
    cell = ["rowkey", "family", "qualifier", "ts", "value"]
    by_increment = spark.table(incr.table).select(*cell)
    at_once = spark.table(full.table).select(*cell)
    assert by_increment.count() == at_once.count() > 0
    assert by_increment.exceptAll(at_once).count() == 0
    assert at_once.exceptAll(by_increment).count() == 0
