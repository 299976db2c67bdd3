"""Each load step run alone over whole tables, checked against DuckDB SQL and for order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellweave.plans import steps
from cellweave.sources.tables import read_parquet_table
from tests.oracle import assert_same

CASES = [
    (steps.orders_catalog_scan, steps.ORDERS_CATALOG_SCAN_SQL),
    (steps.customer_view_scan, steps.CUSTOMER_VIEW_SCAN_SQL),
    (steps.supplier_path_scan, steps.SUPPLIER_PATH_SCAN_SQL),
    (steps.lineitem_first_lines, steps.LINEITEM_FIRST_LINES_SQL),
    (steps.lineitem_shipped_after, steps.LINEITEM_SHIPPED_AFTER_SQL),
    (steps.share_channel_keyed_rows, steps.SHARE_CHANNEL_KEYED_ROWS_SQL),
    (steps.customer_nation_keyed_rows, steps.CUSTOMER_NATION_KEYED_ROWS_SQL),
    (steps.lineitem_line_keyed_rows, steps.LINEITEM_LINE_KEYED_ROWS_SQL),
    (steps.part_keyed_rows, steps.PART_KEYED_ROWS_SQL),
    (steps.sparse_hex_keyed_rows, steps.SPARSE_HEX_KEYED_ROWS_SQL),
    (steps.lineitem_value_text, steps.LINEITEM_VALUE_TEXT_SQL),
    (steps.events_unpivoted_cells, steps.EVENTS_UNPIVOTED_CELLS_SQL),
    (steps.share_cells_null_as_empty, steps.SHARE_CELLS_NULL_AS_EMPTY_SQL),
    (steps.sparse_attribute_map_cells, steps.SPARSE_ATTRIBUTE_MAP_CELLS_SQL),
    (steps.orders_stamped_cells, steps.ORDERS_STAMPED_CELLS_SQL),
    (steps.customer_stored_cells, steps.CUSTOMER_STORED_CELLS_SQL),
    (steps.part_cells_by_qualifier, steps.PART_CELLS_BY_QUALIFIER_SQL),
    (steps.supplier_sorted_cells, steps.SUPPLIER_SORTED_CELLS_SQL),
    (steps.lineitem_load_row_count, steps.LINEITEM_LOAD_ROW_COUNT_SQL),
    (steps.customer_text_round_trip, steps.CUSTOMER_TEXT_ROUND_TRIP_SQL),
    (steps.part_staged_cells, steps.PART_STAGED_CELLS_SQL),
    (steps.supplier_table_cells, steps.SUPPLIER_TABLE_CELLS_SQL),
    (steps.customer_full_load, steps.CUSTOMER_FULL_LOAD_SQL),
    (steps.orders_urgent_load, steps.ORDERS_URGENT_LOAD_SQL),
    (steps.cell_store_newest_any_family, steps.CELL_STORE_NEWEST_ANY_FAMILY_SQL),
    (steps.customer_rows_read_back, steps.CUSTOMER_ROWS_READ_BACK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_step_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def _in_partition_order(df):
    """Rows with their partition and their position inside it, in the order Spark produced them."""
    return df.withColumn("_pid", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())


def test_qualifiers_ordered_within_each_row(spark, sf001):
    df = steps.part_cells_by_qualifier(spark, sf001)
    rows = _in_partition_order(df).select("_pid", "_pos", "rowkey", "qualifier").collect()
    by_part: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: r["_pos"]):
        by_part.setdefault(r["_pid"], []).append((r["rowkey"], r["qualifier"]))
    for cells in by_part.values():
        assert cells == sorted(cells)


def test_sorted_cells_are_ordered_and_ranges_disjoint(spark, sf001):
    df = steps.supplier_sorted_cells(spark, sf001)
    rows = _in_partition_order(df).select("_pid", "_pos", "rowkey", "family", "qualifier", "ts").collect()
    by_part: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: r["_pos"]):
        by_part.setdefault(r["_pid"], []).append((bytes(r["rowkey"]), r["family"], r["qualifier"], -r["ts"]))
    spans = []
    for cells in by_part.values():
        assert cells == sorted(cells)
        spans.append((cells[0][0], cells[-1][0]))
    spans.sort()
    for (_, hi), (lo, _) in zip(spans, spans[1:]):
        assert hi < lo


def test_map_cells_match_brute_force(spark, odd_dir):
    """Per source row: drop NULL names, keep each name's last entry, skip rows with unusable hex keys."""
    src = spark.read.parquet(f"{odd_dir}/sparse_rows.parquet").collect()
    want = []
    for r in src:
        key = r["hex_key"]
        if key is None or key == "" or len(key) % 2 or any(ch not in "0123456789abcdefABCDEF" for ch in key):
            continue
        last: dict[str, str | None] = {}
        for e in r["attrs"] or []:
            if e["name"] is not None:
                last.pop(e["name"], None)
                last[e["name"]] = e["value"]
        want += [(bytes.fromhex(key), n, v) for n, v in last.items()]
    got = [(bytes(r["rowkey"]), r["qualifier"], r["value"]) for r in steps.sparse_attribute_map_cells(spark, odd_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_rows_read_back_equal_the_source(spark, sf001):
    back = steps.customer_rows_read_back(spark, sf001).drop("rowkey")
    source = spark.read.parquet(f"{sf001}/customer.parquet")
    assert back.exceptAll(source).count() == 0
    assert source.dropDuplicates(["c_custkey"]).count() == back.count()


NARROW_STEPS = [
    steps.lineitem_first_lines,
    steps.lineitem_shipped_after,
    steps.share_channel_keyed_rows,
    steps.customer_nation_keyed_rows,
    steps.sparse_hex_keyed_rows,
    steps.lineitem_value_text,
    steps.events_unpivoted_cells,
    steps.share_cells_null_as_empty,
    steps.sparse_attribute_map_cells,
    steps.orders_stamped_cells,
    steps.customer_stored_cells,
    steps.part_cells_by_qualifier,
]


@pytest.mark.parametrize("job", NARROW_STEPS, ids=[j.__name__ for j in NARROW_STEPS])
def test_row_steps_do_not_shuffle_or_call_python(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_increment_filters_reach_the_scan(spark, sf001):
    equals = steps.lineitem_first_lines(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    since = steps.lineitem_shipped_after(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(l_linenumber,1)" in equals
    assert "GreaterThan(l_shipdate," in since


def test_keyed_rows_keep_every_column_and_read_only_those_chosen(spark, sf001):
    keyed = steps.share_channel_keyed_rows(spark, sf001)
    assert keyed.columns == ["rowkey", *read_parquet_table(spark, sf001, "share_history").columns]
    plan = keyed.select("rowkey", "dt")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<channel:string,dt:int>" in plan
