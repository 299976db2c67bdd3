"""Reads and reports over the stored cell table, checked against DuckDB SQL."""

from __future__ import annotations

import pytest

from cellweave.plans import store_reads as S
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (S.cell_store_current_cells, S.CURRENT_CELLS_SQL),
    (S.cell_versions, S.CELL_VERSIONS_SQL),
    (S.cells_as_of, S.CELLS_AS_OF_SQL),
    (S.key_range_scan, S.KEY_RANGE_SCAN_SQL),
    (S.key_prefix_scan, S.KEY_PREFIX_SCAN_SQL),
    (S.hot_rowkeys_topk, S.HOT_ROWKEYS_TOPK_SQL),
    (S.row_width_histogram, S.ROW_WIDTH_HISTOGRAM_SQL),
    (S.qualifier_catalog, S.QUALIFIER_CATALOG_SQL),
    (S.load_cell_counts, S.LOAD_CELL_COUNTS_SQL),
    (S.duplicate_cell_report, S.DUPLICATE_CELL_REPORT_SQL),
    (S.latest_load_touched_rows, S.LATEST_LOAD_TOUCHED_ROWS_SQL),
    (S.load_diff, S.LOAD_DIFF_SQL),
    (S.cell_store_current_rows, S.CURRENT_ROWS_SQL),
    (S.compaction_savings, S.COMPACTION_SAVINGS_SQL),
    (S.load_key_ranges, S.LOAD_KEY_RANGES_SQL),
    (S.qualifier_type_profile, S.QUALIFIER_TYPE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_distinct_estimate_within_bound(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = dict(duckdb_rows(folder, "SELECT load_id, count(DISTINCT rowkey) FROM cell_store GROUP BY 1"))
    for r in S.approx_distinct_rowkeys_per_load(spark, folder).collect():
        assert abs(r["row_keys_estimate"] - exact[r["load_id"]]) <= 0.05 * exact[r["load_id"]]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_value_length_quantiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    lengths = {}
    for fam, q, n in duckdb_rows(folder, "SELECT family, qualifier, octet_length(value) FROM cell_store"):
        lengths.setdefault((fam, q), []).append(n)
    for r in S.value_length_quantiles(spark, folder).collect():
        ls = lengths[(r["family"], r["qualifier"])]
        assert r["cells"] == len(ls) and r["max_len"] == max(ls)
        for qv, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            L = r[col]
            assert L in ls
            assert sum(x <= L for x in ls) >= qv * len(ls) - 0.01 * len(ls)
            assert sum(x < L for x in ls) <= qv * len(ls) + 0.01 * len(ls)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_split_points_balance(spark, request, which):
    folder = request.getfixturevalue(which)
    keys = sorted(bytes(r[0]) for r in duckdb_rows(folder, "SELECT rowkey FROM cell_store"))
    n = len(keys)
    splits = S.rowkey_split_points(spark, folder).orderBy("split_index").collect()
    got = [bytes(r["split_key"]) for r in splits]
    assert got == sorted(set(got)) and len(got) == 15
    assert [r["split_index"] for r in splits] == list(range(1, 16))
    for i, k in enumerate(got, start=1):
        below = sum(1 for x in keys if x < k)
        assert abs(below - i * n / 16) <= 0.02 * n


def _value_class(raw: bytes) -> str:
    import json
    import re

    if len(raw) == 0:
        return "empty"
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "text"
    if text in ("true", "false"):
        return "boolean"
    if re.fullmatch(r"-?[0-9]+", text):
        return "integer"
    if re.fullmatch(r"-?[0-9]+\.[0-9]+", text) or re.fullmatch(r"-?[0-9]+(\.[0-9]+)?[eE][-+]?[0-9]+", text):
        return "decimal"
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?", text):
        return "timestamp"
    if text[:1] in ("{", "["):
        try:
            json.loads(text)
            return "json"
        except ValueError:
            pass
    return "text"


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_type_profile_brute_force(spark, request, which):
    import collections

    folder = request.getfixturevalue(which)
    current = duckdb_rows(folder, S.CURRENT_CELLS_SQL)
    counts = collections.defaultdict(collections.Counter)
    for rowkey, family, qualifier, ts, value, load_id in current:
        counts[(family, qualifier)][_value_class(bytes(value))] += 1
    got = {(r["family"], r["qualifier"]): r for r in S.qualifier_type_profile(spark, folder).collect()}
    assert set(got) == set(counts)
    for key, c in counts.items():
        row = got[key]
        assert {k: row[k] for k in S.TYPE_CLASSES} == {k: c.get(k, 0) for k in S.TYPE_CLASSES}
        ranked = [k for k in S.TYPE_CLASSES if k != "empty" and c.get(k, 0) > 0]
        want = max(ranked, key=lambda k: (c[k], -S.TYPE_CLASSES.index(k))) if ranked else "empty"
        assert row["guess"] == want


def test_split_points_with_few_keys(spark, tmp_path):
    from cellweave.operators.cells import STORED_SCHEMA

    # A small stored table made up for the test: four keys, one of them hot.
    rows = [(k.encode(), "c", "q", 1, b"v", 1) for k, n in (("a", 1), ("b", 50), ("c", 2), ("d", 3)) for _ in range(n)]
    spark.createDataFrame(rows, STORED_SCHEMA).write.parquet(str(tmp_path / "cell_store.parquet"))
    got = [(r["split_index"], bytes(r["split_key"])) for r in S.rowkey_split_points(spark, str(tmp_path)).orderBy("split_index").collect()]
    assert got == [(1, b"b"), (2, b"c"), (3, b"d")]


def test_split_points_around_a_hot_key(spark, tmp_path):
    from cellweave.operators.cells import STORED_SCHEMA

    # A stored table made up for the test: 400 small keys and one key holding a third of the cells.
    rows = [(f"k{i:04d}".encode(), "c", "q", 1, b"v", 1) for i in range(400) for _ in range(2)]
    rows += [(b"k0200x", "c", "q", 1, b"v", 1)] * 400
    spark.createDataFrame(rows, STORED_SCHEMA).write.parquet(str(tmp_path / "cell_store.parquet"))
    keys = sorted(bytes(r[0]) for r in rows)
    n = len(keys)
    hot_lo = sum(1 for k in keys if k < b"k0200x")
    hot_hi = hot_lo + 400
    got = [(r["split_index"], bytes(r["split_key"])) for r in S.rowkey_split_points(spark, str(tmp_path)).orderBy("split_index").collect()]
    assert [i for i, _ in got] == list(range(1, 16))
    assert [k for _, k in got] == sorted({k for _, k in got})
    # Five targets fall inside the hot key; they take the nearest boundaries on its two sides.
    inside = [i for i, _ in got if hot_lo < i * n / 16 < hot_hi]
    for i, k in got:
        below = sum(1 for x in keys if x < k)
        if i in inside:
            assert min(abs(below - hot_lo), abs(below - hot_hi)) <= 2 * len(inside)
        else:
            assert abs(below - i * n / 16) <= 0.02 * n
