"""Reads and reports over a stored cell table (``rowkey, family, qualifier, ts, value, load_id``).

Every job takes ``folder`` holding ``cell_store.parquet``.  The current state
of a cell is its newest version: greatest ``ts``, then greatest ``load_id``,
then greatest value in unsigned byte order (see :mod:`cellweave.operators.current`).
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellweave.functions.json import is_json_container
from cellweave.operators.current import (
    CELL_KEY,
    read_cell_versions,
    read_cells_as_of,
    read_latest_cells,
    read_latest_cells_for_keys,
    read_rows,
)
from cellweave.operators.ordering import with_global_position, with_running_total
from cellweave.session import run_dir
from cellweave.sources.tables import read_cell_table

STORED_OUT = ["rowkey", "family", "qualifier", "ts", "value", "load_id"]


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_cell_table(spark, folder)


def cell_store_current_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Newest version of every cell, so repeated loads read as an upsert."""
    return read_latest_cells(_cells(spark, folder)).select(*STORED_OUT)


CURRENT_ROW_COLUMNS = {
    "name": "string",
    "city": "string",
    "age": "bigint",
    "level": "bigint",
    "score": "double",
    "last_seen": "timestamp",
}


def read_current_rows(stored: DataFrame, qualifiers: dict[str, str], family: str = "c") -> DataFrame:
    """Current state of one family as one row per key, a typed column per qualifier."""
    return read_rows(stored, qualifiers, family)


def cell_store_current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Current family-``c`` state read back as typed rows keyed by the hex of the row key."""
    rows = read_current_rows(_cells(spark, folder), CURRENT_ROW_COLUMNS)
    return rows.select(F.hex("rowkey").alias("rowkey_hex"), *CURRENT_ROW_COLUMNS)


def cell_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three newest versions per cell, as a three-version store returns them."""
    return read_cell_versions(_cells(spark, folder), 3)


AS_OF_TS = 1_790_050_000_000


def cells_as_of(spark: SparkSession, folder: str, as_of_ts: int = AS_OF_TS) -> DataFrame:
    """The table as of a past version time: newest cell with ``ts <= as_of_ts``."""
    return read_cells_as_of(_cells(spark, folder), as_of_ts).select(*STORED_OUT)


def scan_key_range(stored: DataFrame, start: bytes, stop: bytes | None) -> DataFrame:
    """Current cells with ``start <= rowkey < stop`` in unsigned byte order.

    The bounds are plain comparisons on the key, so Parquet min/max statistics
    skip row groups of key-ordered files outside the range, and the filter runs
    before the version aggregation.
    """
    cond = F.col("rowkey") >= F.lit(bytearray(start))
    if stop is not None:
        cond = cond & (F.col("rowkey") < F.lit(bytearray(stop)))
    return read_latest_cells(stored.where(cond))


def prefix_stop(prefix: bytes) -> bytes | None:
    """The smallest key greater than every key starting with ``prefix`` (None: no bound)."""
    b = bytearray(prefix)
    while b and b[-1] == 0xFF:
        b.pop()
    if not b:
        return None
    b[-1] += 1
    return bytes(b)


RANGE_START = "80000".encode()
RANGE_STOP = "80001".encode()


def key_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Current cells in the half-open key range ['80000', '80001'), numbered in key order."""
    cells = scan_key_range(_cells(spark, folder), RANGE_START, RANGE_STOP)
    numbered = with_global_position(cells, ["rowkey", "family", "qualifier"])
    return numbered.select("position", "rowkey", "family", "qualifier", "ts", "value")


ACCOUNT_PREFIX = "90000000001_".encode()


def key_prefix_scan(spark: SparkSession, folder: str, prefix: bytes = ACCOUNT_PREFIX) -> DataFrame:
    """Current cells of the row keys starting with one account's prefix, as text."""
    cells = scan_key_range(_cells(spark, folder), prefix, prefix_stop(prefix))
    return cells.select(
        F.col("rowkey").cast("string").alias("rowkey"),
        "family",
        "qualifier",
        "ts",
        F.col("value").cast("string").alias("value"),
    )


def hot_rowkeys_topk(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` row keys holding the most stored cells, with their qualifier and load counts.

    Cells are counted per key in one grouped aggregation (partial before the
    shuffle) and the top ``k`` is taken per partition and merged, never by
    sorting everything.  The ``k`` winners (at most ``k`` rows, whatever the
    table size) come back to the Spark driver, and the distinct qualifier and
    load counts are taken only for those keys: an ``IN`` filter that reaches
    the Parquet scan and skips row groups outside the keys.
    """
    cells = _cells(spark, folder)
    per_key = cells.groupBy("rowkey").agg(F.count(F.lit(1)).alias("cells"))
    winners = per_key.orderBy(F.col("cells").desc(), F.col("rowkey").asc()).limit(k).collect()
    top = spark.createDataFrame(winners, "rowkey BINARY, cells BIGINT")
    keys = [bytearray(r["rowkey"]) for r in winners]
    details = (
        cells.where(F.col("rowkey").isin(keys))
        .groupBy("rowkey")
        .agg(
            F.count_distinct("family", "qualifier").alias("qualifiers"),
            F.count_distinct("load_id").alias("loads"),
        )
    )
    w = Window.orderBy(F.col("cells").desc(), F.col("rowkey").asc())
    return top.join(details, "rowkey").select(
        F.row_number().over(w).cast("int").alias("rank"), "rowkey", "cells", "qualifiers", "loads"
    )


def approx_distinct_rowkeys_per_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per load: exact cell count and a HyperLogLog++ estimate of distinct row keys.

    Relative standard deviation 1%, so the estimate stays well inside 5%; the
    sketch is fixed-size per load and merges map-side.
    """
    return _cells(spark, folder).groupBy("load_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.approx_count_distinct("rowkey", 0.01).cast("double").alias("row_keys_estimate"),
    )


def rowkey_split_points(spark: SparkSession, folder: str, ranges: int = 16) -> DataFrame:
    """``ranges - 1`` row keys that cut the stored cells into ranges of about equal size.

    Cells are counted per key and each key learns how many cells lie before it
    (a distributed running total), which is the boundary a split at that key
    makes.  Split ``i`` aims at ``i * N / ranges`` cells below it and takes the
    nearest boundary: the key whose span holds the target, or the key after
    it.  Only key boundaries are candidates, so no row key spans two ranges.
    Where one key holds several targets, they take the nearest free boundaries
    around it, so there are always ``ranges - 1`` splits if there are enough keys.
    """
    per_key = _cells(spark, folder).groupBy("rowkey").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy("rowkey")
    if per_key.count() <= ranges:
        # Too few keys to fill every range: each key but the first starts a range.
        few = per_key.select("rowkey").where(F.col("rowkey") > per_key.agg(F.min("rowkey")).scalar())
        return few.select(F.row_number().over(w).cast("int").alias("split_index"), F.col("rowkey").alias("split_key"))
    placed = with_running_total(per_key, ["rowkey"], "n", "before")
    total = per_key.agg(F.sum("n")).first()[0]
    first_target = F.ceil(F.col("before") * ranges / total)
    last_target = F.ceil((F.col("before") + F.col("n")) * ranges / total) - 1
    # Each target lies in the span of exactly one key: its boundaries are that key's start and the next key's.
    spans = (
        placed.select(
            "before",
            "n",
            F.explode(
                F.when(
                    last_target >= first_target,
                    F.sequence(first_target.cast("int"), last_target.cast("int")),
                ).otherwise(F.array().cast("array<int>"))
            ).alias("split_index"),
        )
        .where((F.col("split_index") >= 1) & (F.col("split_index") < ranges))
        .select("split_index", F.col("before").alias("lo"), (F.col("before") + F.col("n")).alias("hi"))
        .collect()
    )
    boundaries = {edge for span in spans for edge in (span["lo"], span["hi"])}
    held = Counter(span["lo"] for span in spans)
    for low in (low for low, targets in held.items() if targets > 1):
        # A hot key: its targets need boundaries further off, one each at most.
        nearest = placed.where(F.col("before") < low).orderBy(F.desc("before")).limit(ranges)
        further = placed.where(F.col("before") > low).orderBy("before").limit(ranges)
        boundaries |= {row["before"] for row in nearest.union(further).select("before").collect()}
    targets = [number * total / ranges for number in range(1, ranges)]
    chosen = choose_boundaries(targets, sorted(edge for edge in boundaries if 0 < edge < total))
    picks = spark.createDataFrame(list(enumerate(chosen, 1)), "split_index INT, before BIGINT")
    return placed.join(picks, "before").select("split_index", F.col("rowkey").alias("split_key"))


def choose_boundaries(targets: list[float], boundaries: list[int]) -> list[int]:
    """One boundary per target, strictly increasing, with the least total distance.

    ``best[i]`` is the cheapest choice for the targets so far that uses none of the
    boundaries after the ``i``-th; there are a few hundred boundaries at most.
    """
    best: list[tuple[float, tuple[int, ...]]] = [(0.0, ())] * (len(boundaries) + 1)
    for target in targets:
        row: list[tuple[float, tuple[int, ...]]] = [(math.inf, ())]
        for place, boundary in enumerate(boundaries):
            cost, chosen = best[place]
            row.append(min(row[-1], (cost + abs(boundary - target), (*chosen, boundary))))
        best = row
    return list(best[-1][1])


def value_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per qualifier: cell count, approximate p50/p90/p99 value size and exact maximum.

    ``percentile_approx`` keeps a fixed-size sketch per group (relative error
    1/10000), returns values that occur in the data and merges map-side.
    """
    length = F.length("value")
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], 10000)
    return (
        _cells(spark, folder)
        .groupBy("family", "qualifier")
        .agg(F.count(F.lit(1)).alias("cells"), q.alias("_q"), F.max(length).alias("max_len"))
        .select(
            "family",
            "qualifier",
            "cells",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
            F.col("max_len").cast("long"),
        )
    )


def row_width_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many row keys hold 1, 2, ... current cells (distinct family and qualifier)."""
    cells = _cells(spark, folder).select(*CELL_KEY).distinct()
    widths = cells.groupBy("rowkey").agg(F.count(F.lit(1)).alias("width"))
    return widths.groupBy("width").agg(F.count(F.lit(1)).alias("row_keys")).select(
        F.col("width").cast("long"), "row_keys"
    )


def qualifier_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every (family, qualifier): keys using it, empty current values, loads and version span."""
    stored = _cells(spark, folder)
    stats = stored.groupBy("family", "qualifier").agg(
        F.count_distinct("rowkey").alias("row_keys"),
        F.count_distinct("load_id").alias("loads"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    empty = (
        read_latest_cells(stored)
        .groupBy("family", "qualifier")
        .agg(F.sum(F.when(F.length("value") == 0, 1).otherwise(0)).cast("long").alias("empty_current"))
    )
    return stats.join(empty, ["family", "qualifier"], "left").select(
        "family", "qualifier", "row_keys", F.coalesce("empty_current", F.lit(0)).alias("empty_current"),
        "loads", "first_ts", "last_ts",
    )


TYPE_CLASSES = ["empty", "boolean", "integer", "decimal", "timestamp", "json", "text"]

INTEGER_TEXT = r"\A-?[0-9]+\z"
DECIMAL_TEXT = r"\A-?[0-9]+\.[0-9]+\z|\A-?[0-9]+(\.[0-9]+)?[eE][-+]?[0-9]+\z"
TIMESTAMP_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def value_class(value_bytes) -> "F.Column":
    """The first type class a stored value fits (see ``TYPE_CLASSES``)."""
    text = value_bytes.cast("string")
    return (
        F.when(F.length(value_bytes) == 0, "empty")
        .when(~F.is_valid_utf8(text), "text")
        .when(text.isin("true", "false"), "boolean")
        .when(text.rlike(INTEGER_TEXT), "integer")
        .when(text.rlike(DECIMAL_TEXT), "decimal")
        .when(text.rlike(TIMESTAMP_TEXT), "timestamp")
        .when(is_json_container(text), "json")
        .otherwise("text")
    )


def qualifier_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count current values per type class for each qualifier and guess its type."""
    current = read_latest_cells(_cells(spark, folder)).select(
        "family", "qualifier", value_class(F.col("value")).alias("cls")
    )
    counts = current.groupBy("family", "qualifier").agg(
        *[F.sum(F.when(F.col("cls") == c, 1).otherwise(0)).cast("long").alias(c) for c in TYPE_CLASSES]
    )
    guessing = F.greatest(
        *[F.struct(F.col(c).alias("n"), F.lit(-i).alias("order"), F.lit(c).alias("cls")) for i, c in enumerate(TYPE_CLASSES) if c != "empty"]
    )
    return counts.select(
        "family",
        "qualifier",
        *TYPE_CLASSES,
        F.when(guessing["n"] > 0, guessing["cls"]).otherwise(F.lit("empty")).alias("guess"),
    )


def load_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per load: cells, distinct keys, qualifiers and families, version span and empty values.

    Cells are first reduced to one row per key, and to one per qualifier, so distinct
    counts don't multiply the cells that move.
    """
    stored = _cells(spark, folder)
    by_key = stored.groupBy("load_id", "rowkey").agg(
        F.count(F.lit(1)).alias("cells"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        F.count(F.when(F.length("value") == 0, 1)).alias("empty_values"),
    )
    by_load = by_key.groupBy("load_id").agg(
        F.sum("cells").alias("cells"),
        F.count("rowkey").alias("row_keys"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
        F.sum("empty_values").alias("empty_values"),
    )
    named = stored.select(F.col("load_id").alias("named_load"), "family", "qualifier").distinct()
    names = named.groupBy("named_load").agg(
        F.count(F.when(F.col("family").isNotNull(), F.col("qualifier"))).alias("qualifiers"),
        F.count_distinct("family").alias("families"),
    )
    return by_load.join(names, F.col("load_id").eqNullSafe(F.col("named_load"))).select(
        "load_id", "cells", "row_keys", "qualifiers", "families", "min_ts", "max_ts", "empty_values"
    )


def duplicate_cell_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cells that share key, qualifier, version and load yet differ in value."""
    groups = _cells(spark, folder).groupBy("rowkey", "family", "qualifier", "ts", "load_id").agg(
        F.count_distinct("value").alias("values"),
        F.count(F.lit(1)).alias("copies"),
        F.max("value").alias("winner"),
    )
    return groups.where(F.col("values") >= 2)


def _latest_load_id(stored: DataFrame):
    return stored.agg(F.max("load_id")).scalar()


def latest_load_touched_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Full current state of every row key the newest load wrote, older loads' cells included.

    Versions are resolved only for the touched keys: a bounded key set is
    broadcast and filters the cells first; a larger one is applied after the
    (partial, skew-safe) version aggregation.
    """
    stored = _cells(spark, folder)
    touched = stored.where(F.col("load_id") == _latest_load_id(stored)).select("rowkey").distinct()
    return read_latest_cells_for_keys(stored, touched, ["rowkey"]).select(*STORED_OUT)


def load_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Current cells the newest load added or changed, compared with the state before it.

    Only cells the newest load wrote can change, and they change exactly when
    its best version beats the earlier current one.  So the newest load's cells
    are reduced to their best version, the older cells' versions are resolved
    only for the keys it wrote (see ``read_latest_cells_for_keys``), and the two
    are left-joined.
    """
    stored = _cells(spark, folder)
    latest = _latest_load_id(stored)
    newest = read_latest_cells(stored.where(F.col("load_id") == latest))
    # Older cells of keys the newest load did not write cannot change.
    older = stored.where(F.col("load_id") < latest)
    before = read_latest_cells_for_keys(older, newest.select(*CELL_KEY), CELL_KEY).select(
        *CELL_KEY, F.struct("ts", "load_id", "value").alias("_old")
    )
    joined = newest.join(before, CELL_KEY, "left")
    wins = F.col("_old").isNull() | (F.struct("ts", "load_id", "value") > F.col("_old"))
    changed = F.col("_old").isNull() | (F.col("value") != F.col("_old.value"))
    return joined.where(wins & changed).select(
        *CELL_KEY,
        F.when(F.col("_old").isNull(), "added").otherwise("changed").alias("kind"),
        F.col("_old.value").alias("old_value"),
        F.col("value").alias("new_value"),
        F.col("ts").alias("new_ts"),
    )


def compaction_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Per (family, qualifier): what a major compaction would keep and what it would drop.

    ``stored_cells`` and ``stored_bytes`` count every stored cell (key and value
    bytes); ``current_cells`` and ``current_bytes`` count the newest version per
    cell, which compaction keeps; ``droppable_cells`` and ``droppable_bytes`` are
    the difference.  Both sides are grouped aggregations on the same small key,
    joined at the end.
    """
    stored = _cells(spark, folder)
    size = F.length("rowkey") + F.length("value")
    before = stored.groupBy("family", "qualifier").agg(
        F.count(F.lit(1)).alias("stored_cells"), F.sum(size).cast("long").alias("stored_bytes")
    )
    after = read_latest_cells(stored).groupBy("family", "qualifier").agg(
        F.count(F.lit(1)).alias("current_cells"), F.sum(size).cast("long").alias("current_bytes")
    )
    both = before.join(after, ["family", "qualifier"])
    return both.select(
        "family",
        "qualifier",
        "stored_cells",
        "current_cells",
        (F.col("stored_cells") - F.col("current_cells")).alias("droppable_cells"),
        "stored_bytes",
        "current_bytes",
        (F.col("stored_bytes") - F.col("current_bytes")).alias("droppable_bytes"),
    )


def load_key_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per load: first and last row key (hex), cells, and how many other loads overlap its range.

    A point read of a key must open every load whose range covers it, so the
    overlap count shows how far reads fan out before compaction.  Overlaps are
    counted with a sweep instead of pairing loads: with ``starts`` the number of
    loads whose first key is at most this load's last key, and ``ends`` the
    number whose last key is below this load's first key, the overlapping
    others are ``starts - ends - 1``.  Both counts are distributed running
    totals over the loads' end points.  The store is read once: the loads' ranges
    are written to the shared folder before the sweep.
    """
    ranges = run_dir(spark, "load_key_ranges")
    _cells(spark, folder).groupBy("load_id").agg(
        F.min("rowkey").alias("first_key"), F.max("rowkey").alias("last_key"), F.count(F.lit(1)).alias("cells")
    ).write.parquet(ranges)
    per_load = spark.read.parquet(ranges)
    # Events sort by key; at an equal key, the kind decides whether the point counts as before.
    starts = per_load.select(F.col("first_key").alias("k"), F.lit(0).alias("kind"), F.lit(1).alias("w"),
                             F.lit(None).cast("long").alias("q")).unionByName(
        per_load.select(F.col("last_key").alias("k"), F.lit(1).alias("kind"), F.lit(0).alias("w"),
                        F.col("load_id").alias("q")))
    ends = per_load.select(F.col("last_key").alias("k"), F.lit(1).alias("kind"), F.lit(1).alias("w"),
                           F.lit(None).cast("long").alias("q")).unionByName(
        per_load.select(F.col("first_key").alias("k"), F.lit(0).alias("kind"), F.lit(0).alias("w"),
                        F.col("load_id").alias("q")))
    started = (
        with_running_total(starts, ["k", "kind"], "w", "starts")
        .where(F.col("q").isNotNull())
        .select(F.col("q").alias("load_id"), "starts")
    )
    ended = (
        with_running_total(ends, ["k", "kind"], "w", "ends")
        .where(F.col("q").isNotNull())
        .select(F.col("q").alias("load_id"), "ends")
    )
    return per_load.join(started, "load_id").join(ended, "load_id").select(
        "load_id",
        F.hex("first_key").alias("first_key_hex"),
        F.hex("last_key").alias("last_key_hex"),
        "cells",
        (F.col("starts") - F.col("ends") - 1).cast("long").alias("overlapping_loads"),
    )


# DuckDB SQL stating what each report returns, used by the tests.

CURRENT_CELLS_SQL = """
SELECT rowkey, family, qualifier, ts, value, load_id FROM (
  SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier
                               ORDER BY ts DESC, load_id DESC, value DESC) AS rn
  FROM cell_store) WHERE rn = 1
"""

CELL_VERSIONS_SQL = """
SELECT rowkey, family, qualifier, CAST(version AS INTEGER) AS version, ts, value, load_id FROM (
  SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier
                               ORDER BY ts DESC, load_id DESC, value DESC) AS version
  FROM (SELECT DISTINCT rowkey, family, qualifier, ts, value, load_id FROM cell_store))
WHERE version <= 3
"""

CELLS_AS_OF_SQL = """
SELECT rowkey, family, qualifier, ts, value, load_id FROM (
  SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier
                               ORDER BY ts DESC, load_id DESC, value DESC) AS rn
  FROM cell_store WHERE ts <= 1790050000000) WHERE rn = 1
"""

KEY_RANGE_SCAN_SQL = """
SELECT row_number() OVER (ORDER BY rowkey, family, qualifier) AS position,
       rowkey, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier
                               ORDER BY ts DESC, load_id DESC, value DESC) AS rn
  FROM cell_store WHERE rowkey >= '80000'::BLOB AND rowkey < '80001'::BLOB) WHERE rn = 1
"""

KEY_PREFIX_SCAN_SQL = """
SELECT decode(rowkey) AS rowkey, family, qualifier, ts, decode(value) AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier
                               ORDER BY ts DESC, load_id DESC, value DESC) AS rn
  FROM cell_store
  WHERE substr(hex(rowkey), 1, 24) = hex('90000000001_'::BLOB)) WHERE rn = 1
"""

HOT_ROWKEYS_TOPK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cells DESC, rowkey) AS INTEGER) AS rank, * FROM (
  SELECT rowkey, count(*) AS cells, count(DISTINCT (family, qualifier)) AS qualifiers,
         count(DISTINCT load_id) AS loads
  FROM cell_store GROUP BY rowkey ORDER BY cells DESC, rowkey LIMIT 20)
"""

ROW_WIDTH_HISTOGRAM_SQL = """
SELECT width, count(*) AS row_keys FROM (
  SELECT rowkey, count(DISTINCT (family, qualifier)) AS width FROM cell_store GROUP BY rowkey)
GROUP BY width
"""

QUALIFIER_CATALOG_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier
                                 ORDER BY ts DESC, load_id DESC, value DESC) AS rn
    FROM cell_store) WHERE rn = 1)
SELECT s.family, s.qualifier, s.row_keys, coalesce(e.empty_current, 0) AS empty_current,
       s.loads, s.first_ts, s.last_ts
FROM (SELECT family, qualifier, count(DISTINCT rowkey) AS row_keys, count(DISTINCT load_id) AS loads,
             min(ts) AS first_ts, max(ts) AS last_ts FROM cell_store GROUP BY family, qualifier) s
LEFT JOIN (SELECT family, qualifier, sum(CASE WHEN octet_length(value) = 0 THEN 1 ELSE 0 END)::BIGINT
             AS empty_current FROM cur GROUP BY family, qualifier) e
  USING (family, qualifier)
"""

LOAD_CELL_COUNTS_SQL = """
SELECT load_id, count(*) AS cells, count(DISTINCT rowkey) AS row_keys,
       count(DISTINCT (family, qualifier)) AS qualifiers, count(DISTINCT family) AS families,
       min(ts) AS min_ts, max(ts) AS max_ts,
       sum(CASE WHEN octet_length(value) = 0 THEN 1 ELSE 0 END)::BIGINT AS empty_values
FROM cell_store GROUP BY load_id
"""

DUPLICATE_CELL_REPORT_SQL = """
SELECT rowkey, family, qualifier, ts, load_id, count(DISTINCT value) AS "values",
       count(*) AS copies, max(value) AS winner
FROM cell_store GROUP BY rowkey, family, qualifier, ts, load_id
HAVING count(DISTINCT value) >= 2
"""

LATEST_LOAD_TOUCHED_ROWS_SQL = """
SELECT rowkey, family, qualifier, ts, value, load_id FROM (
  SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier
                               ORDER BY ts DESC, load_id DESC, value DESC) AS rn
  FROM cell_store) c
WHERE rn = 1 AND rowkey IN (SELECT rowkey FROM cell_store
                            WHERE load_id = (SELECT max(load_id) FROM cell_store))
"""

LOAD_DIFF_SQL = """
WITH l AS (SELECT max(load_id) AS l FROM cell_store),
before AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier
                               ORDER BY ts DESC, load_id DESC, value DESC) AS rn
                 FROM cell_store WHERE load_id < (SELECT l FROM l)) WHERE rn = 1),
after AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier
                               ORDER BY ts DESC, load_id DESC, value DESC) AS rn
                 FROM cell_store) WHERE rn = 1)
SELECT a.rowkey, a.family, a.qualifier,
       CASE WHEN b.rowkey IS NULL THEN 'added' ELSE 'changed' END AS kind,
       b.value AS old_value, a.value AS new_value, a.ts AS new_ts
FROM after a LEFT JOIN before b USING (rowkey, family, qualifier)
WHERE b.rowkey IS NULL OR a.value <> b.value
"""

CURRENT_ROWS_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier
                                 ORDER BY ts DESC, load_id DESC, value DESC) AS rn
    FROM cell_store WHERE family = 'c'
      AND qualifier IN ('name', 'city', 'age', 'level', 'score', 'last_seen')) WHERE rn = 1)
SELECT hex(rowkey) AS rowkey_hex,
       max(CASE WHEN qualifier = 'name' THEN decode(value) END) AS name,
       max(CASE WHEN qualifier = 'city' THEN decode(value) END) AS city,
       max(CASE WHEN qualifier = 'age' AND regexp_full_match(decode(value), '-?[0-9]+')
                THEN TRY_CAST(decode(value) AS BIGINT) END) AS age,
       max(CASE WHEN qualifier = 'level' AND regexp_full_match(decode(value), '-?[0-9]+')
                THEN TRY_CAST(decode(value) AS BIGINT) END) AS level,
       max(CASE WHEN qualifier = 'score' THEN TRY_CAST(decode(value) AS DOUBLE) END) AS score,
       max(CASE WHEN qualifier = 'last_seen' THEN TRY_CAST(decode(value) AS TIMESTAMP) END) AS last_seen
FROM cur GROUP BY rowkey
"""

COMPACTION_SAVINGS_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier
                                 ORDER BY ts DESC, load_id DESC, value DESC) AS rn
    FROM cell_store) WHERE rn = 1),
b AS (SELECT family, qualifier, count(*) AS stored_cells,
             sum(octet_length(rowkey) + octet_length(value))::BIGINT AS stored_bytes
      FROM cell_store GROUP BY family, qualifier),
a AS (SELECT family, qualifier, count(*) AS current_cells,
             sum(octet_length(rowkey) + octet_length(value))::BIGINT AS current_bytes
      FROM cur GROUP BY family, qualifier)
SELECT family, qualifier, stored_cells, current_cells, stored_cells - current_cells AS droppable_cells,
       stored_bytes, current_bytes, stored_bytes - current_bytes AS droppable_bytes
FROM b JOIN a USING (family, qualifier)
"""

LOAD_KEY_RANGES_SQL = """
WITH l AS (SELECT load_id, min(rowkey) AS f, max(rowkey) AS t, count(*) AS cells FROM cell_store GROUP BY load_id)
SELECT a.load_id, hex(a.f) AS first_key_hex, hex(a.t) AS last_key_hex, a.cells,
       (SELECT count(*) FROM l b WHERE b.load_id <> a.load_id AND b.f <= a.t AND b.t >= a.f) AS overlapping_loads
FROM l a
"""

QUALIFIER_TYPE_PROFILE_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier
                                 ORDER BY ts DESC, load_id DESC, value DESC) AS rn
    FROM cell_store) WHERE rn = 1),
t AS (SELECT family, qualifier, value, try(decode(value)) AS txt FROM cur),
c AS (
  SELECT family, qualifier,
    CASE WHEN octet_length(value) = 0 THEN 'empty'
         WHEN txt IS NULL THEN 'text'
         WHEN txt IN ('true', 'false') THEN 'boolean'
         WHEN regexp_full_match(txt, '-?[0-9]+') THEN 'integer'
         WHEN regexp_full_match(txt, '-?[0-9]+\\.[0-9]+')
           OR regexp_full_match(txt, '-?[0-9]+(\\.[0-9]+)?[eE][-+]?[0-9]+') THEN 'decimal'
         WHEN regexp_full_match(txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?')
           THEN 'timestamp'
         WHEN (starts_with(txt, '{') OR starts_with(txt, '[')) AND json_valid(txt) THEN 'json'
         ELSE 'text' END AS cls
  FROM t),
n AS (
  SELECT family, qualifier,
    count(*) FILTER (WHERE cls = 'empty') AS "empty",
    count(*) FILTER (WHERE cls = 'boolean') AS "boolean",
    count(*) FILTER (WHERE cls = 'integer') AS "integer",
    count(*) FILTER (WHERE cls = 'decimal') AS "decimal",
    count(*) FILTER (WHERE cls = 'timestamp') AS "timestamp",
    count(*) FILTER (WHERE cls = 'json') AS "json",
    count(*) FILTER (WHERE cls = 'text') AS "text"
  FROM c GROUP BY family, qualifier)
SELECT *,
  CASE WHEN greatest("boolean", "integer", "decimal", "timestamp", "json", "text") = 0 THEN 'empty'
       WHEN "boolean" = greatest("boolean", "integer", "decimal", "timestamp", "json", "text") THEN 'boolean'
       WHEN "integer" = greatest("boolean", "integer", "decimal", "timestamp", "json", "text") THEN 'integer'
       WHEN "decimal" = greatest("boolean", "integer", "decimal", "timestamp", "json", "text") THEN 'decimal'
       WHEN "timestamp" = greatest("boolean", "integer", "decimal", "timestamp", "json", "text") THEN 'timestamp'
       WHEN "json" = greatest("boolean", "integer", "decimal", "timestamp", "json", "text") THEN 'json'
       ELSE 'text' END AS guess
FROM n
"""
