"""Load jobs: a source relation in, a new load of sorted cells in the target out.

The whole path is declared as one DataFrame plan::

    source -> increment filter -> row key -> key check
           -> range exchange on the key (rows, not cells, are moved)
           -> local sort of the rows by key
           -> values as text -> cells -> NULL as empty -> family and version
           -> bytes -> local sort -> Parquet files -> attach as one load

There is one shuffle per load (the range exchange, plus the sampling pass
that chooses its boundaries).  Scan, filter, key, unpivot and encoding fuse into
generated code on both sides of it.  The number of rows converted and of rows
dropped for a bad key are observed on the way, after the exchange so the
sampling pass does not count them twice.
"""

from __future__ import annotations

import dataclasses
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cellweave.operators.aggregates import observe_rows
from cellweave.operators.cells import (
    cells_from_map,
    cells_from_pairs,
    cells_null_as_empty,
    cells_stamp,
    cells_to_bytes,
    cells_unpivot,
)
from cellweave.operators.filters import filter_incr_equals, filter_incr_since
from cellweave.operators.keys import (
    ROWKEY,
    filter_valid_rowkey,
    rowkey_column,
    rowkey_expr,
    rowkey_hex,
)
from cellweave.operators.ordering import range_partition_rows, sort_cells
from cellweave.functions.hexkey import hex_key_reason
from cellweave.functions.text import quote_name
from cellweave.sinks.journal import log_event
from cellweave.sinks.table import (
    attach_files,
    create_target_table,
    is_attached,
    new_attempt_dir,
    sink_sorted_files,
    staging_dir,
    table_root,
)
from cellweave.sources.tables import input_bytes, scan_sql
from cellweave.spec import LoadSpec


@dataclasses.dataclass
class LoadResult:
    """What a load did: its table, load id, files, counts and the cells it stored."""

    table: str
    load_id: int
    staging_path: str | None
    rows: int | None
    bad_keys: int | None
    cells: DataFrame
    quarantine_path: str | None = None

    @property
    def skipped(self) -> bool:
        return self.staging_path is None


def select_increment(rows: DataFrame, spec: LoadSpec) -> DataFrame:
    """Apply the spec's increment: none for full, ``=`` for incr, ``>`` for since."""
    mode = spec.effective_mode
    if mode == "incr":
        return filter_incr_equals(rows, spec.incr_field, spec.incr_value)
    if mode == "since":
        return filter_incr_since(rows, spec.incr_field or "insert_time", spec.incr_value or None)
    return rows


def key_rows(rows: DataFrame, spec: LoadSpec) -> DataFrame:
    """Prepend the spec's row key to the source rows."""
    if spec.key_kind == "column":
        return rowkey_column(rows, spec.row_key)
    if spec.key_kind == "hex":
        return rowkey_hex(rows, spec.row_key)
    return rowkey_expr(rows, spec.row_key)


def rows_to_cells(keyed: DataFrame, spec: LoadSpec) -> DataFrame:
    """Cells of keyed rows as text: qualifier per column (or per pair), stamped."""
    if spec.pairs_column is not None:
        dtype = keyed.schema[spec.pairs_column].dataType
        if dtype.typeName() == "map":
            cells = cells_from_map(keyed, spec.pairs_column)
        else:
            cells = cells_from_pairs(keyed, spec.pairs_column)
    else:
        # A source column named like the key column is emitted once, as the key cell.
        own_key_column = spec.key_kind == "column" and spec.row_key == ROWKEY
        cells = cells_unpivot(keyed, key_cell=spec.key_kind == "concat" or own_key_column)
    cells = cells_null_as_empty(cells, spec.on_null)
    return cells_stamp(cells, spec.family, spec.ts)


def make_cells(rows: DataFrame, spec: LoadSpec) -> DataFrame:
    """Text cells ``(rowkey, family, qualifier, ts, value)`` of a source, not stored.

    The same conversion a load performs, without ordering or writing; bad keys
    are dropped (or fail the job) as the spec says.
    """
    keyed = filter_valid_rowkey(key_rows(select_increment(rows, spec), spec), _key_policy(spec))
    return rows_to_cells(keyed, spec)


def _key_policy(spec: LoadSpec) -> str:
    return "error" if spec.on_bad_key == "error" else "drop"


def source_rows(spark: SparkSession, spec: LoadSpec) -> DataFrame:
    return scan_sql(spark, spec.source)


def load_plan(rows: DataFrame, spec: LoadSpec) -> tuple[DataFrame, Observation]:
    """The stored, key-ordered cells a load writes, and the observation that counts its rows.

    The plan has one exchange: the keyed rows are range-partitioned by key
    before they become cells.  The observation (rows seen, rows with a bad
    key) is read after the plan has run.
    """
    keyed = key_rows(select_increment(rows, spec), spec)
    ranged = range_partition_rows(keyed, spec.num_files)
    bad = F.col(ROWKEY).isNull() | (F.length(ROWKEY) == 0)
    observed, obs = observe_rows(
        ranged,
        f"load_{spec.namespace}_{spec.table}_{spec.load_id}",
        F.coalesce(F.sum(F.when(bad, 1).otherwise(0)), F.lit(0)).alias("bad_keys"),
    )
    # Rows are far fewer than cells, and cells that come in key order are nearly sorted already.
    valid = filter_valid_rowkey(observed, _key_policy(spec)).sortWithinPartitions(ROWKEY)
    stored = cells_to_bytes(rows_to_cells(valid, spec))
    return sort_cells(stored, ranged=True), obs


FIRST_RANGES = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MERGED_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
#: More key ranges than this cost more in shuffle blocks than they gain.
MOST_RANGES = 100_000
#: Shuffled bytes of one key range.  As cells they take about thirty times as much, which a task should sort in memory.
MERGED_BYTES = 16 << 20


@contextmanager
def planned_ranges(spark: SparkSession, rows: DataFrame, spec: LoadSpec) -> Iterator[None]:
    """Within this block, range exchanges make key ranges whose cells a task can sort without spilling.

    They start with as many ranges as the input's size asks for.  Adaptive execution then merges neighbouring
    ranges up to a fixed size, so a small increment of a large source still gives few files.  Numbers
    that the session sets itself stay.
    """
    chosen = {}
    if spec.num_files is None and spark.conf.get(FIRST_RANGES, None) is None:
        wanted = min(-(-(input_bytes(rows) or 0) // spec.range_bytes), MOST_RANGES)
        if wanted > int(spark.conf.get("spark.sql.shuffle.partitions")):
            chosen[FIRST_RANGES] = str(wanted)
    if spec.num_files is None and spark.conf.get(MERGED_SIZE, None) is None:
        chosen[MERGED_SIZE] = str(MERGED_BYTES)
    for key, value in chosen.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in chosen:
            spark.conf.unset(key)


def stage_and_attach(
    spark: SparkSession,
    ordered: DataFrame,
    spec: LoadSpec,
    journal: str | None = None,
    spec_id: int = 0,
) -> str:
    """Write the load's files into a new attempt folder, then attach them; journal each step.

    The target is created just before the attach, so a load that fails leaves no table behind.
    """
    home = staging_dir(spec.base_dir, spec.namespace, spec.table, spec.load_id)

    def log(status: str, where: str, message: str | None = None) -> None:
        if journal is not None:
            log_event(spark, journal, spec, status, where, message, spec_id)

    log("started", home)
    try:
        attempt = new_attempt_dir(spec.base_dir, spec.namespace, spec.table, spec.load_id)
        path = sink_sorted_files(ordered, attempt, spec.key_filters)
        log("staged", path)
        qualified = create_target_table(spark, spec.base_dir, spec.namespace, spec.table)
        attach_files(spark, qualified, spec.load_id, path)
    except Exception as exc:
        log("failed", home, str(exc) or type(exc).__name__)
        raise
    log("attached", path)
    return path


def run_load(
    spark: SparkSession,
    spec: LoadSpec,
    rows: DataFrame | None = None,
    journal: str | None = None,
    spec_id: int = 0,
) -> LoadResult:
    """Load ``rows`` (or the spec's source) into the target as load ``spec.load_id``.

    The spec is validated before anything is read.  The target is created if
    absent.  An already attached load is skipped.  Nothing is ever truncated:
    rows deleted at the source stay in earlier loads.  Without a fixed ``ts``
    the version is the Spark driver's clock, read once.  With ``journal`` (a
    folder) every step is logged there, so a restart can resume the load.
    """
    spec.validate(needs_source=rows is None)
    if spec.base_dir is None:
        raise ValueError("a load needs base_dir")
    if spec.ts is None:
        spec = dataclasses.replace(spec, ts=int(time.time() * 1000))
    if rows is None:
        rows = source_rows(spark, spec)
    qualified = spec.qualified_table
    path = None
    counts = {}
    if not is_attached(spark, qualified, spec.load_id):
        ordered, obs = load_plan(rows, spec)
        with planned_ranges(spark, rows, spec):
            path = stage_and_attach(spark, ordered, spec, journal, spec_id)
        counts = obs.get
    converted = None
    if counts:
        converted = int(counts["rows"]) - int(counts["bad_keys"])
    quarantined = None
    if spec.on_bad_key == "quarantine" and counts and int(counts["bad_keys"]) > 0:
        quarantined = write_quarantine(rows, spec)
    cells = spark.table(qualified).where(F.col("load_id") == F.lit(int(spec.load_id)))
    return LoadResult(
        table=qualified,
        load_id=spec.load_id,
        staging_path=path,
        rows=converted,
        bad_keys=int(counts["bad_keys"]) if counts else None,
        cells=cells,
        quarantine_path=quarantined,
    )


def run_cell_load(
    spark: SparkSession, cells: DataFrame, spec: LoadSpec, journal: str | None = None, ranged: bool = False
) -> LoadResult:
    """Store ready cells ``(rowkey, family, qualifier, ts, value)``, as text or bytes, as load ``spec.load_id``.

    For loads whose cells don't come one by one from source rows; of the spec only the target, load id
    and number of files count.  Files split at any cell, not only between rows, so
    one row that holds a large part of all cells is spread over several files.  Cells that already lie in key
    ranges (``ranged``) are only sorted where they are.
    """
    dataclasses.replace(spec, source="cells", row_key="rowkey").validate()
    path = None
    if not is_attached(spark, spec.qualified_table, spec.load_id):
        order = "rowkey", "family", "qualifier"
        stored = cells_to_bytes(cells)
        if not ranged:
            stored = stored.repartitionByRange(*([spec.num_files] if spec.num_files else []), *order)
        spec = dataclasses.replace(spec, ts=spec.ts or int(time.time() * 1000))
        with planned_ranges(spark, cells, spec):
            path = stage_and_attach(spark, sort_cells(stored, ranged=True), spec, journal)
    stored = spark.table(spec.qualified_table).where(F.col("load_id") == F.lit(int(spec.load_id)))
    return LoadResult(spec.qualified_table, spec.load_id, path, rows=None, bad_keys=None, cells=stored)


def run_loads(
    spark: SparkSession, loads: Iterable[Callable[[], LoadResult]], at_once: int = 4
) -> Iterator[LoadResult | Exception]:
    """Run many loads, ``at_once`` at a time; yields each result, or the error that ended it, in their order.

    Several loads in one application keep executors busy while one of them writes its last
    files.  A failed load does not stop the others.  Every load needs a load id of its own.
    """

    def attempt(load: Callable[[], LoadResult]) -> LoadResult | Exception:
        try:
            return load()
        except Exception as error:
            return error

    with ThreadPoolExecutor(at_once) as pool:
        yield from pool.map(inheritable_thread_target(spark)(attempt), loads)


def bad_key_reason(keyed: DataFrame, spec: LoadSpec):
    """Why a keyed row cannot be loaded, or NULL when its key is usable."""
    if spec.key_kind == "hex":
        return hex_key_reason(F.col(quote_name(spec.row_key)))
    return F.when(F.col(ROWKEY).isNull(), F.lit("null")).when(F.length(ROWKEY) == 0, F.lit("empty"))


def write_quarantine(rows: DataFrame, spec: LoadSpec) -> str:
    """Write the rows of this load whose key is unusable, with the reason, beside the load.

    They go to ``<base>/<namespace>/<table>/quarantine/load_id=<n>/attempt-<id>``
    as Parquet: every source column plus ``reason``.  Only rows that failed the
    key check are read back out of the source, in a separate pass.
    """
    keyed = key_rows(select_increment(rows, spec), spec)
    reason = bad_key_reason(keyed, spec)
    bad = keyed.where(reason.isNotNull()).select(reason.alias("reason"), *[
        F.col(quote_name(c)) for c in keyed.columns if c != ROWKEY
    ])
    path = (
        f"{table_root(spec.base_dir, spec.namespace, spec.table)}/quarantine/load_id={int(spec.load_id)}"
        f"/attempt-{uuid.uuid4().hex[:12]}"
    )
    bad.write.mode("errorifexists").parquet(path)
    return path


def load_full(spark: SparkSession, spec: LoadSpec, rows: DataFrame | None = None) -> LoadResult:
    """Load every row of the source as one load; the spec's mode must be full."""
    if spec.effective_mode != "full":
        raise ValueError(f"a full load needs mode 'full', not {spec.mode!r}")
    return run_load(spark, spec, rows)


def load_incremental(spark: SparkSession, spec: LoadSpec, rows: DataFrame | None = None) -> LoadResult:
    """Load one increment (``incr`` or ``since``) on top of the existing target as a new load."""
    if spec.effective_mode not in ("incr", "since"):
        raise ValueError(f"an incremental load needs mode 'incr' or 'since', not {spec.mode!r}")
    return run_load(spark, spec, rows)
