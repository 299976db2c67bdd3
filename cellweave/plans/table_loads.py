"""Load jobs over the source tables: each writes a load into a target table and returns its cells.

Every job works in its own new folder under the session's shared checkpoint
directory and in its own catalog database (``<namespace>_<run id>``), so runs
never see each other's tables.  The returned cells are read back from the
target table, not from the plan that wrote them.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.operators.cells import cells_from_bytes
from cellweave.operators.current import read_latest_cells
from cellweave.operators.ordering import partition_cells_by_row, sorted_partitions
from cellweave.plans.cell_sql import (
    DOCUMENTS_COLUMNS,
    EVENTS_COLUMNS,
    LINEITEM_COLUMNS,
    SHARE_COLUMNS,
    cells_sql,
    newest_per_cell_sql,
)
from cellweave.plans.loads import LoadResult, run_load
from cellweave.session import run_dir, run_suffix
from cellweave.sources.tables import read_parquet_table, scan_view
from cellweave.spec import LoadSpec

FIXED_TS = 1_700_000_000_000
SHARE_KEY = "user_id,'_',share_id"


def sandbox(spark: SparkSession, namespace: str, purpose: str) -> tuple[str, str]:
    """A per-run catalog database name and base folder for one job."""
    return f"{namespace}_{run_suffix()}", run_dir(spark, purpose)


def load_into_new_target(
    spark: SparkSession, rows: DataFrame, spec: LoadSpec, purpose: str
) -> LoadResult:
    namespace, base = sandbox(spark, spec.namespace, purpose)
    return run_load(spark, dataclasses.replace(spec, namespace=namespace, base_dir=base), rows)


def load_after_earlier(
    spark: SparkSession,
    rows: DataFrame,
    earlier: LoadSpec,
    spec: LoadSpec,
    purpose: str,
    earlier_rows: DataFrame | None = None,
) -> LoadResult:
    """Load ``spec`` into a target that already holds the ``earlier`` load, of ``earlier_rows`` if given."""
    namespace, base = sandbox(spark, spec.namespace, purpose)
    first = rows if earlier_rows is None else earlier_rows
    run_load(spark, dataclasses.replace(earlier, namespace=namespace, base_dir=base), first)
    return run_load(spark, dataclasses.replace(spec, namespace=namespace, base_dir=base), rows)


#: The day already loaded when a share increment arrives.
EARLIER_DAY = "20261114"


def _share(spark: SparkSession, folder: str) -> DataFrame:
    return scan_view(read_parquet_table(spark, folder, "share_history"), "share_history")


def share_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """All share rows as one load of cells keyed ``<user_id>_<share_id>`` into ``mart.share_cells``."""
    spec = LoadSpec(
        source="share_history", namespace="mart", table="share_cells", row_key=SHARE_KEY,
        ts=FIXED_TS, load_id=1,
    )
    return load_into_new_target(spark, _share(spark, folder), spec, "share_full_load").cells


def share_incremental_load_day(spark: SparkSession, folder: str, day: str = "20261115") -> DataFrame:
    """One day's increment (``dt = day``, the text converted to dt's type) as load 2, next to an earlier day."""
    spec = LoadSpec(
        source="share_history", namespace="mart", table="share_cells", row_key=SHARE_KEY,
        mode="incr", incr_field="dt", incr_value=day, ts=FIXED_TS, load_id=2,
    )
    earlier = dataclasses.replace(spec, incr_value=EARLIER_DAY, load_id=1)
    return load_after_earlier(spark, _share(spark, folder), earlier, spec, "share_incremental_load_day").cells


SINCE_CUTOFF = "2026-12-01 00:00:00"


def share_incremental_load_since(spark: SparkSession, folder: str, cutoff: str = SINCE_CUTOFF) -> DataFrame:
    """Rows that landed strictly after ``cutoff`` (UTC) as load 3; late rows of older days included."""
    spec = LoadSpec(
        source="share_history", namespace="mart", table="share_cells", row_key=SHARE_KEY,
        mode="since", incr_field="insert_time", incr_value=cutoff, ts=FIXED_TS, load_id=3,
    )
    earlier = dataclasses.replace(spec, mode="incr", incr_field="dt", incr_value=EARLIER_DAY, load_id=2)
    return load_after_earlier(spark, _share(spark, folder), earlier, spec, "share_incremental_load_since").cells


def lineitem_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """The whole lineitem table keyed ``<l_orderkey>_<l_linenumber>``; repeated keys keep all cells."""
    rows = read_parquet_table(spark, folder, "lineitem")
    spec = LoadSpec(
        source="lineitem", namespace="tpch", table="lineitem_cells",
        row_key="l_orderkey,'_',l_linenumber", ts=FIXED_TS, load_id=1,
    )
    return load_into_new_target(spark, rows, spec, "lineitem_full_load").cells


def lineitem_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """After a full lineitem load, the target's newest cell per key and qualifier, as text.

    All versions of the load tie, so the greatest value wins per qualifier;
    values of one key can then come from different source rows that share it.
    """
    rows = read_parquet_table(spark, folder, "lineitem")
    spec = LoadSpec(
        source="lineitem", namespace="tpch", table="lineitem_cells",
        row_key="l_orderkey,'_',l_linenumber", ts=FIXED_TS, load_id=1,
    )
    result = load_into_new_target(spark, rows, spec, "lineitem_current_state")
    current = read_latest_cells(partition_cells_by_row(spark.table(result.table), sorted_partitions(rows)))
    return cells_from_bytes(current).select("rowkey", "family", "qualifier", "ts", "value")


EVENTS_CUTOFF = dt.datetime(2024, 1, 25)


def events_since_load(spark: SparkSession, folder: str) -> DataFrame:
    """Events strictly after the cutoff, keyed by ``event_id`` itself, as load 2, next to those of the day before."""
    rows = read_parquet_table(spark, folder, "events")
    spec = LoadSpec(
        source="events", namespace="app", table="event_cells", row_key="event_id", key_kind="column",
        mode="since", incr_field="ts", incr_value=EVENTS_CUTOFF.isoformat(sep=" "), ts=FIXED_TS, load_id=2,
    )
    day_before = (EVENTS_CUTOFF - dt.timedelta(days=1)).isoformat(sep=" ")
    earlier = dataclasses.replace(spec, incr_value=day_before, load_id=1)
    until_cutoff = rows.where(F.col("ts") <= F.lit(spec.incr_value).cast(rows.schema["ts"].dataType))
    return load_after_earlier(spark, rows, earlier, spec, "events_since_load", until_cutoff).cells


def documents_text_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Documents keyed by ``doc_id`` with their text stored byte-exact as UTF-8, as load 1."""
    rows = read_parquet_table(spark, folder, "documents")
    spec = LoadSpec(
        source="documents", namespace="content", table="document_cells", row_key="doc_id",
        key_kind="column", ts=FIXED_TS, load_id=1,
    )
    return load_into_new_target(spark, rows, spec, "documents_text_cells").cells


# DuckDB SQL stating what each load stores, used by the tests.

SHARE_KEY_SQL = "CAST(user_id AS VARCHAR) || '_' || CAST(share_id AS VARCHAR)"
SHARE_FULL_LOAD_SQL = cells_sql("share_history", SHARE_COLUMNS, SHARE_KEY_SQL, load_id=1)
SHARE_INCREMENTAL_LOAD_DAY_SQL = cells_sql("share_history", SHARE_COLUMNS, SHARE_KEY_SQL, where="dt = 20261115",
                                           load_id=2)
SHARE_INCREMENTAL_LOAD_SINCE_SQL = cells_sql(
    "share_history", SHARE_COLUMNS, SHARE_KEY_SQL,
    where="insert_time > TIMESTAMPTZ '2026-12-01 00:00:00+00'", load_id=3,
)
LINEITEM_KEY_SQL = "CAST(l_orderkey AS VARCHAR) || '_' || CAST(l_linenumber AS VARCHAR)"
LINEITEM_FULL_LOAD_SQL = cells_sql("lineitem", LINEITEM_COLUMNS, LINEITEM_KEY_SQL, load_id=1)
LINEITEM_CURRENT_STATE_SQL = newest_per_cell_sql(cells_sql("lineitem", LINEITEM_COLUMNS, LINEITEM_KEY_SQL))
EVENTS_SINCE_LOAD_SQL = cells_sql(
    "events", EVENTS_COLUMNS, "CAST(event_id AS VARCHAR)", key_cell=False,
    where="ts > TIMESTAMP '2024-01-25 00:00:00'", load_id=2,
)
DOCUMENTS_TEXT_CELLS_SQL = cells_sql("documents", DOCUMENTS_COLUMNS, "CAST(doc_id AS VARCHAR)", key_cell=False,
                                     load_id=1)
