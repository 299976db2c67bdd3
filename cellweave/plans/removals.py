"""Removal of rows that the source no longer has.

Loads only add cells, so a row deleted at the source would stay readable for ever.  A removal stores one marker for
each such row as a load of its own: from the marker's version on, readers no longer see the row's
older cells.  Files of earlier loads stay as they are, reads as of an earlier version still show the row, and
a later load of the same key makes it readable again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.operators.cells import cells_stamp
from cellweave.operators.current import read_latest_cells
from cellweave.operators.keys import ROWKEY, filter_valid_rowkey
from cellweave.plans.loads import LoadResult, key_rows, run_cell_load
from cellweave.spec import LoadSpec

#: Qualifier of the markers; no column name starts with a zero character.
REMOVED = "\0removed"


def read_live_cells(stored: DataFrame, as_of_ts: int | None = None) -> DataFrame:
    """The newest version of each cell, without rows removed at that version or later.

    With ``as_of_ts`` only cells and markers up to that version count.  Markers hold one row for each removal, so
    Spark can send them to the cells while they are few.
    """
    if as_of_ts is not None:
        stored = stored.where(F.col("ts") <= F.lit(int(as_of_ts)))
    marker = F.col("qualifier") == REMOVED
    removed = stored.where(marker).groupBy("rowkey", "family").agg(F.max("ts").alias("removed_at"))
    current = read_latest_cells(stored.where(~marker)).join(removed, ["rowkey", "family"], "left")
    return current.where(F.col("removed_at").isNull() | (F.col("ts") > F.col("removed_at"))).drop("removed_at")


def live_rows(stored: DataFrame) -> DataFrame:
    """The distinct ``rowkey, family`` of :func:`read_live_cells`, found by versions alone.

    A row is live if its newest cell is newer than its last removal.  No value is read or moved, and each
    map task reduces a row's cells to two numbers before the shuffle.
    """
    marker = F.col("qualifier") == REMOVED
    newest = F.max(F.when(~marker, F.col("ts"))).alias("newest")
    versions = stored.groupBy("rowkey", "family").agg(newest, F.max(F.when(marker, F.col("ts"))).alias("removed_at"))
    live = F.col("removed_at").isNull() | (F.col("newest") > F.col("removed_at"))
    return versions.where(F.col("newest").isNotNull() & live).select("rowkey", "family")


def vanished_keys(stored: DataFrame, rows: DataFrame, spec: LoadSpec) -> DataFrame:
    """The row keys that the target shows in the spec's family and no source row has."""
    held = live_rows(stored.where(F.col("family") == spec.family)).select("rowkey")
    present = filter_valid_rowkey(key_rows(rows, spec)).select(F.col(ROWKEY).cast("binary").alias("rowkey"))
    return held.join(present, "rowkey", "left_anti")


def remove_vanished(spark: SparkSession, rows: DataFrame, spec: LoadSpec) -> LoadResult:
    """Mark every row that ``rows``, the whole source, no longer has as removed from version ``spec.ts`` on.

    The markers are load ``spec.load_id``; rows already removed get no other one.
    """
    earlier = spark.table(spec.qualified_table).where(F.col("load_id") < F.lit(int(spec.load_id)))
    keys = vanished_keys(earlier, rows, spec)
    markers = keys.select(ROWKEY, F.lit(REMOVED).alias("qualifier"), F.lit("").alias("value"))
    return run_cell_load(spark, cells_stamp(markers, spec.family, spec.ts), spec)
