"""Sorted cell files and the target table they are attached to.

The target of a load is a catalog table of stored cells, partitioned by
``load_id``.  A load never inserts rows into it.  Instead:

1. the load's cells are written as key-ordered Parquet files into a new
   attempt folder of the load's own staging directory
   (``<base>/<namespace>/<table>/staging/load_id=<n>/attempt-<id>``).  An
   earlier failed attempt's files are superseded, not deleted: they stay where
   they are until an operator removes them (see the staging clean-up report);
2. the folder is attached as partition ``load_id=<n>`` with
   ``ALTER TABLE ... ADD PARTITION ... LOCATION``.  Until then readers do not
   see the files; afterwards they see all of them at once.

A load whose partition is already attached is skipped, so a rerun changes
nothing and live data is never overwritten.  One writer per table is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cellweave.operators.cells import STORED_COLUMNS, STORED_SCHEMA
from cellweave.spec import NAME_RULE


def _check_name(what: str, name: str) -> None:
    if not name or not NAME_RULE.fullmatch(name):
        raise ValueError(f"{what} {name!r} may hold only letters, digits and '_'")


def table_root(base_dir: str, namespace: str, table: str) -> str:
    _check_name("namespace", namespace)
    _check_name("table", table)
    return f"{base_dir.rstrip('/')}/{namespace}/{table}"


def staging_dir(base_dir: str, namespace: str, table: str, load_id: int) -> str:
    """The load's own staging directory; attempts are folders inside it."""
    return f"{table_root(base_dir, namespace, table)}/staging/load_id={int(load_id)}"


def new_attempt_dir(base_dir: str, namespace: str, table: str, load_id: int) -> str:
    return f"{staging_dir(base_dir, namespace, table, load_id)}/attempt-{uuid.uuid4().hex[:12]}"


#: Parquet's own Bloom filters on row keys, of a size that fits the keys of each row group.
KEY_FILTERS = {"parquet.bloom.filter.enabled#rowkey": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def sink_sorted_files(sorted_cells: DataFrame, path: str, key_filters: bool = False) -> str:
    """Write already key-ordered stored cells to ``path`` as Snappy Parquet; return it.

    Each partition becomes one file, so files keep the partitions' disjoint key
    ranges and their internal order.  ``path`` must be new.  With ``key_filters`` reads of single row keys
    skip row groups without the key even where key ranges overlap, as they do between loads.
    """
    (
        sorted_cells.select(*[c for c in STORED_COLUMNS if c != "load_id"])
        .write.mode("errorifexists")
        .option("compression", "snappy")
        .options(**(KEY_FILTERS if key_filters else {}))
        .parquet(path)
    )
    return path


def create_target_table(spark: SparkSession, base_dir: str, namespace: str, table: str) -> str:
    """Create the target database and table if absent; return ``namespace.table``."""
    root = table_root(base_dir, namespace, table)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{table}` ({STORED_SCHEMA}) "
        f"USING parquet OPTIONS (compression 'snappy') PARTITIONED BY (load_id) "
        f"LOCATION '{root}/table'"
    )
    return f"{namespace}.{table}"


def is_attached(spark: SparkSession, qualified: str, load_id: int) -> bool:
    """Whether partition ``load_id`` is already part of the table (catalog metadata only)."""
    if not spark.catalog.tableExists(qualified):
        return False
    parts = spark.sql(f"SHOW PARTITIONS {qualified} PARTITION (load_id={int(load_id)})")
    return len(parts.take(1)) > 0


def attach_files(spark: SparkSession, qualified: str, load_id: int, path: str) -> None:
    """Make the files in ``path`` partition ``load_id`` of the table; a repeat does nothing."""
    spark.sql(
        f"ALTER TABLE {qualified} ADD IF NOT EXISTS PARTITION (load_id={int(load_id)}) "
        f"LOCATION '{path}'"
    )


def sink_table(
    sorted_cells: DataFrame,
    base_dir: str,
    namespace: str,
    table: str,
    load_id: int,
) -> tuple[str, str | None]:
    """Create the target if absent, stage the cells and attach them as one load.

    Returns ``(namespace.table, attempt folder)``; the folder is ``None`` when
    the load was already attached and nothing was written.
    """
    spark = sorted_cells.sparkSession
    qualified = create_target_table(spark, base_dir, namespace, table)
    if is_attached(spark, qualified, load_id):
        return qualified, None
    path = sink_sorted_files(sorted_cells, new_attempt_dir(base_dir, namespace, table, load_id))
    attach_files(spark, qualified, load_id, path)
    return qualified, path
