"""Exports of cells as files: tab-separated text for people, sorted Parquet for loads.

Text exports keep every value exact (tabs, line breaks, edge spaces, empty
values) and are read back to prove it.  File order follows the store: rows
are range-partitioned by key, so each file holds its own key range, and sorted
within each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.operators.cells import cells_to_bytes
from cellweave.operators.ordering import range_partition_rows
from cellweave.plans.cell_sql import SHARE_COLUMNS, cells_sql
from cellweave.plans.loads import key_rows, planned_ranges, rows_to_cells
from cellweave.plans.table_loads import FIXED_TS, sandbox
from cellweave.operators.keys import filter_valid_rowkey
from cellweave.sinks.table import new_attempt_dir, sink_sorted_files
from cellweave.sinks.text import read_text_cells, sink_text
from cellweave.session import run_dir
from cellweave.sources.tables import read_cell_table, read_parquet_table
from cellweave.spec import LoadSpec

STORED_TEXT_SCHEMA = "rowkey_hex STRING, family STRING, qualifier STRING, ts BIGINT, value STRING, load_id BIGINT"
CELL_TEXT_SCHEMA = "rowkey STRING, family STRING, qualifier STRING, ts BIGINT, value STRING"


def cell_store_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored cell as a tab-separated line (key in hex), written and read back.

    Files hold ascending ranges of the whole cell order, so a key with very many
    cells or versions continues in the next file.
    """
    cell_order = ["rowkey", "family", "qualifier", F.col("ts").desc(), "load_id"]
    ordered = read_cell_table(spark, folder).repartitionByRange(*cell_order).sortWithinPartitions(*cell_order)
    lines = ordered.select(
        F.hex("rowkey").alias("rowkey_hex"),
        "family",
        "qualifier",
        "ts",
        F.col("value").cast("string").alias("value"),
        "load_id",
    )
    path = sink_text(lines, run_dir(spark, "cell_store_text_export"))
    return read_text_cells(spark, path, STORED_TEXT_SCHEMA)


def share_text_spec() -> LoadSpec:
    return LoadSpec(
        source="share_history", namespace="export", table="share_cells", row_key="share_id",
        ts=FIXED_TS,
    )


def share_cells_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Share cells keyed by ``share_id`` as tab-separated lines, qualifier order within each key.

    Rows (not cells) are range-partitioned by key before the unpivot, so
    each row moves once and a key's cells stay together in one file.  The files are
    compressed with gzip, as each cell repeats its key, names and version.
    """
    spec = share_text_spec()
    rows = read_parquet_table(spark, folder, "share_history")
    keyed = filter_valid_rowkey(key_rows(rows, spec))
    cells = rows_to_cells(range_partition_rows(keyed), spec).sortWithinPartitions("rowkey", "qualifier")
    with planned_ranges(spark, rows, spec):
        path = sink_text(cells, run_dir(spark, "share_cells_text_export"), compression="gzip")
    return read_text_cells(spark, path, CELL_TEXT_SCHEMA)


def stage_sorted_cells(rows: DataFrame, spec: LoadSpec) -> str:
    """Write a load's cells as key-ordered Parquet files into a new attempt folder of its staging dir.

    Files hold disjoint, ascending key ranges, sorted inside.  An earlier
    attempt's folder is superseded by the new one and left for clean-up.
    """
    keyed = filter_valid_rowkey(key_rows(rows, spec))
    cells = cells_to_bytes(rows_to_cells(range_partition_rows(keyed, spec.num_files), spec))
    ordered = cells.sortWithinPartitions("rowkey", "family", "qualifier", F.col("ts").desc())
    with planned_ranges(rows.sparkSession, rows, spec):
        return sink_sorted_files(
            ordered, new_attempt_dir(spec.base_dir, spec.namespace, spec.table, spec.load_id)
        )


def sorted_cell_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage share cells twice (a retried attempt) and return the newest attempt's files in order.

    Each output row is one stored cell with the file it lies in and its row
    index there; keys ascend within a file and file key ranges do not overlap.
    """
    namespace, base = sandbox(spark, "mart", "sorted_cell_files")
    spec = LoadSpec(
        source="share_history", namespace=namespace, table="share_cells",
        row_key="user_id,'_',share_id", ts=FIXED_TS, load_id=1, base_dir=base,
    )
    rows = read_parquet_table(spark, folder, "share_history")
    stage_sorted_cells(rows, spec)
    path = stage_sorted_cells(rows, spec)
    files = spark.read.parquet(path)
    return files.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.row_index").alias("row_index"),
        "rowkey", "family", "qualifier", "ts", "value",
    )


# DuckDB SQL stating what the share export reads back, used by the tests.

SHARE_CELLS_TEXT_EXPORT_SQL = cells_sql("share_history", SHARE_COLUMNS, "CAST(share_id AS VARCHAR)")
