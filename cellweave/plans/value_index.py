"""An index from values to row keys, so that stored rows are found by what they hold.

Each index cell's row key is a value, one zero byte and the key of a row that holds the value.  Rows with one value
therefore lie side by side in the index, and looking a value up reads one short key range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.operators.current import read_latest_cells
from cellweave.plans.loads import LoadResult, run_cell_load
from cellweave.plans.store_reads import CURRENT_CELLS_SQL
from cellweave.plans.table_loads import sandbox
from cellweave.sources.tables import read_cell_table
from cellweave.spec import LoadSpec

ZERO = bytearray(1)


def index_cells(stored: DataFrame, qualifier: str) -> DataFrame:
    """One index cell for each current, non-empty value of ``qualifier``; values count byte for byte.

    Only this qualifier's cells are read and reduced to their newest version, so values
    that a later load replaced, or emptied, are not in the index.
    """
    current = read_latest_cells(stored.where(F.col("qualifier") == qualifier)).where(F.octet_length("value") > 0)
    return current.select(
        F.concat("value", F.lit(ZERO), "rowkey").alias("rowkey"),
        "family",
        F.lit("rowkey").alias("qualifier"),
        "ts",
        F.col("rowkey").alias("value"),
    )


def build_index(spark: SparkSession, stored: DataFrame, qualifier: str, spec: LoadSpec) -> LoadResult:
    """Write the index of ``qualifier`` as the key-ordered load ``spec.load_id`` of its own table."""
    return run_cell_load(spark, index_cells(stored, qualifier), spec)


def rows_with_value(index: DataFrame, value: bytes) -> DataFrame:
    """``family, rowkey`` of the rows that held ``value`` when the index was built.

    The bounds reach the files as pushed filters.  A value that itself holds a zero byte can be
    the start of a longer one, so the exact length is checked too.
    """
    key, size = F.col("rowkey"), len(value) + 1
    in_range = (key >= F.lit(bytearray(value) + b"\x00")) & (key < F.lit(bytearray(value) + b"\x01"))
    exact = F.octet_length("rowkey") == F.octet_length("value") + size
    return index.where(in_range & exact).select("family", F.col("value").alias("rowkey"))


def secondary_index_build(spark: SparkSession, folder: str) -> DataFrame:
    """The index of all current city values of the stored table, read back from its files."""
    namespace, base = sandbox(spark, "mart", "secondary_index_build")
    spec = LoadSpec(source=None, namespace=namespace, table="rows_by_city", row_key=None, base_dir=base)
    return build_index(spark, read_cell_table(spark, folder), "city", spec).cells.drop("load_id")


SECONDARY_INDEX_SQL = f"""
SELECT value || '\\x00'::BLOB || rowkey AS rowkey, family, 'rowkey' AS qualifier, ts, rowkey AS value
FROM ({CURRENT_CELLS_SQL}) WHERE qualifier = 'city' AND octet_length(value) > 0
"""
