"""Each step of the load path run on its own over a whole table of a folder.

A load chains sources, increment filters, row keys, value text, cells,
stamps, byte encoding, ordering, sinks and reads.  The jobs here stop after
one of those steps and return what it produced, so a key design, a filter or
a rendering can be checked at full size before a real load, and so each step
has a job of its own that grows with its table.  Jobs that write (the sinks
and loads) work in a new folder under the session's shared directory and in
their own catalog database, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.operators.aggregates import load_row_count
from cellweave.operators.cells import (
    cells_from_map,
    cells_null_as_empty,
    cells_stamp,
    cells_to_bytes,
    cells_unpivot,
    last_entry_per_name,
    values_to_text,
)
from cellweave.operators.current import read_latest_cells, read_rows
from cellweave.operators.filters import filter_incr_equals, filter_incr_since
from cellweave.operators.keys import (
    filter_valid_rowkey,
    rowkey_column,
    rowkey_concat,
    rowkey_expr,
    rowkey_hex,
)
from cellweave.operators.ordering import sort_cells, sort_qualifiers
from cellweave.plans.cell_sql import (
    CUSTOMER_COLUMNS,
    EVENTS_COLUMNS,
    LINEITEM_COLUMNS,
    ORDERS_COLUMNS,
    PART_COLUMNS,
    SHARE_COLUMNS,
    SUPPLIER_COLUMNS,
    cells_sql,
    text_sql,
)
from cellweave.plans.loads import load_full, load_incremental
from cellweave.plans.table_loads import sandbox
from cellweave.session import run_dir
from cellweave.sinks.table import new_attempt_dir, sink_sorted_files, sink_table
from cellweave.sinks.text import read_text_cells, sink_text
from cellweave.sources.tables import read_cell_table, read_parquet_table, scan_sql, scan_table, scan_view
from cellweave.spec import LoadSpec

FIXED_TS = 1_700_000_000_000


def _keyed_cells(keyed: DataFrame, key_cell: bool = True, family: str = "c") -> DataFrame:
    """Valid-keyed rows to stamped text cells, NULL values as empty ones."""
    cells = cells_null_as_empty(cells_unpivot(filter_valid_rowkey(keyed), key_cell=key_cell))
    return cells_stamp(cells, family, FIXED_TS)


# Sources


def orders_catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every row and column of ``orders`` read by name from the catalog (a full-mode source)."""
    scan_view(read_parquet_table(spark, folder, "orders"), "orders")
    return scan_table(spark, "orders")


def customer_view_scan(spark: SparkSession, folder: str) -> DataFrame:
    """``customer`` registered as a view and read back through it."""
    return scan_view(read_parquet_table(spark, folder, "customer"), "customer")


def supplier_path_scan(spark: SparkSession, folder: str) -> DataFrame:
    """``supplier`` read through a SQL ``FROM`` item that names its Parquet path."""
    path = f"{folder.rstrip('/')}/supplier.parquet"
    return scan_sql(spark, f"parquet.`{path}`")


# Filters


def lineitem_first_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line items with ``l_linenumber = '1'``: the increment value is text converted to the field's type."""
    return filter_incr_equals(read_parquet_table(spark, folder, "lineitem"), "l_linenumber", "1")


LINEITEM_CUTOFF = "1998-06-01 00:00:00"


def lineitem_shipped_after(spark: SparkSession, folder: str, cutoff: str = LINEITEM_CUTOFF) -> DataFrame:
    """Line items shipped strictly after ``cutoff``; rows exactly at it are excluded."""
    return filter_incr_since(read_parquet_table(spark, folder, "lineitem"), "l_shipdate", cutoff)


def share_channel_keyed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Share actions keyed by their channel text; NULL and empty channels are dropped, padding kept."""
    rows = read_parquet_table(spark, folder, "share_history")
    return filter_valid_rowkey(rowkey_column(rows, "channel"))


# Row keys


def customer_nation_keyed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Customers keyed by nation key then customer key, joined with no separator."""
    return rowkey_concat(read_parquet_table(spark, folder, "customer"), ["c_nationkey", "c_custkey"])


def lineitem_line_keyed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Line items keyed ``<orderkey>-<linenumber>`` by a SQL expression list."""
    return rowkey_expr(read_parquet_table(spark, folder, "lineitem"), "l_orderkey,'-',l_linenumber")


def part_keyed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parts keyed by the text of ``p_partkey``, which stays a column of its own."""
    return rowkey_column(read_parquet_table(spark, folder, "part"), "p_partkey")


def sparse_hex_keyed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse profile rows keyed by the bytes their hex key spells; NULL where it is not whole hex pairs."""
    rows = read_parquet_table(spark, folder, "sparse_rows")
    return rowkey_hex(rows, "hex_key")


# Rows to cells


def lineitem_value_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every line item value as the text a cell stores, keyed ``<orderkey>_<linenumber>``."""
    keyed = rowkey_expr(read_parquet_table(spark, folder, "lineitem"), "l_orderkey,'_',l_linenumber")
    return values_to_text(keyed)


def events_unpivoted_cells(spark: SparkSession, folder: str) -> DataFrame:
    """One cell per event and column plus the key cell, keyed ``<user_id>_<event_id>``; NULL stays NULL.

    The columns named ``ts`` and ``value`` become ordinary qualifiers.
    """
    keyed = rowkey_expr(read_parquet_table(spark, folder, "events"), "user_id,'_',event_id")
    return cells_unpivot(keyed)


def share_cells_null_as_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Share cells keyed by ``share_id`` text with every NULL value stored as an empty one."""
    keyed = filter_valid_rowkey(rowkey_column(read_parquet_table(spark, folder, "share_history"), "share_id"))
    return cells_null_as_empty(cells_unpivot(keyed, key_cell=False))


def sparse_attribute_map_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Each sparse row's attributes as a map, one cell per entry, keyed by its hex key's bytes.

    A repeated name keeps its last entry and a NULL name is skipped before the
    map is built; rows whose key is not whole hex pairs give no cells.
    """
    rows = read_parquet_table(spark, folder, "sparse_rows")
    kept = last_entry_per_name(F.col("attrs"))
    mapped = rows.select(
        "hex_key",
        F.map_from_entries(F.transform(kept, lambda e: F.struct(e["name"], e["value"]))).alias("attr_map"),
    )
    keyed = filter_valid_rowkey(rowkey_hex(mapped, "hex_key")).drop("hex_key")
    return cells_from_map(keyed, "attr_map")


def orders_stamped_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Order cells keyed by ``o_orderkey`` text, all in family ``o`` at one fixed version."""
    return _keyed_cells(rowkey_column(read_parquet_table(spark, folder, "orders"), "o_orderkey"), False, "o")


def customer_stored_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Customer cells keyed by ``c_custkey`` text in stored form: key and value as UTF-8 bytes."""
    keyed = rowkey_column(read_parquet_table(spark, folder, "customer"), "c_custkey")
    return cells_to_bytes(_keyed_cells(keyed, False))


# Ordering


def part_cells_by_qualifier(spark: SparkSession, folder: str) -> DataFrame:
    """Part cells with each row's cells in qualifier order inside every partition (no shuffle)."""
    keyed = rowkey_column(read_parquet_table(spark, folder, "part"), "p_partkey")
    return sort_qualifiers(_keyed_cells(keyed, False))


def supplier_sorted_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier cells in stored form, range-partitioned by key and sorted: key, family, qualifier, newest first."""
    keyed = rowkey_expr(read_parquet_table(spark, folder, "supplier"), "s_nationkey,'_',s_suppkey")
    return sort_cells(cells_to_bytes(_keyed_cells(keyed)))


# Counts


def lineitem_load_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """How many line item rows a load keyed ``<orderkey>_<linenumber>`` converts."""
    keyed = rowkey_expr(read_parquet_table(spark, folder, "lineitem"), "l_orderkey,'_',l_linenumber")
    return load_row_count(filter_valid_rowkey(keyed))


# Sinks and loads


def customer_text_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Customer cells written as tab-separated lines to a new folder and read back from those files."""
    keyed = rowkey_expr(read_parquet_table(spark, folder, "customer"), "c_custkey")
    path = sink_text(_keyed_cells(keyed, False), f"{run_dir(spark, 'customer_text')}/cells")
    return read_text_cells(spark, path, "rowkey STRING, family STRING, qualifier STRING, ts BIGINT, value STRING")


def part_staged_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Part cells staged as key-ordered Parquet files in a new attempt folder, read back from the files."""
    keyed = rowkey_column(read_parquet_table(spark, folder, "part"), "p_partkey")
    ordered = sort_cells(cells_to_bytes(_keyed_cells(keyed, False)))
    path = sink_sorted_files(ordered, new_attempt_dir(run_dir(spark, "part_staged"), "stage", "part_cells", 1))
    return spark.read.parquet(path)


def supplier_table_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier cells attached as load 1 of a new target table, read from that table."""
    namespace, base = sandbox(spark, "stage", "supplier_table")
    keyed = rowkey_column(read_parquet_table(spark, folder, "supplier"), "s_suppkey")
    qualified, _ = sink_table(sort_cells(cells_to_bytes(_keyed_cells(keyed, False))), base, namespace, "supplier_cells", 1)
    return spark.table(qualified)


def customer_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer as one full load keyed ``<nationkey>_<custkey>``, read back from the target."""
    namespace, base = sandbox(spark, "mart", "customer_full_load")
    spec = LoadSpec(
        source="customer", namespace=namespace, table="customer_cells", row_key="c_nationkey,'_',c_custkey",
        ts=FIXED_TS, load_id=1, base_dir=base,
    )
    return load_full(spark, spec, read_parquet_table(spark, folder, "customer")).cells


def orders_urgent_load(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of priority ``1-URGENT`` as an incremental load keyed ``<custkey>_<orderkey>``."""
    namespace, base = sandbox(spark, "mart", "orders_urgent_load")
    spec = LoadSpec(
        source="orders", namespace=namespace, table="orders_cells", row_key="o_custkey,'_',o_orderkey",
        mode="incr", incr_field="o_orderpriority", incr_value="1-URGENT", ts=FIXED_TS, load_id=1, base_dir=base,
    )
    return load_incremental(spark, spec, read_parquet_table(spark, folder, "orders")).cells


# Reads


def cell_store_newest_any_family(spark: SparkSession, folder: str) -> DataFrame:
    """Newest version of each row key and qualifier, whichever family wrote it."""
    return read_latest_cells(read_cell_table(spark, folder), ["rowkey", "qualifier"])


def customer_rows_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Customer cells read back into typed customer rows: the inverse of the unpivot.

    A NULL text value comes back as ``''`` (stored cells cannot tell them
    apart); other NULLs come back as NULL.  Rows sharing a key merge, each
    column taking its greatest stored text.
    """
    customer = read_parquet_table(spark, folder, "customer")
    keyed = rowkey_column(customer, "c_custkey")
    types = {f.name: f.dataType for f in customer.schema.fields}
    return read_rows(_keyed_cells(keyed, False), types)


# DuckDB SQL stating what each step returns, used by the tests.


def _text_cols(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f'{text_sql(c, t)} AS "{c}"' for c, t in columns)


def _names(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f'"{c}"' for c, _ in columns)


def _stored(cells: str) -> str:
    return f"SELECT encode(rowkey) AS rowkey, family, qualifier, ts, encode(value) AS value FROM ({cells})"


ORDERS_CATALOG_SCAN_SQL = "SELECT * FROM orders"
CUSTOMER_VIEW_SCAN_SQL = "SELECT * FROM customer"
SUPPLIER_PATH_SCAN_SQL = "SELECT * FROM supplier"
LINEITEM_FIRST_LINES_SQL = "SELECT * FROM lineitem WHERE l_linenumber = 1"
LINEITEM_SHIPPED_AFTER_SQL = f"SELECT * FROM lineitem WHERE l_shipdate > TIMESTAMP '{LINEITEM_CUTOFF}'"
SHARE_CHANNEL_KEYED_ROWS_SQL = (
    "SELECT channel AS rowkey, * FROM share_history WHERE length(channel) > 0"
)
CUSTOMER_NATION_KEYED_ROWS_SQL = (
    "SELECT CAST(c_nationkey AS VARCHAR) || CAST(c_custkey AS VARCHAR) AS rowkey, * FROM customer"
)
LINEITEM_LINE_KEYED_ROWS_SQL = (
    "SELECT CAST(l_orderkey AS VARCHAR) || '-' || CAST(l_linenumber AS VARCHAR) AS rowkey, * FROM lineitem"
)
PART_KEYED_ROWS_SQL = "SELECT CAST(p_partkey AS VARCHAR) AS rowkey, * FROM part"
SPARSE_HEX_KEYED_ROWS_SQL = """
SELECT CASE WHEN length(hex_key) > 0 AND length(hex_key) % 2 = 0 AND regexp_full_match(hex_key, '[0-9a-fA-F]*')
            THEN unhex(hex_key) END AS rowkey, *
FROM sparse_rows
"""
LINEITEM_VALUE_TEXT_SQL = (
    "SELECT CAST(l_orderkey AS VARCHAR) || '_' || CAST(l_linenumber AS VARCHAR) AS rowkey, "
    + _text_cols(LINEITEM_COLUMNS) + " FROM lineitem"
)
EVENTS_UNPIVOTED_CELLS_SQL = f"""
SELECT k AS rowkey, qualifier, value FROM (
  SELECT CAST(user_id AS VARCHAR) || '_' || CAST(event_id AS VARCHAR) AS k, {_text_cols(EVENTS_COLUMNS)},
         CAST(user_id AS VARCHAR) || '_' || CAST(event_id AS VARCHAR) AS "rowkey"
  FROM events)
UNPIVOT INCLUDE NULLS (value FOR qualifier IN ({_names(EVENTS_COLUMNS)}, "rowkey"))
"""
SHARE_CELLS_NULL_AS_EMPTY_SQL = f"""
SELECT rowkey, qualifier, coalesce(value, '') AS value FROM (
  SELECT CAST(share_id AS VARCHAR) AS rowkey, {_text_cols(SHARE_COLUMNS)} FROM share_history)
UNPIVOT INCLUDE NULLS (value FOR qualifier IN ({_names(SHARE_COLUMNS)}))
WHERE rowkey IS NOT NULL AND rowkey <> ''
"""
SPARSE_ATTRIBUTE_MAP_CELLS_SQL = """
WITH src AS (
  SELECT row_number() OVER () AS rid, hex_key, attrs FROM sparse_rows
  WHERE length(hex_key) > 0 AND length(hex_key) % 2 = 0 AND regexp_full_match(hex_key, '[0-9a-fA-F]*')
), entries AS (
  SELECT rid, hex_key, generate_subscripts(attrs, 1) AS pos, unnest(attrs) AS e FROM src
)
SELECT unhex(hex_key) AS rowkey, name AS qualifier, value FROM (
  SELECT rid, hex_key, e.name AS name, e.value AS value,
         row_number() OVER (PARTITION BY rid, e.name ORDER BY pos DESC) AS rn
  FROM entries)
WHERE name IS NOT NULL AND rn = 1
"""
ORDERS_STAMPED_CELLS_SQL = cells_sql("orders", ORDERS_COLUMNS, "CAST(o_orderkey AS VARCHAR)", key_cell=False, family="o")
CUSTOMER_STORED_CELLS_SQL = _stored(cells_sql("customer", CUSTOMER_COLUMNS, "CAST(c_custkey AS VARCHAR)", key_cell=False))
PART_CELLS_BY_QUALIFIER_SQL = cells_sql("part", PART_COLUMNS, "CAST(p_partkey AS VARCHAR)", key_cell=False)
SUPPLIER_SORTED_CELLS_SQL = _stored(
    cells_sql("supplier", SUPPLIER_COLUMNS, "CAST(s_nationkey AS VARCHAR) || '_' || CAST(s_suppkey AS VARCHAR)")
)
LINEITEM_LOAD_ROW_COUNT_SQL = (
    "SELECT count(*) FILTER (WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL) AS rows FROM lineitem"
)
CUSTOMER_TEXT_ROUND_TRIP_SQL = cells_sql("customer", CUSTOMER_COLUMNS, "CAST(c_custkey AS VARCHAR)", key_cell=False)
PART_STAGED_CELLS_SQL = _stored(cells_sql("part", PART_COLUMNS, "CAST(p_partkey AS VARCHAR)", key_cell=False))
SUPPLIER_TABLE_CELLS_SQL = cells_sql(
    "supplier", SUPPLIER_COLUMNS, "CAST(s_suppkey AS VARCHAR)", key_cell=False, load_id=1
)
CUSTOMER_FULL_LOAD_SQL = cells_sql(
    "customer", CUSTOMER_COLUMNS, "CAST(c_nationkey AS VARCHAR) || '_' || CAST(c_custkey AS VARCHAR)", load_id=1
)
ORDERS_URGENT_LOAD_SQL = cells_sql(
    "orders", ORDERS_COLUMNS, "CAST(o_custkey AS VARCHAR) || '_' || CAST(o_orderkey AS VARCHAR)",
    where="o_orderpriority = '1-URGENT'", load_id=1,
)
CELL_STORE_NEWEST_ANY_FAMILY_SQL = """
SELECT rowkey, qualifier, ts, value, load_id FROM (
  SELECT *, row_number() OVER (PARTITION BY rowkey, qualifier ORDER BY ts DESC, load_id DESC, value DESC) AS rn
  FROM cell_store) WHERE rn = 1
"""
# Per key and column the greatest stored text wins (all cells share one version), NULL stored as
# '' and read back as NULL for non-text columns; repeated keys thus merge column by column.
CUSTOMER_ROWS_READ_BACK_SQL = f"""
SELECT CAST(c_custkey AS VARCHAR) AS rowkey,
       TRY_CAST(NULLIF(max(CAST(c_custkey AS VARCHAR)), '') AS BIGINT) AS c_custkey,
       max(coalesce(c_name, '')) AS c_name,
       TRY_CAST(NULLIF(max(coalesce(CAST(c_nationkey AS VARCHAR), '')), '') AS INTEGER) AS c_nationkey,
       TRY_CAST(NULLIF(max(coalesce({text_sql('c_acctbal', 'double')}, '')), '') AS DOUBLE) AS c_acctbal,
       max(coalesce(c_mktsegment, '')) AS c_mktsegment
FROM customer WHERE c_custkey IS NOT NULL GROUP BY 1
"""
