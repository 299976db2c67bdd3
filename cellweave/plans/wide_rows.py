"""Wide rows: many source rows become cells of one stored row, so that one read returns them all.

Cells of several sources meet under one row key without a join that would multiply rows: each source is turned into
cells by itself, with qualifiers that can't clash, and the union is stored as one load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.functions.text import column_text
from cellweave.operators.cells import cells_from_bytes, cells_null_as_empty, cells_stamp, cells_unpivot
from cellweave.operators.current import read_rows
from cellweave.operators.keys import ROWKEY, filter_valid_rowkey, rowkey_column
from cellweave.plans.cell_sql import LINEITEM_COLUMNS, ORDERS_COLUMNS, cells_sql
from cellweave.plans.loads import run_cell_load
from cellweave.plans.table_loads import FIXED_TS, sandbox
from cellweave.sources.tables import read_parquet_table
from cellweave.spec import LoadSpec


def member_cells(members: DataFrame, owners: DataFrame, key: str, owner_key: str, number: str) -> DataFrame:
    """Cells of member rows under their owner's key, with qualifier ``<number>_<column>``.

    Members without a number or without an owner give none.  If an owner has a number twice, each
    column keeps its greatest text in byte order.  The owner check and that choice share one shuffle.
    """
    columns = [name for name in members.columns if name not in (key, number)]
    texts = [F.coalesce(column_text(members, name), F.lit("")).alias(name) for name in columns]
    owned = members.where(F.col(number).isNotNull()).join(
        owners.select(F.col(owner_key).alias(key)), key, "left_semi"
    )
    rows = owned.select(key, number, *texts).groupBy(key, number).agg(*[F.max(name).alias(name) for name in columns])
    keyed = rows.select(F.col(key).cast("string").alias(ROWKEY), number, *columns)
    cells = cells_unpivot(keyed, key_cell=False, carry=(number,))
    return cells.select(ROWKEY, F.concat(F.col(number).cast("string"), F.lit("_"), "qualifier").alias("qualifier"), "value")


def stored_as_one_load(spark: SparkSession, cells: DataFrame, namespace: str, table: str, purpose: str) -> DataFrame:
    """Store ``rowkey, qualifier, value`` as load 1 of a new target and read the text cells back."""
    namespace, base = sandbox(spark, namespace, purpose)
    spec = LoadSpec(source=None, namespace=namespace, table=table, row_key=None, base_dir=base)
    loaded = run_cell_load(spark, cells_stamp(cells, spec.family, FIXED_TS), spec)
    return cells_from_bytes(loaded.cells.drop("load_id"))


def order_lines_wide_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with all its line items as one wide row keyed by the order."""
    orders, lines = (read_parquet_table(spark, folder, name) for name in ("orders", "lineitem"))
    keyed = filter_valid_rowkey(rowkey_column(orders, "o_orderkey"))
    of_orders = cells_null_as_empty(cells_unpivot(keyed, key_cell=False))
    of_lines = member_cells(lines, orders, "l_orderkey", "o_orderkey", "l_linenumber")
    return stored_as_one_load(spark, of_orders.unionByName(of_lines), "tpch", "order_rows", "order_lines_wide_load")


#: Larger than any time in epoch milliseconds until the year 2286; what is left of it falls as time goes on.
LAST_MILLISECOND = 9_999_999_999_999


def newest_first(at: F.Column) -> F.Column:
    """Text of fixed width that sorts the newest time first."""
    left = (F.lit(LAST_MILLISECOND) - F.unix_millis(at)).cast("string")
    return F.lpad(left, len(str(LAST_MILLISECOND)), "0")


def timeline_cells(rows: DataFrame, owner: str, at: str, number: str, value: str) -> DataFrame:
    """One cell for each of an owner's events, with qualifier ``<time left>_<number>``; events without a time give none.

    Equal qualifiers of one owner keep the greatest value.  Grouping by owner and qualifier spreads an owner with very many
    events over all tasks.
    """
    cells = rows.where(F.col(at).isNotNull() & F.col(owner).isNotNull()).select(
        F.col(owner).cast("string").alias(ROWKEY),
        F.concat(newest_first(F.col(at)), F.lit("_"), F.col(number).cast("string")).alias("qualifier"),
        F.coalesce(F.col(value), F.lit("")).alias("value"),
    )
    return cells.groupBy(ROWKEY, "qualifier").agg(F.max("value").alias("value"))


def account_timeline_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's shares as one wide row, the newest share first."""
    shares = read_parquet_table(spark, folder, "share_history")
    cells = timeline_cells(shares, "user_id", "insert_time", "share_id", "name")
    return stored_as_one_load(spark, cells, "mart", "account_timelines", "account_timeline_load")


#: Columns of a customer's serving row with the types they are read back with.
CUSTOMER_PROFILE = {
    "name": "string", "segment": "string", "nation": "string", "region": "string", "orders": "bigint",
    "spent": "double", "last_order": "timestamp", "parts": "bigint",
}


def customer_profiles(
    customers: DataFrame, nations: DataFrame, regions: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """One row per customer: place, order totals and number of different parts bought.

    Orders and their lines are added up apart, so an order's price counts once however many lines it has.
    Prices are summed as decimals, so that reruns agree.  Of repeated nations the greatest names count.
    """
    places = nations.join(regions, nations["n_regionkey"] == regions["r_regionkey"], "left").groupBy(
        F.col("n_nationkey").alias("c_nationkey")
    ).agg(F.max("n_name").alias("nation"), F.max("r_name").alias("region"))
    price = F.coalesce(F.col("o_totalprice").cast("decimal(28,10)"), F.lit(0))
    totals = orders.groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.count("*").alias("orders"), F.sum(price).cast("double").alias("spent"), F.max("o_orderdate").alias("last_order")
    )
    bought = lines.join(orders, lines["l_orderkey"] == orders["o_orderkey"]).groupBy(F.col("o_custkey").alias("c_custkey"))
    parts = bought.agg(F.count_distinct("l_partkey").alias("parts"))
    found = customers.join(places, "c_nationkey", "left").join(totals, "c_custkey", "left").join(parts, "c_custkey", "left")
    none = F.lit(0).cast("bigint")
    return found.select(
        "c_custkey", F.col("c_name").alias("name"), F.col("c_mktsegment").alias("segment"), "nation", "region",
        F.coalesce("orders", none).alias("orders"), F.coalesce("spent", F.lit(0.0)).alias("spent"), "last_order",
        F.coalesce("parts", none).alias("parts"),
    )


def customer_serving_rows_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's profile stored as one wide row, and read back from the target."""
    names = "customer", "nation", "region", "orders", "lineitem"
    profiles = customer_profiles(*[read_parquet_table(spark, folder, name) for name in names])
    keyed = filter_valid_rowkey(rowkey_column(profiles, "c_custkey")).drop("c_custkey")
    cells = cells_null_as_empty(cells_unpivot(keyed, key_cell=False))
    return read_rows(stored_as_one_load(spark, cells, "mart", "customer_rows", "customer_serving_rows_load"), CUSTOMER_PROFILE)


CUSTOMER_SERVING_ROWS_LOAD_SQL = """
WITH places AS (
  SELECT n_nationkey, max(n_name) AS nation, max(r_name) AS region
  FROM nation LEFT JOIN region ON n_regionkey = r_regionkey GROUP BY 1),
totals AS (
  SELECT o_custkey, count(*) AS orders,
         CAST(CAST(coalesce(sum(CAST(CAST(o_totalprice AS VARCHAR) AS DECIMAL(28, 10))), 0) AS VARCHAR) AS DOUBLE) AS spent,
         max(o_orderdate) AS last_order FROM orders GROUP BY 1),
bought AS (
  SELECT o_custkey, count(DISTINCT l_partkey) AS parts FROM orders JOIN lineitem ON l_orderkey = o_orderkey GROUP BY 1)
SELECT CAST(c_custkey AS VARCHAR) AS rowkey, coalesce(c_name, '') AS name, coalesce(c_mktsegment, '') AS segment,
       coalesce(nation, '') AS nation, coalesce(region, '') AS region, coalesce(orders, 0) AS orders, coalesce(spent, 0) AS spent,
       last_order AT TIME ZONE 'UTC' AS last_order, coalesce(parts, 0) AS parts
FROM customer LEFT JOIN places ON c_nationkey = n_nationkey LEFT JOIN totals ON totals.o_custkey = c_custkey
LEFT JOIN bought ON bought.o_custkey = c_custkey
"""


_LINE_CELLS_SQL = cells_sql(
    "lineitem", [column for column in LINEITEM_COLUMNS if column[0] not in ("l_orderkey", "l_linenumber")],
    "CAST(l_orderkey AS VARCHAR) || '/' || CAST(l_linenumber AS VARCHAR)", key_cell=False,
    where="l_orderkey IN (SELECT o_orderkey FROM orders)",
)
ORDER_LINES_WIDE_LOAD_SQL = f"""
{cells_sql("orders", ORDERS_COLUMNS, "CAST(o_orderkey AS VARCHAR)", key_cell=False)}
UNION ALL
SELECT split_part(rowkey, '/', 1) AS rowkey, family, split_part(rowkey, '/', 2) || '_' || qualifier AS qualifier, ts,
       decode(max(encode(value))) AS value
FROM ({_LINE_CELLS_SQL}) GROUP BY ALL
"""

ACCOUNT_TIMELINE_LOAD_SQL = """
SELECT CAST(user_id AS VARCHAR) AS rowkey, 'c' AS family,
       lpad(CAST(9999999999999 - epoch_us(insert_time) // 1000 AS VARCHAR), 13, '0') || '_' || CAST(share_id AS VARCHAR) AS qualifier,
       1700000000000::BIGINT AS ts, decode(max(encode(coalesce(name, '')))) AS value
FROM share_history WHERE insert_time IS NOT NULL GROUP BY ALL
"""
