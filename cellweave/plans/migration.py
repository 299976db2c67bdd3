"""Moving many tables at once: each into a target of its own, with an account of what arrived."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.plans import cell_sql
from cellweave.plans.loads import planned_ranges, run_load, run_loads
from cellweave.plans.table_loads import FIXED_TS, sandbox
from cellweave.sources.tables import input_bytes, read_parquet_table
from cellweave.spec import LoadSpec

#: The warehouse tables and the SQL list that makes each one's row key.
WAREHOUSE_KEYS = {
    "region": "r_regionkey",
    "nation": "n_nationkey",
    "supplier": "s_suppkey",
    "customer": "c_custkey",
    "part": "p_partkey",
    "orders": "o_orderkey",
    "lineitem": "l_orderkey,'_',l_linenumber",
}


def migrate_tables(
    spark: SparkSession, sources: dict[str, DataFrame], keys: dict[str, str], namespace: str, base_dir: str, at_once: int = 4
) -> dict[str, str]:
    """Load each source whole into the target of its name; returns the targets by name.

    Several loads run at once.  All are tried even if one fails; then the first error is raised, and a
    second run loads only what is missing, since attached loads are skipped.
    """
    specs = [
        LoadSpec(source=None, namespace=namespace, table=name, row_key=keys[name], ts=FIXED_TS, base_dir=base_dir)
        for name in sources
    ]
    loads = [partial(run_load, spark, spec, sources[spec.table]) for spec in specs]
    # Loads of one session share its settings, so the largest source decides for all.
    largest = max(specs, key=lambda spec: input_bytes(sources[spec.table]) or 0)
    with planned_ranges(spark, sources[largest.table], largest):
        done = list(run_loads(spark, loads, at_once))
    for result in done:
        if isinstance(result, Exception):
            raise result
    return {spec.table: result.table for spec, result in zip(specs, done)}


def stored_cell_account(spark: SparkSession, targets: dict[str, str]) -> DataFrame:
    """Per target and qualifier: stored cells, distinct row keys, empty values and bytes of all values."""
    stored = [
        spark.table(target).select(F.lit(name).alias("table_name"), "qualifier", "rowkey", F.octet_length("value").alias("size"))
        for name, target in targets.items()
    ]
    return reduce(DataFrame.union, stored).groupBy("table_name", "qualifier").agg(
        F.count("*").alias("cells"),
        F.count_distinct("rowkey").alias("row_keys"),
        F.count_if(F.col("size") == 0).alias("empty_values"),
        F.sum("size").cast("bigint").alias("value_bytes"),
    )


def warehouse_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Seven warehouse tables moved in one run, and the account of every cell that arrived."""
    namespace, base = sandbox(spark, "warehouse", "warehouse_migration")
    sources = {name: read_parquet_table(spark, folder, name) for name in WAREHOUSE_KEYS}
    return stored_cell_account(spark, migrate_tables(spark, sources, WAREHOUSE_KEYS, namespace, base))


def _account_sql(name: str, key: str) -> str:
    parts = [part if part.startswith("'") else f"CAST({part} AS VARCHAR)" for part in key.split(",")]
    cells = cell_sql.cells_sql(name, getattr(cell_sql, f"{name.upper()}_COLUMNS"), " || ".join(parts))
    return (
        f"SELECT '{name}' AS table_name, qualifier, count(*) AS cells, count(DISTINCT rowkey) AS row_keys, "
        f"count(*) FILTER (value = '') AS empty_values, sum(strlen(value))::BIGINT AS value_bytes "
        f"FROM ({cells}) GROUP BY qualifier"
    )


WAREHOUSE_MIGRATION_SQL = "\nUNION ALL\n".join(_account_sql(name, key) for name, key in WAREHOUSE_KEYS.items())
