"""Sources: where the rows of a load come from.

* :func:`scan_table` reads a catalog table or view by name (full mode);
* :func:`scan_view` registers any DataFrame under a name and reads it back;
* :func:`scan_sql` uses one ``FROM`` item: a qualified name, a parenthesised
  subquery with joins, or a file path such as ``parquet.`/data/x```;
* :func:`read_parquet_table` reads one Parquet table of a folder of tables.

All of them are lazy: filters and column choices made later reach the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from cellweave.operators.cells import STORED_SCHEMA

#: What Spark assumes as the size of rows that come from no file or table.
UNKNOWN_BYTES = (1 << 63) - 1


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_cell_table(spark: SparkSession, folder: str, name: str = "cell_store") -> DataFrame:
    """A stored cell table, read with the stored cell schema."""
    return spark.read.schema(STORED_SCHEMA).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a catalog table or view."""
    return spark.table(name)


def scan_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as temp view ``name`` and use that view as the source."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


_NAME = r"(?:[A-Za-z0-9_]+|`[^`]+`)"
_ALIAS = rf"(?:\s+(?:AS\s+)?{_NAME})?"
_TABLE = re.compile(rf"\s*({_NAME}(?:\.{_NAME})*){_ALIAS}\s*", re.IGNORECASE)
_SUBQUERY = re.compile(rf"\s*\((.*)\){_ALIAS}\s*", re.IGNORECASE | re.DOTALL)


def scan_sql(spark: SparkSession, relation: str) -> DataFrame:
    """``SELECT * FROM <relation>``: one table name, path or subquery in parentheses, with or without an alias.

    A subquery is trusted SQL.  Anything beside the one relation, such as a second
    table, a condition or another statement, raises an error.
    """
    if relation is None or not relation.strip():
        raise ValueError("missing source")
    if ";" in relation:
        raise ValueError("a source relation may not contain ';'")
    if table := _TABLE.fullmatch(relation):
        return spark.table(table[1])
    if subquery := _SUBQUERY.fullmatch(relation):
        # As a named query the text between the parentheses must be complete by itself.
        return spark.sql(f"WITH relation AS ({subquery[1]}\n) SELECT * FROM relation")
    raise ValueError(f"source {relation!r} is not one table or subquery")


def input_bytes(rows: DataFrame) -> int | None:
    """Size of the files and tables that ``rows`` reads, as Spark's optimiser knows it; None if it doesn't."""
    if not hasattr(rows, "_jdf"):
        return None
    # Spark's Python API has no other access to the optimiser's sizes.
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(int(leaves.apply(n).stats().sizeInBytes()) for n in range(leaves.size()))
    return size if size < UNKNOWN_BYTES else None


def register_tables(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Make each Parquet table of ``folder`` visible to SQL as a temp view of its name."""
    for name in names:
        scan_view(read_parquet_table(spark, folder, name), name)
