"""Sparse profile rows keyed by hex text: loading, quarantine and folding to current values.

``sparse_rows`` holds ``hex_key``, a list ``attrs`` of ``(name, value)``
entries and ``updated_at``.  A usable hex key is whole hex pairs in either
case; a profile is identified by its key in lower case.  Each list entry is a
write of one attribute at the row's ``updated_at``; a name repeated within
one list keeps its last entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.functions.hexkey import hex_key_reason, is_usable_hex
from cellweave.operators.cells import last_entry_per_name
from cellweave.operators.current import text_to_type
from cellweave.plans.table_loads import FIXED_TS, load_into_new_target, sandbox
from cellweave.sources.tables import read_parquet_table
from cellweave.spec import LoadSpec


def _sparse(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "sparse_rows")


def sparse_hex_load(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse rows as load 4 of family ``f``: raw-byte keys from hex, one cell per attribute.

    Rows with an unusable hex key give no cells; the load counts them.
    """
    spec = LoadSpec(
        source="sparse_rows", namespace="profiles", table="sparse_cells", row_key="hex_key",
        key_kind="hex", pairs_column="attrs", family="f", ts=FIXED_TS, load_id=4,
    )
    return load_into_new_target(spark, _sparse(spark, folder), spec, "sparse_hex_load").cells


def quarantine_bad_keys(rows: DataFrame, key_column: str = "hex_key", pairs_column: str = "attrs") -> DataFrame:
    """Rows whose hex key cannot become a row key, with the first reason that applies."""
    reason = hex_key_reason(F.col(key_column))
    return rows.where(reason.isNotNull()).select(
        F.col(key_column).alias("hex_key"),
        reason.alias("reason"),
        F.size(F.col(pairs_column)).alias("_n"),
        F.col(pairs_column).isNull().alias("_null"),
        "updated_at",
    ).select(
        "hex_key", "reason", F.when(F.col("_null"), F.lit(None)).otherwise(F.col("_n")).cast("int").alias("entries"),
        "updated_at",
    )


def bad_rowkey_quarantine(spark: SparkSession, folder: str, on_bad_key: str = "quarantine") -> DataFrame:
    """Write unusable sparse rows with their reason to a quarantine table and return it.

    With ``on_bad_key='error'`` the job fails instead when any key is unusable.
    """
    rows = _sparse(spark, folder)
    bad = quarantine_bad_keys(rows)
    if on_bad_key == "error":
        if bad.take(1):
            raise ValueError("sparse rows hold unusable hex keys")
        return bad
    namespace, base = sandbox(spark, "profiles", "bad_rowkey_quarantine")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    bad.write.option("path", f"{base}/quarantine").saveAsTable(f"`{namespace}`.`sparse_quarantine`")
    return spark.table(f"`{namespace}`.`sparse_quarantine`")


def attribute_writes(rows: DataFrame) -> DataFrame:
    """Each usable row's attribute writes: ``(key_hex, name, value, updated_at)``.

    A name repeated in one list keeps its last entry; NULL names give nothing;
    NULL values become ``''``.
    """
    usable = rows.where(is_usable_hex(F.col("hex_key")))
    return usable.select(
        F.lower("hex_key").alias("key_hex"),
        "updated_at",
        F.inline(last_entry_per_name(F.col("attrs"))),
    ).select("key_hex", "name", F.coalesce("value", F.lit("")).alias("value"), "updated_at")


def fold_writes(writes: DataFrame) -> DataFrame:
    """Current value per ``(key_hex, name)``: newest write, then the greatest value.

    A grouped ``max`` over ``(updated_at, value)``: partial aggregation before
    the shuffle, so a hot profile is reduced map-side.
    """
    best = writes.groupBy("key_hex", "name").agg(F.max(F.struct("updated_at", "value")).alias("_b"))
    return best.select("key_hex", "name", F.col("_b.value").alias("value"), F.col("_b.updated_at").alias("updated_at"))


def sparse_profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """All sparse rows folded to one current value per profile and attribute."""
    return fold_writes(attribute_writes(_sparse(spark, folder)))


WIDE_ATTRIBUTES = {"name": "string", "city": "string", "age": "bigint", "level": "bigint"}


def profiles_wide(current: DataFrame, attributes: dict[str, str]) -> DataFrame:
    """Current attribute values pivoted to one row per profile with typed columns."""
    names = list(attributes)
    picked = current.where(F.col("name").isin(names))
    wide = picked.groupBy("key_hex").agg(
        *[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in names]
    )
    return wide.select("key_hex", *[text_to_type(F.col(n), t).alias(n) for n, t in attributes.items()])


def sparse_profiles_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Folded profiles read back with typed columns name, city, age and level."""
    return profiles_wide(sparse_profile_upsert(spark, folder), WIDE_ATTRIBUTES)


# DuckDB SQL stating what each job returns, used by the tests.

_WRITES_SQL = """
WITH usable AS (
  SELECT lower(hex_key) AS key_hex, attrs, updated_at, row_number() OVER () AS rid FROM sparse_rows
  WHERE hex_key IS NOT NULL AND regexp_full_match(hex_key, '([0-9a-fA-F]{2})+')),
entries AS (
  SELECT key_hex, updated_at, rid, e.name AS name, e.value AS value, pos
  FROM (SELECT *, unnest(attrs) AS e, generate_subscripts(attrs, 1) AS pos FROM usable)),
last_entries AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rid, name ORDER BY pos DESC) AS rn
                 FROM entries WHERE name IS NOT NULL) WHERE rn = 1),
folded AS (
  SELECT key_hex, name, coalesce(value, '') AS value, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY key_hex, name
                                 ORDER BY updated_at DESC, coalesce(value, '') DESC) AS rn2
    FROM last_entries) WHERE rn2 = 1)
"""

SPARSE_PROFILE_UPSERT_SQL = _WRITES_SQL + "SELECT key_hex, name, value, updated_at FROM folded"

SPARSE_PROFILES_WIDE_SQL = _WRITES_SQL + """
SELECT key_hex,
  max(CASE WHEN name = 'name' THEN value END) AS name,
  max(CASE WHEN name = 'city' THEN value END) AS city,
  max(CASE WHEN name = 'age' AND regexp_full_match(value, '\\s*[-+]?[0-9]+\\s*') THEN TRY_CAST(value AS BIGINT) END) AS age,
  max(CASE WHEN name = 'level' AND regexp_full_match(value, '\\s*[-+]?[0-9]+\\s*') THEN TRY_CAST(value AS BIGINT) END) AS level
FROM folded WHERE name IN ('name', 'city', 'age', 'level') GROUP BY key_hex
"""

BAD_ROWKEY_QUARANTINE_SQL = """
SELECT hex_key,
  CASE WHEN hex_key IS NULL THEN 'null' WHEN hex_key = '' THEN 'empty'
       WHEN length(hex_key) % 2 = 1 THEN 'odd_length' ELSE 'not_hex' END AS reason,
  CAST(len(attrs) AS INTEGER) AS entries, updated_at
FROM sparse_rows
WHERE hex_key IS NULL OR NOT regexp_full_match(hex_key, '([0-9a-fA-F]{2})+')
"""

SPARSE_HEX_LOAD_SQL = """
WITH usable AS (
  SELECT unhex(hex_key) AS rowkey, attrs, row_number() OVER () AS rid FROM sparse_rows
  WHERE hex_key IS NOT NULL AND regexp_full_match(hex_key, '([0-9a-fA-F]{2})+')),
entries AS (
  SELECT rowkey, rid, e.name AS name, e.value AS value, pos
  FROM (SELECT *, unnest(attrs) AS e, generate_subscripts(attrs, 1) AS pos FROM usable))
SELECT rowkey, 'f' AS family, name AS qualifier, 1700000000000::BIGINT AS ts,
       encode(coalesce(value, '')) AS value, 4::BIGINT AS load_id
FROM (SELECT *, row_number() OVER (PARTITION BY rid, name ORDER BY pos DESC) AS rn
      FROM entries WHERE name IS NOT NULL) WHERE rn = 1
"""
