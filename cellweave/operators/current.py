"""Reading the stored target: version resolution over all loads.

The stored table keeps every cell of every load.  A reader sees, for each
``(rowkey, family, qualifier)``, the cell with the greatest ``ts``; among equal
versions the greatest ``load_id`` (a later load of the same version wins); among
those the greatest value in unsigned byte order, so the choice is deterministic
even when one load wrote a key twice.  An empty value is a real value.

The newest cell is found with ``max(struct(ts, load_id, value))`` in a
``groupBy``: Spark aggregates partially before the shuffle, so a hot row key
holding a large share of the cells is reduced inside each map task instead of
landing whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL_KEY = ["rowkey", "family", "qualifier"]


def version_order(prefix: str = "") -> Column:
    """The struct whose maximum is the winning cell: (ts, load_id, value)."""
    return F.struct(
        F.col(prefix + "ts").alias("ts"),
        F.col(prefix + "load_id").alias("load_id"),
        F.col(prefix + "value").alias("value"),
    )


def read_latest_cells(stored: DataFrame, key: list[str] | None = None, also: tuple[Column, ...] = ()) -> DataFrame:
    """Newest version of each cell: one row per ``(rowkey, family, qualifier)``.

    Returns the stored columns ``rowkey, family, qualifier, ts, value, load_id``.
    Exact repeats collapse because they are equal under the ordering.  The named aggregates ``also`` are
    computed for each cell on the way and follow these columns.
    """
    key = key or CELL_KEY
    best = stored.groupBy(*key).agg(F.max(version_order()).alias("_best"), *also)
    return best.select(
        *key,
        F.col("_best.ts").alias("ts"),
        F.col("_best.value").alias("value"),
        F.col("_best.load_id").alias("load_id"),
        *[F.col(name) for name in best.columns[len(key) + 1 :]],
    )


def read_latest_cells_for_keys(stored: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Newest version of every cell whose ``on`` columns appear in the distinct ``keys``.

    The keys filter the stored cells before versions are resolved, so only
    matching cells are aggregated.  Spark picks the join from its own size estimates.
    """
    return read_latest_cells(stored.join(keys, on, "left_semi"))


def read_cells_as_of(stored: DataFrame, as_of_ts: int) -> DataFrame:
    """The table as it was at version ``as_of_ts``: only cells with ``ts <= as_of_ts`` count."""
    return read_latest_cells(stored.where(F.col("ts") <= F.lit(int(as_of_ts))))


def read_cell_versions(stored: DataFrame, max_versions: int = 3) -> DataFrame:
    """Up to ``max_versions`` newest versions of every cell, numbered from 1.

    Exact repeats count once.  Two cells with the same ``ts`` are separate
    versions, ordered by ``load_id`` then value.  The rank filter lets Spark
    keep only the top rows of each key in every map task before the shuffle
    (a partial window group limit), so a cell with very many versions does not
    travel whole to one reducer.
    """
    distinct = stored.select("rowkey", "family", "qualifier", "ts", "value", "load_id").dropDuplicates()
    w = Window.partitionBy(*CELL_KEY).orderBy(
        F.col("ts").desc(), F.col("load_id").desc(), F.col("value").desc()
    )
    return (
        distinct.withColumn("version", F.row_number().over(w))
        .where(F.col("version") <= max_versions)
        .select(*CELL_KEY, F.col("version").cast("int"), "ts", "value", "load_id")
    )


def read_rows(
    cells: DataFrame,
    qualifiers: dict[str, T.DataType | str],
    family: str | None = "c",
    key: Column | None = None,
) -> DataFrame:
    """Inverse of the unpivot for one family: one row per key, a typed column per qualifier.

    For each listed qualifier the newest version wins (greatest ``ts``, then
    ``load_id`` when present, then value), and its text is cast back with
    :func:`text_to_type`: text that does not parse, including ``''``, is NULL
    for non-string types.  Names match exactly; only keys holding at least one
    listed qualifier appear.  Version choice and pivot are one aggregation
    grouped by key (``max(when(qualifier = q, struct(...)))`` per qualifier),
    so there is one shuffle with partial aggregation before it and no list is
    collected per key.  ``key`` replaces the row key as grouping column, for
    instance cast back to the source key type so a later join on it needs no
    further shuffle.
    """
    names = list(qualifiers)
    c = cells
    if family is not None:
        c = c.where(F.col("family") == family)
    c = c.where(F.col("qualifier").isin(names))
    if "load_id" in cells.columns:
        order = version_order()
    else:
        order = F.struct(F.col("ts").alias("ts"), F.col("value").alias("value"))
    aggs = [F.max(F.when(F.col("qualifier") == q, order)).alias(f"_q{i}") for i, q in enumerate(names)]
    grouping = (F.col("rowkey") if key is None else key).alias("rowkey")
    wide = c.groupBy(grouping).agg(*aggs)
    binary = isinstance(cells.schema["value"].dataType, T.BinaryType)
    out = [F.col("rowkey")]
    for i, (q, t) in enumerate(qualifiers.items()):
        text = F.col(f"_q{i}.value")
        if binary:
            text = text.cast("string")
        out.append(text_to_type(text, t).alias(q))
    return wide.select(*out)


def text_to_type(text: Column, dtype: T.DataType | str) -> Column:
    """Cast stored text back to a type; unparseable text gives NULL.

    Timestamps are read as UTC, binary from hex, lists, maps and structs from
    JSON.  For non-string types the empty text is NULL.
    """
    if isinstance(dtype, str):
        from pyspark.sql.types import _parse_datatype_string

        dtype = _parse_datatype_string(dtype)
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.BinaryType):
        return F.when(text.rlike(r"\A([0-9A-Fa-f]{2})*\z") & (F.length(text) > 0), F.unhex(text))
    if isinstance(dtype, T.TimestampType):
        return utc_timestamp_from_text(text)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.when(F.length(text) > 0, F.from_json(text, dtype))
    return text.try_cast(dtype)


def utc_timestamp_from_text(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.f]`` as a UTC instant, whatever the session zone."""
    ntz = text.try_cast("timestamp_ntz")
    return F.make_timestamp(
        F.year(ntz),
        F.month(ntz),
        F.dayofmonth(ntz),
        F.hour(ntz),
        F.minute(ntz),
        F.extract(F.lit("SECOND"), ntz),
        F.lit("UTC"),
    )
