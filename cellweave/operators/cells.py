"""Rows to cells: the long format ``(rowkey, family, qualifier, ts, value)``.

A keyed table becomes one cell per row and column (:func:`cells_unpivot`) or
one cell per map or list entry (:func:`cells_from_map`, :func:`cells_from_pairs`).
Cells then get one family and version per load (:func:`cells_stamp`) and are
converted to their stored byte form (:func:`cells_to_bytes`).

All of it is narrow: no shuffle, one generated code stage with the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.functions.text import col_of, column_text, render_text
from cellweave.operators.keys import ROWKEY

CELL_COLUMNS = ["rowkey", "family", "qualifier", "ts", "value"]
STORED_COLUMNS = ["rowkey", "family", "qualifier", "ts", "value", "load_id"]
STORED_SCHEMA = (
    "rowkey BINARY, family STRING, qualifier STRING, ts BIGINT, value BINARY, load_id BIGINT"
)


def values_to_text(keyed: DataFrame) -> DataFrame:
    """Render every source column of a keyed table as text; the key stays as it is."""
    return render_text(keyed, [c for c in keyed.columns if c != ROWKEY])


def cells_unpivot(
    keyed: DataFrame, key_cell: bool = True, carry: tuple[str, ...] = (), ready: str | None = None
) -> DataFrame:
    """One cell per row and column, qualifier = column name, value = its text.

    With ``key_cell`` the key itself is also a cell (qualifier ``rowkey``), so N
    source columns give N + 1 cells; without it they give N.  Values are
    rendered to text first, so NULL stays NULL here (see :func:`cells_null_as_empty`).
    Qualifiers come out in name order within each row.  Columns named in
    ``carry`` are not cells; they travel along with every cell of their row.
    Where the list column ``ready`` is not NULL, its ``(qualifier, value)`` entries are the row's cells instead.
    """
    sources = [c for c in keyed.columns if c != ROWKEY and c not in (*carry, ready)]
    names = sorted(sources + ([ROWKEY] if key_cell else []))
    texts = {c: column_text(keyed, c) for c in sources}
    if key_cell:
        texts[ROWKEY] = F.col(ROWKEY).cast("string")
    kept = carry if ready is None else (*carry, ready)
    wide = keyed.select(
        F.col(ROWKEY), *[col_of(c) for c in kept], *[texts[n].alias(f"_v{i}") for i, n in enumerate(names)]
    )
    pairs = F.array(
        *[F.struct(F.lit(n).alias("qualifier"), F.col(f"_v{i}").alias("value")) for i, n in enumerate(names)]
    )
    if ready is not None:
        pairs = F.coalesce(col_of(ready), pairs)
    return wide.select(F.col(ROWKEY), *[col_of(c) for c in carry], F.inline(pairs))


def cells_null_as_empty(cells: DataFrame, on_null: str = "empty") -> DataFrame:
    """Turn a NULL value into an empty one; the cell is kept.

    With ``on_null='error'`` a NULL value fails the job and names the qualifier.
    """
    if on_null == "empty":
        return cells.withColumn("value", F.coalesce(F.col("value"), F.lit("")))
    if on_null == "error":
        return cells.withColumn(
            "value",
            F.when(F.col("value").isNotNull(), F.col("value")).otherwise(
                F.raise_error(F.concat(F.lit("NULL value in column "), F.col("qualifier"))).cast(
                    "string"
                )
            ),
        )
    raise ValueError(f"on_null must be 'empty' or 'error', not {on_null!r}")


def cells_from_map(keyed: DataFrame, map_column: str) -> DataFrame:
    """One cell per entry of a map column; an empty or NULL map gives no cells."""
    return keyed.select(
        F.col(ROWKEY), F.explode(col_of(map_column)).alias("qualifier", "value")
    ).withColumn("value", F.col("value").cast("string"))


def last_entry_per_name(entries):
    """Keep, for each name in a list of ``(name, value)`` structs, only its last entry.

    Entries with a NULL name are dropped.  List order is kept for the survivors.
    Sorting puts entries of one name side by side, so each is compared with its
    neighbour only.
    """
    placed = F.filter(
        F.transform(entries, lambda e, i: F.struct(e["name"].alias("name"), i.alias("pos"), e["value"].alias("value"))),
        lambda e: e["name"].isNotNull(),
    )
    ordered = F.array_sort(placed)
    following = F.slice(ordered, 2, F.greatest(F.size(ordered), F.lit(1)))
    last = F.zip_with(ordered, following, lambda e, after: F.when(~e["name"].eqNullSafe(after["name"]), e))
    by_place = F.transform(
        F.filter(last, lambda e: e.isNotNull()),
        lambda e: F.struct(e["pos"].alias("pos"), e["name"].alias("name"), e["value"].alias("value")),
    )
    return F.transform(
        F.array_sort(by_place),
        lambda e: F.struct(e["name"].alias("name"), e["value"].alias("value"), e["pos"].alias("pos")),
    )


def cells_from_pairs(keyed: DataFrame, pairs_column: str) -> DataFrame:
    """One cell per ``(name, value)`` list entry; a repeated name keeps its last entry.

    Entries with a NULL name give nothing; an empty or NULL list gives no cells.
    """
    kept = last_entry_per_name(col_of(pairs_column))
    return keyed.select(F.col(ROWKEY), F.inline_outer(kept)).where(F.col("name").isNotNull()).select(
        ROWKEY, F.col("name").alias("qualifier"), F.col("value").cast("string").alias("value")
    )


def cells_stamp(cells: DataFrame, family: str = "c", ts: int | None = None) -> DataFrame:
    """Give every cell of a load one family and one version (epoch milliseconds).

    Without ``ts`` the version is the Spark driver's clock, read once per load.
    """
    if ts is None:
        import time

        ts = int(time.time() * 1000)
    return cells.select(
        F.col(ROWKEY),
        F.lit(family).alias("family"),
        F.col("qualifier"),
        F.lit(int(ts)).cast("long").alias("ts"),
        F.col("value"),
    )


def cells_to_bytes(cells: DataFrame) -> DataFrame:
    """Stored form: UTF-8 bytes for a text key and for every value."""
    key = F.col(ROWKEY)
    if cells.schema[ROWKEY].dataType.typeName() == "string":
        key = key.cast("binary")
    return cells.withColumn(ROWKEY, key).withColumn("value", F.col("value").cast("binary"))


def cells_from_bytes(stored: DataFrame) -> DataFrame:
    """Readable form of stored cells: key and value decoded from UTF-8."""
    return stored.withColumn(ROWKEY, F.col(ROWKEY).cast("string")).withColumn(
        "value", F.col("value").cast("string")
    )
