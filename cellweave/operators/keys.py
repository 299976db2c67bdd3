"""Row keys: put a ``rowkey`` column in front of the source columns.

Four ways to build a key:

* :func:`rowkey_concat` joins the text of columns with no separator;
* :func:`rowkey_expr` joins SQL expressions, which allows separators, hash
  prefixes, padding or reversal;
* :func:`rowkey_column` uses the text of one column, which stays a cell;
* :func:`rowkey_hex` turns hex text into raw key bytes.

A NULL part makes the whole key NULL (``concat``, not ``concat_ws``).  Keys that
are NULL or empty are removed or rejected by :func:`filter_valid_rowkey`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellweave.functions.hexkey import hex_key_bytes
from cellweave.functions.text import col_of, column_text, value_text

ROWKEY = "rowkey"


def _check_no_rowkey_column(df: DataFrame, allowed: str | None = None) -> None:
    if ROWKEY in df.columns and allowed != ROWKEY:
        raise ValueError(
            "source has a column named 'rowkey' that is not the key; rename it first"
        )


def with_rowkey(df: DataFrame, key: Column) -> DataFrame:
    """Prepend ``key`` as ``rowkey`` and keep every source column."""
    return df.select(key.alias(ROWKEY), *[col_of(c) for c in df.columns if c != ROWKEY])


def rowkey_concat(df: DataFrame, columns: list[str]) -> DataFrame:
    """Key = text of ``columns`` in order, joined with no separator.

    ``(1, 23)`` and ``(12, 3)`` both give ``123``; use :func:`rowkey_expr` with a
    separator where that matters.
    """
    if not columns:
        raise ValueError("a row key needs at least one column")
    _check_no_rowkey_column(df, columns[0] if len(columns) == 1 else None)
    return with_rowkey(df, F.concat(*[column_text(df, c) for c in columns]))


def rowkey_expr(df: DataFrame, sql_list: str) -> DataFrame:
    """Key = ``concat(<sql_list>)``: a comma list of columns, literals or SQL expressions.

    The list is handed to Spark's parser whole, so commas inside function calls
    are fine.  The expressions are trusted SQL.  A timestamp has the same UTC text in the
    key as in its cell, whatever the session's zone.
    """
    if sql_list is None or not sql_list.strip():
        raise ValueError("row key expression list is empty")
    _check_no_rowkey_column(df, sql_list.strip() if sql_list.strip() == ROWKEY else None)
    parts = df.select(F.expr(f"struct({sql_list})")).schema.fields[0].dataType.fields
    if not any(isinstance(part.dataType, T.TimestampType) for part in parts):
        return with_rowkey(df, F.expr(f"concat({sql_list})").cast("string"))
    by_place = T.StructType([T.StructField(f"part{n}", part.dataType) for n, part in enumerate(parts)])
    key = F.expr(f"struct({sql_list})").cast(by_place)
    texts = [
        value_text(key[f"part{n}"], part.dataType)
        if isinstance(part.dataType, T.TimestampType)
        else key[f"part{n}"].cast("string")
        for n, part in enumerate(parts)
    ]
    return with_rowkey(df, F.concat(*texts))


def rowkey_column(df: DataFrame, column: str) -> DataFrame:
    """Key = text of one column; that column remains a cell of its own."""
    if column not in df.columns:
        raise ValueError(f"key column {column!r} is not in the source")
    _check_no_rowkey_column(df, column)
    return with_rowkey(df, column_text(df, column))


def rowkey_hex(df: DataFrame, column: str) -> DataFrame:
    """Key = the bytes that hex text spells; NULL when the text is not whole hex pairs."""
    if column not in df.columns:
        raise ValueError(f"key column {column!r} is not in the source")
    _check_no_rowkey_column(df)
    return with_rowkey(df, hex_key_bytes(col_of(column)))


def filter_valid_rowkey(keyed: DataFrame, on_bad_key: str = "drop") -> DataFrame:
    """Remove rows whose key is NULL or empty; with ``on_bad_key='error'``, fail instead.

    A key of one space is kept: keys are never trimmed.
    """
    good = F.col(ROWKEY).isNotNull() & (F.length(ROWKEY) > 0)
    if on_bad_key == "drop":
        return keyed.where(good)
    if on_bad_key == "error":
        return keyed.withColumn(
            ROWKEY,
            F.when(good, F.col(ROWKEY)).otherwise(
                F.raise_error(F.lit("row key is NULL or empty")).cast(
                    keyed.schema[ROWKEY].dataType
                )
            ),
        )
    raise ValueError(f"on_bad_key must be 'drop' or 'error', not {on_bad_key!r}")
