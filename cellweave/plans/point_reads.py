"""Reads of single stored rows by their keys, without reading the rest of the table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.operators.current import read_latest_cells, read_latest_cells_for_keys

#: So many keys at most are compared in the scan itself.
MOST_IN_SCAN = 500


def any_of(column: Column, values: list) -> Column:
    """Whether the column equals any of the values, in a form that Parquet checks against each row group.

    Spark pushes a long ``IN`` list down only as a range, but equality tests one by one; they
    are paired up so that the condition stays shallow.
    """
    tests = [column == F.lit(value) for value in values]
    while len(tests) > 1:
        tests = [reduce(Column.__or__, tests[n : n + 2]) for n in range(0, len(tests), 2)]
    return tests[0] if tests else F.lit(False)


def look_up_rows(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """``rowkey, found, family, qualifier, ts, value``: the current cells of each asked key, once per key.

    ``keys`` has one column, ``rowkey``; a key that isn't stored gives one row with ``found`` false and NULLs.
    Up to ``MOST_IN_SCAN`` keys reach the scan, where statistics and Bloom filters skip
    row groups that can't hold one; a longer list is joined.
    """
    asked = keys.select("rowkey").where(F.col("rowkey").isNotNull()).distinct()
    first = [bytearray(r[0]) for r in asked.limit(MOST_IN_SCAN + 1).collect()]
    if len(first) <= MOST_IN_SCAN:
        current = read_latest_cells(stored.where(any_of(F.col("rowkey"), first)))
    else:
        current = read_latest_cells_for_keys(stored, asked, ["rowkey"])
    return asked.join(current, "rowkey", "left").select(
        "rowkey", F.col("ts").isNotNull().alias("found"), "family", "qualifier", "ts", "value"
    )
