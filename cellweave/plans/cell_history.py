"""Validity periods of stored cells: which value a cell had from when until when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellweave.operators.current import CELL_KEY
from cellweave.sources.tables import read_cell_table


def cell_periods(stored: DataFrame) -> DataFrame:
    """``rowkey, family, qualifier, valid_from, valid_to, value``: one row for each period with one value.

    At each version time the cell of the latest load counts, then the greatest value.  Neighbouring
    times with equal bytes are one period; the last one has no end.  An empty value is a value.
    All steps share one shuffle by cell key, and repeats are reduced before it.
    """
    in_time = Window.partitionBy(*CELL_KEY).orderBy("ts")
    at_time = stored.groupBy(*CELL_KEY, "ts").agg(F.max(F.struct("load_id", "value")).alias("newest"))
    versions = at_time.select(*CELL_KEY, "ts", "newest.value")
    starts = versions.withColumn("before", F.lag("value").over(in_time)).where(~F.col("value").eqNullSafe(F.col("before")))
    return starts.select(
        *CELL_KEY, F.col("ts").alias("valid_from"), F.lead("ts").over(in_time).alias("valid_to"), "value"
    )


def periods_at(periods: DataFrame, at: int) -> DataFrame:
    """The periods that hold at version time ``at``."""
    return periods.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def cell_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The validity periods of every stored cell."""
    return cell_periods(read_cell_table(spark, folder))


CELL_HISTORY_INTERVALS_SQL = """
WITH versions AS (
  SELECT rowkey, family, qualifier, ts, value FROM cell_store
  QUALIFY row_number() OVER (PARTITION BY rowkey, family, qualifier, ts ORDER BY load_id DESC, value DESC) = 1),
starts AS (
  SELECT * FROM versions
  QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts))
SELECT rowkey, family, qualifier, ts AS valid_from,
       lead(ts) OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts) AS valid_to, value
FROM starts
"""
