"""Counts a load reports about itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def load_row_count(keyed: DataFrame) -> DataFrame:
    """One row: the number of source rows (not cells) a load converts."""
    return keyed.agg(F.count(F.lit(1)).alias("rows"))


def observe_rows(df: DataFrame, name: str, *extra) -> tuple[DataFrame, Observation]:
    """Count rows as they pass, without a separate job; read the count after the action.

    Place it after any exchange whose boundaries are sampled, or the sampling
    pass counts the rows a second time.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows"), *extra), obs
