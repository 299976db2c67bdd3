"""Key-ordered files of bounded size, whatever the row keys' shares of the data are.

Equal numbers of rows don't make equal files: rows differ in width, and one account can hold a tenth of all cells.
Here the bytes before each key, counted in key order over all data, decide which file it goes to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellweave.functions.text import col_of
from cellweave.operators.ordering import with_running_total
from cellweave.plans.table_loads import sandbox
from cellweave.session import shared_dir
from cellweave.sinks.table import staging_dir
from cellweave.sources.tables import read_parquet_table

PARTS = 64


def with_slots(cells: DataFrame, parts: int = PARTS) -> DataFrame:
    """Add ``size`` and ``slot`` to text cells ``rowkey, qualifier, value``; slots follow the order of key and qualifier.

    With T a ``parts``-th of all bytes, a slot holds at most 2T or a single larger cell, and only
    keys of more than T are split.  Keys are summed before they are ordered; cells are ordered
    only for the split keys, of which there are fewer than ``parts``.
    """
    sized = cells.withColumn("size", sum(F.octet_length(name) for name in ("rowkey", "qualifier", "value")).cast("bigint"))
    keys = with_running_total(sized.groupBy("rowkey").agg(F.sum("size").alias("size")), ["rowkey"], "size")
    total = int(keys.agg(F.sum("size")).first()[0] or 0)
    window = F.expr(f"2 * (before * {parts} div {max(total, 1)})")
    large = F.col("size") * parts > total

    # First keys of the slots of whole keys: at most one for each part.
    firsts = keys.where(~large).groupBy(window.alias("slot")).agg(F.min("rowkey").alias("first")).orderBy("slot").collect()
    firsts = F.array(*[F.struct(F.lit(r["first"]).alias("first"), F.lit(r["slot"]).alias("slot")) for r in firsts])
    split = F.broadcast(keys.where(large).select("rowkey", F.col("before").alias("key_before")))

    whole = sized.join(split, "rowkey", "left_anti")
    slot = F.element_at(F.filter(firsts, lambda each: each["first"] <= F.col("rowkey")), -1)["slot"]
    of_split = sized.join(split, "rowkey")
    start = of_split.groupBy("rowkey").agg(F.sum("size").alias("size"))
    inside = with_running_total(of_split, ["rowkey", "qualifier", "value"], "size", "cells_before")
    # Bytes of the split keys before each one, to turn the running total into a place within the key.
    earlier = F.broadcast(
        start.withColumn("split_before", F.sum("size").over(Window.orderBy("rowkey")) - F.col("size")).drop("size")
    )
    placed = inside.join(earlier, "rowkey").withColumn(
        "before", F.col("key_before") + F.col("cells_before") - F.col("split_before")
    )
    columns = [col_of(name) for name in sized.columns]
    # A cell of more than T ends its window and gets a slot of its own after it.
    return whole.select(*columns, slot.alias("slot")).union(placed.select(*columns, window + large.cast("int")))


def write_bounded_files(cells: DataFrame, path: str, parts: int = PARTS) -> DataFrame:
    """Write text cells as one file for each slot under ``path``; returns them as read back, with their ``slot``."""
    slotted = with_slots(cells, parts).repartition("slot").sortWithinPartitions("slot", "rowkey", "qualifier")
    slotted.write.mode("errorifexists").partitionBy("slot").parquet(path)
    return cells.sparkSession.read.parquet(path)


def file_ranges(written: DataFrame) -> DataFrame:
    """Per written file, counted from 0 in key order: first and last row key, cells and bytes."""
    files = written.groupBy("slot").agg(
        F.min("rowkey").alias("first_rowkey"), F.max("rowkey").alias("last_rowkey"),
        F.count("*").alias("cells"), F.sum("size").alias("bytes"),
    )
    number = F.row_number().over(Window.orderBy("slot")) - 1  # over one row for each file
    return files.select(number.cast("bigint").alias("file_no"), "first_rowkey", "last_rowkey", "cells", "bytes")


def size_bounded_cell_files(spark: SparkSession, folder: str) -> DataFrame:
    """All share names as wide account rows, in files of bounded size; one row for each written file."""
    shares = read_parquet_table(spark, folder, "share_history").select(
        F.col("user_id").cast("string").alias("rowkey"), F.col("share_id").cast("string").alias("qualifier"),
        F.coalesce("name", F.lit("")).alias("value"),
    )
    namespace, base = sandbox(spark, "mart", "size_bounded_cell_files")
    shared_dir(spark)
    path = f"{staging_dir(base, namespace, 'account_rows', 1)}/attempt-{uuid.uuid4().hex[:12]}"
    return file_ranges(write_bounded_files(shares, path))
