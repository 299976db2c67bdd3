"""Cell order: the order a sorted store keeps and bulk files must follow.

Row keys and values compare as unsigned bytes; Spark orders ``BINARY`` and
default-collation ``STRING`` that way, so no custom comparator is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellweave.functions.text import col_of
from cellweave.operators.keys import ROWKEY
from cellweave.sources.tables import input_bytes

#: Parquet input of one partition whose cells a task sorts; as cells it takes about a hundred times as much memory.
SORTED_BYTES = 1 << 20
#: More partitions than this cost more in shuffle blocks than they gain.
MOST_PARTITIONS = 100_000


def sort_qualifiers(cells: DataFrame) -> DataFrame:
    """Order each row's cells by qualifier within a partition; no shuffle, no global order."""
    return cells.sortWithinPartitions("rowkey", "qualifier")


def sorted_partitions(rows: DataFrame) -> int | None:
    """How many partitions the cells of ``rows`` need so that a task sorts its own in memory; None if Spark can't tell."""
    size = input_bytes(rows)
    return None if size is None else min(max(-(-size // SORTED_BYTES), 1), MOST_PARTITIONS)


def partition_rows_by_key(keyed: DataFrame) -> DataFrame:
    """Deal keyed rows by their key over partitions of bounded size, before they become cells.

    A task that sorts or groups the cells of its rows then needs the same memory however large the input
    files are.  Rows that share a key stay together, so grouping by key needs no further shuffle.
    """
    partitions = sorted_partitions(keyed)
    return keyed.repartition(*([partitions] if partitions else []), ROWKEY)


#: What neighbouring cells share when they travel as one record.
SHARED = ["rowkey", "family", "ts", "load_id"]


def neighbours_as_records(stored: DataFrame) -> DataFrame:
    """Stored cells with neighbours of one row packed into one record: lists of their qualifiers and values.

    Stored files hold the cells of a row side by side.  A record for a row takes much less room in a shuffle than a
    record for each cell, and nothing is sorted for it.  Cells of a row that lie apart give several records.
    """

    def neighbours_as_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            shared = [batch.column(name) for name in SHARED]
            differs = [pc.fill_null(pc.not_equal(column[1:], column[:-1]), True) for column in shared]
            starts = np.flatnonzero(np.append(True, reduce(pc.or_, differs).to_numpy(zero_copy_only=False)))
            ends = pa.array(np.append(starts, batch.num_rows), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, batch.column(name)) for name in ("qualifier", "value")]
            yield pa.RecordBatch.from_arrays([c.take(pa.array(starts)) for c in shared] + lists, [*SHARED, "qualifier", "value"])

    lists = "rowkey BINARY, family STRING, ts BIGINT, load_id BIGINT, qualifier ARRAY<STRING>, value ARRAY<BINARY>"
    return stored.select(*SHARED, "qualifier", "value").mapInArrow(neighbours_as_lists, lists)


def partition_cells_by_row(stored: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal stored cells by row key over ``partitions``, so that all cells of a row meet in one task.

    For targets in which no single row holds a large part of the cells.
    """
    dealt = neighbours_as_records(stored).repartition(*([partitions] if partitions else []), "rowkey")
    return dealt.select(*SHARED, F.inline(F.arrays_zip("qualifier", "value")))


def range_partition_rows(keyed: DataFrame, num_files: int | None = None) -> DataFrame:
    """Split keyed rows into key ranges, one per output file, before they become cells.

    Partitioning the rows instead of the cells moves each row once rather
    than once per column.  A usable row key never spans two ranges.  Rows whose key is
    NULL or empty never reach a file, so they are spread by a hash of their content
    instead of filling one range.
    """
    usable = F.length(ROWKEY) > 0
    content = [col_of(f.name) for f in keyed.schema if not isinstance(f.dataType, T.MapType | T.VariantType)]
    spread = F.when(F.coalesce(usable, F.lit(False)), F.lit(0).cast("bigint")).otherwise(F.xxhash64(*content))
    if num_files is None:
        return keyed.repartitionByRange(F.col(ROWKEY), spread)
    return keyed.repartitionByRange(num_files, F.col(ROWKEY), spread)


def sort_cells(cells: DataFrame, num_files: int | None = None, ranged: bool = False) -> DataFrame:
    """All cells in store order: key, family, qualifier ascending, newest version first.

    Partitions hold non-overlapping key ranges in ascending order.  When the
    rows were already range-partitioned (``ranged``), only the local sort runs.
    Repeated cells are kept.
    """
    if not ranged:
        cells = range_partition_rows(cells, num_files)
    return cells.sortWithinPartitions(
        F.col("rowkey"), F.col("family"), F.col("qualifier"), F.col("ts").desc()
    )


def with_global_position(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in the global ``order``, without one-task sorting.

    The rows are range-partitioned and sorted in place, and the sorted result
    is checkpointed to the shared checkpoint folder, so every later read sees
    the same partition boundaries.  A per-partition row count (one row per
    partition, a size fixed by the partition count and not by the data) gives
    each partition its offset; rows then number themselves inside their
    partition.  Nothing is gathered in a single task.
    """
    from pyspark.sql import Window

    from cellweave.session import shared_dir

    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    first = ordered.groupBy("_pid").agg(F.min("_mid").alias("_first"))
    marks = F.broadcast(offsets.join(first, "_pid"))
    return ordered.join(marks, "_pid").select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col("_off") + F.col("_mid") - F.col("_first") + 1).alias(name),
    )


def with_running_total(df: DataFrame, order: list, weight: str, name: str = "before") -> DataFrame:
    """Add the sum of ``weight`` over all rows strictly before each row in the global ``order``.

    Same layout as :func:`with_global_position`: a checkpointed range-sorted
    copy, one partial sum per partition for the offsets, and a running sum
    inside each partition.
    """
    from pyspark.sql import Window

    from cellweave.session import shared_dir

    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    ordered = ordered.checkpoint(eager=True)
    sums = ordered.groupBy("_pid").agg(F.sum(weight).alias("_w"))
    offsets = F.broadcast(
        sums.select(
            "_pid",
            F.coalesce(
                F.sum("_w").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias("_off"),
        )
    )
    inside = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    return ordered.join(offsets, "_pid").select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col("_off") + F.coalesce(F.sum(weight).over(inside), F.lit(0))).alias(name),
    )
