"""Structured Streaming jobs: loads and current-state tables fed by arriving files.

Each job reads Parquet files as a file stream with a declared schema, keeps
its progress in a checkpoint folder under the session's shared directory,
and runs to completion over what is there (``availableNow``).  A restarted
job resumes from its checkpoint without losing or repeating work:

* loads use ``foreachBatch`` and turn micro-batch ``n`` into load ``n + 1``; a
  replayed batch finds its load already attached and skips it;
* current-state tables keep per-key state in Spark's state store
  (a streaming ``max`` aggregation) and append each batch's changed keys; a
  replayed batch appends the same rows again, which cannot change a maximum.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.functions.text import utc_date
from cellweave.operators.cells import STORED_COLUMNS, STORED_SCHEMA
from cellweave.operators.current import CELL_KEY, read_latest_cells, version_order
from cellweave.plans.loads import run_load
from cellweave.plans.sparse_profiles import attribute_writes, fold_writes
from cellweave.plans.table_loads import FIXED_TS, SHARE_KEY, sandbox
from cellweave.session import run_dir
from cellweave.sinks.table import create_target_table
from cellweave.sources.tables import read_parquet_table
from cellweave.spec import LoadSpec


#: Input of one micro-batch of a whole table.  Every batch has a fixed cost, so their number follows the bytes, not the files.
BATCH_BYTES = 1 << 30


def file_stream(
    spark: SparkSession, folder: str, name: str | None, schema, files_per_batch: int = 1, batch_bytes: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream with a fixed schema.

    With ``name`` only the table ``<name>.parquet`` is read, be it one file or a
    directory of part files; without it, every Parquet file that lands in the folder.  Each micro-batch takes at most
    ``files_per_batch`` new files or, if ``batch_bytes`` is given, as many as hold about so many bytes.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if batch_bytes is None else ("maxBytesPerTrigger", batch_bytes)
    reader = spark.readStream.schema(schema).option(*limit)
    # A stream reads a directory; as a pattern, the path may also be a single file.
    return reader.parquet(folder if name is None else f"{folder.rstrip('/')}/{name}.parque[t]")


def run_available(query_writer, checkpoint: str) -> None:
    """Start a stream over everything available now and wait until it is done."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_load(spark: SparkSession, stream: DataFrame, spec: LoadSpec, checkpoint: str) -> str:
    """Load every micro-batch of ``stream`` as its own load; return the target table name."""
    qualified = create_target_table(spark, spec.base_dir, spec.namespace, spec.table)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        run_load(batch.sparkSession, _with_load_id(spec, batch_id + 1), batch)

    run_available(stream.writeStream.foreachBatch(load_batch), checkpoint)
    return qualified


def _with_load_id(spec: LoadSpec, load_id: int) -> LoadSpec:
    import dataclasses

    return dataclasses.replace(spec, load_id=load_id)


def share_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """Share rows read as a file stream, each micro-batch loaded as cells; all stored cells."""
    schema = read_parquet_table(spark, folder, "share_history").schema
    namespace, base = sandbox(spark, "mart", "share_stream_load")
    spec = LoadSpec(
        source="share_history", namespace=namespace, table="share_cells", row_key=SHARE_KEY,
        ts=FIXED_TS, base_dir=base,
    )
    qualified = stream_load(spark, file_stream(spark, folder, "share_history", schema, batch_bytes=BATCH_BYTES), spec, f"{base}/checkpoint")
    return spark.table(qualified).select(*STORED_COLUMNS)


#: Keeps state on the executors' disks, within a fixed amount of memory.  Spark's default store holds all of it
#: in memory and copies it for every batch.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within this block keep their state on disk, unless the session sets a state store itself."""
    if any(spark.conf.get(key, None) is not None for key in STATE_ON_DISK):
        yield
        return
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in STATE_ON_DISK:
            spark.conf.unset(key)


def stream_latest(
    spark: SparkSession, changes: DataFrame, key: list[str], order, out: str, checkpoint: str
) -> DataFrame:
    """Keep ``max(order)`` per ``key`` in streaming state; append each batch's changed keys to ``out``.

    Returns the appended changes as a DataFrame; the newest row per key among
    them is the current state.
    """
    latest = changes.groupBy(*key).agg(F.max(order).alias("_best"))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(out)

    with state_on_disk(spark):
        run_available(latest.writeStream.outputMode("update").foreachBatch(append), checkpoint)
    return spark.read.parquet(out)


def stream_current_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of the stored cell table, followed as a stream of appended load files."""
    base = run_dir(spark, "stream_current_cells")
    cells = file_stream(spark, folder, "cell_store", STORED_SCHEMA, batch_bytes=BATCH_BYTES)
    changes = stream_latest(spark, cells, CELL_KEY, version_order(), f"{base}/changes", f"{base}/checkpoint")
    flat = changes.select(
        *CELL_KEY,
        F.col("_best.ts").alias("ts"),
        F.col("_best.value").alias("value"),
        F.col("_best.load_id").alias("load_id"),
    )
    return read_latest_cells(flat).select(*STORED_COLUMNS)


def stream_sparse_profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse profile rows followed as a stream, each attribute kept at its newest value."""
    base = run_dir(spark, "stream_sparse_profile_upsert")
    schema = read_parquet_table(spark, folder, "sparse_rows").schema
    writes = attribute_writes(file_stream(spark, folder, "sparse_rows", schema, batch_bytes=BATCH_BYTES))
    changes = stream_latest(
        spark, writes, ["key_hex", "name"], F.struct("updated_at", "value"), f"{base}/changes", f"{base}/checkpoint"
    )
    flat = changes.select(
        "key_hex", "name", F.col("_best.value").alias("value"), F.col("_best.updated_at").alias("updated_at")
    )
    return fold_writes(flat)


LATENESS = "2 days"


def day_counts(stream: DataFrame, out: str, checkpoint: str, lateness: str = LATENESS,
               time_column: str = "insert_time") -> DataFrame:
    """Running row counts per UTC landing day of ``time_column``, with a lateness watermark.

    The watermark trails the newest landing time seen by ``lateness``; rows
    older than it are dropped by Spark and closed day windows leave the state.
    Each batch appends the counts it changed to ``out``; the newest count per
    day is the running total.
    """
    spark = stream.sparkSession
    rows = stream.where(F.col(time_column).isNotNull())
    counts = (
        rows.withWatermark(time_column, lateness)
        .groupBy(F.window(time_column, "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            F.col("w.start").alias("day_start"), "rows", F.lit(batch_id).alias("batch_id")
        ).write.mode("append").parquet(out)

    run_available(counts.writeStream.outputMode("update").foreachBatch(append), checkpoint)
    latest = spark.read.parquet(out).groupBy("day_start").agg(F.max_by("rows", "batch_id").alias("rows"))
    return latest.select(utc_date(F.col("day_start")).alias("day"), "day_start", "rows")


def stream_day_counts_watermark(spark: SparkSession, folder: str, lateness: str = LATENESS) -> DataFrame:
    """Share rows read as a file stream, counted per UTC landing day behind a lateness watermark."""
    base = run_dir(spark, "stream_day_counts_watermark")
    schema = read_parquet_table(spark, folder, "share_history").schema
    stream = file_stream(spark, folder, "share_history", schema, batch_bytes=BATCH_BYTES)
    return day_counts(stream, f"{base}/counts", f"{base}/checkpoint", lateness)
