"""Exact copies: texts equal but for the case of A-Z, found through an extendible-hash index on shared files.

The index has one entry for each distinct text.  Texts are chained by a 64-bit key, and those with the
same key are compared byte by byte, because the whole text is part of the grouping key.  Spark reduces
every map task's copies to one entry first, so a text that fills a third of the rows reaches its
owner as one entry per task.

The leading bits of a key choose a slot of the directory, and the slot names a bucket.  The directory
doubles as the number of entries does.  Only buckets that are too full split; the others go on covering
several slots.  Each owner task writes a range of buckets in key order.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellweave.llm.text import lower_ascii
from cellweave.session import run_dir
from cellweave.sources.tables import read_parquet_table

#: Entries that a bucket may hold before it splits (about 100 bytes each).
BUCKET_ENTRIES = 20_000

#: The directory has so many more bits than even buckets need, for buckets that split earlier than others.
SPARE_BITS = 3

ENTRY = ["bucket", "key", "digest"]


def _normal_text(text: Column) -> Column:
    return lower_ascii(F.coalesce(text, F.lit("")))


def equal_texts(docs: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """One entry per distinct text: ``key, digest, keep_id`` (the largest id; NULL if there is none) and ``group_size``."""
    keyed = docs.select(_normal_text(F.col(text)).alias("bytes"), F.col(row_id).alias("id"))
    return (
        keyed.groupBy(F.xxhash64("bytes").alias("key"), "bytes")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", F.sha2("bytes", 256).alias("digest"), "keep_id", "group_size")
    )


def _slot(bits: int) -> Column:
    """The leading ``bits`` of the key."""
    return (F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0)).cast("bigint").alias("slot")


def split_buckets(sizes: DataFrame, bits: int, most: int) -> DataFrame:
    """``slot, bucket, depth``: the bucket of each slot, named by its first slot, and the bits that choose it.

    ``sizes`` has ``slot, entries``.  A bucket splits in two while it holds more than ``most`` entries and
    covers more than one slot.
    """
    levels = sizes.select("slot", "entries", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    levels = levels.withColumn("prefix", F.expr(f"shiftright(slot, {bits} - depth)"))
    held = levels.groupBy("depth", "prefix").agg(F.sum("entries").alias("held"))
    fits = held.where((F.col("held") <= most) | (F.col("depth") == bits)).select("depth", "prefix")
    depths = levels.join(fits, ["depth", "prefix"]).groupBy("slot").agg(F.min("depth").alias("depth"))
    first = F.expr(f"shiftleft(shiftright(slot, {bits} - depth), {bits} - depth)")
    return depths.select("slot", first.alias("bucket"), "depth")


@dataclasses.dataclass
class CopyIndex:
    """An index under ``folder`` whose directory has ``2 ** bits`` slots."""

    spark: SparkSession
    folder: str
    bits: int

    @property
    def entries(self) -> DataFrame:
        """``bucket, key, digest, keep_id, group_size`` of every distinct text."""
        return self.spark.read.parquet(f"{self.folder}/entries")

    @property
    def directory(self) -> DataFrame:
        """``slot, bucket, depth`` of all slots that have entries."""
        return self.spark.read.parquet(f"{self.folder}/directory")

    def placed(self, keyed: DataFrame) -> DataFrame:
        """Rows that have a ``key`` with the ``bucket`` that the directory names for it."""
        slots = self.directory.select("slot", "bucket")
        return keyed.withColumn("slot", _slot(self.bits)).join(slots, "slot").drop("slot")


def build_copy_index(docs: DataFrame, folder: str, most: int = BUCKET_ENTRIES) -> CopyIndex:
    """Write the index of all distinct texts under ``folder``; a bucket has at most about ``most`` entries."""
    spark = docs.sparkSession
    equal_texts(docs).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    buckets = texts.count() // most
    index = CopyIndex(spark, folder, buckets.bit_length() + SPARE_BITS if buckets else 0)
    sizes = texts.groupBy(_slot(index.bits)).agg(F.count(F.lit(1)).alias("entries"))
    split_buckets(sizes, index.bits, most).write.parquet(f"{folder}/directory")
    ordered = index.placed(texts).repartitionByRange("bucket").sortWithinPartitions(*ENTRY)
    ordered.select(*ENTRY, "keep_id", "group_size").write.parquet(f"{folder}/entries")
    return index


def _keyed(docs: DataFrame, text: str, *columns: Column | str) -> DataFrame:
    """The columns with the key and digest of each row's text."""
    texts = docs.select(*columns, _normal_text(F.col(text)).alias("bytes"))
    return texts.select("*", F.xxhash64("bytes").alias("key"), F.sha2("bytes", 256).alias("digest")).drop("bytes")


def look_up_copies(docs: DataFrame, index: CopyIndex, text: str = "text") -> DataFrame:
    """The documents' ids with ``text_sha256``, ``keep_id`` and ``group_size`` from the index.

    Adaptive execution splits the rows of a text with very many copies over several tasks.
    """
    found = index.placed(_keyed(docs, text, "doc_id")).join(index.entries, ENTRY)
    return found.select("doc_id", "keep_id", "group_size", F.col("digest").alias("text_sha256"))


def keep_one_copy(docs: DataFrame) -> DataFrame:
    """One whole row of each distinct text: the one with the largest ``doc_id``, or one of these if the id repeats.

    The id is part of the look-up, so the rows of a text with very many copies spread over all tasks.
    """
    index = build_copy_index(docs, run_dir(docs.sparkSession, "copy-index"))
    own = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc")
    # In a struct, missing ids are equal to each other.
    rows = index.placed(_keyed(docs, "text", own, F.struct("doc_id").alias("id")))
    kept = rows.join(index.entries.select(*ENTRY, F.struct("keep_id").alias("id")), [*ENTRY, "id"], "left_semi")
    same_row = Window.partitionBy(*ENTRY, "id").orderBy("key")
    return kept.withColumn("row", F.row_number().over(same_row)).where("row = 1").select("doc.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it; rows that repeat an id and its text keep one."""
    docs = read_parquet_table(spark, folder, "documents").select("doc_id", "text")
    found = look_up_copies(docs, build_copy_index(docs, run_dir(spark, "copy-index")))
    same_row = Window.partitionBy("text_sha256", "doc_id").orderBy("keep_id")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(same_row) == 1)
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
