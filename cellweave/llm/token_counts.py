"""Token counts through a digest cache, so that a text is encoded once for each tokenizer version.

The cache is a folder of Parquet files with one row per text digest and tokenizer
digest.  A run joins its distinct texts to the cache, encodes only those it misses,
appends their counts, and reads every document's count from the cache.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.llm.text import slices, text_bytes
from cellweave.session import run_dir
from cellweave.sources.tables import read_parquet_table

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens bigint"

#: Up to so many missing digests, of about 100 bytes each, are sent to every task to pick out their texts.
FEW_MISSES = 200_000

#: Longest document, in tokens, that fits one training sequence.
TOKEN_LIMIT = 4096


@lru_cache(maxsize=2)
def _counter(model: bytes, kind: str):
    """A function from texts to token counts, loaded once per worker."""
    if kind == ".model":
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]


def _token_count(text: Column, model: bytes, kind: str) -> Column:
    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = _counter(model, kind)
        for texts in batches:
            _, bounds = text_bytes(texts)
            counts: list[int] = []
            for first, last in slices(bounds):
                counts += count(texts[first:last].to_pylist())
            yield pa.array(counts, pa.int64())

    return counted(text)


def _content(text: str) -> Column:
    """What the digest covers: the text itself, NULL as empty.

    Both tokenizer kinds see white space and letter case, so nothing else can be
    normalised without changing a count.
    """
    return F.coalesce(F.col(text), F.lit(""))


def fill_cache(docs: DataFrame, cache: str, tokenizer_path: str, text: str = "text") -> str:
    """Append the counts of all texts that the cache lacks; returns the tokenizer's digest.

    Digests alone are compared with the cache, so only texts that it lacks are shuffled.  Their copies are
    reduced to one text per task before that, so a text with many copies is neither encoded twice
    nor gathered in one task.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        model = file.read()
    version = hashlib.sha256(model).hexdigest()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version).select("digest")
    texts = docs.select(_content(text).alias("content")).withColumn("digest", F.sha2("content", 256))
    few = False
    if not known.isEmpty():
        folder = run_dir(spark, "uncounted-texts")
        texts.select("digest").distinct().join(known, "digest", "left_anti").write.parquet(folder)
        misses = spark.read.schema("digest string").parquet(folder)
        few = misses.count() <= FEW_MISSES
    if few:
        texts = texts.join(F.broadcast(misses), "digest", "left_semi")
    each_once = texts.groupBy("digest").agg(F.first("content").alias("content"))
    counts = each_once.join(known, "digest", "left_anti").select(
        F.lit(version).alias("tokenizer"),
        "digest",
        _token_count(F.col("content"), model, os.path.splitext(tokenizer_path)[1]).alias("n_tokens"),
    )
    counts.write.mode("append").parquet(cache)
    return version


def with_token_counts(
    docs: DataFrame, cache: str, tokenizer_path: str, text: str = "text", name: str = "n_tokens"
) -> DataFrame:
    """The documents with their token count in column ``name``; NULL and empty texts count their own tokens, mostly 0.

    Two runs that fill the cache at once may store a digest twice; it still counts once.
    """
    version = fill_cache(docs, cache, tokenizer_path, text)
    stored = (
        docs.sparkSession.read.schema(CACHE_SCHEMA)
        .parquet(cache)
        .where(F.col("tokenizer") == version)
        .groupBy(F.col("digest").alias("_digest"))
        .agg(F.first("n_tokens").alias("_stored"))
    )
    keyed = docs.drop(name).withColumn("_digest", F.sha2(_content(text), 256))
    return keyed.join(stored, "_digest").withColumnRenamed("_stored", name).drop("_digest")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document under the 32k piece model, with a cache of this run's own.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_parquet_table(spark, folder, "documents").select("doc_id", "text")
    cache = run_dir(spark, "token-counts")
    version = fill_cache(docs, cache, model)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    sizes = docs.select(
        "doc_id", F.sha2(_content("text"), 256).alias("digest"), F.octet_length(_content("text")).alias("n_bytes")
    )
    return sizes.join(stored, "digest").select(
        "doc_id", F.col("n_bytes").cast("bigint"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    )
