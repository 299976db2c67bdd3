"""Language identification with one bit-sliced Bloom filter for all languages.

Each language contributes its most frequent n-grams of bytes.  A slot of the filter
holds one bit per language, so a few lookups tell all languages that have an n-gram.  A
document's hits per language, less those expected by chance from the filter's fill,
decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellweave.llm.text import mix, slices, spaced_bytes, sums_by_document, whole_grams
from cellweave.llm.training import fold, in_sample
from cellweave.sources.tables import read_parquet_table

GRAM = 4
GRAMS_PER_LANGUAGE = 8192
SLOT_BITS = 18
HASHES = 3
#: Documents learned from per language, at most about so many.
TRAINING_DOCUMENTS = 4000

UNKNOWN = "und"

LOWER = np.arange(256, dtype=np.uint32)
LOWER[65:91] += 32


def _grams(data: np.ndarray) -> np.ndarray:
    """The code of the n-gram that begins at each byte but the last few; A-Z count as a-z."""
    letters = LOWER[data]
    codes = letters[: max(len(data) - GRAM + 1, 0)]
    for step in range(1, GRAM):
        codes = (codes << np.uint32(8)) | letters[step : step + len(codes)]
    return codes


def _slots(codes: np.ndarray) -> list[np.ndarray]:
    hashed = mix(codes.astype(np.uint64) + np.uint64(1))
    return [((hashed >> np.uint64(n * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64) for n in range(HASHES)]


def frequent_grams(docs: DataFrame) -> DataFrame:
    """``lang, gram``: each language's most frequent n-grams; ``docs`` has ``text, lang``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = batch.column(0), batch.column(1).dictionary_encode()
            data, bounds = spaced_bytes(texts)
            owner = langs.indices.to_numpy(zero_copy_only=False)
            for first, last in slices(bounds):
                part, edges = data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
                begins = np.repeat(owner[first:last], np.diff(edges))
                codes = _grams(part)
                keys = (begins[: len(codes)].astype(np.int64) << 32) | codes
                keys, counts = np.unique(keys[whole_grams(edges, GRAM)], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(keys >> 32)), pa.array(keys & 0xFFFFFFFF), pa.array(counts)],
                    ["lang", "gram", "count"],
                )

    counts = docs.select("text", "lang").mapInArrow(count, "lang string, gram bigint, count bigint")
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "gram"))
    return totals.withColumn("rank", rank).where(F.col("rank") <= GRAMS_PER_LANGUAGE).select("lang", "gram")


class LanguageFilter:
    """The filter: ``slots[i]`` holds the bits of all languages, 64 to a word."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = sorted(grams)
        self.slots = np.zeros((-(-len(grams) // 64), 1 << SLOT_BITS), np.uint64)
        for number, language in enumerate(self.languages):
            for at in _slots(grams[language]):
                np.bitwise_or.at(self.slots[number // 64], at, np.uint64(1 << (number % 64)))

    def _bit(self, masks: np.ndarray, number: int) -> np.ndarray:
        return (masks[number // 64] >> np.uint64(number % 64)) & np.uint64(1)

    def shares(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Per language and document, the share of n-grams that the language has, chance hits taken off."""
        codes = _grams(data)
        masks = None
        for at in _slots(codes):
            found = self.slots[:, at]
            masks = found if masks is None else masks & found
        whole = whole_grams(bounds, GRAM)
        masks = masks * whole
        count = np.maximum(sums_by_document(whole, bounds), 1)
        out = np.zeros((len(self.languages), len(bounds) - 1))
        for number in range(len(self.languages)):
            chance = float(self._bit(self.slots, number).mean()) ** HASHES
            hits = sums_by_document(self._bit(masks, number), bounds)
            out[number] = np.clip((hits / count - chance) / (1 - chance), 0, 1)
        return out


def learn_languages(docs: DataFrame, learn: Column) -> LanguageFilter:
    """A filter learned from about ``TRAINING_DOCUMENTS`` documents of each language where ``learn`` holds."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & learn)
    sizes = F.broadcast(known.groupBy("lang").count())  # one row for each language
    sample = known.join(sizes, "lang").where(in_sample(TRAINING_DOCUMENTS, F.col("count"), "doc_id"))
    grams: dict[str, list[int]] = {}
    for lang, gram in frequent_grams(sample).collect():
        grams.setdefault(lang, []).append(gram)
    return LanguageFilter({lang: np.array(codes, np.uint32) for lang, codes in grams.items()})


def predict_language(text: Column, languages: LanguageFilter) -> Column:
    """``struct<lang, score>``: the language with the largest share, and its part of all shares.

    Texts that are NULL or have no letter are ``und`` with score 0.  Ties go to the first name, as do
    texts without a known n-gram, with score 0.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*languages.languages, UNKNOWN], dtype=object)
        for texts in batches:
            data, bounds = spaced_bytes(texts)
            best, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
            for first, last in slices(bounds):
                part = bounds[first : last + 1]
                shares = languages.shares(data[part[0] : part[-1]], part - part[0])
                shares = np.vstack([shares, np.zeros(last - first)])
                best.append(shares.argmax(axis=0))
                scores.append(shares.max(axis=0) / np.maximum(shares.sum(axis=0), 1e-9))
            langs = pa.array(names[np.concatenate(best)], pa.string())
            yield pa.StructArray.from_arrays([langs, pa.array(np.concatenate(scores))], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predicted.asNondeterministic()(text)).otherwise(unknown)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four of five folds; the fifth is held out."""
    docs = read_parquet_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold(5) == 0
    languages = learn_languages(docs, ~held_out)
    found = docs.select("doc_id", predict_language(F.col("text"), languages).alias("found"))
    return found.select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")
