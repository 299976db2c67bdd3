"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A feature is whether a document holds an n-gram of bytes.  Its value is the logarithm of
how much more often toxic documents hold it than others.  Logistic regression with an L2
penalty then weighs these values, as in the NB-SVM of Wang and Manning (2012).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.llm.text import IS_SPACE, slices, spaced_bytes, whole_grams
from cellweave.llm.training import fold, labelled_texts
from cellweave.sources.tables import read_parquet_table

GRAM = 5
FEATURES = 8192
LEAST_DOCUMENTS = 5
#: Labelled documents learned from, at most about so many.
TRAINING_DOCUMENTS = 12000
THRESHOLD = 0.3

TABLE_BITS = 22

LETTERS = np.arange(256, dtype=np.uint64)
LETTERS[65:91] += np.uint64(32)
LETTERS[IS_SPACE] = 32


def _grams(data: np.ndarray) -> np.ndarray:
    """The code of the n-gram at each byte, in lower case with every space alike."""
    letters = LETTERS[data]
    codes = letters[: max(len(data) - GRAM + 1, 0)]
    for step in range(1, GRAM):
        codes = (codes << np.uint64(8)) | letters[step : step + len(codes)]
    return codes.astype(np.int64)


def gram_ratios(rows: DataFrame) -> DataFrame:
    """``gram, ratio`` of the n-grams that tell toxic documents from others best; ``rows`` has ``text, label``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = spaced_bytes(batch.column(0))
            toxic = batch.column(1).to_numpy(zero_copy_only=False) == 1
            found = [np.unique(_grams(data[a:b])) for a, b in zip(bounds[:-1], bounds[1:])]
            grams, places = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]), return_inverse=True)
            marks = np.repeat(toxic, [len(each) for each in found])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(grams),
                    pa.array(np.bincount(places[marks], minlength=len(grams))),
                    pa.array(np.bincount(places[~marks], minlength=len(grams))),
                ],
                ["gram", "toxic", "other"],
            )

    sizes = rows.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") != 1)).first()
    counts = rows.mapInArrow(count, "gram bigint, toxic bigint, other bigint").groupBy("gram")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    ratio = F.log((F.col("toxic") + 1) / (sizes[0] + 1)) - F.log((F.col("other") + 1) / (sizes[1] + 1))
    clarity = F.abs("ratio") / F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("other") + 1))
    return (
        counts.where(F.col("toxic") + F.col("other") >= LEAST_DOCUMENTS)
        .withColumn("ratio", ratio)
        .orderBy(clarity.desc(), "gram")
        .limit(FEATURES)
        .select("gram", "ratio")
    )


class GramFinder:
    """Finds which of a fixed set of n-grams each document holds."""

    def __init__(self, grams: np.ndarray):
        self.grams = np.sort(grams)
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return ((grams * -7046029254386353131) >> (64 - TABLE_BITS)) & ((1 << TABLE_BITS) - 1)

    def find(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and feature numbers, each pair once."""
        codes = _grams(data)
        at = np.flatnonzero(self.table[self._slot(codes)] & whole_grams(bounds, GRAM))
        place = np.minimum(np.searchsorted(self.grams, codes[at]), max(len(self.grams) - 1, 0))
        same = self.grams[place] == codes[at] if len(self.grams) else np.zeros(len(at), bool)
        owner = np.searchsorted(bounds, at[same], side="right") - 1
        pairs = np.unique(owner * np.int64(FEATURES) + place[same])
        return pairs // FEATURES, pairs % FEATURES


def fit_weights(owner: np.ndarray, feature: np.ndarray, ratios: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of the scaled features and a bias, by gradient descent with momentum on the logistic loss.

    Without any labels nothing is known to be toxic: every score is then close to 0.
    """
    if not len(labels):
        return np.append(np.zeros(len(ratios)), -30.0)
    values, count = ratios[feature], len(labels)
    weights, speed = np.zeros(len(ratios) + 1), np.zeros(len(ratios) + 1)
    weights[-1] = np.log((labels.sum() + 1) / (count - labels.sum() + 1))
    scale = 1 / max(np.bincount(owner, values**2, minlength=1).mean(), 1)
    for _ in range(400):
        logits = np.bincount(owner, values * weights[feature], minlength=count) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels
        gradient = np.bincount(feature, values * error[owner], minlength=len(ratios)) / count + 1e-4 * weights[:-1]
        speed = 0.9 * speed - 4 * np.append(gradient * scale, error.mean() * scale)
        weights = weights + speed
    return weights


class ToxicityModel:
    """Scores texts between 0 and 1."""

    def __init__(self, rows: DataFrame):
        found = gram_ratios(rows).collect()
        ratios = {row["gram"]: row["ratio"] for row in found}
        self.finder = GramFinder(np.array(list(ratios), np.int64))
        finder = self.finder

        def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data, bounds = spaced_bytes(batch.column(0))
                owner, feature = finder.find(data, bounds)
                ends = np.searchsorted(owner, np.arange(len(bounds)))
                packed = [feature[a:b].astype("<u2").tobytes() for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1)], ["features", "label"])

        examples = rows.mapInArrow(features, "features binary, label int").collect()
        each = [np.frombuffer(row["features"], "<u2").astype(np.int64) for row in examples]
        owner = np.repeat(np.arange(len(each)), [len(found) for found in each])
        scales = np.array([ratios[gram] for gram in self.finder.grams.tolist()])
        labels = np.array([row["label"] == 1 for row in examples], float)
        weights = fit_weights(owner, np.concatenate([*each, np.zeros(0, np.int64)]), scales, labels)
        self.weights, self.bias = scales * weights[:-1], weights[-1]

    def score(self, text: Column) -> Column:
        """The probability that the whole text is toxic; NULL counts as empty."""
        finder, weights, bias = self.finder, self.weights, self.bias

        @F.arrow_udf("double")
        def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                data, bounds = spaced_bytes(texts)
                logits = [np.zeros(0)]
                for first, last in slices(bounds):
                    part = bounds[first : last + 1]
                    owner, feature = finder.find(data[part[0] : part[-1]], part - part[0])
                    logits.append(np.bincount(owner, weights[feature], minlength=last - first) + bias)
                yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(logits), -30, 30))))

        return scored.asNondeterministic()(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from three of four folds of the labels."""
    docs = read_parquet_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_parquet_table(spark, folder, "labels")
    held_out = fold(4) == 2
    model = ToxicityModel(labelled_texts(docs, labels, "toxic", ~held_out, TRAINING_DOCUMENTS))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
