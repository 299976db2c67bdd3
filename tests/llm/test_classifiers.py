"""Scores of the text classifiers depend on the scored text alone."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellweave.llm.language import learn_languages, predict_language
from cellweave.llm.text import whole_grams
from cellweave.llm.toxicity import GRAM, LETTERS, GramFinder, ToxicityModel, spaced_bytes

SIZES = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(scope="module")
def labelled(spark):
    # Insults made up for the test.
    words = ["the cat and the dog", "der hund und die katze", "le chat et le chien"]
    rows = [
        (n, f"{words[n % 3]} {n}{' you zorgbag' if n % 5 == 0 else ' so good'}", "abc"[n % 3], int(n % 5 == 0)) for n in range(150)
    ] + [(200, "Hi", "a", 0), (201, "so bad", "b", 0), (202, "", "a", 0), (203, None, None, 0), (204, "ö", "b", 1)]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, label INT").coalesce(1)


def test_scores_do_not_depend_on_neighbours(spark, labelled):
    languages, toxicity = learn_languages(labelled, F.lit(True)), ToxicityModel(labelled.select("text", "label"))
    before, results = spark.conf.get(SIZES), []
    for size in ("1", "10000"):
        spark.conf.set(SIZES, size)
        try:
            scored = labelled.select("doc_id", predict_language(F.col("text"), languages), toxicity.score(F.col("text")))
            results.append(sorted(map(tuple, scored.collect())))
        finally:
            spark.conf.set(SIZES, before)
    assert results[0] == results[1]


def test_features_equal_brute_force():
    texts = ["So bad, so BAD", "", None, "x", "a\nb c", "so bad"]
    data, bounds = spaced_bytes(pa.array(texts))
    found = [bytes(LETTERS[list(f" {text or ''} ".encode())].astype(np.uint8)) for text in texts]
    grams = sorted({text[n : n + GRAM] for text in found for n in range(len(text) - GRAM + 1)})
    codes = np.array([int.from_bytes(gram, "big") for gram in grams], np.int64)
    owner, feature = GramFinder(codes).find(data, bounds)
    expected = {(n, grams.index(text[k : k + GRAM])) for n, text in enumerate(found) for k in range(len(text) - GRAM + 1)}
    assert set(zip(owner.tolist(), feature.tolist())) == expected
    assert whole_grams(np.array([0, 2, 2, 6]), 3).tolist() == [False, False, True, True]


def test_models_without_labels(spark, labelled):
    toxicity = ToxicityModel(labelled.select("text", "label").limit(0))
    scores = [r[0] for r in labelled.select(toxicity.score(F.col("text"))).collect()]
    assert all(0 <= score < 0.3 for score in scores)
