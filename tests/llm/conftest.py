"""Odd documents made up for the tests: NULLs, empty and long texts, copies, and columns with clashing names."""

from __future__ import annotations

import pytest

PROSE = " ".join(f"word{n} and{n % 7} more{n % 11}" for n in range(60))


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [
        (1, PROSE, "en", "a", "x"),
        (2, PROSE.upper(), "en", "a", "x"),
        (3, PROSE + " tail", "en", "b", None),
        (4, None, None, None, None),
        (5, "", "en", "a", "x"),
        (6, " \n\t ", "de", "b", "x"),
        (7, "É é È", "fr", "b", "x"),
        (7, "É é È", "fr", "b", "x"),
        (None, "one two", "en", "a", "x"),
        (8, "long " * 40_000, "en", "c", "x"),
        (9, "é É È", None, "c", "x"),
    ]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING, label STRING")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
