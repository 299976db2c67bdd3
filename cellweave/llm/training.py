"""Rows to learn from: folds by document id and bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def fold(folds: int, doc_id: str = "doc_id") -> Column:
    """The document's fold, 0 to ``folds`` - 1: crc32 of its id as text; NULL counts as ''."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def in_sample(most: Column | int, of: Column | int, *key: str) -> Column:
    """True for about ``most`` of ``of`` rows, chosen by a hash of the key; for all if there are fewer."""
    place = F.pmod(F.xxhash64(F.lit("sample"), *key), F.lit(_STEPS))
    return place * F.lit(1.0) * of <= F.lit(1.0) * most * _STEPS


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn: Column, most: int) -> DataFrame:
    """``text, label`` of about ``most`` labelled documents for which ``learn`` holds.

    Only the sampled labels, of bounded number, are sent to the tasks that scan the texts.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & learn).select(
        "doc_id", F.col(label).cast("int").alias("label")
    )
    sample = usable.where(in_sample(most, usable.count(), "doc_id"))
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
