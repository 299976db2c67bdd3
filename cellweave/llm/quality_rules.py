"""Quality rules kept as a ledger: every rule is evaluated once per document, decisions come later.

``rule_ledger`` adds the measurements of a document and one bit per failed
rule.  A policy is a versioned set of rules; applying one is a single bitwise
AND on the stored bits, so a changed policy never reads texts again.
``rule_ablation`` tells from the same bits what each rule costs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.llm.text import IS_SPACE, mix, slices, span_hashes, sums_by_document, text_bytes, word_spans
from cellweave.sources.tables import read_parquet_table

WINDOW = 8

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letter_words", "n_upper_words",
)

#: Rule name -> condition on the measurements that a failing document meets, in bit order.  Only append.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"],
    "few_letter_words": lambda m: 100 * m["n_letter_words"] < 60 * m["n_words"],
    "mostly_upper_case": lambda m: 100 * m["n_upper_words"] > 50 * m["n_words"],
    "long_words": lambda m: m["word_chars"] > 20 * m["n_words"],
}

BASE_RULES = ("few_words", "repeated_windows")

#: Policy version -> the rules a kept document must pass.
POLICIES = {
    1: BASE_RULES,
    2: tuple(RULES),
}

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
LETTERS = np.zeros(256, bool)
LETTERS[list(range(65, 91)) + list(range(97, 123)) + list(range(128, 256))] = True
LOWER = np.zeros(256, bool)
LOWER[97:123] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True


def _repeated(keys: np.ndarray, keep: str | bool) -> np.ndarray:
    return pd.Series(keys.view(np.int64)).duplicated(keep=keep).to_numpy()


def measure(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The measurements of each document of a slice.

    Words, windows and lines are compared by 64-bit hashes that also hold the
    document's number.
    """
    count = len(bounds) - 1
    starts, ends, owner = word_spans(data, bounds)
    out = {"n_words": np.bincount(owner, minlength=count)}
    letters = ~IS_SPACE[data] & ((data & 0xC0) != 0x80)
    out["word_chars"] = sums_by_document(letters, bounds)
    out["n_symbols"] = sums_by_document(SYMBOLS[data], bounds)

    newline = np.flatnonzero(data == 10)
    line_starts = np.union1d(bounds[:-1], newline + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts, len(data))[1:]
    line_ends = line_ends - (data[line_ends - 1] == 10)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_owner = np.searchsorted(bounds, line_starts, side="right") - 1
    lines = mix(span_hashes(data, line_starts, line_ends) + line_owner.astype(np.uint64))
    out["n_lines"] = np.bincount(line_owner, minlength=count)
    out["n_dup_lines"] = np.bincount(line_owner[_repeated(lines, "first")], minlength=count)

    windows = span_hashes(data, starts, ends)
    reach = 1
    while reach < WINDOW and len(windows) > reach:
        windows = mix(windows[:-reach] * np.uint64(3) + mix(windows[reach:]))
        reach *= 2
    covered = np.zeros(len(starts) + 1, np.int64)
    if reach == WINDOW:
        whole = np.flatnonzero(owner[: len(windows)] == owner[WINDOW - 1 :])
        again = whole[_repeated(mix(windows[whole] + owner[whole].astype(np.uint64)), False)]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + WINDOW, -1)
    out["n_repeat_words"] = np.bincount(owner[np.cumsum(covered[:-1]) > 0], minlength=count)

    def words_with(table: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(table[data])
        return np.searchsorted(at, ends) > np.searchsorted(at, starts)

    out["n_letter_words"] = np.bincount(owner[words_with(LETTERS)], minlength=count)
    out["n_upper_words"] = np.bincount(owner[words_with(UPPER) & ~words_with(LOWER)], minlength=count)
    return out


def _measurements(text: Column) -> Column:
    @F.arrow_udf("struct<" + ", ".join(f"{name}: bigint" for name in MEASURES) + ">")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, bounds = text_bytes(texts)
            parts = [
                measure(data[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo]) for lo, hi in slices(bounds)
            ]
            columns = [
                pa.array(np.concatenate([part[name] for part in parts] or [np.zeros(0)]).astype(np.int64))
                for name in MEASURES
            ]
            yield pa.StructArray.from_arrays(columns, list(MEASURES))

    # Not deterministic: else the optimizer may run it once for a filter and once more for the output.
    return measured.asNondeterministic()(text)


def rule_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def rule_ledger(docs: DataFrame, text: str = "text", ledger: str = "ledger") -> DataFrame:
    """The documents with one more column: a struct of measurements and ``failed_rules`` bits.

    NULL and empty texts have no words and fail ``few_words``.  Other columns pass
    through unread, whatever their names; a column named like the ledger is replaced.
    """
    measured = docs.withColumn(ledger, _measurements(F.col(text)))
    measures = F.col(ledger)
    bits = F.lit(0).cast("bigint")
    for place, fails in enumerate(RULES.values()):
        bits = bits + F.when(fails(measures), F.lit(1 << place)).otherwise(0)
    return measured.withColumn(ledger, measures.withField("failed_rules", bits))


def passes(failed_rules: Column, policy: int) -> Column:
    """Whether a policy keeps a document with these failure bits."""
    return failed_rules.bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def keep_passing(docs: DataFrame, policy: int = 2) -> DataFrame:
    """The documents that the policy keeps, with their own columns."""
    name = "_ledger"
    judged = rule_ledger(docs, ledger=name)
    return judged.where(passes(F.col(name)["failed_rules"], policy)).drop(name)


def rule_ablation(ledger: DataFrame, policy: int = 2, failed_rules: str = "failed_rules") -> DataFrame:
    """Per rule of the policy: documents that fail it, and documents that fail nothing else.

    The second count is what dropping the rule would bring back.  Bits are counted
    in one aggregation; the ledger is read once.
    """
    mask = rule_mask(POLICIES[policy])
    bits = F.col(failed_rules).bitwiseAND(F.lit(mask))
    names = list(RULES)
    counts = ledger.groupBy(bits.alias("bits")).count()
    rules = F.explode(
        F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(1 << names.index(n)).alias("bit")) for n in POLICIES[policy]])
    )
    each = counts.select("bits", "count", rules.alias("r"))
    failed = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(failed, F.col("count"))), F.lit(0)).alias("failing"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("failing_only_this"),
    )


def document_quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The rule ledger of every document with the base verdict and the current policy's."""
    docs = read_parquet_table(spark, folder, "documents").select("doc_id", "text")
    return rule_ledger(docs).select("doc_id", "ledger.*").select(
        "doc_id",
        *MEASURES,
        "failed_rules",
        (~passes(F.col("failed_rules"), 1)).alias("base_failed"),
        passes(F.col("failed_rules"), 2).alias("kept"),
    )
