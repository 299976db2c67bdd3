"""Secrets in texts, found through a trigram index of each batch of documents.

Every rule is a regular expression.  From its parts that must occur follows a
Boolean query of trigrams, for example ``(tok AND oke AND ken) OR (sec AND ...)``.
A task builds the postings of those trigrams for its batch, intersects and unites
them, and runs the expression only on the documents left.  A rule without any
trigram that must occur runs on every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.llm.text import slices, text_bytes
from cellweave.sources.tables import read_parquet_table

#: Kind -> (expression, group whose length counts, least length), in the order that breaks ties.
#: The first three are the base kinds; matches shorter than the least length are dropped.
RULES = {
    "assign": (
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    "github": (r"gh[opsur]_[A-Za-z0-9]{36,}", 0, 1),
    "slack": (r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 1),
    "web_token": (r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 1),
}
BASE_KINDS = ("assign", "access", "hex")

#: A trigram query: a trigram of lower-case text, ("and" | "or", parts), or None where every document may match.
Query = str | tuple | None

#: Alternatives followed side by side before the query gives up on telling them apart.
MOST_STRINGS = 64


def _joined(kind: str, parts: list[Query]) -> Query:
    if kind == "and":
        parts = [part for part in parts if part is not None]
    elif any(part is None for part in parts):
        return None
    parts = list(dict.fromkeys(parts))
    return None if not parts else parts[0] if len(parts) == 1 else (kind, tuple(parts))


def _holds(strings: set[str]) -> Query:
    """The query of texts that hold one of the strings."""
    each = [_joined("and", [s[i : i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)]
    return _joined("or", each)


def _exact(node) -> set[str] | None:
    """All lower-case strings that a part of an expression matches, if they are few."""
    op, value = node
    if op is ops.LITERAL:
        return {chr(value).lower()}
    if op is ops.IN and all(item is ops.LITERAL for item, _ in value):
        return {chr(code).lower() for _, code in value}
    if op is ops.SUBPATTERN:
        return _exact_sequence(value[-1])
    if op is ops.BRANCH:
        found = [_exact_sequence(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if op is ops.MAX_REPEAT and value[1] == 1:
        found = _exact_sequence(value[2])
        return found if found is None or value[0] else found | {""}
    return None


def _exact_sequence(nodes) -> set[str] | None:
    strings = {""}
    for node in nodes:
        found = _exact(node)
        if found is None or len(strings) * len(found) > MOST_STRINGS:
            return None
        strings = {left + right for left in strings for right in found}
    return strings


def trigram_query(nodes) -> Query:
    """The trigrams that every match of a parsed expression must hold."""
    needed, run = [], {""}
    for node in nodes:
        found = _exact(node)
        if found is not None and len(run) * len(found) <= MOST_STRINGS:
            run = {left + right for left in run for right in found}
            continue
        needed.append(_holds(run))
        run = found or {""}
        op, value = node
        if found is not None:
            continue
        if op is ops.SUBPATTERN:
            needed.append(trigram_query(value[-1]))
        elif op is ops.BRANCH:
            needed.append(_joined("or", [trigram_query(branch) for branch in value[1]]))
        elif op is ops.MAX_REPEAT and value[0] >= 1:
            needed.append(trigram_query(value[2]))
    return _joined("and", [*needed, _holds(run)])


def _trigrams(query: Query) -> set[str]:
    if query is None or isinstance(query, str):
        return {query} - {None}
    return set().union(*map(_trigrams, query[1]))


LOWER = np.arange(256, dtype=np.uint32)
LOWER[65:91] += 32


class TrigramIndex:
    """Which documents of a batch hold each trigram that some rule asks for."""

    @staticmethod
    @lru_cache(maxsize=1)
    def plan() -> tuple[dict[str, re.Pattern], dict[str, Query], dict[str, int], np.ndarray]:
        """Compiled rules, their queries, a number for each trigram, and the numbers by trigram bytes."""
        compiled = {kind: re.compile(rule[0]) for kind, rule in RULES.items()}
        queries = {kind: trigram_query(parser.parse(rule[0])) for kind, rule in RULES.items()}
        wanted = sorted(set().union(*map(_trigrams, queries.values())))
        numbers = {trigram: number for number, trigram in enumerate(wanted, 1) if trigram.isascii()}
        table = np.zeros(1 << 24, np.uint8)
        for trigram, number in numbers.items():
            table[int.from_bytes(trigram.encode())] = number
        return compiled, queries, numbers, table

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        _, self.queries, self.numbers, table = self.plan()
        self.count = len(bounds) - 1
        letters = LOWER[data]
        codes = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
        found = table[codes]
        at = np.flatnonzero(found)
        documents = np.searchsorted(bounds, at, side="right") - 1
        pairs = np.unique(found[at].astype(np.int64) * self.count + documents)
        number, self.documents = np.divmod(pairs, max(self.count, 1))
        self.ends = np.searchsorted(number, np.arange(len(self.numbers) + 2))

    def search(self, query: Query) -> np.ndarray:
        """Numbers of the documents that may match."""
        if query is None:
            return np.arange(self.count)
        if isinstance(query, str):
            number = self.numbers.get(query)
            if number is None:
                return np.arange(self.count)
            return self.documents[self.ends[number] : self.ends[number + 1]]
        kind, parts = query
        return reduce(np.intersect1d if kind == "and" else np.union1d, map(self.search, parts))


def _matches(text: str, kind: str, pattern: re.Pattern) -> Iterator[tuple[int, int]]:
    _, group, least = RULES[kind]
    for match in pattern.finditer(text):
        start, end = match.span(group)
        if end - start >= least:
            yield match.span()


def _found_in(texts: pa.Array, data: np.ndarray, bounds: np.ndarray) -> list[list[dict]]:
    index, strings = TrigramIndex(data, bounds), texts.to_pylist()
    found: list[list[tuple[int, int, int]]] = [[] for _ in strings]
    kinds = list(RULES)
    for place, (kind, pattern) in enumerate(index.plan()[0].items()):
        for number in index.search(index.queries[kind]).tolist():
            found[number] += [(start, place, end) for start, end in _matches(strings[number] or "", kind, pattern)]
    return [[{"kind": kinds[k], "start": s, "end": e} for s, k, e in sorted(spans)] for spans in found]


SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"


def secret_spans(text: Column) -> Column:
    """The secrets of a text as ``kind, start, end``, by start and then kind; ends are exclusive code points.

    Matches of a kind don't overlap; those of different kinds may.  NULL has none.
    """

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = [pa.field("kind", pa.string()), pa.field("start", pa.int64()), pa.field("end", pa.int64())]
        for texts in batches:
            data, bounds = text_bytes(texts)
            found: list[list[dict]] = []
            for first, last in slices(bounds):
                part = bounds[first : last + 1]
                found += _found_in(texts[first:last], data[part[0] : part[-1]], part - part[0])
            yield pa.array(found, pa.list_(pa.struct(fields)))

    return spans.asNondeterministic()(text)


def with_secrets(docs: DataFrame, text: str = "text", name: str = "secrets") -> DataFrame:
    """The documents with their secrets' spans in column ``name``; other columns stay as they are."""
    return docs.withColumn(name, secret_spans(F.col(text)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: secrets of each base kind, a digest of those spans, and the list of all spans."""
    found = with_secrets(read_parquet_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("secrets")

    def number(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[number(kind) for kind in BASE_KINDS], F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )
