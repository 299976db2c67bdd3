"""Shared views of text: ASCII lower case, word counts, and documents as byte arrays.

A word is a run of characters other than space and ``\\t \\n \\v \\f \\r``; other
Unicode spaces belong to words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACES = " \t\n\x0b\x0c\r"

#: Bytes handled at once inside a task; a longer document is handled alone.
SLICE_BYTES = 1 << 21

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACES.encode())] = True

_rng = np.random.default_rng(20240501)
#: A random odd number for each byte value and one multiplier, for polynomial hashes.
BYTE_CODES = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)
STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def word_count(text: Column) -> Column:
    """Number of words as BIGINT; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a batch of texts and where each text begins; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_large_binary(texts.type) else "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    width = np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    bounds = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return content[bounds[0] : bounds[-1]], bounds - bounds[0]


def spaced_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts, each with a space before and after, so that edges look like word edges."""
    data, bounds = text_bytes(texts)
    count = len(bounds) - 1
    out = np.full(len(data) + 2 * count, 32, np.uint8)
    out[np.arange(len(data)) + 1 + 2 * np.repeat(np.arange(count), np.diff(bounds))] = data
    return out, bounds + 2 * np.arange(count + 1)


def whole_grams(bounds: np.ndarray, size: int) -> np.ndarray:
    """For each place of the bytes, whether an n-gram of ``size`` bytes from there ends within its document."""
    whole = np.ones(max(int(bounds[-1]) - size + 1, 0), bool)
    for step in range(1, size):
        cut = bounds - step
        whole[cut[(cut >= 0) & (cut < len(whole))]] = False
    return whole


def slices(bounds: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive runs of documents of about ``limit`` bytes; a longer document stands alone."""
    first, count = 0, len(bounds) - 1
    while first < count:
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """``STEP`` and its inverse to the powers 0 to count - 1, modulo 2**64."""
    if len(_powers[0]) < count:
        size = 1 << (count - 1).bit_length()
        for at, base in enumerate((STEP, STEP_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[at] = np.multiply.accumulate(table)
    return _powers[0][:count], _powers[1][:count]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each non-empty span; spans are in order and don't overlap."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    up, down = powers(len(data) + 1)
    terms = BYTE_CODES[data] * up[:-1]
    edges = np.empty(2 * len(starts), np.int64)
    edges[0::2], edges[1::2] = starts, ends
    if edges[-1] == len(data):
        edges = edges[:-1]
    sums = np.add.reduceat(terms, edges)[0::2]
    return mix(sums * down[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document number of every word; a document's edge ends a word."""
    inside = ~IS_SPACE[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[bounds] = True
    before = np.concatenate(([False], inside[:-1])) & ~breaks[:-1] if len(data) else inside
    after = np.concatenate((inside[1:], [False])) & ~breaks[1:] if len(data) else inside
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(bounds, starts, side="right") - 1


def sums_by_document(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of the flags hold within each document."""
    at = np.flatnonzero(flags)
    return np.diff(np.searchsorted(at, bounds)).astype(np.int64)
