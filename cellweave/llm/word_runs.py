"""Runs in texts: stretches of words that repeat with a period, found whole and without trying all pairs.

A run is a stretch of consecutive words with smallest period ``q``, at least ``REPEATS * q``
and ``SHORTEST`` words long, that no neighbouring word extends.  For each period the words at
its multiples form a grid, and every run covers a grid place whose word returns one period
later.  From there two questions give the whole run: how far do the texts from here
and from one period on agree forwards, and how far backwards?

:class:`Agreement` answers them.  It sorts only the suffixes at places of a difference cover:
any two places reach covered ones by the same few steps.  So a few words are compared
one by one, and the rest is the minimum of a range of the sorted suffixes' common prefixes.

All documents of a slice are searched at once, as one row of word numbers with a separator of its own
after each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.llm.text import slices, text_bytes, word_spans

SHORTEST = 12
REPEATS = 2

#: Every distance below ``CYCLE`` is a difference of two of these places, modulo ``CYCLE``.
CYCLE = 13
COVER = np.array([0, 1, 3, 9])
#: Grid places looked at together.
BLOCK = 1 << 20

_covered = np.full(CYCLE, -1)
_covered[COVER] = np.arange(len(COVER))
#: Steps after which two places, by their remainders, are both covered.
_STEPS = np.array([
    [next(s for s in range(CYCLE) if _covered[(a + s) % CYCLE] >= 0 and _covered[(b + s) % CYCLE] >= 0) for b in range(CYCLE)]
    for a in range(CYCLE)
])


class Agreement:
    """How many words agree from two places on; the last word must be unlike all others."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.padded = np.concatenate((words, np.full(CYCLE, -1, words.dtype)))
        places = np.arange(0, len(words) + CYCLE, CYCLE)[:, None] + COVER
        self.places = places.ravel()[: np.searchsorted(places.ravel(), len(words))]
        self._sort()

    def _number(self, places: np.ndarray) -> np.ndarray:
        """The numbers of covered places among the sampled suffixes."""
        return places // CYCLE * len(COVER) + _covered[places % CYCLE]

    def _refine(self, rank: np.ndarray, tied: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Order suffixes of equal rank by ``key``; returns those that are still tied."""
        order = np.lexsort((key, rank[tied]))
        tied, key = tied[order], key[order]
        old = rank[tied]
        group = np.concatenate(([True], old[1:] != old[:-1]))
        part = group | np.concatenate(([True], key[1:] != key[:-1]))
        at = np.arange(len(tied))
        shift = np.maximum.accumulate(np.where(part, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        rank[tied] = old + shift
        return tied[~(part & np.concatenate((part[1:], [True])))]

    def _sort(self) -> None:
        """Rank the sampled suffixes and find how far neighbours in that order agree."""
        count = len(self.places)
        rank, tied = np.zeros(count, np.int64), np.arange(count)
        for step in range(CYCLE):
            if len(tied):
                tied = self._refine(rank, tied, self.padded[self.places[tied] + step])
        # Ranks now tell whether the next CYCLE words are equal; each round doubles that width.
        rounds = []
        width = CYCLE
        while len(tied):
            rounds.append((width, rank.copy()))
            following = self._number(self.places[tied] + width)
            known = following < count
            key = np.where(known, rank[np.where(known, following, 0)], -1)
            tied = self._refine(rank, tied, key)
            width *= 2
        self.rank = rank
        order = np.empty(count, np.int64)
        order[rank] = np.arange(count)
        left, right = order[:-1].copy(), order[1:].copy()
        agreed = np.zeros(max(count - 1, 0), np.int64)
        for width, ranks in reversed(rounds):
            inside = np.flatnonzero(np.maximum(left, right) < count)
            same = inside[ranks[left[inside]] == ranks[right[inside]]]
            agreed[same] += width
            left[same] += width // CYCLE * len(COVER)
            right[same] += width // CYCLE * len(COVER)
        a, b = self.places[order[:-1]] + agreed, self.places[order[1:]] + agreed
        agreed += self._compare(a, b, np.full(len(a), CYCLE))
        self.table = [agreed]
        while 2 ** len(self.table) <= len(agreed):
            last, half = self.table[-1], 2 ** (len(self.table) - 1)
            self.table.append(np.minimum(last[:-half], last[half:]))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many of the next ``most`` words agree, compared one by one."""
        found, going = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
        while len(going):
            step = found[going]
            going = going[self.padded[a[going] + step] == self.padded[b[going] + step]]
            found[going] += 1
            going = going[found[going] < most[going]]
        return found

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of words that agree from places ``a`` and ``b`` on; the places differ."""
        steps = _STEPS[a % CYCLE, b % CYCLE]
        found = self._compare(a, b, steps)
        far = np.flatnonzero(found == steps)
        first = self.rank[self._number(a[far] + steps[far])]
        second = self.rank[self._number(b[far] + steps[far])]
        low, high = np.minimum(first, second), np.maximum(first, second)
        level = np.frexp(high - low)[1] - 1
        for number in np.unique(level):
            at = np.flatnonzero(level == number)
            row = self.table[number]
            found[far[at]] += np.minimum(row[low[at]], row[high[at] - 2**number])
        return found


def grid_places(words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of each document's grids where the word returns one period later."""
    sizes = np.diff(bounds)
    longest = sizes // REPEATS
    documents = np.repeat(np.arange(len(sizes)), longest)
    periods = np.arange(longest.sum()) - np.repeat(np.cumsum(longest) - longest, longest) + 1
    ends = np.cumsum((sizes[documents] - 1) // periods)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, before + BLOCK)), first + 1)
        period = periods[first:last]
        times = np.diff(ends[first:last], prepend=before)
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        period = np.repeat(period, times)
        place = np.repeat(bounds[documents[first:last]], times) + nth * period
        again = words[place] == words[place + period]
        yield place[again], period[again]
        first = last


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs, by start and then period.

    ``words`` holds word numbers from 0 on; document ``n`` has those from ``bounds[n]`` to ``bounds[n + 1]``.
    """
    found = list(grid_places(words, bounds))
    place, period = (np.concatenate(part) if part else np.zeros(0, np.int64) for part in zip(*found or [((), ())]))
    place, period = place.astype(np.int64), period.astype(np.int64)
    if not len(place):
        return place, place, period
    # Only documents with such a word matter; each gets a separator that is found nowhere else.
    document = np.searchsorted(bounds, place, side="right") - 1
    chosen = np.unique(document)
    sizes = np.diff(bounds)[chosen]
    begins = np.cumsum(sizes + 1) - sizes - 1
    row = np.full(sizes.sum() + len(sizes), -1, np.int64)
    inside = np.ones(len(row), bool)
    inside[begins + sizes] = False
    row[inside] = words[np.repeat(bounds[chosen] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
    row[~inside] = words.max() + 1 + np.arange(len(sizes))
    shift = (bounds[chosen] - begins)[np.searchsorted(chosen, document)]
    place = place - shift

    forwards = Agreement(row)(place, place + period)
    # At most one period backwards: with more, an earlier place of the grid is in the run too.
    enough = forwards + 2 * period - 1 >= np.maximum(SHORTEST, REPEATS * period)
    place, period, forwards, shift = place[enough], period[enough], forwards[enough], shift[enough]
    if not len(place):
        return place, place, period
    turned = np.concatenate((row[:-1][::-1], row[-1:]))  # words before the last separator, backwards
    before = len(row) - 1 - place
    backwards = np.zeros(len(place), np.int64)
    some = np.flatnonzero(place > 0)
    backwards[some] = Agreement(turned)(before[some], before[some] - period[some])
    start, end = place - backwards, place + period + forwards
    right = (backwards < period) & (end - start >= np.maximum(SHORTEST, REPEATS * period))
    start, end, period = (start + shift)[right], (end + shift)[right], period[right]
    # A multiple of the smallest period gives the same stretch.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def word_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each word; words are equal if their numbers are."""
    sizes = ends - starts
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    letters = data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode().indices.to_numpy()


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Texts of so many words each, with one space between words."""
    sizes = ends - starts + 1
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    letters = np.full(offsets[-1], 32, np.uint8)
    inside = np.ones(len(letters), bool)
    inside[offsets[1:] - 1] = False
    letters[inside] = data[np.repeat(starts - (np.cumsum(sizes - 1) - sizes + 1), sizes - 1) + np.arange((sizes - 1).sum())]
    edges = offsets[np.concatenate(([0], np.cumsum(counts)))]
    content = letters.tobytes()
    return pa.array([content[a : max(a, b - 1)].decode() for a, b in zip(edges[:-1], edges[1:])], pa.string())


RUNS = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def word_runs(text: Column) -> Column:
    """A text's ``runs`` by start and period, and the text ``collapsed``: each run cut to its first period.

    Words are runs of characters other than ASCII white space; they are joined by one space.
    A NULL or empty text has no runs and collapses to an empty one.
    """

    @F.arrow_udf(RUNS)
    def searched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, bounds = text_bytes(texts)
            for first, last in slices(bounds):
                part, edges = data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
                starts, ends, _ = word_spans(part, edges)
                firsts = np.searchsorted(starts, edges)
                start, end, period = find_runs(word_numbers(part, starts, ends), firsts)
                document = np.searchsorted(firsts, start, side="right") - 1
                repeated = np.zeros(len(starts) + 1, np.int64)
                np.add.at(repeated, start + period, 1)
                np.add.at(repeated, end, -1)
                kept = np.cumsum(repeated[:-1]) == 0
                counts = np.diff(np.concatenate(([0], np.cumsum(kept)))[firsts])
                values = [start - firsts[document], end - start, period]
                runs = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], ["start", "length", "period"])
                offsets = np.searchsorted(document, np.arange(last - first + 1)).astype(np.int32)
                yield pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(offsets, runs), _joined(part, starts[kept], ends[kept], counts)],
                    ["runs", "collapsed"],
                )

    return searched.asNondeterministic()(text)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the one with the smallest start counts, then the smallest period;
    without runs its columns are NULL.  Other columns of ``docs`` are left out.
    """
    found = docs.select("doc_id", word_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    order = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"]))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = found.withColumn("longest", F.array_max(order)).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length"),
        (-F.col("longest.col3")).alias("period"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    exponent = F.floor(F.lit(1000) * F.col("length") / F.col("period")).alias("exponent_milli")
    return longest.select("doc_id", "n_runs", "start", "length", "period", exponent, "runs_sha256", "collapsed_sha256")
