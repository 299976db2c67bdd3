"""Which tokens of two tokenizers cover the same text, and how usual each pairing is in the corpus.

Both tokenizers, a byte-level BPE and a sentencepiece model that starts with a space, encode
a space followed by the text.  Their own spans of each token are the coarse cuts.  A span holds
whole characters, so a token with only part of a character, or a single byte, is cut by its
decoded bytes.

No token reaches across a single space between words.  Each different word is therefore
aligned once, and a text's alignment is that of its words in a row.

Two tokens are linked where their bytes overlap.  A pair's count is the number of documents
that link it.  Frequent pairs are looked up in a table of bounded size that every task
holds; the rest, none of them in many documents, goes through a join.
"""

from __future__ import annotations

import dataclasses
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cellweave.llm.bpe import distinct_words, load_tokenizer, token_bytes, tokenizer_file, word_starts
from cellweave.llm.text import slices, text_bytes
from cellweave.session import run_dir
from cellweave.sources.tables import read_parquet_table

#: A worker goes on to remember words until it has so many.
REMEMBERED = 1 << 19
#: Pairs that every task holds at most.
FREQUENT = 1 << 20

SPACE = "▁"

ALIGNED = (
    "struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups: string, "
    "pairs: array<bigint>, times: array<int>>"
)


def piece_bytes(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece by id: ``<0xHH>`` is one byte, U+2581 a space."""
    found = []
    for number in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(number)
        found.append(bytes([int(piece[3:5], 16)]) if pieces.is_byte(number) else piece.replace(SPACE, " ").encode())
    return found


def _expand(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the given ranges, one range after the other."""
    return np.repeat(begins - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def _edges(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths)))


class Side:
    """The tokens that one tokenizer gives for many words: ids, the token edges of words, and byte cuts."""

    def __init__(self, ids: list[list[int]], spans: list[list[tuple[int, int]]], added: int, tokens: pa.Array):
        self.ids = np.fromiter(chain.from_iterable(ids), np.int64)
        self.edges = _edges(np.fromiter(map(len, ids), np.int64, len(ids)))
        self.spans = np.fromiter(chain.from_iterable(chain.from_iterable(spans)), np.int64).reshape(-1, 2) + added
        self.spans[self.edges[:-1][np.diff(self.edges) > 0], 0] = 0
        self.content, self.decoded = text_bytes(tokens.take(pa.array(self.ids)))

    def keeps_bytes(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For which words the tokens' bytes are the word's."""
        own, lengths = np.diff(self.decoded[self.edges]), np.diff(bounds)
        same = own == lengths
        differ = self.content[np.repeat(same, own)] != data[np.repeat(same, lengths)]
        same[np.repeat(np.flatnonzero(same), lengths[same])[differ]] = False
        return same

    def ends(self, letters: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The byte at which each token ends.

        ``letters`` tells where each character begins and ``firsts`` which one begins each word.
        Spans give whole characters; a token that holds only a part ends where its decoded bytes do.
        """
        begin, end = letters[self.spans + np.repeat(firsts, np.diff(self.edges))[:, None]].T
        whole = end - begin == np.diff(self.decoded)
        return np.where(whole, end, self.decoded[1:])

    def only(self, words: np.ndarray) -> None:
        """Forget the tokens of all other words."""
        counts = np.diff(self.edges)
        chosen = np.repeat(words, counts)
        lengths = np.diff(self.decoded)[chosen]
        self.ids, self.spans, self.decoded = self.ids[chosen], self.spans[chosen], _edges(lengths)
        self.edges = _edges(counts * words)


@dataclasses.dataclass
class Alignments:
    """Words' numbers of tokens, groups and links (-1 if bytes were changed), their links, and groups as text."""

    sizes: np.ndarray
    links: np.ndarray
    groups: pa.Array

    def __add__(self, other: Alignments) -> Alignments:
        return Alignments(
            np.concatenate((self.sizes, other.sizes)),
            np.concatenate((self.links, other.links)),
            pa.concat_arrays([self.groups, other.groups]),
        )


class Aligner:
    """Aligns words under two tokenizers and remembers the first ones it meets."""

    def __init__(self, letters_path: str, pieces_path: str):
        self.letters = load_tokenizer(letters_path)
        self.letters.encode_special_tokens = True
        self.letter_tokens = token_bytes(self.letters)
        self.pieces = SentencePieceProcessor(model_file=pieces_path)
        pieces = piece_bytes(self.pieces)
        if any(b" " in piece.lstrip(b" ") for piece in pieces):
            raise ValueError("pieces that reach across words are not supported")
        self.piece_tokens = pa.array(pieces, pa.large_binary())
        # An id as text with what comes after it: more of its side, the other side, or the next group.
        sides = [(len(self.letter_tokens), ",|"), (len(self.piece_tokens), ",;")]
        names = [f"{number}{after}" for count, marks in sides for after in marks for number in range(count)]
        self.names = pa.array(names, pa.large_string())
        self.known: dict[str, int] = {}
        self.remembered = Alignments(np.zeros((0, 4), np.int64), np.zeros(0, np.int64), pa.array([], pa.large_string()))

    def align(self, words: list[str]) -> Alignments:
        """The alignment of each word; all words start with a space."""
        data, bounds = text_bytes(pa.array(words, pa.large_string()))
        found = self.letters.encode_batch(words, add_special_tokens=False)
        a = Side([each.ids for each in found], [each.offsets for each in found], 0, self.letter_tokens)
        # The second tokenizer adds the first space itself, so its spans start after it.
        found = self.pieces.encode([word[1:] for word in words], return_type="offset_mapping", num_threads=1)
        b = Side([each["ids"] for each in found], [each["offsets"] for each in found], 1, self.piece_tokens)

        kept = a.keeps_bytes(data, bounds) & b.keeps_bytes(data, bounds)
        if not kept.all():
            a.only(kept)
            b.only(kept)
            data, bounds = data[np.repeat(kept, np.diff(bounds))], _edges(np.diff(bounds) * kept)
        letters = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        firsts = np.searchsorted(letters, bounds[:-1])
        ends_a, ends_b = a.ends(letters, firsts), b.ends(letters, firsts)

        cuts = np.union1d(ends_a, ends_b)  # every link ends where one of its tokens does
        at_a, at_b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
        links = a.ids[at_a] * len(self.piece_tokens) + b.ids[at_b]
        both = cuts[(ends_a[at_a] == cuts) & (ends_b[at_b] == cuts)]
        of_words = [np.diff(np.searchsorted(each, bounds, side="right")) for each in (both, cuts)]
        sizes = np.stack([np.diff(a.edges), np.diff(b.edges), *of_words], axis=1)
        sizes[~kept] = -1

        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        last_a, last_b = (each == both[group] for each, group in ((ends_a, group_a), (ends_b, group_b)))
        count_a, count_b = len(self.letter_tokens), len(self.piece_tokens)
        names = np.concatenate((a.ids + last_a * count_a, b.ids + last_b * count_b + 2 * count_a))
        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        text, places = text_bytes(self.names.take(pa.array(names[order])))
        offsets = np.ascontiguousarray(places[a.edges + b.edges])
        groups = pa.Array.from_buffers(pa.large_string(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(text)])
        return Alignments(sizes, links, groups)

    def words(self, words: list[str]) -> tuple[Alignments, np.ndarray]:
        """Alignments that include all words, and where each word's is."""
        places = np.fromiter((self.known.get(word, -1) for word in words), np.int64, len(words))
        new = np.flatnonzero(places < 0)
        if not len(new):
            return self.remembered, places
        missing = [words[n] for n in new]
        places[new] = len(self.remembered.sizes) + np.arange(len(new))
        found = self.remembered + self.align(missing)
        if len(self.known) < REMEMBERED:
            self.known.update(zip(missing, places[new].tolist()))
            self.remembered = found
        return found, places

    def texts(self, texts: pa.Array) -> pa.StructArray:
        """The alignment of each text; NULL, empty and changed ones have no tokens."""
        texts, nothing, space = texts.cast(pa.large_string()), *(pa.scalar(each, pa.large_string()) for each in ("", " "))
        spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), nothing, pc.binary_join_element_wise(nothing, texts, space))
        data, bounds = text_bytes(spaced)
        starts = word_starts(data, bounds)
        count, total = len(texts), len(self.letter_tokens) * len(self.piece_tokens)
        distinct = distinct_words(data, starts)
        found, places = self.words(distinct.dictionary.to_pylist())
        places, edges = places[distinct.indices.to_numpy()], np.searchsorted(starts, bounds)
        document = np.repeat(np.arange(count), np.diff(edges))
        changed = np.zeros(count, bool)
        changed[document[found.sizes[places, 0] < 0]] = True
        document, places = document[~changed[document]], places[~changed[document]]
        edges = np.searchsorted(document, np.arange(count + 1))

        sums = np.diff(np.concatenate((np.zeros((1, 4), np.int64), np.cumsum(found.sizes[places], axis=0)))[edges], axis=0)
        text, cuts = text_bytes(found.groups.take(pa.array(places)))
        content, cuts = text.tobytes().decode("ascii"), cuts[edges].tolist()
        groups = [content[a : max(a, b - 1)] for a, b in zip(cuts[:-1], cuts[1:])]  # without the last ';'

        lengths = np.maximum(found.sizes[:, 3], 0)
        links = found.links[_expand((np.cumsum(lengths) - lengths)[places], lengths[places])]
        pairs, times = np.unique(np.repeat(document, lengths[places]) * total + links, return_counts=True)
        offsets = np.searchsorted(pairs, np.arange(count + 1) * total).astype(np.int32)
        columns = [pa.array(sums[:, n]) for n in range(4)] + [
            pa.array(groups, pa.string()),
            pa.ListArray.from_arrays(offsets, pairs % total),
            pa.ListArray.from_arrays(offsets, times.astype(np.int32)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


@lru_cache(maxsize=1)
def _worker_aligner(letters: str, pieces: str) -> Aligner:
    return Aligner(SparkFiles.get(letters), SparkFiles.get(pieces))


def aligned_tokens(spark: SparkSession, text: Column, letters_path: str, pieces_path: str) -> Column:
    """A text's alignment: token and group counts, ``groups`` as ``a1,a2|b1;a3|b2,b3``, and its linked pairs.

    A pair is the first id times the size of the second vocabulary plus the second id; ``times`` tells
    how often the text links it.  Special tokens inside texts are plain text.
    """
    for path in (letters_path, pieces_path):
        spark.sparkContext.addFile(path)
    names = os.path.basename(letters_path), os.path.basename(pieces_path)

    @F.arrow_udf(ALIGNED)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _worker_aligner(*names)
        for texts in batches:
            _, bounds = text_bytes(texts)
            for first, last in slices(bounds):
                yield aligner.texts(texts[first:last])

    return aligned.asNondeterministic()(text)


def _looked_up(spark: SparkSession, table: pa.Table, pairs: Column, times: Column) -> Column:
    """Sums over the pairs found in ``table``, and the pairs that it lacks."""
    order = np.argsort(table["pair"].to_numpy())
    columns = [table[name].to_numpy()[order] for name in ("pair", "n_docs", "best")]
    shared = spark.sparkContext.broadcast(columns)

    @F.arrow_udf("struct<n_best: bigint, count_sum: bigint, pairs: array<bigint>, times: array<int>>")
    def looked_up(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known, n_docs, best = shared.value
        for lists, numbers in batches:
            bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))))
            flat, repeats = lists.flatten().to_numpy(), numbers.flatten().to_numpy().astype(np.int64)
            at = np.minimum(np.searchsorted(known, flat), max(len(known) - 1, 0))
            there = known[at] == flat if len(known) else np.zeros(len(flat), bool)
            at = np.where(there, at, 0)
            sums = [
                np.diff(np.concatenate(([0], np.cumsum(repeats * there * values[at] if len(known) else repeats * 0)))[bounds])
                for values in (best, n_docs)
            ]
            offsets = np.concatenate(([0], np.cumsum(~there)))[bounds].astype(np.int32)
            yield pa.StructArray.from_arrays(
                [
                    *[pa.array(each, pa.int64()) for each in sums],
                    pa.ListArray.from_arrays(offsets, flat[~there]),
                    pa.ListArray.from_arrays(offsets, repeats[~there].astype(np.int32)),
                ],
                ["n_best", "count_sum", "pairs", "times"],
            )

    return looked_up(pairs, times)


def with_pair_counts(aligned: DataFrame, second_size: int, frequent: int = FREQUENT) -> DataFrame:
    """Replace ``pairs`` and ``times`` by ``n_best`` and ``count_sum``, sums over each document's links.

    A pair's count is the number of rows that hold it.  ``count_sum`` adds up the counts of all links;
    ``n_best`` counts links whose count is the highest that the first token has with any other.
    ``second_size`` is the size of the second vocabulary.  At most ``frequent`` pairs can be in so many rows
    that they hold more than one part in ``frequent`` of all entries; these are sent to every task.
    """
    spark, folder = aligned.sparkSession, run_dir(aligned.sparkSession, "token-pairs")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "rows")
    counts = saved(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs")), "counts")
    first = F.floor(F.col("pair") / second_size).alias("first")
    highest = counts.groupBy(first).agg(F.max("n_docs").alias("most"))  # at most one row for each first token
    counts = counts.withColumn("first", first).join(F.broadcast(highest), "first")
    counts = counts.select("pair", "n_docs", (F.col("n_docs") == F.col("most")).cast("int").alias("best"))

    entries = counts.agg(F.sum("n_docs")).first()[0] or 0
    table = counts.where(F.col("n_docs") * frequent > entries).toArrow()
    found = _looked_up(spark, table, F.col("pairs"), F.col("times")).alias("found")
    parts = saved(rows.select("*", found).drop("pairs", "times"), "parts")

    rest = parts.select("row", F.inline(F.arrays_zip("found.pairs", "found.times"))).toDF("row", "pair", "times")
    sums = rest.join(counts, "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("best")).alias("more_best"), F.sum(F.col("times") * F.col("n_docs")).alias("more_sum")
    )
    return parts.join(sums, "row", "left").select(
        *[name for name in parts.columns if name not in ("row", "found")],
        (F.col("found.n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("found.count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
    )


def document_token_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's alignment of byte-level tokens with pieces: sizes, pair counts and a digest of its groups."""
    letters, pieces = (tokenizer_file(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    docs = read_parquet_table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", aligned_tokens(spark, F.col("text"), letters, pieces).alias("found"))
    digest = F.when(F.col("found.n_a") == 0, "").otherwise(F.sha2("found.groups", 256)).alias("groups_sha256")
    sizes = found.select("doc_id", "found.n_a", "found.n_b", "found.n_groups", "found.n_links", digest, "found.pairs", "found.times")
    return with_pair_counts(sizes, SentencePieceProcessor(model_file=pieces).get_piece_size())
