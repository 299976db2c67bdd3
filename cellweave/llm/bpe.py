"""Byte-level BPE encoding and decoding with a compiled lexicon of the corpus's frequent words.

Texts are cut at single spaces between words, where no token can span the cut.  Spark
counts these words over all documents.  The most frequent ones are encoded once and
compiled into a minimal acyclic transducer: words share prefixes and suffixes, each path
sums to the word's number, and the number leads to its token ids.  The transducer is one
file that Spark hands to every executor, where workers map it into memory.  Words that it
lacks are merged by the tokenizer itself, so ids never depend on the lexicon.

Ids are kept as packed little-endian unsigned 32-bit integers (BINARY).
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellweave.llm.text import slices, text_bytes
from cellweave.session import run_dir
from cellweave.sources.tables import read_parquet_table

LEXICON_WORDS = 1 << 17
LONGEST_WORD = 64
#: Bytes of text encoded, and tokens decoded, at once inside a task.
SLICE_BYTES = 1 << 21
SLICE_TOKENS = 1 << 19

#: First bytes of the UTF-8 characters among which Unicode has white space: two and three bytes long.
SPACE_LEADS_2 = np.isin(np.arange(256), [0xC2])
SPACE_LEADS_3 = np.isin(np.arange(256), [0xE1, 0xE2, 0xE3])


def load_tokenizer(path: str) -> Tokenizer:
    """A byte-level BPE tokenizer whose tokens never reach across a single space between words."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    split = content["pre_tokenizer"]
    plain = content["model"]["type"] == "BPE" and split["type"] == "ByteLevel" and split["use_regex"]
    if not plain or split["add_prefix_space"] or content["normalizer"]:
        raise ValueError("not a plain byte-level BPE tokenizer")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in content["added_tokens"]):
        raise ValueError("added tokens that take in white space are not supported")
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """The bytes of every token by id; NULL for ids without a token.

    Vocabulary files write each byte as a letter: itself if printable, else one from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    byte_of = {chr(byte if byte in printable else next(others)): byte for byte in range(256)}
    ids = tokenizer.get_vocab(with_added_tokens=True)
    tokens: list[bytes | None] = [None] * (max(ids.values()) + 1)
    for token, number in ids.items():
        tokens[number] = bytes(map(byte_of.__getitem__, token)) if byte_of.keys() >= set(token) else token.encode()
    for number, added in tokenizer.get_added_tokens_decoder().items():
        tokens[number] = added.content.encode()
    return pa.array(tokens, pa.large_binary())


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where words begin: at each text's start, and at each space with no other white space beside it.

    Beside characters that share their first byte with a Unicode space, texts stay uncut.
    """
    at = np.flatnonzero(data[:-1] == 32)
    at = at[at > 0]
    before, after = data[at - 1], data[at + 1]
    wide = (before >= 128) & (SPACE_LEADS_2[data[at - 2]] | SPACE_LEADS_3[data[at - 3]])
    cut = (before > 32) & (after > 32) & ~wide & ~SPACE_LEADS_2[after] & ~SPACE_LEADS_3[after]
    begins = np.zeros(len(data), bool)
    begins[at[cut]] = True
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(begins)


def distinct_words(data: np.ndarray, starts: np.ndarray) -> pa.DictionaryArray:
    """The words of some texts in order, each different one stored once."""
    offsets = np.append(starts, len(data)).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()


def compile_lexicon(entries: dict[str, list[int]]) -> np.ndarray:
    """The minimal acyclic transducer of the words, as one array.

    Words are added in byte order; once a branch is complete, its states are replaced by
    equal ones made before, which is what shares suffixes.  Layout: four lengths, then
    transitions (state * 256 + byte), their targets and the words they skip, final states,
    where each word's ids begin, and the ids.
    """
    words = sorted((word.encode(), ids) for word, ids in entries.items())
    final, arcs, size = [False], [{}], [0]
    known: dict[tuple, int] = {}
    branch: list[tuple[int, int, int]] = []  # parent, byte, state of the last word's path

    def close(depth: int) -> None:
        while len(branch) > depth:
            parent, byte, state = branch.pop()
            size[state] = final[state] + sum(size[target] for target in arcs[state].values())
            arcs[parent][byte] = known.setdefault((final[state], *arcs[state].items()), state)

    last = b""
    for word, _ in words:
        shared = len(os.path.commonprefix([last, word]))
        close(shared)
        state = branch[-1][2] if branch else 0
        for byte in word[shared:]:
            final.append(False)
            arcs.append({})
            size.append(0)
            arcs[state][byte] = len(arcs) - 1
            branch.append((state, byte, len(arcs) - 1))
            state = len(arcs) - 1
        final[state] = True
        last = word
    close(0)

    number, queue = {0: 0}, [0]
    keys, targets, skipped = [], [], []
    for state in queue:
        before = int(final[state])
        for byte, target in sorted(arcs[state].items()):
            if target not in number:
                number[target] = len(queue)
                queue.append(target)
            keys.append(number[state] * 256 + byte)
            targets.append(number[target])
            skipped.append(before)
            before += size[target]
    begins = np.cumsum([0] + [len(ids) for _, ids in words])
    parts = [keys, targets, skipped, [final[state] for state in queue], begins, [i for _, ids in words for i in ids]]
    lengths = [len(keys), len(queue), len(begins), len(parts[-1])]
    return np.concatenate([np.asarray(part, np.int64) for part in (lengths, *parts)])


class Lexicon:
    """Looks up many words at once in a compiled transducer."""

    def __init__(self, table: np.ndarray):
        arcs, states, begins, ids = table[:4].tolist()
        ends = np.cumsum([4, arcs, arcs, arcs, states, begins, ids])
        self.keys, self.targets, self.skipped, self.final, self.begins, self.ids = (
            table[a:b] for a, b in zip(ends[:-1], ends[1:])
        )

    def find(self, words: pa.Array) -> np.ndarray:
        """The number of each word, or -1."""
        data, bounds = text_bytes(words)
        lengths = np.diff(bounds)
        state, number = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        active, step = np.flatnonzero(lengths > 0), 0
        lost = np.zeros(len(words), bool)
        while len(active) and len(self.keys):
            wanted = state[active] * 256 + data[bounds[active] + step]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            there = self.keys[at] == wanted
            lost[active[~there]] = True
            active, at = active[there], at[there]
            state[active] = self.targets[at]
            number[active] += self.skipped[at]
            step += 1
            active = active[lengths[active] > step]
        found = ~lost & (lengths > 0) & (self.final[state] == 1)
        return np.where(found, number, -1)


class Merger:
    """The tokenizer's own merges for many words at once, and the bytes of its tokens."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.tokens = token_bytes(self.tokenizer)
        self.sizes = pc.fill_null(pc.binary_length(self.tokens), 0).to_numpy()

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's ids begin.

        Words that may stand side by side go to the tokenizer as one text; the lengths of
        its tokens tell where a word ends.
        """
        data, bounds = text_bytes(words)
        joined = np.zeros(len(data) + 1, bool)
        joined[word_starts(data, bounds[[0, -1]])] = True
        apart = bounds[1:-1][~joined[bounds[1:-1]]].tolist()
        texts = [data[a:b].tobytes().decode() for a, b in zip([0, *apart], [*apart, len(data)])]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(each.ids for each in found), np.int64)
        return ids, np.searchsorted(np.cumsum(self.sizes[ids]), bounds, side="right")


@lru_cache(maxsize=2)
def _worker_merger(name: str) -> Merger:
    return Merger(SparkFiles.get(name))


@lru_cache(maxsize=2)
def _worker_lexicon(name: str) -> Lexicon:
    return Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))


def encode_texts(data: np.ndarray, bounds: np.ndarray, merger: Merger, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and where each text's ids begin."""
    starts = word_starts(data, bounds)
    if not len(starts):
        return np.zeros(0, "<u4"), np.zeros(len(bounds), np.int64)
    found = distinct_words(data, starts)
    words, places = found.dictionary, found.indices.to_numpy()
    numbers = lexicon.find(words)
    unseen = np.flatnonzero(numbers < 0)
    extra, extra_bounds = merger.merge(words.take(pa.array(unseen)))
    begins, ends = lexicon.begins[numbers], lexicon.begins[np.minimum(numbers + 1, len(lexicon.begins) - 1)]
    begins[unseen], ends[unseen] = len(lexicon.ids) + extra_bounds[:-1], len(lexicon.ids) + extra_bounds[1:]
    ids = np.concatenate((lexicon.ids, extra)).astype("<u4")
    lengths = (ends - begins)[places]
    stops = np.cumsum(lengths)
    out = ids[np.arange(stops[-1]) + np.repeat(begins[places] - (stops - lengths), lengths)]
    return out, np.concatenate(([0], stops))[np.searchsorted(starts, bounds)]


def frequent_words(docs: DataFrame, most: int, text: str = "text") -> list[str]:
    """At most ``most`` of the most frequent words of all documents, found more than once.

    A word must be at least so frequent that no more than ``most`` are; that frequency
    follows from the number of words per range of counts, a few hundred numbers.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "word-counts")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(0))
            for first, last in slices(bounds, SLICE_BYTES):
                part = data[bounds[first] : bounds[last]]
                found = distinct_words(part, word_starts(part, bounds[first : last + 1] - bounds[first]))
                times = np.bincount(found.indices.to_numpy(), minlength=len(found.dictionary))
                short = pc.less_equal(pc.binary_length(found.dictionary), LONGEST_WORD)
                words = pa.record_batch([found.dictionary.cast(pa.string()), pa.array(times)], ["word", "count"])
                yield words.filter(short)

    words = docs.select(text).mapInArrow(counted, "word string, count bigint")
    words = words.groupBy("word").agg(F.sum("count").alias("count")).where("count > 1")
    words.withColumn("range", F.floor(F.log2("count") * 8)).write.parquet(folder)
    words = spark.read.parquet(folder)
    least, taken = None, 0
    for number, size in words.groupBy("range").count().orderBy(F.desc("range")).collect():
        taken += size
        if taken > most:
            break
        least = number
    return [] if least is None else [row["word"] for row in words.where(F.col("range") >= least).select("word").collect()]


class Codec:
    """Encodes and decodes columns with one tokenizer file and a lexicon made from ``docs``."""

    def __init__(self, docs: DataFrame, tokenizer_path: str, lexicon_words: int = LEXICON_WORDS, text: str = "text"):
        context = docs.sparkSession.sparkContext
        context.addFile(tokenizer_path)
        self.tokenizer_file = os.path.basename(tokenizer_path)
        words = frequent_words(docs, lexicon_words, text)
        ids, bounds = _worker_merger(self.tokenizer_file).merge(pa.array(words, pa.large_string()))
        table = compile_lexicon({word: ids[a:b].tolist() for word, a, b in zip(words, bounds[:-1], bounds[1:])})
        # Spark serves the file to executors from its own folder and removes that folder at its end.
        self.lexicon_file = f"lexicon-{uuid.uuid4().hex}.npy"
        folder = os.path.join(SparkFiles.getRootDirectory(), uuid.uuid4().hex)
        os.mkdir(folder)
        np.save(os.path.join(folder, self.lexicon_file), table)
        context.addFile(os.path.join(folder, self.lexicon_file))

    def encode(self, text: Column) -> Column:
        """The packed ids of a text; NULL counts as empty.  Special tokens inside texts are recognised."""
        tokenizer_file, lexicon_file = self.tokenizer_file, self.lexicon_file

        @F.arrow_udf("binary")
        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            merger, lexicon = _worker_merger(tokenizer_file), _worker_lexicon(lexicon_file)
            for texts in batches:
                data, bounds = text_bytes(texts)
                # Each slice leaves as soon as it is done, so a worker never holds a batch's ids at once.
                for first, last in slices(bounds, SLICE_BYTES):
                    edges = bounds[first : last + 1]
                    ids, cuts = encode_texts(data[edges[0] : edges[-1]], edges - edges[0], merger, lexicon)
                    yield pa.array([ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())

        return encoded.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The text of packed ids, special tokens included; bytes that are not UTF-8 become U+FFFD."""
        tokenizer_file = self.tokenizer_file

        @F.arrow_udf("string")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = _worker_merger(tokenizer_file).tokens
            for packed in batches:
                sizes = pc.fill_null(pc.binary_length(packed), 0).to_numpy() // 4
                for first, last in slices(np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))), SLICE_TOKENS):
                    part = [content or b"" for content in packed[first:last].to_pylist()]
                    found = tokens.take(pa.array(np.frombuffer(b"".join(part), "<u4")))
                    content, bounds = text_bytes(found)
                    edges = bounds[np.cumsum([0, *sizes[first:last]])]
                    texts = [content[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(edges[:-1], edges[1:])]
                    yield pa.array(texts, pa.string())

        return decoded.asNondeterministic()(ids)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """The path of a tokenizer file in ``tokenizer_dir``, by default the variable ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def with_token_ids(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The documents with ``token_ids`` and ``n_tokens``; columns of these names are replaced."""
    ids = docs.withColumn("token_ids", Codec(docs, tokenizer_path).encode(F.col("text")))
    return ids.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as token count and digests of both results."""
    docs = read_parquet_table(spark, folder, "documents").select("doc_id", "text")
    codec = Codec(docs, tokenizer_file("byte_bpe_50k.json"))
    encoded = docs.select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", "ids", codec.decode(F.col("ids")).alias("decoded")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
