"""Text quality by a small byte-level convolutional network, written and trained in numpy.

A document is cut into overlapping chunks that cover all of it.  Each byte becomes a
short learned vector; learned filters slide over the chunk and keep their strongest
response; a hidden layer turns the responses into a logit.  The mean logit of all
chunks gives the document's probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.llm.text import text_bytes
from cellweave.llm.training import fold, labelled_texts
from cellweave.sources.tables import read_parquet_table

CHUNK, CHUNK_STEP = 512, 384
#: A filter sees two neighbouring steps of this many bytes, and moves by one.
STEP = 4
BYTE_SIZE, FILTERS, HIDDEN = 8, 32, 16

#: Labelled documents learned from, at most about so many, and chunks used of each.
TRAINING_DOCUMENTS = 8000
CHUNKS_PER_DOCUMENT = 8
BATCHES, BATCH = 3000, 64
THRESHOLD = 0.3
CHUNKS_AT_ONCE = 512


def chunks(data: np.ndarray) -> np.ndarray:
    """The document's chunks, one per row; the last is filled up with zero bytes, an empty text is one chunk."""
    count = 1 + max(0, -(-(len(data) - CHUNK) // CHUNK_STEP))
    padded = np.zeros((count - 1) * CHUNK_STEP + CHUNK, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::CHUNK_STEP]


class ChunkNetwork:
    """The network's parameters, its forward pass and its training."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        width = STEP * BYTE_SIZE
        self.parts = {
            "bytes": normal(256, BYTE_SIZE, scale=0.5),
            "filters": normal(width, 2 * FILTERS, scale=(2 * width) ** -0.5),
            "filter_bias": np.zeros(FILTERS, np.float32),
            "hidden": normal(FILTERS, HIDDEN, scale=FILTERS**-0.5),
            "hidden_bias": np.zeros(HIDDEN, np.float32),
            "out": normal(HIDDEN, scale=HIDDEN**-0.5),
            "out_bias": np.zeros(1, np.float32),
        }

    def _pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte vectors by step, and every filter's response at every step."""
        p = self.parts
        vectors = p["bytes"][rows].reshape(-1, STEP * BYTE_SIZE)
        half = (vectors @ p["filters"]).reshape(len(rows), CHUNK // STEP, 2 * FILTERS)
        return vectors, half[:, :-1, :FILTERS] + half[:, 1:, FILTERS:]

    def logits(self, rows: np.ndarray) -> np.ndarray:
        """One logit per chunk."""
        p = self.parts
        strongest = np.maximum(self._pooled(rows)[1].max(axis=1) + p["filter_bias"], 0)
        return np.maximum(strongest @ p["hidden"] + p["hidden_bias"], 0) @ p["out"] + p["out_bias"]

    def _gradients(self, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, count = self.parts, len(rows)
        vectors, responses = self._pooled(rows)
        where = responses.argmax(axis=1)
        strongest = np.take_along_axis(responses, where[:, None], 1)[:, 0] + p["filter_bias"]
        pooled = np.maximum(strongest, 0)
        hidden = np.maximum(pooled @ p["hidden"] + p["hidden_bias"], 0)
        logits = hidden @ p["out"] + p["out_bias"]
        error = ((1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) / count).astype(np.float32)
        to_hidden = error[:, None] * p["out"] * (hidden > 0)
        to_pooled = (to_hidden @ p["hidden"].T) * (strongest > 0)
        # Only the step with the strongest response passes its error back.
        steps = vectors.reshape(count, CHUNK // STEP, -1)
        back = np.zeros((count, CHUNK // STEP, 2 * FILTERS), np.float32)
        chunk, filters = np.arange(count)[:, None], np.arange(FILTERS)
        back[chunk, where, filters] = to_pooled
        back[chunk, where + 1, filters + FILTERS] = to_pooled
        flat = back.reshape(-1, 2 * FILTERS)
        touched = np.flatnonzero(flat.any(axis=1))
        to_vectors = (flat[touched] @ p["filters"].T).reshape(-1, BYTE_SIZE)
        to_bytes = np.zeros_like(p["bytes"])
        np.add.at(to_bytes, rows.reshape(-1, STEP)[touched].reshape(-1), to_vectors)
        return {
            "bytes": to_bytes,
            "filters": steps.reshape(-1, steps.shape[-1])[touched].T @ flat[touched],
            "filter_bias": to_pooled.sum(axis=0),
            "hidden": pooled.T @ to_hidden,
            "hidden_bias": to_hidden.sum(axis=0),
            "out": hidden.T @ error,
            "out_bias": error.sum(keepdims=True),
        }

    def fit(self, rows: np.ndarray, labels: np.ndarray, seed: int = 11) -> None:
        """Adam on random chunks, as many good as bad ones; the output then gets the true odds."""
        rng = np.random.default_rng(seed)
        good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels != 1)
        if not len(good) or not len(bad):
            self.parts["out"][:] = 0
            self.parts["out_bias"][:] = 4 if len(good) else -4 if len(bad) else 0
            return
        first = {name: np.zeros_like(part) for name, part in self.parts.items()}
        second = {name: np.zeros_like(part) for name, part in self.parts.items()}
        for step in range(1, BATCHES + 1):
            picked = np.concatenate((rng.choice(good, BATCH // 2), rng.choice(bad, BATCH // 2)))
            rate = 0.004 * (1 - step / (BATCHES + 1)) + 1e-4
            for name, gradient in self._gradients(rows[picked], labels[picked]).items():
                first[name] = 0.9 * first[name] + 0.1 * gradient
                second[name] = 0.99 * second[name] + 0.01 * gradient**2
                speed = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-7)
                self.parts[name] = (self.parts[name] - rate * speed).astype(np.float32)
        self.parts["out_bias"] += np.float32(np.log(len(good) / len(bad)))


def train_network(rows: DataFrame) -> ChunkNetwork:
    """A network trained on ``text, label`` rows; each gives a few chunks spread over the whole text."""

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(0))
            packed = []
            for begin, end in zip(bounds[:-1], bounds[1:]):
                found = chunks(data[begin:end])
                at = np.linspace(0, len(found) - 1, min(CHUNKS_PER_DOCUMENT, len(found))).astype(int)
                packed.append(found[at].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1)], ["chunks", "label"])

    # In an order of their own, so that reruns train alike.
    examples = sorted((bytes(row[0]), row[1]) for row in rows.mapInArrow(picked, "chunks binary, label int").collect())
    found = [np.frombuffer(content, np.uint8).reshape(-1, CHUNK) for content, _ in examples]
    network = ChunkNetwork()
    labels = np.repeat(np.array([label for _, label in examples], np.float32), [len(each) for each in found])
    network.fit(np.concatenate([*found, np.zeros((0, CHUNK), np.uint8)]), labels)
    return network


def quality_score(text: Column, network: ChunkNetwork) -> Column:
    """The probability that the whole text is good; NULL counts as empty."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, bounds = text_bytes(texts)
            totals, counts = np.zeros(len(texts)), np.zeros(len(texts))
            waiting: list[np.ndarray] = []
            owners: list[int] = []

            def flush() -> None:
                if owners:
                    found = network.logits(np.concatenate(waiting))
                    np.add.at(totals, owners, found)
                    np.add.at(counts, owners, 1)
                    waiting.clear()
                    owners.clear()

            for number, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                rows = chunks(data[begin:end])
                for first in range(0, len(rows), CHUNKS_AT_ONCE):
                    part = rows[first : first + CHUNKS_AT_ONCE]
                    waiting.append(part)
                    owners += [number] * len(part)
                    if len(owners) >= CHUNKS_AT_ONCE:
                        flush()
            flush()
            yield pa.array(1 / (1 + np.exp(-np.clip(totals / np.maximum(counts, 1), -30, 30))))

    return scored.asNondeterministic()(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from four of five folds of the labels."""
    docs = read_parquet_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_parquet_table(spark, folder, "labels")
    held_out = fold(5) == 0
    network = train_network(labelled_texts(docs, labels, "quality", ~held_out, TRAINING_DOCUMENTS))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
