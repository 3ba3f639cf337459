"""Quality scores from random-indexing word vectors and a small neural network.

Random indexing gives every word a fixed sparse random vector; a word's own
vector is the sum of those of its neighbours over the whole corpus.  Words are
hashed into a fixed number of slots, so the table has one size for any corpus.
A document is the mean vector of its words, with the mean's length and how alike
neighbouring words are (repeated words are alike).  A two-layer network learns from
labelled documents, and a temperature fitted on documents it has not seen makes
its scores probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.labels import held_out, labelled_sample
from shoplens.llm.rows import annotate
from shoplens.llm.words import find_words, hash_words, slices

SLOTS, WIDTH, NONZEROS = 1 << 13, 32, 2
HIDDEN, EPOCHS, RATE = 32, 400, 0.01
MAX_LABELLED = 20_000
CUTOFF = 0.3


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(texts, split_symbols=True)
    return (hash_words(words) % np.uint64(SLOTS)).astype(np.int64), words.offsets


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each slot the places and signs of the nonzeros of its random vector."""
    random = np.random.default_rng(11)
    return random.integers(0, WIDTH, (SLOTS, NONZEROS)), random.choice([-1.0, 1.0], (SLOTS, NONZEROS))


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, signs = _index_vectors()
    total = np.zeros(SLOTS * WIDTH)
    for part in slices(batches):
        slots, offsets = _slots(part.column("text"))
        inside = np.ones(len(slots), bool)
        inside[offsets[1:-1][offsets[1:-1] < len(slots)]] = False  # the first word of a text has no word before it
        after = np.flatnonzero(inside[1:]) + 1
        for own, other in ((slots[after], slots[after - 1]), (slots[after - 1], slots[after])):
            for k in range(NONZEROS):
                total += np.bincount(own * WIDTH + places[other, k], signs[other, k], SLOTS * WIDTH)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for value in batch.column(0):
            part = np.frombuffer(value.as_buffer())
            total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A vector for each word slot, from the neighbours of every word of the corpus.

    Each task sends one table of fixed size; fewer and fewer tasks add them up.
    """
    tables = docs.select("text").mapInArrow(_neighbour_sums, "sums binary")
    for tasks in (int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 16, 1):
        tables = tables.repartition(tasks).mapInArrow(_add_up, "sums binary")
    row = tables.first()
    sums = np.frombuffer(row["sums"]).reshape(SLOTS, WIDTH) if row else np.zeros((SLOTS, WIDTH))
    lengths = np.linalg.norm(sums, axis=1, keepdims=True)
    return (sums / np.maximum(lengths, 1)).astype(np.float32)


def _pool(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """For each text the mean vector of its words, its length and the mean product of neighbours; zeros without words."""
    slots, offsets = _slots(texts)
    pooled = np.zeros((len(texts), WIDTH + 2), np.float32)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        sizes = np.diff(offsets)[filled]
        found = vectors[slots]
        alike = np.append(np.einsum("ij,ij->i", found[1:], found[:-1]), np.float32(0))
        alike[offsets[filled] + sizes - 1] = 0
        pooled[filled, :WIDTH] = np.add.reduceat(found, offsets[filled], axis=0) / sizes[:, None]
        pooled[filled, WIDTH] = np.linalg.norm(pooled[filled, :WIDTH], axis=1)
        pooled[filled, WIDTH + 1] = np.add.reduceat(alike, offsets[filled]) / np.maximum(sizes - 1, 1)
    return pooled


@dataclass
class Network:
    """Standardised input, a tanh layer and a logistic output divided by a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.weights
        return np.tanh((inputs - self.mean) / self.scale @ first + first_bias) @ second + second_bias

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -30, 30)))


def fit_network(inputs: np.ndarray, labels: np.ndarray, seed: int = 5) -> Network:
    """Train on four fifths of the rows and fit the temperature on the rest.  Without rows every score is 0.5."""
    random = np.random.default_rng(seed)
    weights = [random.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    if not len(labels):
        return Network(np.zeros(inputs.shape[1]), np.ones(inputs.shape[1]), [weights[0], weights[1], 0 * weights[2], weights[3]])
    order = random.permutation(len(labels))
    checks, rows = order[: len(order) // 5], order[len(order) // 5 :]
    net = Network(inputs[rows].mean(0), inputs[rows].std(0) + 1e-6, weights)
    x, y = (inputs[rows] - net.mean) / net.scale, labels[rows]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, EPOCHS + 1):
        hidden = np.tanh(x @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30))) - y) / len(y)
        back = np.outer(error, weights[2]) * (1 - hidden**2)
        slopes = [x.T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ error + 1e-4 * weights[2], error.sum()]
        for k, slope in enumerate(slopes):  # Adam
            moments[k] = 0.9 * moments[k][0] + 0.1 * slope, 0.999 * moments[k][1] + 0.001 * slope**2
            weights[k] = weights[k] - RATE * (moments[k][0] / (1 - 0.9**step)) / (np.sqrt(moments[k][1] / (1 - 0.999**step)) + 1e-8)
    if len(checks):
        logits = net.logits(inputs[checks])
        losses = {t: np.logaddexp(0, np.where(labels[checks] > 0, -logits, logits) / t).mean() for t in np.geomspace(0.25, 8, 41)}
        net.temperature = float(min(losses, key=losses.get))
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network

    def score(self, docs: DataFrame, column: str = "text") -> DataFrame:
        """Every row of docs as row, with result: the probability of good quality.  A text without words gets the score of an all-zero vector."""
        shared = docs.sparkSession.sparkContext.broadcast(self)  # fixed size, about 1 MB

        def start() -> Callable[[pa.Array], pa.Array]:
            model = shared.value
            return lambda texts: pa.array(model.network.scores(_pool(model.vectors, texts)), pa.float64())

        return annotate(docs, column, T.DoubleType(), start)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Word vectors from all of docs; the network from at most max_labelled labelled texts outside the held-out fold."""
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def start() -> Callable[[pa.Array], pa.Array]:
        return lambda texts: pa.array(list(_pool(shared.value, texts)), pa.list_(pa.float32()))

    sample = annotate(labelled_sample(docs, labels, label, max_labelled), "text", T.ArrayType(T.FloatType()), start)
    pooled = sample.select(F.col("row.label").alias("label"), F.col("result").alias("vector"))
    rows = pooled.orderBy(F.xxhash64("vector", "label")).limit(max_labelled).toPandas()  # an id can have many rows
    inputs = np.stack(rows["vector"]).astype(float) if len(rows) else np.zeros((0, WIDTH + 2))
    return QualityModel(vectors, fit_network(inputs, rows["label"].to_numpy(float)))


def quality_scores(docs: DataFrame, labels: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from the cutoff on) of every document."""
    scored = fit(docs, labels).score(docs.select("doc_id", "text"))
    return scored.select(
        "row.doc_id",
        held_out(F.col("row.doc_id")).alias("held_out"),
        F.col("result").alias("score"),
        (F.col("result") >= cutoff).cast("int").alias("predicted"),
    )
