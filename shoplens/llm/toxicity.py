"""Toxicity scores learned from document labels, with the sentences that cause them.

Multiple-instance learning: a document is toxic if at least one of its
sentences is.  Each sentence gets a logistic score from its words, and the
document's score is their noisy-or, 1 - product(1 - sentence score).  Only
documents are labelled; training through the noisy-or finds the sentences.
Features are words and their first four and five bytes, which stand for the
stems of inflected words.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.labels import held_out, labelled_sample
from shoplens.llm.rows import annotate
from shoplens.llm.words import Words, find_words, hash_words

MAX_LABELLED = 4_000
MIN_DOCUMENTS = 3
EPOCHS, RATE, PENALTY = 120, 0.05, 1e-3
STEMS = (4, 5)
CUTOFF = 0.5
_SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


def _sentences(words: Words) -> np.ndarray:
    """For each word the number of its sentence, counted through all texts; a text begins a new one."""
    before = np.searchsorted(np.flatnonzero(_SENTENCE_ENDS[words.data]), words.starts)
    text = np.repeat(np.arange(len(words.offsets) - 1), words.counts)
    new = (np.diff(before, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0)
    return np.cumsum(new) - 1


def _features(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, the features of each (one row per word, 0 for a stem that is the word itself) and their sentences."""
    words = find_words(texts, split_symbols=True)
    features = np.empty((len(words.starts), 1 + len(STEMS)), np.uint32)
    features[:, 0] = hash_words(words, lower=True)
    for k, length in enumerate(STEMS, 1):
        cut = np.minimum(words.ends, words.starts + length)
        features[:, k] = np.where(cut < words.ends, hash_words(words._replace(ends=cut), lower=True).astype(np.uint32), 0)
    return words, features, _sentences(words)


@dataclass
class ToxicityModel:
    """Weights of known words (by hash, ascending) and the bias of a sentence."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def sentence_scores(self, features: np.ndarray, sentences: np.ndarray) -> np.ndarray:
        places = np.minimum(np.searchsorted(self.hashes, features), len(self.hashes) - 1)
        weights = np.where(self.hashes[places] == features, self.weights[places], 0).sum(axis=1)
        return _logistic(self.bias + np.bincount(sentences, weights))

    def score_texts(self, texts: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
        """Each text's score and its sentences that score at least the cutoff."""
        words, features, sentences = _features(texts)
        scores = np.zeros(len(texts))
        offending: list[list[str]] = [[] for _ in range(len(texts))]
        if len(features):
            own = self.sentence_scores(features, sentences)
            first = np.searchsorted(sentences, np.arange(len(own)))
            last = np.append(first[1:], len(features)) - 1
            text = np.searchsorted(words.offsets, first, "right") - 1
            scores = -np.expm1(np.bincount(text, np.log1p(-own), len(texts)))
            for k in np.flatnonzero(own >= CUTOFF).tolist():
                offending[text[k]].append(words.data[words.starts[first[k]] : words.ends[last[k]]].tobytes().decode())
        return scores, offending

    def score(self, docs: DataFrame, column: str = "text") -> DataFrame:
        """Every row of docs as row, with result: score and the offending sentences.  A text without words scores 0."""
        shared = docs.sparkSession.sparkContext.broadcast(self)  # bounded by the words of the labelled sample

        def start() -> Callable[[pa.Array], pa.Array]:
            def run(texts: pa.Array) -> pa.Array:
                scores, offending = shared.value.score_texts(texts)
                return pa.StructArray.from_arrays([pa.array(scores), pa.array(offending, pa.list_(pa.string()))], ["score", "sentences"])

            return run

        result = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("sentences", T.ArrayType(T.StringType()))])
        return annotate(docs, column, result, start)


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def fit_sentences(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> ToxicityModel:
    """Train on the (features, sentences) of each document by gradient descent through the noisy-or."""
    filled = [k for k, (_, sentences) in enumerate(documents) if len(sentences)]
    documents, labels = [documents[k] for k in filled], labels[filled]
    if not documents:
        return ToxicityModel(np.zeros(1, np.uint32), np.zeros(1), -30.0)
    known, spread = np.unique(np.concatenate([np.unique(features) for features, _ in documents]), return_counts=True)
    known = known[(spread >= MIN_DOCUMENTS) & (known != 0)]
    owner, feature, inside, before = [], [], [], 0
    for number, (features, sentences) in enumerate(documents):
        own = np.cumsum(np.diff(sentences, prepend=-1) != 0) - 1
        places = np.minimum(np.searchsorted(known, features), max(len(known) - 1, 0))
        row, column = np.nonzero(known[places] == features) if len(known) else (own[:0], own[:0])
        feature.append(places[row, column].astype(np.int32))
        inside.append((before + own[row]).astype(np.int32))
        owner.append(np.full(own[-1] + 1, number, np.int32))
        before += own[-1] + 1
    owner, feature, inside = np.concatenate(owner), np.concatenate(feature), np.concatenate(inside)
    weights, bias = np.zeros(len(known)), -5.0
    speed = np.zeros(len(weights) + 1)
    for _ in range(EPOCHS):
        scores = _logistic(bias + np.bincount(inside, weights[feature], len(owner)))
        clean = np.exp(np.bincount(owner, np.log1p(-scores), len(documents)))  # probability that no sentence is toxic
        pull = np.where(labels > 0, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        slope = pull[owner] * scores / len(documents)
        slopes = np.append(np.bincount(feature, slope[inside], len(weights)), slope.sum())
        step = RATE / np.abs(slopes).max()  # one for all features, so that frequent ones lead
        speed = 0.9 * speed - step * slopes
        weights, bias = weights + speed[:-1], bias + speed[-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * PENALTY, 0)  # keeps rare words out
    kept = weights != 0
    return ToxicityModel(np.append(known[kept], np.uint32(2**32 - 1)), np.append(weights[kept], 0.0), float(bias))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from at most max_labelled labelled texts outside the held-out fold; without any, every score is about 0."""

    def start() -> Callable[[pa.Array], pa.Array]:
        def run(texts: pa.Array) -> pa.Array:
            words, features, sentences = _features(texts)
            edges = list(zip(words.offsets, words.offsets[1:], strict=False))
            columns = [pa.array([values[a:b].tobytes() for a, b in edges], pa.binary()) for values in (features, sentences.astype(np.uint32))]
            return pa.StructArray.from_arrays(columns, ["features", "sentences"])

        return run

    result = T.StructType([T.StructField("features", T.BinaryType()), T.StructField("sentences", T.BinaryType())])
    sample = annotate(labelled_sample(docs, labels, label, max_labelled), "text", result, start)
    rows = sample.select("row.label", "result.*").orderBy(F.xxhash64("features", "label")).limit(max_labelled).toPandas()
    documents = [(np.frombuffer(f, np.uint32).reshape(-1, 1 + len(STEMS)), np.frombuffer(s, np.uint32).astype(np.int64)) for f, s in zip(rows["features"], rows["sentences"], strict=True)]
    return fit_sentences(documents, rows["label"].to_numpy(float))


def toxicity_scores(docs: DataFrame, labels: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """doc_id, held_out, score, predicted (1 from the cutoff on) and offending sentences of every document."""
    scored = fit(docs, labels).score(docs.select("doc_id", "text"))
    return scored.select(
        "row.doc_id",
        held_out(F.col("row.doc_id")).alias("held_out"),
        F.col("result.score").alias("score"),
        (F.col("result.score") >= cutoff).cast("int").alias("predicted"),
        F.col("result.sentences").alias("sentences"),
    )
