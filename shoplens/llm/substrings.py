"""Find and remove passages that occur more than once in a corpus.

Every window of so many consecutive words gets a Rabin-Karp hash.  Spark deals
the hashes to buckets by value and each bucket is counted on its own; windows
that start more than once are merged into maximal intervals of words per text.

A task first counts the windows of its own run of texts, so a passage that a
third of the corpus shares adds one hash per run to its bucket, not one per
text.  What moves is a packed array of hashes and places for each run and
bucket; for very large corpora raise run_bytes and bucket_windows together, so
that these arrays stay long.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.rows import annotate, number_rows
from shoplens.llm.words import Words, find_words, hash_windows, hash_words, slices

WINDOW = 35
RUN_BYTES, PIECE_BYTES = 8 << 20, 1 << 20
BUCKET_WINDOWS = 1 << 20

_PACKED = "bucket long, run long, hashes binary, places binary, numbers binary, offsets binary, repeated binary"
_FOUND = "run long, places binary, numbers binary, offsets binary, repeated binary"
_SPANS = "number long, spans binary"


def _planes(values: np.ndarray) -> bytes:
    """The bytes of an array with all first bytes first, so that small numbers compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _bucket_edges(count: int) -> np.ndarray:
    """The smallest hash of each bucket."""
    return np.array([(k << 64) // count for k in range(count)], np.uint64)


def _windows(run: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows of a run of texts, the first word of each, and where each text's words begin.

    Texts are hashed piece by piece, because their words take far more room than the hashes.
    """
    hashes, starts, offsets = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
    for piece in slices(iter([run]), PIECE_BYTES):
        words, before = find_words(piece.column("text")), offsets[-1][-1]
        own, first = hash_windows(hash_words(words), words.offsets, length)
        hashes.append(own)
        starts.append((first + before).astype(np.uint32))
        offsets.append(words.offsets[1:] + before)
    return tuple(map(np.concatenate, (hashes, starts, offsets)))


def _pack(length: int, edges: np.ndarray, run_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, run_bytes):
            hashes, starts, offsets = _windows(part, length)
            if not len(hashes):
                continue
            order = np.argsort(hashes)
            ranked = hashes[order]
            again = ranked[1:] == ranked[:-1]
            repeated = np.append(again, False) | np.append(False, again)
            known = np.zeros(len(hashes), bool)
            known[order[repeated]] = True
            first = np.sort(order[np.append(True, ~again)])  # one window of each hash, in the order of the text
            del order, ranked, again, repeated
            bucket = np.searchsorted(edges, hashes[first], "right") - 1
            by_bucket = np.argsort(bucket, kind="stable")
            first, bucket = first[by_bucket], bucket[by_bucket]
            cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(first)]
            numbers = np.asarray(part.column("number"))
            rows = []
            for a, b in zip(cuts, cuts[1:], strict=False):
                own = first[a:b]
                steps = np.diff(starts[own], prepend=np.uint32(0))
                flags = np.packbits(known[own]).tobytes()
                rows.append([int(bucket[a]), int(numbers[0]), _planes(hashes[own] - edges[bucket[a]]), _planes(steps) + flags, None, None, None])
            rows[0][4:] = numbers.tobytes(), offsets.tobytes(), starts[known].tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), [pa.int64()] * 2 + [pa.binary()] * 5, strict=True)], _PACKED.replace(" long", "").replace(" binary", "").split(", "))

    return pack


def _count(bucket: pa.Table) -> pa.Table:
    """Which windows of each run occur in another run too."""
    arrays = [_from_planes(x.as_buffer(), np.uint64) for x in bucket["hashes"]]
    hashes = np.concatenate(arrays)
    order = np.argsort(hashes)
    ranked = hashes[order]
    again = ranked[1:] == ranked[:-1]
    shared = np.zeros(len(hashes), bool)
    shared[order[np.append(again, False) | np.append(False, again)]] = True
    places, at = [], 0
    for own, packed in zip(arrays, bucket["places"], strict=True):
        data = packed.as_buffer()
        steps = _from_planes(data[: 4 * len(own)], np.uint32)
        known = np.unpackbits(np.frombuffer(data[4 * len(own) :], np.uint8), count=len(own)).astype(bool)
        places.append(np.cumsum(steps, dtype=np.uint32)[shared[at : at + len(own)] & ~known].tobytes())
        at += len(own)
    found = pa.table({"run": bucket["run"], "places": pa.array(places, pa.binary()), **{name: bucket[name] for name in ("numbers", "offsets", "repeated")}})
    return found.filter(pa.array([bool(p) or r.is_valid for p, r in zip(places, bucket["repeated"], strict=True)]))


def _merge(length: int) -> Callable[[pa.Table], pa.Table]:
    def merge(run: pa.Table) -> pa.Table:
        """The intervals of repeated words of each text of a run, as pairs of first word and end."""
        (own,) = (row for row in run.select(["numbers", "offsets", "repeated"]).to_pylist() if row["numbers"])
        numbers, offsets = np.frombuffer(own["numbers"], np.int64), np.frombuffer(own["offsets"], np.int64)
        starts = np.sort(np.concatenate([np.frombuffer(own["repeated"], np.uint32), *(np.frombuffer(x.as_buffer(), np.uint32) for x in run["places"])]).astype(np.int64))
        text = np.searchsorted(offsets, starts, "right") - 1
        new = np.flatnonzero((np.diff(starts, prepend=-length - 1) > length) | (np.diff(text, prepend=-1) != 0))
        last = np.append(new[1:], len(starts)) - 1
        spans = np.stack([starts[new], starts[last] + length], 1) - offsets[text[new], None] if len(new) else np.zeros((0, 2), np.int64)
        cuts = [*np.flatnonzero(np.diff(text[new], prepend=-1)), len(new)]
        return pa.table({
            "number": pa.array(numbers[text[new[cuts[:-1]]]] if len(new) else [], pa.int64()),
            "spans": pa.array([spans[a:b].astype(np.int64).tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
        })

    return merge


def repeated_spans(numbered: DataFrame, length: int = WINDOW, run_bytes: int = RUN_BYTES, bucket_windows: int = BUCKET_WINDOWS) -> DataFrame:
    """number and spans (pairs of first word and end, 64-bit) of every text with repeated windows.

    numbered has a unique number and a text for each row.
    """
    size = numbered.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    edges = _bucket_edges(1 + size // (6 * bucket_windows))  # a word takes about six bytes
    packed = numbered.mapInArrow(_pack(length, edges, run_bytes), _PACKED)
    found = packed.groupBy("bucket").applyInArrow(_count, _FOUND)
    return found.groupBy("run").applyInArrow(_merge(length), _SPANS)


def _removed(words: Words, spans: pa.Array) -> np.ndarray:
    """For each word whether a span covers it."""
    edges = np.zeros(len(words.starts) + 1, np.int32)
    for text, packed in enumerate(spans):
        if packed.is_valid:
            pairs = words.offsets[text] + np.frombuffer(packed.as_buffer(), np.int64).reshape(-1, 2)
            edges[pairs[:, 0]] += 1
            np.subtract.at(edges, pairs[:, 1], 1)
    return np.cumsum(edges[:-1]) > 0


def _digest(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = find_words(texts)
    removed = _removed(words, spans)
    kept = words.keep(~removed)
    data = words.data.copy()
    last = kept.offsets[1:][kept.counts > 0] - 1
    ends = kept.ends + 1  # with the white space after the word, which becomes a plain space
    ends[last] -= 1
    inner = np.ones(len(ends), bool)
    inner[last] = False
    data[kept.ends[inner]] = 0x20
    edges = np.zeros(len(data) + 1, np.int8)
    edges[kept.starts] += 1
    np.subtract.at(edges, ends, 1)
    joined = data[np.cumsum(edges[:-1], dtype=np.int8) > 0].tobytes()
    cuts = np.concatenate([[0], np.cumsum(ends - kept.starts)])[kept.offsets]
    hashes = [hashlib.sha256(joined[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:], strict=False)]
    return pa.StructArray.from_arrays([pa.array(words.counts), pa.array(words.counts - kept.counts), pa.array(hashes)], ["n_words", "n_removed", "kept_sha256"])


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = find_words(texts)
    removed = _removed(words, spans)
    following = np.append(words.starts[1:], len(words.data))
    lasts = words.offsets[1:][words.counts > 0] - 1
    following[lasts] = words.ends[lasts]
    edges = np.zeros(len(words.data) + 1, np.int32)
    edges[words.starts[removed]] += 1
    np.subtract.at(edges, following[removed], 1)
    kept = np.cumsum(edges[:-1]) == 0
    lengths = np.asarray(texts.is_valid())
    data, before = words.data[kept].tobytes(), np.concatenate([[0], np.cumsum(kept)])
    begins = np.concatenate([[0], np.cumsum([len(x.as_buffer()) if x.is_valid else 0 for x in texts])]).astype(np.int64)
    cuts = before[begins]
    return pa.array([data[a:b].decode() if valid else None for a, b, valid in zip(cuts, cuts[1:], lengths, strict=False)], pa.string())


def _with_spans(docs: DataFrame, column: str, length: int) -> DataFrame:
    numbered = number_rows(docs)
    spans = repeated_spans(numbered.select("number", F.col(f"row.`{column}`").alias("text")), length)
    return numbered.join(spans, "number", "left").select("row", F.col(f"row.`{column}`").alias("text"), "spans")


def repeat_digests(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256 of every document.

    A word is removed if a window of length words that covers it starts
    anywhere else in the corpus too, the same text included.  kept_sha256 is the
    SHA-256 sum of the other words, joined by one space.  Null and empty texts
    have no words.  docs must come from storage (see number_rows).
    """
    result = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_sha256", T.StringType())])
    return annotate(_with_spans(docs.select("doc_id", "text"), "text", length), "text", result, lambda: _digest, extra=["spans"]).select("row.row.doc_id", "result.*")


def remove_repeats(docs: DataFrame, column: str = "text", length: int = WINDOW) -> DataFrame:
    """docs with the repeated words cut out of column; the rest of each text, its line breaks included, stays.

    A null text stays null; one that consists of repeated passages becomes empty.
    """
    cut = annotate(_with_spans(docs, column, length), "text", T.StringType(), lambda: _cut, extra=["spans"])
    return cut.select(*[F.col("result").alias(name) if name == column else F.col(f"row.row.`{name}`") for name in docs.columns])
