"""Find benchmark items that leaked into documents, also with some words changed.

An item may differ from its copy by an error budget of words.  Cut into one
piece more than the budget, at least one piece must appear unchanged
(pigeonhole), so exact hits of pieces are the only places to look.  Each is
verified with Myers' bit-parallel edit distance over words.

Words are compared in lower case and without punctuation.  Items shorter than
MIN_WORDS words have no error budget: only exact copies of them are found.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.rows import annotate
from shoplens.llm.words import Words, find_words, hash_windows, hash_words

ERROR_RATE = 0.2
MIN_WORDS = 8
BLOCK_BYTES = 32 << 20
LEAKS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("distance", T.IntegerType()), T.StructField("item_words", T.IntegerType())]))
_ARROW_LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("item_words", pa.int32())]))
_FILTER_BITS = 24


def best_distance(pattern: list[int], text: list[int]) -> int:
    """The smallest number of inserted, deleted or changed words that turn pattern into some part of text (Myers)."""
    size = len(pattern)
    if not size:
        return 0
    masks: dict[int, int] = defaultdict(int)
    for k, word in enumerate(pattern):
        masks[word] |= 1 << k
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score = full, 0, size
    best = score
    for word in text:
        equal = masks.get(word, 0)
        vertical = equal | down
        across = (((equal & up) + up) ^ up) | equal
        rise, fall = down | (full & ~(across | up)), up & across
        score += bool(rise & top) - bool(fall & top)
        best = min(best, score)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~(vertical | rise)), rise & vertical
    return best


def plain_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Lower-case words without punctuation, and their hashes."""
    words = find_words(pc.utf8_lower(texts), split_symbols=True)
    if len(words.starts):
        first = words.data[words.starts]
        words = words.keep((first >= 0x80) | ((first >= 0x30) & (first <= 0x39)) | ((first >= 0x61) & (first <= 0x7A)))
    return words, hash_words(words)


def error_budget(words: int, error_rate: float = ERROR_RATE) -> int:
    """How many words of an item may differ."""
    return int(error_rate * words) if words >= MIN_WORDS else 0


class Index(NamedTuple):
    """Items by number, and their pieces by length: hashes (ascending), item, place in the item."""

    ids: list[int]
    words: list[list[int]]
    pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def build_index(ids: list[int], texts: pa.Array, error_rate: float = ERROR_RATE) -> Index:
    words, hashes = plain_words(texts)
    items = [hashes[a:b].tolist() for a, b in zip(words.offsets, words.offsets[1:], strict=False)]
    pieces = defaultdict(list)
    for number, item in enumerate(items):
        if item:
            edges = np.linspace(0, len(item), error_budget(len(item), error_rate) + 2).astype(int)
            for a, b in zip(edges, edges[1:], strict=False):
                own = hashes[words.offsets[number] + a : words.offsets[number] + b]
                pieces[b - a].append((hash_windows(own, np.array([0, b - a]), b - a)[0][0], number, a))
    sorted_pieces = {}
    for length, found in pieces.items():
        found.sort()
        sorted_pieces[int(length)] = tuple(np.array(column, kind) for column, kind in zip(zip(*found, strict=True), (np.uint64, np.int64, np.int64), strict=True))
    return Index(ids, items, sorted_pieces)


class Finder:
    """Looks for the items of an index in texts."""

    def __init__(self, index: Index, error_rate: float = ERROR_RATE) -> None:
        self.index, self.error_rate = index, error_rate
        self.possible = {}
        for length, (hashes, _, _) in index.pieces.items():  # a bit table rules out most words before the search
            table = np.zeros(1 << _FILTER_BITS, bool)
            table[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.possible[length] = table

    def _hits(self, hashes: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int, int]]:
        """(text, item, where the item would begin) for every exact piece."""
        found = set()
        for length, (known, items, places) in self.index.pieces.items():
            windows, starts = hash_windows(hashes, offsets, length)
            maybe = np.flatnonzero(self.possible[length][windows >> np.uint64(64 - _FILTER_BITS)])
            low, high = (np.searchsorted(known, windows[maybe], side) for side in ("left", "right"))
            sizes = high - low
            hit = np.repeat(starts[maybe], sizes)
            entry = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            text = np.searchsorted(offsets, hit, "right") - 1
            found.update(zip(text.tolist(), items[entry].tolist(), (hit - places[entry]).tolist(), strict=True))
        return found

    def leaks(self, texts: pa.Array) -> pa.Array:
        words, hashes = plain_words(texts)
        best: dict[tuple[int, int], int] = {}
        for text, item, begin in sorted(self._hits(hashes, words.offsets)):
            pattern = self.index.words[item]
            budget = error_budget(len(pattern), self.error_rate)
            if best.get((text, item)) != 0:
                low, high = max(words.offsets[text], begin - budget), min(words.offsets[text + 1], begin + len(pattern) + budget)
                distance = best_distance(pattern, hashes[low:high].tolist())
                if distance <= budget:
                    best[text, item] = min(distance, best.get((text, item), distance))
        rows: list[list[dict]] = [[] for _ in range(len(texts))]
        for (text, item), distance in best.items():
            rows[text].append({"item_id": self.index.ids[item], "distance": distance, "item_words": len(self.index.words[item])})
        return pa.array(rows, _ARROW_LEAKS)


def _blocks(benchmark: DataFrame, size: int) -> list[DataFrame]:
    """The benchmark in parts of about size bytes of text, most often one."""
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + total // size
    return [items.where(F.pmod(F.xxhash64("item_id"), F.lit(count)) == k) for k in range(count)]


def mark_leaks(docs: DataFrame, benchmark: DataFrame, column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every row of docs as row, with result: the benchmark items its text contains (an empty list if none).

    The benchmark is the query set.  It reaches the tasks in blocks of bounded
    size, one after another, and the documents are never shuffled.  Null or
    empty texts contain nothing.
    """
    marked = None
    for block in _blocks(benchmark, block_bytes):
        items = block.toPandas()
        index = build_index(items["item_id"].tolist(), pa.array(items["text"], pa.string()))
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def start(shared=shared) -> Callable[[pa.Array], pa.Array]:
            return Finder(shared.value).leaks

        if marked is None:
            marked = annotate(docs, column, LEAKS, start)
        else:
            flat = marked.select(F.col(f"row.`{column}`").alias("text"), F.struct("row", "result").alias("before"))
            again = annotate(flat, "text", LEAKS, start)
            marked = again.select("row.before.row", F.concat("row.before.result", "result").alias("result"))
    return marked


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, distance and item_words."""
    return mark_leaks(docs.select("doc_id", "text"), benchmark).select("row.doc_id", F.inline("result"))
