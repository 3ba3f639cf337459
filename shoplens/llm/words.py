"""Words and word hashes of whole columns of text, found with numpy.

A text column reaches a Python task as one Arrow buffer.  The functions here
find the words of all its texts at once and hash them with a few vector
operations, so that no Python code runs per word.

Hashes are 64-bit polynomials (Rabin-Karp) over a random value per byte,
computed from running sums; the hash of a window of words is the same
polynomial over the words' hashes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE, WORD, SYMBOL = 0, 1, 2

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BLOCK = 1 << 20


def _classes(symbols: bool) -> np.ndarray:
    kinds = np.full(256, WORD, np.uint8)
    kinds[[0x20, *range(0x09, 0x0E)]] = SPACE
    if symbols:
        for byte in range(0x21, 0x7F):
            if not chr(byte).isalnum():
                kinds[byte] = SYMBOL
    return kinds


_PLAIN, _SPLIT = _classes(False), _classes(True)


class Words(NamedTuple):
    """Words of several texts: word i is data[starts[i]:ends[i]]; text d has words offsets[d] to offsets[d + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def keep(self, chosen: np.ndarray) -> Words:
        """The same texts with only the words where chosen is true."""
        before = np.concatenate([[0], np.cumsum(chosen)])
        return Words(self.data, self.starts[chosen], self.ends[chosen], before[self.offsets])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and where each begins; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    where = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if data is None or where[-1] == where[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[where[0] : where[-1]], where - where[0]


def find_words(texts: pa.Array, *, split_symbols: bool = False) -> Words:
    """Words are runs without white space; with split_symbols, ASCII punctuation forms words of its own."""
    data, where = text_buffer(texts)
    if not data.size:
        nothing = np.zeros(0, np.int64)
        return Words(data, nothing, nothing, np.zeros(len(where), np.int64))
    kinds = (_SPLIT if split_symbols else _PLAIN)[data]
    begins = np.ones(len(data) + 1, bool)  # a new run begins at this byte
    np.not_equal(kinds[1:], kinds[:-1], out=begins[1:-1])
    begins[where] = True
    edges = np.flatnonzero(begins)
    filled = kinds[edges[:-1]] != SPACE
    starts, ends = edges[:-1][filled], edges[1:][filled]
    return Words(data, starts, ends, np.searchsorted(starts, where))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least size powers of the base and of its inverse; tables beyond the usual block are not kept."""
    length = max(_BLOCK, size) + 1
    if (table := _tables.get(length)) is None:
        table = tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(length - 1, base))]) for base in (_BASE, _INVERSE))
        if length == _BLOCK + 1:
            _tables[length] = table
    return table


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    powers, inverses = _powers(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverses[starts]


def hash_words(words: Words, *, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; with lower, A-Z count as a-z."""
    values = _BYTE_VALUES.copy()
    if lower:
        values[0x41:0x5B] = values[0x61:0x7B]
    hashes = np.empty(len(words.starts), np.uint64)
    first = 0
    while first < len(hashes):
        begin = words.starts[first]
        last = max(first + 1, int(np.searchsorted(words.ends, begin + _BLOCK, "right")))
        block = values[words.data[begin : words.ends[last - 1]]]
        hashes[first:last] = _range_hashes(block, words.starts[first:last] - begin, words.ends[first:last] - begin)
        first = last
    return mix(hashes ^ (words.ends - words.starts).astype(np.uint64))


def hash_windows(hashes: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every window of so many consecutive words of one text, and the first word of each."""
    last = np.repeat(offsets[1:], np.diff(offsets)) - length
    starts = np.flatnonzero(np.arange(len(hashes)) <= last)
    found = np.empty(len(starts), np.uint64)
    step = max(_BLOCK - length, 1)
    for begin in range(0, len(hashes), step):
        first, end = np.searchsorted(starts, [begin, begin + step])
        own = starts[first:end] - begin
        found[first:end] = _range_hashes(hashes[begin : begin + step + length - 1], own, own + length)
    return mix(found), starts


_give_back = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it


def release_memory() -> None:
    """Give freed memory back to the system.

    Worker processes serve many tasks, and what one task has freed would
    otherwise stay with its worker while others need it.
    """
    pa.default_memory_pool().release_unused()
    if _give_back:
        _give_back(0)


def slices(batches: Iterator[pa.RecordBatch], size: int = 4 << 20, texts=lambda batch: batch.column("text")) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts have about size bytes together, at least one row each.

    Memory that the work on one run has freed is given back before the next.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = np.asarray(pc.fill_null(pc.binary_length(texts(batch)), 0)).astype(np.int64)
        groups = np.concatenate([[0], np.cumsum(lengths)[:-1]]) // size
        edges = [0, *(np.flatnonzero(np.diff(groups)) + 1), batch.num_rows]
        for begin, end in zip(edges, edges[1:], strict=False):
            yield batch.slice(begin, end - begin)
            release_memory()
