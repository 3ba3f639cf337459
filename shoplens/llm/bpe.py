"""Byte-pair encoding of whole texts with a stored tokenizer, and decoding.

A text of more than LEAF characters is encoded by tree concatenation: its
halves, quarters and so on are encoded side by side, wherever the cuts fall,
then each join is mended by encoding a window around it, which grows until it
repeats tokens that both sides already have.  Adjacent tokens decide locally
whether an encoding is the right one, so tokens beyond the repeated ones stand.

White space always ends a token here, so shorter texts are cut there and each
different word of a run of texts is encoded once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from shoplens.llm.rows import annotate
from shoplens.llm.words import Words, find_words, hash_words

TOKENIZER_FILE = "word_bpe_49k.json"
LEAF = 16_384
AGREE = 4
LEAVES_AT_ONCE = 16
WORDS_AT_ONCE = 10_000
REMEMBERED_BYTES = 48 << 20


@lru_cache(maxsize=2)
def load(definition: str) -> Tokenizer:
    """A tokenizer from its JSON text, without truncation and padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, texts: list[str], starts: list[int]) -> list[np.ndarray]:
    """For each text one row per token: id, first character and end, counted from the text's start."""
    parts = []
    for k in range(0, len(texts), LEAVES_AT_ONCE):
        found = tokenizer.encode_batch(texts[k : k + LEAVES_AT_ONCE], add_special_tokens=False)
        for x, at in zip(found, starts[k : k + LEAVES_AT_ONCE], strict=True):
            spans = np.fromiter(chain.from_iterable(x.offsets), np.int64, 2 * len(x)).reshape(-1, 2) + at
            parts.append(np.column_stack([np.array(x.ids, np.int64), spans]))
    return parts


def _repeated(side: np.ndarray, window: np.ndarray, *, last: bool) -> tuple[int, int] | None:
    """Where side and window hold the same AGREE tokens: the last such place or the first."""
    side, window = [tuple(token) for token in side.tolist()], [tuple(token) for token in window.tolist()]
    places = {token: k for k, token in enumerate(side)}
    order = range(len(window) - AGREE + 1)
    for k in reversed(order) if last else order:
        at = places.get(window[k])
        if at is not None and side[at : at + AGREE] == window[k : k + AGREE]:
            return at, k
    return None


def _join(tokenizer: Tokenizer, text: str, left: np.ndarray, right: np.ndarray, begin: int, middle: int, end: int) -> np.ndarray:
    """The encoding of text[begin:end] from those of its halves."""
    reach = 64
    while True:
        low, high = max(begin, middle - reach), min(end, middle + reach)
        first = 0
        if low > begin:  # start where a token starts
            first = max(int(np.searchsorted(left[:, 1], low, "right")) - 1, 0)
            low = int(left[first, 1]) if len(left) and left[first, 1] <= low else begin
        (window,) = _encode(tokenizer, [text[low:high]], [low])
        before = _repeated(left[first:], window, last=False) if low > begin else None
        after = _repeated(right[: 4 * reach], window, last=True) if high < end else None
        if (low == begin or before) and (high == end or after):
            kept, start = (left[: first + before[0]], before[1]) if low > begin else (left[:0], 0)
            rest, stop = (right[after[0] :], after[1]) if high < end else (right[:0], len(window))
            if start <= stop:
                return np.concatenate([kept, window[start:stop], rest])
        reach *= 2


def encode_long(tokenizer: Tokenizer, text: str, leaf: int = LEAF) -> np.ndarray:
    """Token ids of a text of any length, by tree concatenation."""
    edges = [0, len(text)]
    while max(b - a for a, b in zip(edges, edges[1:], strict=False)) > leaf:
        edges = sorted({*edges, *((a + b) // 2 for a, b in zip(edges, edges[1:], strict=False))})
    parts = _encode(tokenizer, [text[a:b] for a, b in zip(edges, edges[1:], strict=False)], edges[:-1])
    while len(parts) > 1:
        parts = [_join(tokenizer, text, parts[k], parts[k + 1], edges[k], edges[k + 1], edges[k + 2]) for k in range(0, len(parts), 2)]
        edges = edges[::2]
    return parts[0][:, 0].astype(np.uint32)


class Encoder:
    """Encodes texts and keeps the tokens of the words it has met, up to a number of bytes.

    The words of one run of texts are always kept while it is encoded.
    """

    def __init__(self, definition: str, leaf: int = LEAF, remembered: int = REMEMBERED_BYTES) -> None:
        self.tokenizer = load(definition)
        # Without a decoder step, decoding puts a space between the tokens' own texts.
        plain = self.tokenizer.decoder is None
        self.vocabulary = pa.array(map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size())), pa.large_string()) if plain else None
        self.leaf, self.remembered = leaf, remembered
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of words, ascending
        self.begins = self.sizes = np.zeros(0, np.int64)  # where each word's tokens are
        self.tokens = np.zeros(0, np.uint32)

    def _token_ids(self, words: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _unknown(self, hashes: np.ndarray) -> np.ndarray:
        """Places of those of the ascending hashes that no known word has."""
        places = np.searchsorted(self.known, hashes)
        inside = places < len(self.known)
        inside[inside] = self.known[places[inside]] == hashes[inside]
        return np.flatnonzero(~inside)

    def _learn(self, hashes: np.ndarray, words: Words, chosen: np.ndarray) -> None:
        """Encode the chosen words, whose ascending hashes are given, and remember their tokens."""
        if sum(kept.nbytes for kept in (self.known, self.begins, self.sizes, self.tokens)) > self.remembered:
            self._forget()
        sizes, tokens = [], [self.tokens]
        for k in range(0, len(chosen), WORDS_AT_ONCE):
            part = chosen[k : k + WORDS_AT_ONCE]
            ids = self._token_ids([words.data[a:b].tobytes().decode() for a, b in zip(words.starts[part].tolist(), words.ends[part].tolist(), strict=True)])
            sizes.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            tokens.append(np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes[-1].sum())))
        sizes = np.concatenate(sizes)
        begins = len(self.tokens) + np.cumsum(sizes) - sizes
        places = np.searchsorted(self.known, hashes)
        self.known, self.begins, self.sizes = (np.insert(old, places, new) for old, new in ((self.known, hashes), (self.begins, begins), (self.sizes, sizes)))
        self.tokens = np.concatenate(tokens)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after another, and where each text's begin."""
        long = np.flatnonzero(pc.fill_null(pc.greater(pc.utf8_length(texts), self.leaf), False))
        if not len(long):
            return self._encode_short(texts)
        place = np.arange(len(texts))
        ids, offsets = self._encode_short(texts.take(pa.array(place, mask=np.isin(place, long))))
        parts = [ids[a:b] for a, b in zip(offsets, offsets[1:], strict=False)]
        for k in long.tolist():
            parts[k] = encode_long(self.tokenizer, texts[k].as_py(), self.leaf)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(part) for part in parts])])

    def _encode_short(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = find_words(texts)
        different, first, which = np.unique(hash_words(words), return_index=True, return_inverse=True)
        for again in (False, True):  # learning may forget older words, which are then learnt again
            new = self._unknown(different)
            if again and len(new):
                self._forget()
                new = np.arange(len(different))
            if len(new):
                self._learn(different[new], words, first[new])
        places = np.searchsorted(self.known, different)[which]
        lengths = self.sizes[places]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        picks = np.repeat(self.begins[places] - ends[:-1], lengths) + np.arange(ends[-1])
        return self.tokens[picks], ends[words.offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each run of token ids, special tokens included."""
        if self.vocabulary is not None:
            tokens = pa.ListArray.from_arrays(offsets.astype(np.int32), pc.take(self.vocabulary, pa.array(ids)))
            return pc.binary_join(tokens, pa.scalar(" ", pa.large_string())).to_pylist()
        return [self.tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False) for a, b in zip(offsets, offsets[1:], strict=False)]


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """One encoder for all tasks of a worker process."""
    return Encoder(definition)


ENCODED = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
DIGESTS = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())])


def _encoder(definition: str, *, digest: bool) -> Callable[[], Callable[[pa.Array], pa.Array]]:
    def start() -> Callable[[pa.Array], pa.Array]:
        own = encoder(definition)

        def run(texts: pa.Array) -> pa.Array:
            ids, offsets = own.encode(texts)
            decoded = own.decode(ids, offsets)
            if digest:
                coded = [hashlib.sha256(ids[a:b].astype("<u4").tobytes()).hexdigest() for a, b in zip(offsets, offsets[1:], strict=False)]
                columns = [pa.array(np.diff(offsets)), pa.array(coded), pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded])]
                return pa.StructArray.from_arrays(columns, DIGESTS.names)
            columns = [pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32)), pa.array(decoded, pa.string())]
            return pa.StructArray.from_arrays(columns, ENCODED.names)

        return run

    return start


def encode(docs: DataFrame, tokenizer_path: str, column: str = "text") -> DataFrame:
    """Every row of docs as row, with result: ids and the text decoded from them.

    The file is read where this function is called and its content sent to the
    tasks, so the workers need no copy.  A null or empty text, or one of only
    white space, has no tokens and decodes to the empty text.
    """
    return annotate(docs, column, ENCODED, _encoder(Path(tokenizer_path).read_text(encoding="utf-8"), digest=False))


def token_digests(docs: DataFrame, tokenizer_path: str, column: str = "text") -> DataFrame:
    """As encode, but result holds the number of tokens and SHA-256 sums of the ids (32-bit, little-endian) and of the decoded text."""
    return annotate(docs, column, DIGESTS, _encoder(Path(tokenizer_path).read_text(encoding="utf-8"), digest=True))
