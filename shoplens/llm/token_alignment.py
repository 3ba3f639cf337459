"""How two tokenizers cut the same texts, and which of their tokens belong together.

Both tokenizers cut a text into tokens that cover the same bytes.  The places
where both end a token cut it into groups; every token of one side in a group
is linked with every token of the other side in it.  A link's count is the
number of documents of the corpus in which that pair of tokens is linked.

The counts come from an inverted index.  Documents are dealt into blocks; per
block and pair there is a bitmap with one bit per document, and further planes
with the binary digits of the number of links in each document.  Bitmaps of
different parts of a block are merged with OR, then their bits are counted and
summed over the blocks.  The counts go back to the blocks, where the planes
give every document the sum of its links' counts.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplens.llm.words import slices, text_buffer
from shoplens.sources.workspace import run_dir

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
BLOCK_BYTES = 8 << 20
PART_BYTES = 1 << 20
BLOCK_DOCUMENTS, PART_DOCUMENTS = 1 << 14, 1 << 12
WIDE = 64  # groups with more tokens than this on both sides are linked by different tokens
#: How the byte-level tokenizer cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones themselves, others from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(0x100 + k): byte for k, byte in enumerate(others)}


class Side(NamedTuple):
    """A tokenizer's encoder and the bytes of all its tokens, one after another, with where each begins."""

    encode: object
    data: np.ndarray
    begins: np.ndarray


def _side(encode: object, tokens: list[bytes]) -> Side:
    return Side(encode, np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum(list(map(len, tokens)))]))


@lru_cache(maxsize=1)
def _sides(definition: str, model: bytes) -> tuple[Side, Side]:
    parsed, letters = json.loads(definition), _byte_letters()
    special = {token["content"] for token in parsed["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, token)): k for token, k in parsed["model"]["vocab"].items() if token not in special}
    merged = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    by_id = {k: token for token, k in ranks.items()}
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [bytes([int(piece[3:5], 16)]) if pieces.is_byte(k) else piece.replace("▁", " ").encode() for k, piece in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]
    return (
        _side(lambda batch: [merged.encode_ordinary(" " + text) for text in batch], [by_id.get(k, b"") for k in range(max(by_id) + 1)]),
        _side(lambda batch: pieces.encode(batch, num_threads=1), texts),
    )


def _gather(data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of data that begin there and are so long, one after another."""
    before = np.cumsum(lengths) - lengths
    return data[np.repeat(begins - before, lengths) + np.arange(lengths.sum())]


def _tokens(side: Side, texts: list[str], expected: np.ndarray, where: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all texts, where each text's begin, and whether each text's tokens give its bytes."""
    found = side.encode(texts)
    offsets = np.concatenate([[0], np.cumsum(list(map(len, found)))]).astype(np.int64)
    ids = np.fromiter(chain.from_iterable(found), np.int64, int(offsets[-1]))
    lengths = side.begins[ids + 1] - side.begins[ids]
    ends = np.concatenate([[0], np.cumsum(lengths)])[offsets]
    right = np.diff(ends) == np.diff(where)
    if right.all():
        same = _gather(side.data, side.begins[ids], lengths) == expected
        wrong = np.concatenate([[0], np.cumsum(~same)])
        return ids, offsets, wrong[where[1:]] == wrong[where[:-1]]
    for k in np.flatnonzero(right):
        own = ids[offsets[k] : offsets[k + 1]]
        right[k] = np.array_equal(_gather(side.data, side.begins[own], side.begins[own + 1] - side.begins[own]), expected[where[k] : where[k + 1]])
    return ids, offsets, right


class Aligned(NamedTuple):
    """Tokens of several texts: ids, text and group of each token of either side, and the groups' first tokens with an end."""

    a: np.ndarray
    b: np.ndarray
    a_text: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    a_edges: np.ndarray
    b_edges: np.ndarray


def align(first: Side, second: Side, texts: pa.Array) -> Aligned:
    """Cut texts with both tokenizers and find the groups.

    Texts that are null or empty, or whose tokens do not give back a space and
    the text byte by byte, have none.
    """
    plain = ["" if text is None else text for text in texts.to_pylist()]
    expected, where = text_buffer(pa.array([" " + text for text in plain], pa.large_string()))
    (a, a_at, a_right), (b, b_at, b_right) = (_tokens(side, plain, expected, where) for side in (first, second))
    kept = a_right & b_right & (np.diff(where) > 1)
    a_text, b_text = np.repeat(np.arange(len(plain)), np.diff(a_at)), np.repeat(np.arange(len(plain)), np.diff(b_at))
    a, a_text = a[kept[a_text]], a_text[kept[a_text]]
    b = b[kept[b_text]]
    a_ends, b_ends = np.cumsum(first.begins[a + 1] - first.begins[a]), np.cumsum(second.begins[b + 1] - second.begins[b])
    shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
    edges = [np.concatenate([[0], np.searchsorted(ends, shared, "right")]) for ends in (a_ends, b_ends)]
    return Aligned(a, b, a_text, np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends), *edges)


def _links(x: Aligned) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """text, a, b and how often, for the linked tokens of every group; a pair may come several times."""
    n_a, n_b = np.diff(x.a_edges), np.diff(x.b_edges)
    wide = (n_a > WIDE) & (n_b > WIDE)
    own = np.flatnonzero(~wide[x.a_group]) if len(x.a) else x.a
    group = x.a_group[own]
    times = n_b[group]
    parts = [(np.repeat(x.a_text[own], times), np.repeat(x.a[own], times), _gather(x.b, x.b_edges[group], times), np.ones(int(times.sum()), np.int64))]
    for g in np.flatnonzero(wide):
        (a, a_times), (b, b_times) = (np.unique(ids[edges[g] : edges[g + 1]], return_counts=True) for ids, edges in ((x.a, x.a_edges), (x.b, x.b_edges)))
        text = x.a_text[x.a_edges[g]]
        parts.append((np.full(len(a) * len(b), text), np.repeat(a, len(b)), np.tile(b, len(a)), np.outer(a_times, b_times).ravel()))
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def _digests(x: Aligned, count: int) -> list[str]:
    """SHA-256 of each text's groups, written as a1,a2|b1;a3|b2,b3; empty without tokens."""
    total = len(x.a) + len(x.b)
    ids, marks = np.empty(total, np.int32), np.full(total, ord(","), np.uint8)
    ids[np.arange(len(x.a)) + x.b_edges[x.a_group]] = x.a
    ids[np.arange(len(x.b)) + x.a_edges[x.b_group + 1]] = x.b
    marks[x.a_edges[1:] + x.b_edges[:-1] - 1] = ord("|")
    marks[x.a_edges[1:] + x.b_edges[1:] - 1] = ord(";")
    width = len(str(ids.max(initial=0)))
    powers = 10 ** np.arange(width - 1, -1, -1, dtype=np.int32)
    digits = np.empty((total, width + 1), np.uint8)
    digits[:, :-1] = ids[:, None] // powers % 10 + ord("0")
    digits[:, -1] = marks
    shown = np.ones(digits.shape, bool)
    shown[:, : width - 1] = ids[:, None] >= powers[:-1]
    written = digits[shown].tobytes()
    ends = np.concatenate([[0], np.cumsum(shown.sum(axis=1))])
    edges = np.searchsorted(x.a_text, np.arange(count + 1))
    groups = np.concatenate([x.a_group, [len(x.a_edges) - 1]])[edges] if len(x.a) else np.zeros(count + 1, int)
    places = ends[(x.a_edges + x.b_edges)[groups]]
    return [hashlib.sha256(written[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(places, places[1:], strict=False)]


#: One 64-bit word of a compressed bitmap: which binary digit of the number of links it holds, and its place.
WORD = np.dtype([("plane", "u1"), ("word", "u1"), ("bits", "<u8")])


def _starts(key: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])


def _merge(keys: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort bitmap words by key and join those of equal keys with OR."""
    order = np.argsort(keys)
    keys = keys[order]
    first = _starts(keys)
    return keys[first], np.bitwise_or.reduceat(bits[order], first) if len(first) else bits


def _bitmap_words(text: np.ndarray, a: np.ndarray, b: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmap words of links, and their keys: the pair (20 bits for each token), word (8) and plane (6)."""
    key = (a << 34) | (b << 14) | text
    order = np.argsort(key)
    key = key[order]
    first = _starts(key)
    key, times = key[first], np.add.reduceat(times[order], first) if len(first) else times
    place, bit = key & ~np.int64(63), np.uint64(1) << (key & 63).astype(np.uint64)
    chosen = [np.flatnonzero(times >> plane & 1) for plane in range(int(times.max(initial=0)).bit_length())]
    keys = [place[own] | plane for plane, own in enumerate(chosen)]
    return _merge(np.concatenate(keys or [key]), np.concatenate([bit[own] for own in chosen] or [bit]))


def _postings(keys: np.ndarray, bits: np.ndarray) -> dict[str, pa.Array]:
    """One row per pair: its tokens, its number of documents and its bitmap words."""
    word = _starts(keys >> 6)
    documents = np.bitwise_count(np.bitwise_or.reduceat(bits, word) if len(word) else bits).astype(np.int64)
    pair, pair_words = _starts(keys >> 14), _starts(keys[word] >> 14)
    planes = np.empty(len(keys), WORD)
    planes["plane"], planes["word"], planes["bits"] = keys & 63, keys >> 6 & 255, bits
    offsets = (np.append(pair, len(keys)) * WORD.itemsize).astype(np.int32)
    return {
        "a": pa.array((keys[pair] >> 34).astype(np.int32)),
        "b": pa.array((keys[pair] >> 14 & (1 << 20) - 1).astype(np.int32)),
        "documents": pa.array(np.add.reduceat(documents, pair_words) if len(pair) else documents),
        "planes": pa.Array.from_buffers(pa.binary(), len(pair), [None, pa.py_buffer(offsets), pa.py_buffer(planes.tobytes())]),
    }


def _sums(planes: pa.Array, values: np.ndarray) -> np.ndarray:
    """For every document of a block, the sums over its links of the pairs' values (one column each)."""
    sums = np.zeros((BLOCK_DOCUMENTS, values.shape[1]), np.int64)
    for begin in range(0, len(planes), BLOCK_DOCUMENTS):
        part = planes.slice(begin, BLOCK_DOCUMENTS)
        words = np.frombuffer(b"".join(part.to_pylist()), WORD)
        own = np.repeat(np.arange(begin, begin + len(part)), np.asarray(pc.binary_length(part)) // WORD.itemsize)
        at, bit = np.nonzero(np.unpackbits(words["bits"].copy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        np.add.at(sums, words["word"][at].astype(np.int64) * 64 + bit, values[own[at]] << words["plane"][at, None].astype(np.int64))
    return sums


TEXT_FIGURES = ["n_a", "n_b", "n_groups", "n_links"]


def _index(docs: DataFrame, definition: str, model: bytes, key: str, column: str) -> tuple[DataFrame, DataFrame]:
    """Cut all texts once; store the texts' own figures and the postings of all blocks in the shared folder."""
    figures = ", ".join(f"{name} long" for name in TEXT_FIGURES)
    schema = StructType.fromDDL(f"kind string, block long, place int, {figures}, groups_sha256 string, a int, b int, documents long, planes binary").add("id", docs.schema[key].dataType)
    arrow = to_arrow_schema(schema)

    def rows(kind: str, block: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
        count = len(next(iter(columns.values())))
        columns |= {"kind": pa.array([kind] * count, pa.string()), "block": pa.array(np.full(count, block))}
        return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(count, f.type) for f in arrow], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _sides(definition, model)
        block, used, size, words = TaskContext.get().partitionId() << 32, 0, 0, []
        for batch in slices(batches, PART_BYTES):
            for begin in range(0, batch.num_rows, PART_DOCUMENTS):
                part = batch.slice(begin, PART_DOCUMENTS)
                if used + part.num_rows > BLOCK_DOCUMENTS or size >= BLOCK_BYTES:
                    yield rows("pair", block, _postings(*_merge(*map(np.concatenate, zip(*words, strict=True)))))
                    block, used, size, words = block + 1, 0, 0, []
                x = align(first, second, part.column("text"))
                text, a, b, times = _links(x)
                words.append(_bitmap_words(text + used, a, b, times))
                group_text = x.a_text[x.a_edges[:-1]]
                count = lambda text, weights=None, rows=part.num_rows: pa.array(np.bincount(text, weights, minlength=rows).astype(np.int64))
                found = {"n_a": count(x.a_text), "n_b": count(group_text, np.diff(x.b_edges)), "n_groups": count(group_text), "n_links": count(group_text, np.diff(x.a_edges) * np.diff(x.b_edges))}
                found |= {"id": part.column("id"), "place": pa.array(np.arange(used, used + part.num_rows)), "groups_sha256": pa.array(_digests(x, part.num_rows), pa.string())}
                yield rows("text", block, found)
                used, size = used + part.num_rows, size + len(x.a) * 4
        if words:
            yield rows("pair", block, _postings(*_merge(*map(np.concatenate, zip(*words, strict=True)))))

    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "token-postings")
    docs.select(F.col(key).alias("id"), F.col(column).alias("text")).mapInArrow(run, schema).write.partitionBy("kind").parquet(path)
    stored = spark.read.schema(schema).parquet(path)
    own, pairs = stored.where("kind = 'text'"), stored.where("kind = 'pair'")
    return own.select("block", "place", "id", *TEXT_FIGURES, "groups_sha256"), pairs.select("block", "a", "b", "documents", "planes")


def alignment_scores(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, key: str = "doc_id", column: str = "text") -> DataFrame:
    """How the tokens of two tokenizers match in each document.

    byte_tokenizer is a byte-level BPE in JSON, piece_tokenizer a sentencepiece
    model; both files are read where this function is called.  One row per row
    of docs: key, n_a and n_b (tokens), n_groups, n_links, n_best (links whose
    count is the highest that their byte-level token has in the corpus),
    count_sum (over links) and groups_sha256 (of the groups' token ids).  Texts
    that are null or empty, or that the tokens do not give back byte by byte,
    have no tokens.  Repeated rows count as documents of their own.
    """
    own, pairs = _index(docs, Path(byte_tokenizer).read_text(encoding="utf-8"), Path(piece_tokenizer).read_bytes(), key, column)
    counts = pairs.groupBy("a", "b").agg(F.sum("documents").alias("count"))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))  # as many rows as the tokenizer has tokens at most
    counts = counts.join(F.broadcast(highest), "a").select("a", "b", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    scored = pairs.select("block", "a", "b", "planes").join(counts, ["a", "b"]).select("block", "planes", "count", "best")

    def total(block: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        sums = _sums(rows["planes"].combine_chunks(), np.stack([np.asarray(rows["count"]), np.asarray(rows["best"])], axis=1))
        places = np.flatnonzero(sums[:, 0])
        return pa.table({"block": pa.array([block[0].as_py()] * len(places), pa.int64()), "place": pa.array(places.astype(np.int32)), "count_sum": pa.array(sums[places, 0]), "n_best": pa.array(sums[places, 1])})

    sums = scored.groupBy("block").applyInArrow(total, "block long, place int, count_sum long, n_best long")
    found = [F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("n_best", "count_sum")]
    return own.join(sums, ["block", "place"], "left").select(F.col("id").alias(key), *TEXT_FIGURES, *found, "groups_sha256")
