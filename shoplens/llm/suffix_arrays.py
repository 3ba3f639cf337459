"""Find repeated passages with a sparse suffix array.

Only suffixes that start at minimisers are kept: word groups whose hash is the
smallest of some stretch.  The text itself selects them, so two copies of a
passage of MIN_WORDS words keep a suffix at the same place in both.  Spark sorts
the suffixes that are not unique; neighbours in this order share the longest
beginnings, which tells how far left of a suffix a repeated window may start.

Windows of MIN_WORDS words that may be repeated are counted by their hashes.  All
suffixes that share a beginning lie together in the order, so a block of it
settles its own windows; only those whose beginning may go on in another block
are counted across blocks, each block adding one row for a window.  However many
texts share a beginning, none is left out.

A suffix carries only the words near it.  Every window holds a minimiser, so the
windows of a longer passage overlap and merge into the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.rows import row_number
from shoplens.llm.words import find_words, hash_windows, hash_words, slices
from shoplens.sources.workspace import materialize, run_dir

MIN_WORDS = 50
GROUP = 8
STRETCH = MIN_WORDS - GROUP + 1
LEFT, RIGHT = STRETCH - 1, MIN_WORDS
RUN_STEP = 16
BLOCK = 10_000

_SUFFIX = "number long, key long, place int, words int, right binary, left binary"
_FOUND = "number long, key long, first long, last long, window long, known boolean"


def _sliding(values: np.ndarray, function: np.ufunc) -> np.ndarray:
    """function over each value and the STRETCH - 1 after it; the array must end in as many spare values."""
    width, found = 1, values
    while 2 * width <= STRETCH:
        found = function(found[:-width], found[width:])
        width *= 2
    rest = STRETCH - width
    return function(found[: len(found) - rest], found[rest:])


def minimisers(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first words and the hashes of the word groups to keep.

    Where one group repeats without a break, every RUN_STEP-th and the last are kept.
    """
    groups, starts = hash_windows(hashes, offsets, GROUP)
    if not len(groups):
        return starts, groups
    text = np.searchsorted(offsets, starts, "right") - 1
    place = np.arange(len(groups)) + (text + 1) * STRETCH  # texts stand apart by a gap
    size = place[-1] + 2 * STRETCH
    spread = np.full(size, np.iinfo(np.uint64).max)
    spread[place] = groups
    whole = starts + MIN_WORDS <= offsets[text + 1]  # a full stretch starts here
    least = np.zeros(size, np.uint64)
    least[place[whole]] = _sliding(spread, np.minimum)[place[whole]]
    most = _sliding(least, np.maximum)[place - STRETCH + 1]  # over the stretches that hold this group
    first = np.append(True, (groups[1:] != groups[:-1]) | (text[1:] != text[:-1]))
    run = np.arange(len(groups)) - np.maximum.accumulate(np.where(first, np.arange(len(groups)), 0))
    in_run = ~first | np.append(~first[1:], False)
    kept = np.where(in_run, (run % RUN_STEP == 0) | np.append(first[1:], True), most == groups) & (most > 0)
    return starts[kept], groups[kept]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words = find_words(part.column("text"))
        starts, groups = minimisers(hash_words(words), words.offsets)
        text = np.searchsorted(words.offsets, starts, "right") - 1
        columns = [groups.view(np.int64), np.asarray(part.column("number"))[text], (starts - words.offsets[text]).astype(np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["anchor", "number", "place"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words from each chosen place on and those before it, as 32-bit hashes (0 outside the text), and how many words the text has."""
    for part in slices(batches, 1 << 20):
        words = find_words(part.column("text"))
        hashes = hash_words(words).astype(np.uint32)
        places = part.column("places")
        text = np.repeat(np.arange(part.num_rows), np.asarray(places.value_lengths()))
        own = np.asarray(places.flatten()).astype(np.int64)
        sides = []
        for reach in (np.arange(RIGHT), np.arange(-LEFT, 0)):
            at = words.offsets[text][:, None] + own[:, None] + reach
            inside = (at >= words.offsets[text][:, None]) & (at < words.offsets[text + 1][:, None])
            side = np.where(inside, hashes[np.clip(at, 0, len(hashes) - 1)], np.uint32(0))
            sides.append(pa.array([row.tobytes() for row in side], pa.binary()))
        numbers, keys = (part.column(name).take(pa.array(text)) for name in ("number", "key"))
        columns = [numbers, keys, pa.array(own.astype(np.int32)), pa.array(words.counts[text].astype(np.int32)), *sides]
        yield pa.RecordBatch.from_arrays(columns, ["number", "key", "place", "words", "right", "left"])


def _shared(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many words the rows have in common from their beginning on."""
    same = one == other
    return np.where(same.all(axis=1), same.shape[1], same.argmin(axis=1))


def _settle(block: pa.RecordBatch) -> pa.RecordBatch:
    """The repeated words around each suffix of a block of the order, and the windows to count across blocks."""
    right, left = (np.frombuffer(b"".join(block.column(name).to_pylist()), np.uint32).reshape(block.num_rows, -1) for name in ("right", "left"))
    number, place, words = (np.asarray(block.column(name)).astype(np.int64) for name in ("number", "place", "words"))
    outward = np.maximum(_shared(right, right[0]), _shared(right, right[-1]))  # other blocks may hold suffixes that share as much
    outward[(right[:, :GROUP] == right[:, :1]).all(axis=1)] = RIGHT  # one word over and over: copies may keep other places
    common = _shared(right[1:], right[:-1])
    nearest = np.maximum(outward, np.maximum(np.append(common, 0), np.append(0, common)))
    steps = np.arange(-LEFT, 1)
    starts = place[:, None] + steps
    chosen = (nearest[:, None] - steps >= MIN_WORDS) & (starts >= 0) & (starts + MIN_WORDS <= words[:, None])
    around = np.concatenate([left, right], axis=1).astype(np.uint64)
    hashes = hash_windows(around.ravel(), np.arange(len(around) + 1) * around.shape[1], MIN_WORDS)[0].reshape(chosen.shape)[chosen]
    row, start = np.nonzero(chosen)[0], starts[chosen]
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    window = np.cumsum(np.append(True, ~same))[: len(order)] - 1
    # Two suffixes may hold the same window of the same text, which is no repeat.
    elsewhere = same & ((np.diff(number[row[order]]) != 0) | (np.diff(start[order]) != 0))
    repeated = np.zeros(len(order), bool)
    repeated[window[1:][elsewhere]] = True
    known = np.zeros(len(order), bool)
    known[order] = repeated[window]
    hit, at = row[known], start[known]  # all windows of a suffix overlap there, so they form one passage
    opens, closes = np.flatnonzero(np.diff(hit, prepend=-1)), np.flatnonzero(np.diff(hit, append=-1))
    open_ended = (outward[:, None] - steps >= MIN_WORDS)[chosen][order]
    sent = order[open_ended][np.diff(window[open_ended], prepend=-1) != 0]
    owner = pa.array(np.append(hit[opens], row[sent]))
    return pa.RecordBatch.from_arrays(
        [
            block.column("number").take(owner),
            block.column("key").take(owner),
            pa.array(np.append(at[opens], start[sent])),
            pa.array(np.append(at[closes], start[sent]) + MIN_WORDS),
            pa.concat_arrays([pa.nulls(len(opens), pa.int64()), pa.array(hashes[sent].view(np.int64))]),
            pa.array(np.append(np.ones(len(opens), bool), known[sent])),
        ],
        ["number", "key", "first", "last", "window", "known"],
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, BLOCK):
            yield _settle(batch.slice(begin, BLOCK))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, first_word and n_words of every passage of at least MIN_WORDS words that occurs elsewhere too.

    Elsewhere may be in the same text.  Overlapping passages are one.  Null and
    empty texts have none.  docs must come from storage (see row_number).
    """
    texts = docs.select(row_number(docs).alias("number"), F.col("doc_id").cast("long").alias("key"), "text")
    anchors = texts.select("number", "text").mapInArrow(_anchors, "anchor long, number long, place int")
    repeated = materialize(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"))  # lets Spark split frequent anchors in the join
    places = anchors.join(repeated, "anchor").groupBy("number").agg(F.collect_list("place").alias("places"))
    suffixes = texts.join(places, "number").select("number", "key", "text", "places").mapInArrow(_suffixes, _SUFFIX)
    order = ["right", "number", "place"]
    compared = suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare, _FOUND)
    path = run_dir(docs.sparkSession, "passages")
    compared.write.parquet(path)
    compared = docs.sparkSession.read.parquet(path)
    span, place = F.struct("number", "key", "first", "last"), F.struct("number", "first")
    windows = compared.where("window is not null").groupBy("window").agg(F.collect_list(span).alias("spans"), (F.max("known") | (F.min(place) != F.max(place))).alias("repeated"))
    across = windows.where("repeated").select(F.inline("spans"))
    spans = compared.where("window is null").select("number", "key", "first", "last").union(across)
    before = Window.partitionBy("number").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    in_order = Window.partitionBy("number").orderBy("first", "last")
    opened = spans.withColumn("new", F.coalesce(F.col("first") > F.max("last").over(before), F.lit(True)).cast("int"))
    merged = opened.withColumn("passage", F.sum("new").over(in_order)).groupBy("number", "key", "passage").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return merged.select(F.col("key").alias("doc_id"), F.col("first").alias("first_word"), (F.col("last") - F.col("first")).alias("n_words"))
