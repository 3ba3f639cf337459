"""Groups of documents whose texts are nearly the same.

Texts are compared by their sets of word shingles.  MinHash bands propose
candidates; linked candidates form families, which hold every pair that shares
a band.  Inside a family, signatures are compared in batches: after each batch,
pairs whose posterior probability of being similar enough falls below the miss
probability are dropped (sequential Bayesian verification).  The rest are
confirmed on their full sets.

Texts with the same set are one class and take part once.  A family of more
than BLOCK_TEXTS texts is cut into blocks of half that size; every two blocks meet in
a task of their own, so no task holds the family and no pair is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import ceil, comb, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.rows import number_rows, row_number
from shoplens.llm.words import find_words, hash_windows, hash_words, mix, slices
from shoplens.sources.workspace import run_dir

SHINGLE, SIMILARITY = 5, 0.8
BAND_ROWS, MOST_BANDS, BAND_MISS = 8, 60, 3e-6
BATCH, MISS = 32, 1e-6
BLOCK_TEXTS, BLOCK_SHINGLES = 1_000, 4_000_000


@cache
def band_shape(similarity: float) -> tuple[int, int]:
    """How many bands of how many rows miss a pair of this similarity with a probability of at most BAND_MISS.

    Longer bands propose fewer dissimilar pairs, so they are as long as MOST_BANDS allows.
    """
    for rows in range(BAND_ROWS, 0, -1):
        bands = ceil(log(BAND_MISS) / log1p(-min(similarity**rows, 1 - 1e-9)))
        if bands <= MOST_BANDS:
            break
    return bands, rows


@cache
def _factors(count: int) -> np.ndarray:
    return np.random.default_rng(3).integers(0, 1 << 32, count, dtype=np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's different shingles, one text after another, and where each text's begin.

    A text with fewer words than a shingle has its whole word sequence as the only one.
    """
    words = find_words(texts)
    hashes = hash_words(words, lower=True)
    windows, starts = hash_windows(hashes, words.offsets, shingle)
    text = np.searchsorted(words.offsets, starts, "right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < shingle))
    for k in short:
        own = hashes[words.offsets[k] : words.offsets[k + 1]]
        windows = np.append(windows, hash_windows(own, np.array([0, len(own)]), len(own))[0])
    text = np.append(text, short)
    order = np.lexsort((windows, text))
    windows, text = windows[order], text[order]
    different = np.append(True, (np.diff(windows) != 0) | (np.diff(text) != 0))[: len(windows)]
    windows, text = windows[different], text[different]
    return windows, np.searchsorted(text, np.arange(len(texts) + 1))


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """The smallest value of each of size hash functions over a set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.min([np.multiply.outer(_factors(size), short[k : k + 4096]).min(axis=1) for k in range(0, len(short), 4096)], axis=0)


def _describe(shingle: int, percent: int):
    bands, band_rows = band_shape(percent / 100)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.arange(bands, dtype=np.uint64)
        for part in slices(batches):
            sets, offsets = shingle_sets(part.column("text"), shingle)
            sizes = np.diff(offsets)
            spread = mix(sets)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(values)])[offsets] for values in (sets, spread)]
            keys = []
            for a, b in zip(offsets, offsets[1:], strict=False):
                if a == b:
                    keys.append(None)
                    continue
                rows = signature(sets[a:b], bands * band_rows).reshape(bands, band_rows).astype(np.uint64)
                band = place
                for k in range(band_rows):
                    band = mix(band * np.uint64(31) + rows[:, k])
                keys.append(band.view(np.int64))
            columns = [part.column("number"), pa.array(sizes), *(pa.array(np.diff(x).view(np.int64)) for x in sums), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["number", "n_shingles", "sum", "other_sum", "bands"])

    return describe


def _stored(df: DataFrame, job: str) -> DataFrame:
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def least_matches(similarity: float, miss: float, total: int) -> np.ndarray:
    """After each batch, the fewest equal signature places that leave a chance of at least miss for the similarity.

    With a uniform prior the posterior after m matches in t places is
    Beta(m + 1, t - m + 1), whose upper tail is a binomial sum.
    """
    least = []
    for t in range(BATCH, total + 1, BATCH):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += comb(t + 1, m) * similarity**m * (1 - similarity) ** (t + 1 - m)
        least.append(m)
    return np.array(least)


def _links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all texts that can be reached from each other through similar texts.

    Each text reached looks at all texts not yet reached, so a group of n
    similar texts gives n - 1 links.
    """
    bands, band_rows = band_shape(percent / 100)
    signatures = np.stack([signature(x, bands * band_rows) for x in sets])
    sizes = np.array([len(x) for x in sets])
    least = least_matches(percent / 100, MISS, signatures.shape[1])
    joined = np.concatenate(sets)
    begins = np.cumsum(sizes) - sizes
    left, found = np.arange(len(sets)), []
    while len(left):
        waiting, left = [int(left[0])], left[1:]
        while waiting and len(left):
            own = waiting.pop()
            near = left[(100 * np.minimum(sizes[left], sizes[own]) >= percent * np.maximum(sizes[left], sizes[own]))]
            matches = np.zeros(len(near), np.int64)
            for k, fewest in enumerate(least):
                part = slice(k * BATCH, (k + 1) * BATCH)
                matches += (signatures[near, part] == signatures[own, part]).sum(axis=1)
                near, matches = near[matches >= fewest], matches[matches >= fewest]
            if not len(near):
                continue
            lengths = sizes[near]
            ends = np.cumsum(lengths)
            members = joined[np.repeat(begins[near] - ends + lengths, lengths) + np.arange(ends[-1])]
            places = np.minimum(np.searchsorted(sets[own], members), sizes[own] - 1)
            shared = np.add.reduceat((sets[own][places] == members).astype(np.int64), ends - lengths)
            linked = near[100 * shared >= percent * (lengths + sizes[own] - shared)]
            found += [(own, int(other)) for other in linked]
            waiting += linked.tolist()
            left = left[~np.isin(left, linked)]
    return found


def _verify(percent: int):
    def verify(block: pa.Table) -> pa.Table:
        numbers = np.asarray(block["number"])
        links = _links([np.frombuffer(x.as_buffer(), np.uint64) for x in block["shingles"]], percent)
        return pa.table({"one": pa.array([numbers[a] for a, _ in links], pa.int64()), "other": pa.array([numbers[b] for _, b in links], pa.int64())})

    return verify


def _sets(shingle: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found, offsets = shingle_sets(part.column("text"), shingle)
            packed = pa.array([found[a:b].tobytes() for a, b in zip(offsets, offsets[1:], strict=False)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(part.column(name) for name in ("number", "family", "blocks")), packed], ["number", "family", "blocks", "shingles"])

    return sets


def _families(classes: DataFrame) -> DataFrame:
    """number, family and blocks of every class that shares a band with another."""
    members = classes.select("number", F.explode("bands").alias("band"))
    first = members.groupBy("band").agg(F.min("number").alias("first"), F.count("*").alias("n")).where("n > 1").select("band", "first")
    edges = members.join(first, "band").where("number != first").select("first", "number").distinct()
    families = connected_components(edges).select(F.col("node").alias("number"), F.col("component").alias("family"))
    sized = families.join(classes.select("number", "n_shingles"), "number")
    fill = F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)
    blocks = sized.groupBy("family").agg(F.when(fill <= 1, 1).otherwise(F.ceil(2 * fill)).cast("int").alias("blocks"))
    return families.join(blocks, "family")


def _similar_pairs(texts: DataFrame, families: DataFrame, shingle: int, percent: int) -> DataFrame:
    sets = texts.join(families, "number").mapInArrow(_sets(shingle), "number long, family long, blocks int, shingles binary")
    own = F.pmod(F.xxhash64("number"), F.col("blocks")).cast("int")
    dealt = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.where("blocks = 1 or own != other").select(
        "number", "shingles", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )
    return dealt.groupBy("family", "low", "high").applyInArrow(_verify(percent), "one long, other long")


def _components(numbered: DataFrame, shingle: int, percent: int) -> DataFrame:
    """number, n_shingles and component (a number shared by all texts that hang together) of every row."""
    texts = numbered.select("number", "text")
    described = _stored(texts.mapInArrow(_describe(shingle, percent), "number long, n_shingles long, sum long, other_sum long, bands array<long>"), "near-duplicates")
    same = ["n_shingles", "sum", "other_sum"]
    classes = described.where("n_shingles > 0").groupBy(*same).agg(F.min("number").alias("number"), F.any_value("bands").alias("bands"))
    links = _similar_pairs(texts, _families(classes), shingle, percent)
    joined = connected_components(links).withColumnRenamed("node", "number")
    groups = classes.select("number", *same).join(joined, "number", "left").select(*same, F.coalesce("component", "number").alias("component"))
    rows = described.select("number", *same).join(groups, same, "left")
    return rows.select("number", "n_shingles", F.coalesce("component", "number").alias("component"))


def _decisions(numbered: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """number, key, n_shingles, component_id and kept from rows of number, key and text."""
    found = _components(numbered, shingle, round(100 * similarity)).join(numbered.select("number", "key"), "number")
    # Stored, because Spark splits a large component only in a join without an aggregate beside it.
    first = _stored(found.groupBy("component").agg(F.min(F.struct(F.col("key").isNull().alias("none"), "key", "number")).alias("first")), "near-duplicates")
    return found.join(first, "component").select(
        "number", "key", "n_shingles", F.col("first.key").alias("component_id"), (F.col("number") == F.col("first.number")).alias("kept")
    )


def near_duplicates(docs: DataFrame, column: str = "text", key: str = "doc_id", shingle: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """row (all columns of docs), n_shingles, component_id and kept for every row.

    Two texts are linked if their sets of shingles (words with A-Z in lower
    case) share at least similarity of their union.  component_id is the
    smallest key among all rows that links connect, null if they have none;
    kept is true for one row of each component, the one with that key.  A text
    without words is linked with nothing.  docs must come from storage (see row_number).
    """
    numbered = number_rows(docs)
    texts = numbered.select("number", F.col(f"row.`{key}`").alias("key"), F.col(f"row.`{column}`").alias("text"))
    return numbered.join(_decisions(texts, shingle, similarity).drop("key"), "number").select("row", "n_shingles", "component_id", "kept")


def duplicate_groups(docs: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document; see near_duplicates."""
    texts = docs.select(row_number(docs).alias("number"), F.col("doc_id").alias("key"), "text")
    return _decisions(texts, shingle, similarity).select(F.col("key").alias("doc_id"), "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, column: str = "text", key: str = "doc_id") -> DataFrame:
    """docs with one row of each group of nearly equal texts."""
    return near_duplicates(docs, column, key).where("kept").select("row.*")
