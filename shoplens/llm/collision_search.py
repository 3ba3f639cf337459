"""Nearest neighbours by collision counting over single random projections.

An index holds one sorted array per projection.  A query opens a window around
its own place in every array; vectors that lie in many of the windows at once
collide with it often and are compared exactly.  The windows widen step by step
(virtual rehashing) until the k-th best vector found is nearer than the radius
for which the windows are made: every vector within that radius collides often
enough but for a small chance of a miss.  The last radius covers everything.

Spark deals the vectors evenly into blocks, each with its own index, and sends
the queries there in blocks.  No vector is left out of the index.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.rows import row_number
from shoplens.llm.vectors import dimensions, matrix

PROJECTIONS = 64  # at most 255
WINDOW = 1.2  # half the width of a window, in radii
MISS = 1.0  # standard deviations of the number of collisions that a vector at the radius may lack
RADII = 0.2 * np.sqrt(2) ** np.arange(1, 8)  # distances of unit vectors, which are at most 2 apart
NEIGHBOURS = 5
EVERY = 50
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 1024
_INSIDE = 0.7699  # share of a normal distribution within WINDOW standard deviations


def unit(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the rows that are not zero, and these at length 1."""
    largest = np.abs(rows).max(axis=1, initial=0)
    places = np.flatnonzero(largest)
    rows = rows[places] / largest[places, None]
    return places, rows / np.sqrt((rows * rows).sum(axis=1))[:, None]


def projections(dims: int, count: int = PROJECTIONS, seed: int = 5) -> np.ndarray:
    """Random directions as columns, at right angles in groups of dims, scaled so that a distance keeps its mean square."""
    draws = np.random.default_rng(seed)
    turns = [np.linalg.qr(draws.normal(size=(dims, dims)))[0] for _ in range(-(-count // dims))]
    return np.hstack(turns)[:, :count] * np.sqrt(dims)


class CollisionIndex:
    """Sorted projections of unit vectors."""

    def __init__(self, vectors: np.ndarray, count: int = PROJECTIONS) -> None:
        self.vectors = vectors
        self.directions = projections(vectors.shape[1], count)
        places = (vectors @ self.directions).T
        order = np.argsort(places, axis=1)
        self.sorted = np.take_along_axis(places, order, axis=1)
        self.ranks = np.empty(places.shape, np.min_scalar_type(len(vectors)))  # each vector's place in each sorted array
        np.put_along_axis(self.ranks, order, np.arange(len(vectors), dtype=self.ranks.dtype)[None], axis=1)
        self._offsets, self._inside = np.empty_like(self.ranks), np.empty(places.shape, bool)  # room that all queries use
        self.threshold = count * _INSIDE - MISS * np.sqrt(count * _INSIDE * (1 - _INSIDE))

    def search(self, queries: np.ndarray, own: np.ndarray, k: int = NEIGHBOURS) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        """For each query, places of the k nearest vectors but its own place (-1: none of these), and their cosines.

        More are given where several tie at the end.
        """
        at = (queries @ self.directions).T
        reach = WINDOW * RADII[:, None]
        for q, query in enumerate(queries):
            edges = np.stack([np.searchsorted(line, np.concatenate([x - reach, x + reach], axis=1)) for line, x in zip(self.sorted, at[:, q], strict=True)], axis=1)
            yield self._nearest(query, own[q], edges.astype(self.ranks.dtype), k)

    def _nearest(self, query: np.ndarray, own: int, edges: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """edges: for each radius and projection, the ranks where the window begins and ends."""
        waiting = np.ones(len(self.vectors), bool)
        if own >= 0:
            waiting[own] = False
        found, scores = np.zeros(0, np.int64), np.zeros(0)
        for radius, window in zip(RADII, edges, strict=True):
            begin, end = window[:, :1], window[:, 1:]
            # Ranks are unsigned: one below the beginning wraps around and is outside too.
            np.subtract(self.ranks, begin, out=self._offsets)
            np.less(self._offsets, end - begin, out=self._inside)
            collisions = np.add.reduce(self._inside.view(np.uint8), axis=0, dtype=np.uint8)
            new = np.flatnonzero(waiting if radius == RADII[-1] else waiting & (collisions >= self.threshold))
            waiting[new] = False
            # A sum of its own for each vector, so that equal vectors tie to the last bit.
            found, scores = np.concatenate([found, new]), np.concatenate([scores, (self.vectors[new] * query).sum(axis=1)])
            if len(found) > k:
                least = np.partition(scores, -k)[-k]
                found, scores = found[scores >= least], scores[scores >= least]
            if len(found) >= k and 2 - 2 * scores.min() <= radius * radius:
                break
        return found, scores


def nearest_neighbours(table: DataFrame, key: str = "vec_id", column: str = "embedding", every: int = EVERY, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest rows, by cosine, of every row whose key is divisible by every.

    Columns: query_id, rank (from 1), vec_id and score.  Ties go to the smaller
    key.  A row is never its own neighbour, but an equal row is.  Vectors that
    are null, zero, of an unusual length or not finite take no part; neither do
    rows with a null key as queries.  table must come straight from storage.
    """
    dims = dimensions(table, column)
    numbered = table.select(row_number(table).alias("number"), F.col(key).alias("id"), F.col(column).alias("vector"))
    asks = F.col("id") % every == 0
    rows, queries = numbered.agg(F.count("*"), F.count_if(asks)).first()
    blocks, query_blocks = 1 + rows // BLOCK_VECTORS, 1 + queries // BLOCK_QUERIES

    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """Rows by block, each sent to all blocks of the other side."""
        return rows.withColumn(own, F.pmod(F.xxhash64("number"), F.lit(count))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))

    kind = table.schema[key].dataType
    schema = numbered.select(F.col("number").alias("query"), F.col("id").alias("query_id"), F.col("id").alias("vec_id")).schema.add("score", "double")

    def run(stored: pa.Table, asking: pa.Table) -> pa.Table:
        def read(part: pa.Table) -> tuple[pa.Table, np.ndarray]:
            places, vectors = matrix(part["vector"].combine_chunks(), dims)
            nonzero, vectors = unit(vectors)
            return part.take(pa.array(places[nonzero])), vectors

        (stored, vectors), (asking, wanted) = read(stored), read(asking)
        if not len(vectors) or not len(wanted):
            return pa.Table.from_pylist([], pa.schema([(name, part[column].type) for name, part, column in (("query", asking, "number"), ("query_id", asking, "id"), ("vec_id", stored, "id"))] + [("score", pa.float64())]))
        numbers = np.asarray(stored["number"])
        order = np.argsort(numbers)
        own = order[np.searchsorted(numbers, np.asarray(asking["number"]), sorter=order).clip(max=len(order) - 1)]
        own = np.where(numbers[own] == np.asarray(asking["number"]), own, -1)
        found, scores = zip(*CollisionIndex(vectors).search(wanted, own, k), strict=True)
        which = pa.array(np.repeat(np.arange(len(found)), list(map(len, found))))
        columns = [asking["number"].take(which), asking["id"].take(which), stored["id"].take(pa.array(np.concatenate(found))), pa.array(np.concatenate(scores))]
        return pa.table(columns, names=schema.names)

    stored = dealt(numbered, "block", blocks, "query_block", query_blocks)
    asking = dealt(numbered.where(asks), "query_block", query_blocks, "block", blocks)
    near = stored.groupBy("block", "query_block").cogroup(asking.groupBy("block", "query_block")).applyInArrow(run, schema)
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    ranked = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("query_id").cast(kind), "rank", F.col("vec_id").cast(kind), "score")
