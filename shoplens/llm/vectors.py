"""Columns of embedding vectors as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimensions(table: DataFrame, column: str) -> int:
    """The most frequent length of the vectors (the smaller on a tie), 0 if there are none."""
    sizes = table.where(F.size(column) > 0).groupBy(F.size(column).alias("size")).agg(F.count("*").alias("rows"))
    first = sizes.orderBy(F.desc("rows"), "size").first()
    return first["size"] if first else 0


def matrix(vectors: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors and these as rows of doubles.

    A vector is usable if it has dims components, all of them finite numbers.
    """
    fits = np.asarray(pc.fill_null(pc.equal(pc.list_value_length(vectors), dims), False))
    places = np.flatnonzero(fits)
    values = vectors.take(pa.array(places)).flatten().cast(pa.float64())
    rows = np.asarray(pc.fill_null(values, np.nan)).reshape(len(places), dims)
    usable = np.isfinite(rows).all(axis=1)
    return places[usable], rows[usable]
