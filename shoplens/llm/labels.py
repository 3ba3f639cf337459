"""Labelled documents to learn from, and the fold that is held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids that no model learns from (null ids included)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Texts of at most limit labelled ids outside the held-out fold: doc_id, text, label.

    The ids are those with the smallest hashes.  Where an id has several
    labels, the largest counts.  The labels are at most limit rows, so they are
    sent to the documents, which stay where they are.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
