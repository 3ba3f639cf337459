"""What raises and lowers each score of a random forest.

On the way from the root of a tree to a leaf, the share of the positive class
changes at every split; the change belongs to the feature that is split on.
Averaged over the trees, a row's changes add up to its score minus the mean
share at the roots.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.workspace import run_dir

BLOCK_ROWS = 2048


class Forest(NamedTuple):
    """The nodes of all trees, one tree after another; a leaf has feature -1."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """For each row the mean change of the share by feature."""
        found = np.zeros(rows.shape)
        own = np.arange(len(rows))
        at = np.repeat(self.roots[None], len(rows), axis=0)
        while (inner := self.feature[at] >= 0).any():
            row, tree = np.nonzero(inner)
            node = at[row, tree]
            feature = self.feature[node]
            following = np.where(rows[own[row], feature] <= self.threshold[node], self.left[node], self.right[node])
            np.add.at(found, (row, feature), self.share[following] - self.share[node])
            at[row, tree] = following
        return found / len(self.roots)


def read_forest(model: RandomForestClassificationModel, table: DataFrame) -> Forest:
    """The forest's nodes, from the files that it is saved as.  Their number depends on the model's settings, not on the data."""
    spark = table.sparkSession
    path = run_dir(spark, "forest")
    model.save(path)
    stored = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    nodes = stored.select(
        "treeID", "id", "leftChild", "rightChild", F.col("split.featureIndex").alias("feature"),
        F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
        (F.col("impurityStats")[1] / (F.col("impurityStats")[0] + F.col("impurityStats")[1])).alias("share"),
    ).toPandas().sort_values(["treeID", "id"], ignore_index=True)
    roots = np.flatnonzero(nodes["id"] == 0)
    first = np.repeat(roots, np.diff(np.append(roots, len(nodes))))  # node ids count from 0 in each tree
    child = lambda name: nodes[name].to_numpy() + first
    return Forest(roots, nodes["feature"].to_numpy(), nodes["threshold"].to_numpy(float), child("leftChild"), child("rightChild"), nodes["share"].to_numpy())


def score_reasons(scored: DataFrame, model: RandomForestClassificationModel, features: Sequence[str]) -> DataFrame:
    """customer_id, feature, value, probability, base and contribution: one row per buyer and feature.

    scored has the features as doubles and the model's probability.
    """
    forest, names = read_forest(model, scored), list(features)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(begin, BLOCK_ROWS)
                found = forest.contributions(np.stack([np.asarray(part.column(name)) for name in names], axis=1))
                lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * len(names), found.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "contributions"])

    rows = scored.select("customer_id", "probability", *names)
    schema = T.StructType([*rows.schema, T.StructField("contributions", T.ArrayType(T.DoubleType()))])
    reasons = rows.mapInArrow(run, schema)
    each = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).alias("value"), F.col("contributions")[k].alias("contribution")) for k, name in enumerate(names)])
    base = F.lit(float(forest.share[forest.roots].mean()))
    return reasons.select("customer_id", "probability", F.inline(each)).select("customer_id", "feature", "value", "probability", base.alias("base"), "contribution")
