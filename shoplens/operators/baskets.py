"""Which categories are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.repair import spelling_key


def bought_together(lines: DataFrame) -> DataFrame:
    """One row per ordered pair of categories that some order holds: orders_both, confidence and lift.

    Orders are first counted by their set of categories; the pairs come from
    those few sets and not from the orders.
    """
    held = lines.where("category is not null").groupBy("order_id").agg(F.array_sort(F.collect_set(spelling_key("category"))).alias("held"))
    sets = held.groupBy("held").agg(F.count(F.lit(1)).alias("orders"))
    each = sets.select("held", "orders", F.explode("held").alias("category"))
    sizes = each.groupBy("category").agg(F.sum("orders").alias("_size"))
    pairs = each.select("category", "orders", F.explode("held").alias("other_category")).where("category != other_category")
    both = pairs.groupBy("category", "other_category").agg(F.sum("orders").alias("orders_both"))
    others = sizes.select(F.col("category").alias("other_category"), F.col("_size").alias("_other_size"))
    known = both.join(sizes, "category").join(others, "other_category").crossJoin(F.broadcast(sets.agg(F.sum("orders").alias("_all"))))
    lift = F.col("orders_both").cast("double") * F.col("_all") / (F.col("_size").cast("double") * F.col("_other_size"))
    return known.select("category", "other_category", "orders_both", (F.col("orders_both") / F.col("_size")).alias("confidence"), lift.alias("lift"))
