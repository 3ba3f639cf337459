"""Incremental maintenance of the per-buyer RFM base table.

The stored state is two tables: the base (one row per buyer: last order,
distinct orders, spend) and the seen orders (order_id, customer_id).  New
lines are merged by computing per-buyer deltas - the latest date, the
spend, and the number of orders no earlier line belonged to - and folding
them into the base: buyers present are updated, new buyers inserted.  An
order whose lines arrive on both sides of a merge counts once.  The seen
orders only grow by the new ones; a merge does not write the others again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.orders import money_sum

MONEY = T.DecimalType(28, 2)


def buyer_deltas(lines: DataFrame, fresh_orders: DataFrame) -> DataFrame:
    """Per buyer: latest order date and spend of ``lines``, and count of its new orders."""
    spend = lines.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"), money_sum("revenue").alias("monetary")
    )
    new = fresh_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("frequency"))
    return spend.join(new, "customer_id", "left").select(
        "customer_id",
        "last_order",
        F.coalesce("frequency", F.lit(0)).cast("long").alias("frequency"),
        F.col("monetary").cast(MONEY).alias("monetary"),
    )


def combine_buyer_rows(rows: DataFrame) -> DataFrame:
    """Fold several per-buyer rows (stored base and deltas) into one per buyer."""
    return rows.groupBy("customer_id").agg(
        F.max("last_order").alias("last_order"),
        F.sum("frequency").cast("long").alias("frequency"),
        money_sum("monetary").alias("monetary"),
    )


def seen_orders(lines: DataFrame) -> DataFrame:
    return lines.select("order_id", "customer_id").distinct()


def build_base(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(base, seen orders) from scratch."""
    seen = seen_orders(lines)
    return combine_buyer_rows(buyer_deltas(lines, seen)), seen


def upsert(base: DataFrame, seen: DataFrame, new_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge ``new_lines`` into the stored base; returns the new base and the orders to add to the seen ones."""
    # Frequency counts distinct orders per buyer, so "seen" is per (order, buyer).
    fresh = seen_orders(new_lines).join(seen, ["order_id", "customer_id"], "left_anti")
    merged = combine_buyer_rows(base.unionByName(buyer_deltas(new_lines, fresh)))
    return merged, fresh
