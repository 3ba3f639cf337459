"""Checks of what the analyses assume about their input.

A check names the things it looks at (lines, orders, shoppers ...) and what
makes one fail.  All checks on the same kind of thing share one aggregate, so
more checks do not mean more reads.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Check(NamedTuple):
    """failed counts per thing, so that one row can stand for several; so does checked."""

    name: str
    things: str
    failed: str
    checked: str = "1"


CHECKS = [
    Check("one buyer", "orders", "int(first_buyer < last_buyer)"),
    Check("one date", "orders", "int(first_date < last_date)"),
    Check("one region", "orders", "int(first_region < last_region)"),
    Check("unique shopper", "shoppers", "int(shopper_rows > 1)"),
    Check("known buyer", "buyers", "int(not listed)"),
    Check("not before signup", "buyers", "early_lines", "listed_lines"),
    Check("complete line", "lines", "int(incomplete)"),
    Check("complete shopper", "shopper rows", "int(incomplete)"),
]


def _incomplete(table: DataFrame) -> DataFrame:
    return table.select(reduce(Column.__or__, [F.col(name).isNull() for name in table.columns]).alias("incomplete"))


def _edges(name: str, short: str) -> list[Column]:
    return [F.min(name).alias(f"first_{short}"), F.max(name).alias(f"last_{short}")]


def things(lines: DataFrame, shoppers: DataFrame) -> dict[str, DataFrame]:
    """The tables that checks look at, by name."""
    people = shoppers.where("customer_id is not null").groupBy("customer_id").agg(F.count(F.lit(1)).alias("shopper_rows"), F.min("signup_date").alias("signup_date"))
    # Lines are counted per buyer and day first, so that the largest buyer has few rows in the join.
    days = lines.where("customer_id is not null").groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    listed = F.col("shopper_rows").isNotNull()
    buyers = days.join(people, "customer_id", "left").groupBy("customer_id").agg(
        F.max(listed).alias("listed"),
        F.sum(F.when(listed, F.col("n")).otherwise(0)).alias("listed_lines"),
        F.sum(F.when(F.col("order_date") < F.col("signup_date"), F.col("n")).otherwise(0)).alias("early_lines"),
    )
    orders = lines.where("order_id is not null").groupBy("order_id").agg(*_edges("customer_id", "buyer"), *_edges("order_date", "date"), *_edges("region", "region"))
    return {"orders": orders, "shoppers": people, "buyers": buyers, "lines": _incomplete(lines), "shopper rows": _incomplete(shoppers)}


def input_checks(lines: DataFrame, shoppers: DataFrame, checks: list[Check] = CHECKS) -> DataFrame:
    """check, checked and failed: one row per check, also when nothing fails it."""
    tables, parts = things(lines, shoppers), []
    for name in dict.fromkeys(check.things for check in checks):
        own = [check for check in checks if check.things == name]
        total = lambda rule: F.coalesce(F.sum(F.expr(rule)), F.lit(0)).cast("long")
        rows = [F.struct(F.lit(c.name).alias("check"), total(c.checked).alias("checked"), total(c.failed).alias("failed")) for c in own]
        parts.append(tables[name].agg(F.array(*rows).alias("rows")).select(F.inline("rows")))
    return reduce(DataFrame.unionByName, parts)
