"""Null join keys, orders of several buyers, replaced input files and labels at their limits."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.functions.labels import compact_amount
from shoplens.operators import churn, joins, rfm
from shoplens.sources import schemas


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("limit", [0, 100])
def test_rows_with_null_keys_join_as_in_a_plain_join(spark, how, limit):
    big = spark.range(1000).select("id", F.when(F.col("id") % 5 > 0, F.col("id") % 7).alias("key"))
    small = spark.range(5).select(F.col("id").alias("key"), (F.col("id") * 10).alias("value"))
    got = joins.checked_broadcast_join(big, small, "key", how, max_rows=limit).select("id", "key", "value")
    assert sorted(map(str, got.collect())) == sorted(map(str, big.join(small, "key", how).select("id", "key", "value").collect()))


def _lines(spark, rows):
    columns = [f.name for f in schemas.ORDER_LINES]
    blank = dict.fromkeys(columns) | {"quantity": 1, "ingested_at": dt.datetime(2024, 1, 1)}
    return spark.createDataFrame([tuple((blank | row)[c] for c in columns) for row in rows], schemas.ORDER_LINES)


def test_buyers_that_share_an_order_keep_their_own_lines(spark):
    day = dt.date(2024, 1, 1)
    lines = _lines(spark, [
        {"order_id": "o1", "customer_id": "a", "order_date": day, "revenue": Decimal("5.00"), "category": "x"},
        {"order_id": "o1", "customer_id": "b", "order_date": dt.date(2024, 1, 3), "revenue": Decimal("7.00"), "category": "y"},
        {"order_id": "o2", "customer_id": "b", "order_date": day, "revenue": None, "category": "y"},
    ])
    base = {r.customer_id: (r.last_order, r.frequency, r.monetary) for r in rfm.rfm_base(lines).collect()}
    assert base == {"a": (day, 1, Decimal("5.00")), "b": (dt.date(2024, 1, 3), 2, Decimal("7.00"))}
    features = {r.customer_id: (r.frequency, r.monetary, r.distinct_categories) for r in churn.customer_features(lines).collect()}
    assert features == {"a": (1, Decimal("5.00"), 1), "b": (2, Decimal("7.00"), 1)}


def test_one_class_still_weighs_a_half(spark):
    rows = spark.createDataFrame([(1, False), (1, False), (0, True)], "churned int, is_test boolean")
    assert [r.weight for r in churn.class_weights(rows).collect()] == [0.5]


def test_crore_amounts_are_rounded_once(spark):
    (row,) = spark.range(1).select(compact_amount(F.lit(10_049_999)).alias("label")).collect()
    assert row.label == "₹1.00Cr"
