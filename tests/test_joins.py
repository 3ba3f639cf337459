"""Skew-aware joins give exactly the rows of a plain join."""

from pyspark.sql import functions as F

from shoplens.operators.joins import checked_broadcast_join, hot_keys, hot_split_join


def _tables(spark):
    # One key owns a third of the big side, as the guest account can.
    big = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("K"), (F.col("id") % 97).cast("string"))).alias("k"),
        F.col("id"),
    )
    small = spark.createDataFrame([("HOT", 1)] + [(f"K{i}", i) for i in range(0, 97, 2)], "k string, v int")
    return big, small


def test_hot_keys_finds_only_the_heavy_key(spark):
    big, _ = _tables(spark)
    assert [r.k for r in hot_keys(big, "k", 0.05).collect()] == ["HOT"]


def test_hot_split_join_equals_plain_join(spark):
    big, small = _tables(spark)
    for how in ("inner", "left"):
        got = hot_split_join(big, small, "k", how, hot_share=0.05)
        want = big.join(small, "k", how)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_checked_broadcast_join_falls_back_above_the_limit(spark):
    big, small = _tables(spark)
    want = big.join(small, "k", "left")
    for limit in (1000, 3):
        got = checked_broadcast_join(big, small, "k", "left", max_rows=limit)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hot_split_join_on_two_key_columns(spark):
    big, small = _tables(spark)
    big2 = big.withColumn("k2", F.lit(1))
    small2 = small.withColumn("k2", F.lit(1))
    got = hot_split_join(big2, small2, ["k", "k2"], "inner", hot_share=0.05)
    want = big2.join(small2, ["k", "k2"], "inner")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
