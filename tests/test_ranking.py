"""Distributed ranks and running sums against a brute-force computation.

Few range partitions and heavy ties make runs of equal values straddle
partition boundaries, which is the case the helpers must get right.
"""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions.scoring import SEGMENTS, quantile_bucket, segment_of
from shoplens.operators.ranking import min_rank, prefix_sums

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(min_value=0, max_value=6)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=5))
def test_min_rank_matches_pandas(spark, rows, parts):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g string, v long")
    got = {r.id: r.rank for r in min_rank(df, "v", group=["g"], num_partitions=parts).collect()}
    pdf = pd.DataFrame(data, columns=["id", "g", "v"])
    pdf["rank"] = pdf.groupby("g")["v"].rank(method="min").astype(int)
    assert got == dict(zip(pdf["id"], pdf["rank"]))
    got_desc = {r.id: r.rank for r in min_rank(df, "v", descending=True, num_partitions=parts).collect()}
    pdf["rank_desc"] = pdf["v"].rank(method="min", ascending=False).astype(int)
    assert got_desc == dict(zip(pdf["id"], pdf["rank_desc"]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=5))
def test_prefix_sums_match_cumsum(spark, rows, parts):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g string, v long")
    out = prefix_sums(df, ["v", "id"], {"cum": "v"}, group=["g"], num_partitions=parts).collect()
    got = {r.id: (r.position, r.cum) for r in out}
    pdf = pd.DataFrame(data, columns=["id", "g", "v"]).sort_values(["g", "v", "id"])
    pdf["position"] = pdf.groupby("g").cumcount() + 1
    pdf["cum"] = pdf.groupby("g")["v"].cumsum()
    assert got == {i: (p, c) for i, p, c in zip(pdf["id"], pdf["position"], pdf["cum"])}


def test_quantile_bucket_matches_qcut_on_distinct_values(spark):
    values = [3, 17, 5, 11, 2, 19, 7, 13, 23, 29, 31]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    n = len(values)
    ranked = min_rank(df, "v").select("v", quantile_bucket(F.col("rank"), F.lit(n)).alias("b"))
    got = {r.v: r.b for r in ranked.collect()}
    expected = pd.qcut(pd.Series(values), 5, labels=[1, 2, 3, 4, 5]).astype(int)
    assert got == dict(zip(values, expected))


def test_frequency_style_buckets_for_seven_positions(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 8)], "pos long")
    got = [r.b for r in df.select(quantile_bucket(F.col("pos"), F.lit(7)).alias("b")).orderBy("pos").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_segments_at_the_limits_of_each_rule(spark):
    expected = {
        (4, 4, 4): "Champions", (5, 5, 5): "Champions",
        (4, 4, 3): "Loyal Customers", (3, 3, 1): "Loyal Customers", (3, 5, 5): "Loyal Customers", (5, 3, 5): "Loyal Customers",
        (4, 2, 5): "New / Promising", (5, 1, 1): "New / Promising",
        (2, 3, 1): "At Risk", (1, 5, 5): "At Risk",
        (2, 2, 2): "Lost", (1, 1, 1): "Lost",
        (2, 2, 3): "Needs Attention", (3, 2, 5): "Needs Attention", (3, 1, 1): "Needs Attention",
    }
    df = spark.createDataFrame(list(expected), "r int, f int, m int")
    got = {(x.r, x.f, x.m): x.s for x in df.withColumn("s", segment_of(F.col("r"), F.col("f"), F.col("m"))).collect()}
    assert got == expected
    assert set(got.values()) == set(SEGMENTS)
