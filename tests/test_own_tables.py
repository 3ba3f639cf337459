"""Tables with other column names and types, and ranks where most rows are equal."""

from pyspark.sql import functions as F

from shoplens.operators.ranking import min_rank
from shoplens.plans import churn


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_value_that_most_rows_share(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 10, F.col("id")).when(F.col("id") < 990, 50).otherwise(F.col("id")).alias("v"))
    ranks = {r.id: r.rank for r in min_rank(rows, "v", num_partitions=4).collect()}
    assert ranks == {i: i + 1 if i < 10 or i >= 990 else 11 for i in range(1000)}


def test_the_cutoff_date_reaches_the_file_reader(spark, sf0001):
    assert "LessThan(order_date," in _plan(churn.churn_labels_forward(spark, sf0001))
