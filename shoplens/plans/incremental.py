"""Incremental RFM base: build the stored table from earlier lines, then upsert later ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import incremental as ops
from shoplens.sources import tables
from shoplens.sources.workspace import NEW_ONLY, run_dir

# Default split point: this quantile of ingestion time, so most lines build
# the stored table and the latest arrivals are merged into it.
DEFAULT_SPLIT_QUANTILE = 0.8


def default_split_time(lines: DataFrame) -> dt.datetime:
    """An ingestion timestamp near the given quantile (one number reaches the driver)."""
    secs = lines.select(F.unix_micros("ingested_at").cast("double").alias("t")).approxQuantile(
        "t", [DEFAULT_SPLIT_QUANTILE], 0.001
    )[0]
    return dt.datetime.fromtimestamp(secs / 1e6, tz=dt.timezone.utc)


def rfm_incremental_upsert(spark: SparkSession, data_dir: str, split_time: dt.datetime | None = None,
                           parent: str | None = None) -> DataFrame:
    """Stored base from lines ingested before ``split_time``, then an upsert of the rest."""
    lines = tables.order_lines(spark, data_dir)
    t = split_time or default_split_time(lines)
    out = run_dir(spark, "rfm_incremental_upsert", parent)
    cut = F.lit(t).cast("timestamp")
    base, seen = ops.build_base(lines.where(F.col("ingested_at") < cut))
    base.write.mode(NEW_ONLY).parquet(f"{out}/base/v0")
    seen.write.mode(NEW_ONLY).parquet(f"{out}/seen/merge=0")
    stored_base = spark.read.parquet(f"{out}/base/v0")
    stored_seen = spark.read.parquet(f"{out}/seen")
    new_base, new_orders = ops.upsert(stored_base, stored_seen, lines.where(F.col("ingested_at") >= cut))
    new_base.write.mode(NEW_ONLY).parquet(f"{out}/base/v1")
    new_orders.write.mode(NEW_ONLY).parquet(f"{out}/seen/merge=1")
    return spark.read.parquet(f"{out}/base/v1").select("customer_id", "last_order", "frequency", "monetary")


RFM_INCREMENTAL_UPSERT_SQL = """
SELECT customer_id, max(order_date) AS last_order, count(DISTINCT order_id) AS frequency,
       coalesce(sum(revenue), 0) AS monetary
FROM order_lines GROUP BY customer_id
"""
