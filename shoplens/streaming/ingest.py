"""Continuous ingest: checked lines appended to the line table, failures quarantined.

Both outputs use Spark's file sink, which records every committed batch in
its ``_spark_metadata`` log: a batch replayed after a crash is written once,
and readers of the table see only committed files.  Each line lands exactly
once however often the job is stopped and started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources import schemas
from shoplens.sources.ingest import reject_reason
from shoplens.streaming.feed import read_feed, run_until_caught_up


def start_ingest(spark: SparkSession, landing_dir: str, out_dir: str,
                 files_per_batch: int = 1) -> list[StreamingQuery]:
    """Start the accepted-line and quarantine sinks; they stop once caught up."""
    tagged = read_feed(spark, landing_dir, files_per_batch).withColumn("reject_reason", reject_reason())
    accepted = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = tagged.where(F.col("reject_reason").isNotNull())
    queries = []
    for name, df in (("order_lines", accepted), ("quarantine", rejected)):
        queries.append(
            df.writeStream.format("parquet")
            .option("checkpointLocation", f"{out_dir}/_progress/{name}")
            .trigger(availableNow=True)
            .start(f"{out_dir}/{name}")
        )
    return queries


def ingest_available(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 1) -> None:
    """Ingest every file landed so far, resuming from saved progress."""
    run_until_caught_up(start_ingest(spark, landing_dir, out_dir, files_per_batch))


def ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(schemas.ORDER_LINES).parquet(f"{out_dir}/order_lines")


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine")
