"""Shuffle a corpus that fits no memory into shards for training.

Two passes: seeded hashes scatter the records evenly over buckets that fit in
the memory of a task; each bucket is then put in random order as a whole
(Spark's shuffle function, a Fisher-Yates shuffle) and written.  Everything is
column expressions.

A record's shard depends on its key and the number of shards alone: the shard
whose hash with the key is largest wins.  With one more shard, a record stays
where it is or moves to the new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.workspace import run_dir

SHARDS, SEED = 16, 42
BUCKET_BYTES = 16 << 20
LAW = "key"


def shard_of(key: Column, shards: int, seed: int = SEED) -> Column:
    """The shard from 0 on that a key belongs to; all null keys share one."""
    draws = F.array(*[F.xxhash64(F.lit(seed), F.lit(shard), key) for shard in range(shards)])
    return (F.array_position(draws, F.array_max(draws)) - 1).cast("int")


def shuffled_shards(docs: DataFrame, key: str = "doc_id", column: str = "text", shards: int = SHARDS, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES, parent: str | None = None) -> DataFrame:
    """Write docs in random order, one folder per shard, and read them back.

    Columns: row (all columns of docs), shard, bucket and place (in the bucket,
    from 0).  The files go to a new folder under parent, or under the shared
    workspace.  Rows that are equal, key included, are still scattered over the
    buckets of their shard.  docs must come from storage, so that a task that
    runs again finds its rows in the same order.
    """
    size = docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
    buckets = 1 + size // (shards * bucket_bytes)
    packed = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"),
        shard_of(F.col(key), shards, seed).alias("shard"),
        F.xxhash64(F.lit(seed), F.monotonically_increasing_id()).alias("draw"),
    )
    scattered = packed.groupBy("shard", F.pmod("draw", F.lit(buckets)).cast("int").alias("bucket")).agg(F.collect_list("row").alias("rows"))
    mixed = scattered.select("shard", "bucket", F.posexplode(F.shuffle("rows", seed)).alias("place", "row"))
    path = run_dir(docs.sparkSession, "shards", parent)
    mixed.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(mixed.schema).parquet(path)


def with_slots(written: DataFrame) -> DataFrame:
    """The rows of shuffled_shards with slot, their place in the shard, without gaps from 0."""
    sizes = written.groupBy("shard", "bucket").agg(F.count("*").alias("size"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return written.join(offsets, ["shard", "bucket"]).withColumn("slot", F.col("offset") + F.col("place")).drop("offset")


def shard_listing(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Where each document was written: doc_id, size, text_crc32, law, shard, slot and grown_shard.

    size is the number of bytes of the text and 1; a null text counts as empty.
    grown_shard is the shard it would have if there were one more.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = docs.select("doc_id", "text", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return with_slots(shuffled_shards(sized, shards=shards, seed=seed)).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit(LAW).alias("law"), F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"),
        shard_of(F.col("row.doc_id"), shards + 1, seed).alias("grown_shard"),
    )
