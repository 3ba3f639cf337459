"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and reads <data_dir>/<table>.parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import (
    bpe,
    collision_search,
    decontaminate,
    near_duplicates,
    quality_model,
    quality_rules,
    sharding,
    substrings,
    suffix_arrays,
    token_alignment,
    toxicity,
    url_filter,
    whitening,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str = bpe.TOKENIZER_FILE) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents shuffled into 16 shards."""
    return sharding.shard_listing(_table(spark, data_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that occur twice."""
    return substrings.repeat_digests(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to fetch, by address."""
    return url_filter.filter_urls(_table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their 3-word shingles."""
    return near_duplicates.duplicate_groups(_table(spark, data_dir, "documents"), shingle=3, similarity=0.85)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, as counts and check sums."""
    return bpe.token_digests(_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_path()).select("row.doc_id", "result.*")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules."""
    return quality_rules.quality_verdicts(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score of each document."""
    return quality_model.quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold passages of 50 words or more that occur elsewhere too."""
    return suffix_arrays.repeated_passages(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned toxicity score of each document, with the sentences that cause it."""
    return toxicity.toxicity_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def token_alignment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document."""
    files = map(tokenizer_path, (token_alignment.BYTE_TOKENIZER, token_alignment.PIECE_TOKENIZER))
    return token_alignment.alignment_scores(_table(spark, data_dir, "documents"), *files)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 strongest whitened components of each embedding."""
    return whitening.whitened_components(_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one."""
    return collision_search.nearest_neighbours(_table(spark, data_dir, "embeddings"))
