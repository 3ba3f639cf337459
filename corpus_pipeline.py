"""Prepare a text corpus for training: from raw documents to tokens.

The stages run in order.  Each result is written as Parquet to the shared
workspace and read again as the next stage's documents, so a stage never
recomputes an earlier one and a lost executor costs at most its own tasks.

Null and empty texts have no words: the classifier judges them like any other
text, they are no copies of anything, and what is left of them ends as a row
without tokens.  Of repeated rows one stays.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, decontaminate, near_duplicates, quality_model, substrings
from shoplens.llm.jobs import tokenizer_path
from shoplens.sources.workspace import run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = quality_model.fit(docs, labels).score(docs)
    return scored.where(F.col("result") >= quality_model.CUTOFF).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; n_chars follows the text."""
    return substrings.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; items of a few words occur by chance and do not count."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaked = F.exists("result", lambda leak: leak["item_words"] >= decontaminate.MIN_WORDS)
    return decontaminate.mark_leaks(docs, benchmark).where(~leaked).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text they decode to."""
    return bpe.encode(docs, tokenizer_path()).select("row.doc_id", "result.ids", "result.decoded")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = run_dir(spark, "corpus-pipeline")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
