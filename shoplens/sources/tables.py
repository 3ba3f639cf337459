"""Readers for the input tables.

Every reader takes a path and applies the table's fixed schema.  The data
folder layout is ``<data_dir>/<table>.parquet``; ``load`` is the shortcut
the jobs use.  Scans are lazy, so Catalyst prunes columns and pushes
filters into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources import schemas

CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its fixed schema from Parquet or headered CSV."""
    schema = schemas.TABLES[name]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS).csv(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported format {fmt!r}")


def conform(df: DataFrame, name: str, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """df with the columns and types of table ``name``.

    ``mapping`` gives df's own name of a column where it differs.  Other columns
    of df are left out; a column that df lacks, or a value that cannot be cast,
    is an error.  Write the result to ``table_path(folder, name)`` and every
    job can read it.
    """
    own = mapping or {}
    return df.select(*[F.col(f"`{own.get(f.name, f.name)}`").cast(f.dataType).alias(f.name) for f in schemas.TABLES[name]])


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's schema."""
    return read_table(spark, table_path(data_dir, name), name)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "order_lines")


def shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "shoppers")


def category_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "category_terms")


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "risk_scores")


def shop_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "shop_export")
