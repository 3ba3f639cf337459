"""Mend order lines where other data determine what is missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.joins import checked_broadcast_join, hot_split_join
from shoplens.operators.orders import with_line_revenue

_WHITE_SPACE = " \t\n\r\x0b\x0c"


def stripped(text: str | Column) -> Column:
    """A text without surrounding white space."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def spelling_key(text: str | Column) -> Column:
    """What spellings that differ only in case and surrounding white space share."""
    return F.lower(stripped(text))


def fill_region(lines: DataFrame) -> DataFrame:
    """Missing regions from the other lines of the order: the smallest, null if there is none."""
    missing, known = lines.where("region is null"), lines.where("region is not null")
    of_order = known.groupBy("order_id").agg(F.array_min(F.collect_set("region")).alias("_region"))
    filled = hot_split_join(missing, of_order, "order_id", "left").withColumn("region", F.col("_region"))
    return known.unionByName(filled.select(*lines.columns))


def repair_order_lines(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Every line with its category in the spelling of the category terms, and missing revenue, margin and region filled in.

    Values that are there stay, repeated lines stay repeated, and repairing the
    result again changes nothing.
    """
    spellings = terms.groupBy(spelling_key("category").alias("_key")).agg(F.min("category").alias("_category"))
    rates = terms.select(F.col("category").alias("_category"), F.col("margin_pct").alias("_rate"))
    lookup = spellings.join(rates, "_category")
    matched = checked_broadcast_join(with_line_revenue(lines, "_revenue").withColumn("_key", spelling_key("category")), lookup, "_key", "left")
    mended = {"category": F.coalesce("_category", "category"), "revenue": F.coalesce("revenue", "_revenue"), "margin_pct": F.coalesce("margin_pct", "_rate")}
    return fill_region(matched.select(*[mended.get(name, F.col(name)).alias(name) for name in lines.columns]))
