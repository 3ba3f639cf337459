"""Column functions at their edges: unit thresholds, digit groups, rounding, calendar offsets."""

import datetime as dt
import math

from pyspark.sql import functions as F

from shoplens.functions.dates import calendar_months_between, month_label, year_month_label
from shoplens.functions.labels import (
    compact_amount,
    format_id,
    indian_grouping,
    percent_or_dash,
    thousands_grouping,
)
from shoplens.functions.rounding import round_half_even
from shoplens.functions.season import season_index


def test_compact_amount_units_and_half_up(spark):
    values = [0, 999, 1000, 1050, 99_999, 100_000, 735_510, 9_999_999, 10_000_000, 735_510_392]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r.s for r in df.select(compact_amount(F.col("v")).alias("s")).collect()]
    assert got == ["₹0", "₹999", "₹1.0K", "₹1.1K", "₹100.0K", "₹1.00L", "₹7.36L", "₹100.00L", "₹1.00Cr", "₹73.55Cr"]


def test_indian_grouping(spark):
    values = [0, 7, 999, 1000, 12345, 123456, 1234567, 735510392, -1234567]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r.s for r in df.select(indian_grouping(F.col("v")).alias("s")).collect()]
    assert got == ["0", "7", "999", "1,000", "12,345", "1,23,456", "12,34,567", "73,55,10,392", "-12,34,567"]


def test_percent_or_dash(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.292,), (0.125,), (0.004,)], "v double")
    got = [r.s for r in df.select(percent_or_dash(F.col("v")).alias("s")).collect()]
    assert got == ["–", "100%", "229%", "13%", "0%"]


def test_round_half_even_matches_numpy_style(spark):
    df = spark.createDataFrame([(1.015,), (2.5,), (3.5,), (0.125,), (-2.5,)], "v double")
    two = [r.a for r in df.select(round_half_even(F.col("v"), 2).alias("a")).collect()]
    zero = [r.b for r in df.select(round_half_even(F.col("v"), 0).alias("b")).collect()]
    assert two == [1.01, 2.5, 3.5, 0.12, -2.5]
    assert zero == [1.0, 2.0, 4.0, 0.0, -2.0]


def test_calendar_offsets_and_labels(spark):
    rows = [(dt.date(2024, 1, 31), dt.date(2024, 2, 1)), (dt.date(2024, 3, 15), dt.date(2023, 12, 1)),
            (dt.date(2024, 5, 1), dt.date(2024, 5, 31))]
    df = spark.createDataFrame(rows, "a date, b date")
    got = df.select(
        calendar_months_between(F.col("b"), F.col("a")).alias("k"), month_label(F.col("a")).alias("m"),
        year_month_label(F.col("b")).alias("y"),
    ).collect()
    assert [r.k for r in got] == [1, -3, 0]
    assert [r.m for r in got] == ["Jan 2024", "Mar 2024", "May 2024"]
    assert [r.y for r in got] == ["2024-02", "2023-12", "2024-05"]


def test_season_index_factors(spark):
    df = spark.createDataFrame([(1,), (80,), (278,), (319,), (320,)], "d int")
    got = [r.s for r in df.select(season_index(F.col("d")).alias("s")).collect()]

    def expected(d):
        k = 2.4 if 278 <= d <= 319 else 1.6 if d <= 10 else 1.0
        return (1 + 0.15 * math.sin(2 * math.pi * (d - 80) / 365)) * k

    assert all(abs(g - expected(d)) < 1e-12 for g, d in zip(got, [1, 80, 278, 319, 320]))


def test_format_id_pads_and_never_truncates(spark):
    df = spark.createDataFrame([(42,), (120000017,)], "n long")
    got = df.select(format_id("CUST", F.col("n"), 5).alias("c"), format_id("ORD", F.col("n")).alias("o"),
                    thousands_grouping(F.col("n")).alias("t")).collect()
    assert [(r.c, r.o, r.t) for r in got] == [("CUST00042", "ORD42", "42"),
                                              ("CUST120000017", "ORD120000017", "120,000,017")]
