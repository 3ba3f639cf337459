"""Calendar helpers: month starts, calendar-month offsets, labels, month spines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month")


def calendar_months_between(later: Column, earlier: Column) -> Column:
    """Month boundaries crossed from ``earlier`` to ``later``: 31 Jan -> 1 Feb is 1.

    ``months_between`` on raw dates would give a fraction (0.03 for that
    pair), so the offset is counted on years and months instead.
    """
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def month_label(d: Column) -> Column:
    """'Jan 2024' style label."""
    return F.date_format(d, "MMM yyyy")


def year_month_label(d: Column) -> Column:
    """'2024-01' style label."""
    return F.date_format(d, "yyyy-MM")


def month_spine(bounds: DataFrame, lo: str = "lo", hi: str = "hi", out: str = "month") -> DataFrame:
    """One row per month start from ``lo`` to ``hi`` (inclusive).

    ``bounds`` is a one-row frame holding the first and last month.  The
    spine's size is the number of months spanned, not the data size.
    """
    return bounds.select(
        F.explode(
            F.sequence(month_start(F.col(lo)), month_start(F.col(hi)), F.expr("interval 1 month"))
        ).alias(out)
    )
