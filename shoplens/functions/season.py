"""Seasonal demand index of a calendar day.

index = (1 + 0.15 * sin(2 * pi * (d - 80) / 365)) * k, where d is the day
of the year; k is the festive factor on days 278-319, the new-year factor
on days 1-10, and 1 otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wave amplitude, phase (day of year) and period (days) of the yearly cycle.
WAVE_AMPLITUDE = 0.15
WAVE_PHASE_DAY = 80
WAVE_PERIOD_DAYS = 365
# Festive window (inclusive days of year) and its demand factor.
FESTIVE_FIRST_DAY = 278
FESTIVE_LAST_DAY = 319
FESTIVE_FACTOR = 2.4
# New-year window (days 1..10) and its demand factor.
NEW_YEAR_LAST_DAY = 10
NEW_YEAR_FACTOR = 1.6


def is_festive(day_of_year: Column) -> Column:
    return day_of_year.between(FESTIVE_FIRST_DAY, FESTIVE_LAST_DAY)


def season_index(day_of_year: Column) -> Column:
    wave = F.lit(1.0) + F.lit(WAVE_AMPLITUDE) * F.sin(
        F.lit(2 * math.pi) * (day_of_year - F.lit(WAVE_PHASE_DAY)) / F.lit(WAVE_PERIOD_DAYS)
    )
    factor = (
        F.when(is_festive(day_of_year), F.lit(FESTIVE_FACTOR))
        .when(day_of_year <= NEW_YEAR_LAST_DAY, F.lit(NEW_YEAR_FACTOR))
        .otherwise(F.lit(1.0))
    )
    return wave * factor
