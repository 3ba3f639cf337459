"""Display text for report values: compact amounts, digit grouping, percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY_SIGN = "₹"
EN_DASH = "–"

# Compact units: crore (10^7, 2 decimals), lakh (10^5, 2 decimals),
# thousand (10^3, 1 decimal); below a thousand the whole amount is shown.
COMPACT_UNITS = [(10_000_000, 2, "Cr"), (100_000, 2, "L"), (1_000, 1, "K")]


def compact_amount(v: Column) -> Column:
    """Sign plus the amount in the largest unit it reaches, rounded half up.

    ``v`` should be an exact decimal or integer so that the half-up rounding
    works on the true value.
    """
    dec = v.cast("decimal(28,0)")  # leaves the quotient room for every digit, so it is rounded once
    expr = None
    for threshold, dp, unit in COMPACT_UNITS:
        text = F.round(dec / F.lit(threshold), dp).cast(f"decimal(38,{dp})").cast("string")
        label = F.concat(F.lit(CURRENCY_SIGN), text, F.lit(unit))
        cond = dec >= F.lit(threshold)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.concat(F.lit(CURRENCY_SIGN), dec.cast("string")))


def indian_grouping(v: Column) -> Column:
    """Whole number with a comma before the last three digits, then every two.

    73551039 -> '7,35,51,039'; no currency sign.
    """
    whole = v.cast("decimal(38,0)")
    digits = F.abs(whole).cast("string")
    grouped = F.regexp_replace(digits, r"(\d)(?=(\d\d)*\d{3}$)", "$1,")
    return F.when(whole < 0, F.concat(F.lit("-"), grouped)).otherwise(grouped)


def percent_or_dash(value: Column) -> Column:
    """'–' for a zero cell, else value x 100 rounded half up and a '%' sign."""
    pct = F.round(value.cast("decimal(38,10)") * F.lit(100), 0).cast("long")
    return F.when(value == 0, F.lit(EN_DASH)).otherwise(F.concat(pct.cast("string"), F.lit("%")))


def thousands_grouping(v: Column) -> Column:
    """Whole number with a comma every three digits (1,234,567)."""
    return F.format_number(v.cast("decimal(38,0)"), 0)


def format_id(prefix: str, n: Column, width: int = 0) -> Column:
    """Prefixed key: ``prefix`` then ``n`` zero-padded to at least ``width`` digits.

    Customers use width 5 (``CUST00042``), orders no padding (``ORD100000``);
    a number longer than the width is kept whole, never cut.
    """
    pattern = f"%s%0{width}d" if width else "%s%d"
    return F.format_string(pattern, F.lit(prefix), n.cast("long"))


def percent_label(share: Column, decimals: int = 0) -> Column:
    """A share as a percentage with so many decimals, rounded half to even (0.4747 -> '47.47%')."""
    return F.concat(F.format_number(share.cast("double") * 100, decimals), F.lit("%"))
