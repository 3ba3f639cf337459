"""Quintile score formula and the RFM segment rules.

Quintile scores follow linearly interpolated quantile edges with bins
closed on the right, the lowest bin including the minimum.  For ``n``
values and a 1-based rank ``r`` that reduces to exact integer arithmetic:

    bucket(r) = max(1, ceil(q * (r - 1) / (n - 1)))        (1 when n = 1)

With ``r`` the minimum rank, equal values share a bucket and a value on an
edge takes the lower bin.  With ``r`` a unique position (ties broken by a
key), equal values may land in different buckets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment names and their rules, first match wins (r, f, m are 1-5 scores).
SEGMENT_RULES = {
    "Champions": lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4),
    "Loyal Customers": lambda r, f, m: (r >= 3) & (f >= 3),
    "New / Promising": lambda r, f, m: (r >= 4) & (f <= 2),
    "At Risk": lambda r, f, m: (r <= 2) & (f >= 3),
    "Lost": lambda r, f, m: (r <= 2) & (f <= 2) & (m <= 2),
}
OTHER_SEGMENT = "Needs Attention"
SEGMENTS = [*SEGMENT_RULES, OTHER_SEGMENT]


def quantile_bucket(rank: Column, n: Column, q: int = 5) -> Column:
    """Bucket 1..q of a 1-based rank among n values, in integer arithmetic."""
    r1 = rank.cast("long") - 1
    n1 = n.cast("long") - 1
    # The double quotient of two integers below 2**40 is never rounded onto
    # a neighbouring integer, so ceil of it is the exact integer ceiling.
    bucket = F.when(n1 <= 0, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil(F.lit(q) * r1 / n1))
    )
    return bucket.cast("int")


def segment_of(r: Column, f: Column, m: Column) -> Column:
    """Segment name of a score triple by the fixed rules, first match wins."""
    matches = [F.when(rule(r, f, m), F.lit(name)) for name, rule in SEGMENT_RULES.items()]
    return F.coalesce(*matches, F.lit(OTHER_SEGMENT))
