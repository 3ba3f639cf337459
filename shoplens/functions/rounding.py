"""Rounding used by the report layer.

Report values round half to even on the scaled double, the way NumPy
does: ``rint(x * 10^dp) / 10^dp``.  Spark's ``bround`` on a double first
turns it into its decimal text, so ``bround(1.015, 2)`` gives 1.02 where
NumPy gives 1.01; ``rint`` keeps the binary value.  Money that is still an
exact decimal rounds on the decimal itself (``bround`` / ``round``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, dp: int = 0) -> Column:
    """Round a double half to even on the scaled binary value."""
    scale = float(10**dp)
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale)
