"""Joins that stay balanced when one key holds a large share of the rows.

The order feed has a guest-checkout account that owns a tenth of all
lines, and any one buyer, region or category may hold far more.  A plain
shuffle join sends every row of such a key to one task.  Two tools:

* ``checked_broadcast_join`` broadcasts the lookup side only after counting
  it against a row limit; above the limit it falls back to ``hot_split_join``.
* ``hot_split_join`` finds the keys that own more than ``hot_share`` of the
  big side (so at most ``1 / hot_share`` keys, a list small enough to gather),
  joins their rows against a broadcast of just those lookup rows, and
  shuffles only the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_HOT_SHARE = 0.01


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def hot_keys(big: DataFrame, on: str | Sequence[str], hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Keys owning more than ``hot_share`` of ``big``'s rows (at most 1/hot_share of them)."""
    keys = _as_list(on)
    counts = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_key_rows"))
    total = big.agg(F.count(F.lit(1)).alias("_all_rows"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("_key_rows") > F.col("_all_rows") * F.lit(hot_share))
        .select(*keys)
    )


def hot_split_join(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot_share: float = DEFAULT_HOT_SHARE,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` (unique on the key) without a hot task.

    ``how`` is ``inner`` or ``left`` (rows of ``big`` are kept).  The hot keys
    - at most ``1 / hot_share`` of them - reach every task; their rows join a
    broadcast of just their lookup rows, and every other row takes the
    ordinary shuffle join.
    """
    keys = _as_list(on)
    if how not in ("inner", "left"):
        raise ValueError("hot_split_join supports inner and left joins")
    # A null key matches nothing: those rows take part in no join, so they never meet in one task.
    has_key = reduce(Column.__and__, [F.col(key).isNotNull() for key in keys])
    keyed = big.where(has_key)
    hot = F.broadcast(hot_keys(keyed, keys, hot_share))
    joined_hot = keyed.join(hot, keys, "left_semi").join(F.broadcast(small.join(hot, keys, "left_semi")), keys, how)
    joined = joined_hot.unionByName(keyed.join(hot, keys, "left_anti").join(small, keys, how))
    return joined if how == "inner" else joined.unionByName(big.where(~has_key), allowMissingColumns=True)


def checked_broadcast_join(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Broadcast ``small`` if it has at most ``max_rows`` rows, else split hot keys."""
    n = small.limit(max_rows + 1).count()
    if n <= max_rows:
        return big.join(F.broadcast(small), _as_list(on), how)
    return hot_split_join(big, small, on, how)
