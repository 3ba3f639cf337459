"""Exact global ranks and running sums without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` runs in one task, and so
does a window partitioned by a key that holds most rows (one model run, one
class).  These helpers keep the work spread out:

1. range-partition the rows on (group, order keys), so each partition holds
   a contiguous slice of the global order;
2. materialise that layout (a reliable checkpoint), because range bounds
   are sampled and must not change between the two uses below;
3. total each partition - a table of at most ``partitions + groups`` rows -
   and prefix-sum those totals to get each partition's offset;
4. add the offset to each row's place in its partition.  Places come from the
   sort before step 2, so positions need no second shuffle; running sums take
   an ordinary window inside each range partition.

``min_rank`` ranks the distinct values, so a value that most rows share is one
row while ranks are computed.

The result is identical to a global ``row_number`` / ``rank`` / running
``sum``; only the small per-partition table is ever gathered in one place.
Order and group columns must be non-null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.joins import checked_broadcast_join
from shoplens.sources.workspace import materialize

_PART = "_range_part"
_ROW = "_range_row"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _range_layout(df: DataFrame, keys: Sequence[str | Column], num_partitions: int | None) -> DataFrame:
    """Rows in ascending order across range partitions, with the partition and a number that ascends by one inside it."""
    ranged = df.repartitionByRange(_partitions(df, num_partitions), *keys).sortWithinPartitions(*keys)
    return materialize(ranged.withColumns({_PART: F.spark_partition_id(), _ROW: F.monotonically_increasing_id()}))


def _attach_stats(ranged: DataFrame, stats: DataFrame, group: Sequence[str]) -> DataFrame:
    """Map-side join of the per-partition table (<= partitions + groups rows)."""
    stats = stats.select(*[F.col(c).alias(f"_s_{c}") if c in group or c == _PART else F.col(c)
                           for c in stats.columns])
    cond = ranged[_PART] == stats[f"_s_{_PART}"]
    for c in group:
        cond = cond & ranged[c].eqNullSafe(stats[f"_s_{c}"])
    joined = ranged.join(F.broadcast(stats), cond, "inner")
    return joined.drop(f"_s_{_PART}", *[f"_s_{c}" for c in group])


def prefix_sums(
    df: DataFrame,
    order_by: Sequence[str | Column],
    weights: Mapping[str, str] | None = None,
    *,
    group: Sequence[str] = (),
    position: str | None = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add inclusive running sums and a 1-based position in a global order.

    ``order_by`` must order rows totally within a group (add a unique
    tie-break column), otherwise the result among ties is arbitrary.
    ``weights`` maps output column -> numeric input column.
    """
    weights = dict(weights or {})
    group = list(group)
    ranged = _range_layout(df, [*group, *order_by], num_partitions)

    totals = ranged.groupBy(_PART, *group).agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.min(_ROW).alias("_first_row"),
        *[F.sum(F.col(src)).alias(f"_tot_{out}") for out, src in weights.items()],
    )
    before = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PART,
        *group,
        "_first_row",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off_cnt"),
        *[
            F.coalesce(F.sum(f"_tot_{out}").over(before), F.lit(0)).alias(f"_off_{out}")
            for out in weights
        ],
    )

    out = _attach_stats(ranged, offsets, group)
    cols = []
    if position:
        cols.append((F.col("_off_cnt") + F.col(_ROW) - F.col("_first_row") + 1).alias(position))
    running = Window.partitionBy(_PART, *group).orderBy(_ROW).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name, src in weights.items():
        cols.append((F.col(f"_off_{name}") + F.sum(F.col(src)).over(running)).alias(name))
    return out.select(*df.columns, *cols)


def min_rank(
    df: DataFrame,
    value: str,
    *,
    group: Sequence[str] = (),
    out: str = "rank",
    descending: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``1 + number of rows (in the same group) with a smaller value``.

    Equal values share the rank, as SQL ``rank()``.  With ``descending`` the
    rank counts rows with a larger value instead.  The ranks of the distinct
    values reach the rows through a broadcast after a size check, or through a
    hot-key-split join when there are too many values.  ``df`` is read more
    than once, so it should be a stored table.
    """
    keys = [*group, value]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_value_rows"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    upto = prefix_sums(counts, [order], {"_upto": "_value_rows"}, group=group, position=None, num_partitions=num_partitions)
    ranks = upto.select(*keys, (F.col("_upto") - F.col("_value_rows") + 1).cast("long").alias(out))
    return checked_broadcast_join(df, ranks, keys, "inner")
