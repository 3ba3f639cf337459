"""Streaming jobs over a small feed landed in three deliveries, with a restart.

The lines are made up for the test: a late line of an order counted in an
earlier delivery, an exact repeated row, and a line that fails the checks.
"""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from shoplens.operators import incremental
from shoplens.sources import schemas
from shoplens.streaming import ingest as stream_ingest

D = dt.date


def _line(oid, cid, day, revenue, ingested, qty=1):
    return (oid, cid, day, "North", "Food", Decimal("10.00"), qty, Decimal("0.00"),
            Decimal(revenue), Decimal("0.10"), ingested)


DELIVERIES = [
    [
        _line("O1", "C1", D(2024, 1, 5), "10.00", dt.datetime(2024, 1, 5, 10)),
        _line("O2", "C2", D(2024, 1, 6), "20.00", dt.datetime(2024, 1, 6, 10)),
    ],
    [
        _line("O3", "C1", D(2024, 2, 1), "30.00", dt.datetime(2024, 2, 1, 9)),
        _line("O3", "C1", D(2024, 2, 1), "30.00", dt.datetime(2024, 2, 1, 9)),
        _line("O9", "C9", D(2024, 2, 2), "99.00", dt.datetime(2024, 2, 2, 9), qty=0),
    ],
    [
        _line("O1", "C1", D(2024, 1, 5), "5.00", dt.datetime(2024, 3, 30, 8)),
        _line("O4", "C3", D(2024, 3, 1), "40.00", dt.datetime(2024, 3, 1, 8)),
    ],
]


@pytest.fixture()
def feed(spark):
    root = tempfile.mkdtemp(prefix="shoplens-stream-")
    landing = f"{root}/landing"

    def deliver(i):
        spark.createDataFrame(DELIVERIES[i], schemas.ORDER_LINES).coalesce(1).write.parquet(
            f"{landing}/delivery_{i}"
        )

    all_lines = spark.createDataFrame([r for d in DELIVERIES for r in d], schemas.ORDER_LINES)
    return landing, f"{root}/out", deliver, all_lines


def test_ingest_writes_each_line_once_across_restarts(spark, feed):
    landing, out, deliver, all_lines = feed
    deliver(0)
    stream_ingest.ingest_available(spark, landing, out)
    deliver(1)
    deliver(2)
    stream_ingest.ingest_available(spark, landing, out)
    stream_ingest.ingest_available(spark, landing, out)
    got = stream_ingest.ingested_lines(spark, out)
    expected = all_lines.where("quantity >= 1")
    assert got.count() == 6
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert stream_ingest.quarantined_lines(spark, out).count() == 1


def test_upsert_counts_an_order_split_across_the_merge_once(spark, feed):
    _, _, _, all_lines = feed
    cut = dt.datetime(2024, 3, 1)
    base, seen = incremental.build_base(all_lines.where(all_lines.ingested_at < cut))
    merged, new_orders = incremental.upsert(base, seen, all_lines.where(all_lines.ingested_at >= cut))
    assert [tuple(r) for r in new_orders.collect()] == [("O4", "C3")]
    expected = incremental.build_base(all_lines)[0]
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0
