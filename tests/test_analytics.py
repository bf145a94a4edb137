import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from tidewater.operators.asof import latest_before
from tidewater.operators.sessions import sessionize


def _t(h, m=0, s=0, day=1):
    return dt.datetime(2026, 1, day, h, m, s)


def test_sessionize_against_brute_force(spark):
    # Made-up timelines: an exact 30-minute gap, a gap just over it, sessions
    # crossing slice boundaries, equal timestamps and a NULL time.
    rows = [
        (1, _t(0, 0)), (1, _t(0, 30)), (1, _t(1, 0, 1)), (1, _t(1, 0, 1)), (1, _t(1, 0, 1)),
        (1, _t(1, 59, 59)), (1, _t(2, 29, 59)), (1, _t(5, 0)), (1, None),
        (2, _t(23, 50)), (2, _t(0, 10, day=2)), (2, _t(0, 41, day=2)),
        (3, _t(12, 0)),
        (4, _t(10, 0)), (4, _t(11, 0)), (4, _t(11, 0)), (4, _t(11, 0)), (4, _t(11, 5)),
    ]
    df = spark.createDataFrame(rows, "customer_id bigint, event_ts timestamp_ntz")
    got = sorted(tuple(r) for r in sessionize(df, slice_seconds=3600).collect())

    expected = []
    by_key = {}
    for k, ts in rows:
        if ts is not None:
            by_key.setdefault(k, []).append(ts)
    for k, times in by_key.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for ts in times:
            if (ts - prev).total_seconds() > 1800:
                expected.append((k, start, prev, n))
                start, n = ts, 0
            prev = ts
            n += 1
        expected.append((k, start, prev, n))
    assert got == sorted(expected)
    for width in (60, 600, 86400):
        assert sorted(tuple(r) for r in sessionize(df, slice_seconds=width).collect()) == got


@pytest.mark.parametrize("width", [1, 60, 86400])
def test_latest_earlier_row_against_a_plain_search(spark, width):
    # Made-up timelines of few keys with many equal times, missing times and missing keys.
    rng = random.Random(width)
    rows = [
        (i, rng.choice([1, 1, 1, 2, None]), rng.choice([None, *[_t(0, rng.randrange(4), rng.randrange(60))] * 9]), rng.random() < 0.4)
        for i in range(400)
    ]
    df = spark.createDataFrame(rows, "id long, key long, ts timestamp_ntz, wanted boolean")
    found = latest_before(df, ["key"], "ts", "id", F.col("wanted"), slice_seconds=width).collect()
    for row in found:
        earlier = [
            (ts, i) for i, key, ts, wanted in rows
            if wanted and None not in (key, ts, row.ts) and key == row.key and ts < row.ts
        ]
        assert (tuple(row.latest) if row.latest else None) == max(earlier, default=None)
    assert len(found) == len(rows)
