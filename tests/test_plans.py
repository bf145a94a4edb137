"""Plan shape checks: pushed filters, pruned columns, no per-customer windows."""

import re

from tidewater import jobs


def _plan(df):
    spark = df.sparkSession
    key = "spark.sql.maxMetadataStringLength"
    previous = spark.conf.get(key)
    spark.conf.set(key, "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, previous)


def test_report_filters_reach_the_scan(spark, sf01):
    plan = _plan(jobs.purchase_order_details(spark, sf01))
    assert "EqualTo(event_type,PURCHASE)" in plan
    assert "EqualTo(event_year,2026)" in plan
    assert "In(event_month, [1,2])" in plan
    events_scan = [line for line in plan.splitlines() if "shop_events" in line and "FileScan" in line]
    assert events_scan and "session_id" not in events_scan[0] and "batch_id" not in events_scan[0]


def test_sessionization_windows_are_sliced(spark, sf01):
    # Windows over individual events (the gap to the previous event and the
    # running session start) must be partitioned by customer and time slice;
    # only the per-slice summary may be windowed by customer alone.
    plan = _plan(jobs.sessionize_by_gap(spark, sf01))
    windows = re.findall(r"Window \[(.*?)\], \[(.*?)\], \[", plan)
    event_level = [(e, p) for e, p in windows if "lag(_us" in e or "_is_start" in e]
    assert len(event_level) >= 2
    assert all("_slice" in p for _, p in event_level), event_level


def test_top_products_limits_before_the_shuffle(spark, sf01):
    plan = jobs.top_products_per_category(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan
