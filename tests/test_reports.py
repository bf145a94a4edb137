import datetime as dt
from decimal import Decimal

import pytest
from helpers import assert_same_rows, assert_schema, duck_rows
from pyspark.sql import functions as F

from tidewater import jobs
from tidewater.model import EXTRACT_OF_TABLE
from tidewater.plans import reports, statements
from tidewater.sources.extracts import read_extract


def test_daily_event_summary_matches_sql(spark, sf01):
    df = jobs.daily_event_summary(spark, sf01)
    assert_schema(
        df,
        "event_year int, event_month int, event_day int, event_type string, "
        "event_count bigint, total_amount decimal(22,2)",
    )
    assert_same_rows(df, duck_rows(sf01, reports.DAILY_EVENT_SUMMARY_CHECK_SQL))
    rows = df.collect()
    keys = [tuple(r[:4]) for r in rows]
    assert keys == sorted(keys)


def test_enriched_events_columns_and_order(spark, sf01):
    df = jobs.enriched_events(spark, sf01)
    assert_schema(
        df,
        "event_date date, event_id bigint, customer_name string, event_type string, "
        "product_name string, quantity int, amount decimal(12,2)",
    )
    keys = [(r.event_date, r.event_id) for r in df.collect()]
    assert keys == sorted(keys)


def test_purchase_order_details_columns(spark, sf01):
    df = jobs.purchase_order_details(spark, sf01)
    assert_schema(
        df,
        "event_date date, event_year int, event_month int, event_day int, order_id bigint, "
        "customer_name string, region string, product_name string, qty int, "
        "unit_price decimal(10,2), event_qty int, event_amount decimal(12,2), "
        "order_line_total decimal(21,2), status string",
    )


def test_customer_revenue_columns_and_order(spark, sf01):
    df = jobs.customer_revenue(spark, sf01)
    assert_schema(
        df,
        "customer_id bigint, customer_name string, region string, purchase_events bigint, "
        "event_revenue decimal(22,2), order_revenue decimal(22,2)",
    )
    revs = [r.event_revenue for r in df.collect()]
    present = [r for r in revs if r is not None]
    assert present == sorted(present, reverse=True)
    assert all(r is None for r in revs[len(present):])


def test_tenant_reports_match_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same_rows(
            jobs.tenant_report_pack(spark, d),
            duck_rows(d, reports.TENANT_DAILY_EVENT_SUMMARY_CHECK_SQL),
        )


def test_daily_event_summary_on_odd_rows(spark, odd):
    assert_same_rows(
        jobs.daily_event_summary(spark, odd), duck_rows(odd, reports.DAILY_EVENT_SUMMARY_CHECK_SQL)
    )


@pytest.fixture(scope="module")
def shop(spark):
    """A made-up shop: a repeated event, a repeated order row, a product on two lines
    of one order, unknown customers and products, and NULLs."""
    jan, feb = dt.date(2026, 1, 9), dt.date(2026, 2, 3)
    d = Decimal
    events = [
        (1, "t1", 10, 100, 7, "PURCHASE", 2, d("20.00"), jan),
        (1, "t1", 10, 100, 7, "PURCHASE", 2, d("20.00"), jan),
        (2, "t1", 10, None, 8, "VIEW", None, None, jan),
        (3, "t1", 11, 101, 9, "PURCHASE", 1, None, feb),
        (4, "t1", 99, 102, 7, "PURCHASE", 1, d("5.00"), jan),
        (5, "t2", 12, None, None, "PURCHASE", 1, d("3.00"), jan),
        (6, "t1", 10, 100, 7, "purchase", 1, d("1.00"), jan),
        (7, "t1", 10, 100, 7, "PURCHASE", 1, d("4.00"), feb),
    ]
    ev = spark.createDataFrame(
        events,
        "event_id bigint, tenant_id string, customer_id bigint, order_id bigint, product_id bigint, "
        "event_type string, quantity int, amount decimal(12,2), event_date date",
    )
    for part in ("year", "month", "day"):
        ev = ev.withColumn(f"event_{part}", F.expr(f"{part}(event_date)"))
    orders = [
        (100, "t1", 10, jan, "PAID", d("50.00")),
        (100, "t1", 10, jan, "PAID", d("50.00")),
        (101, "t1", 11, feb, "PAID", None),
        (102, "t1", 99, jan, "PAID", d("9.00")),
    ]
    lines = [(100, 7, jan, 2, d("10.00")), (100, 7, jan, 1, d("9.50")), (101, 9, feb, 1, d("6.00"))]
    return {
        "events": ev,
        "orders": spark.createDataFrame(
            orders,
            "order_id bigint, tenant_id string, customer_id bigint, order_date date, status string, "
            "total_amount decimal(12,2)",
        ),
        "customers": spark.createDataFrame(
            [(10, "t1", "Ada", "north"), (11, "t1", "Bo", None), (12, "t2", "Cy", "south")],
            "customer_id bigint, tenant_id string, customer_name string, region string",
        ),
        "order_items": spark.createDataFrame(
            lines, "order_id bigint, product_id bigint, order_date date, qty int, unit_price decimal(10,2)"
        ),
        "products": spark.createDataFrame(
            [(7, "cup"), (9, None)], "product_id bigint, product_name string"
        ),
    }


def test_reports_on_a_small_shop(spark, shop):
    jan, feb = dt.date(2026, 1, 9), dt.date(2026, 2, 3)
    d = Decimal
    enriched = [
        (jan, 1, "Ada", "PURCHASE", "cup", 2, d("20.00")),
        (jan, 1, "Ada", "PURCHASE", "cup", 2, d("20.00")),
        (jan, 2, "Ada", "VIEW", None, None, None),
        (jan, 5, "Cy", "PURCHASE", None, 1, d("3.00")),
        (jan, 6, "Ada", "purchase", "cup", 1, d("1.00")),
    ]
    # Two events x two order rows x two lines; the February event of order 100 finds no order.
    details = [
        (jan, 2026, 1, 9, 100, "Ada", "north", "cup", q, u, 2, d("20.00"), t, "PAID")
        for q, u, t in [(2, d("10.00"), d("20.00")), (1, d("9.50"), d("9.50"))]
    ] * 4 + [(feb, 2026, 2, 3, 101, "Bo", None, None, 1, d("6.00"), 1, None, d("6.00"), "PAID")]
    revenue = [
        (10, "Ada", "north", 6, d("88.00"), d("300.00")),
        (11, "Bo", None, 1, None, None),
        (12, "Cy", "south", 1, d("3.00"), None),
    ]
    s = shop
    by_frames = {
        "enriched_events": reports.enriched_events(s["events"], s["customers"], s["products"], 2026, 1),
        "purchase_order_details": reports.purchase_order_details(
            s["events"], s["orders"], s["customers"], s["order_items"], s["products"], 2026, [1, 2]
        ),
        "customer_revenue": reports.customer_revenue(s["customers"], s["events"], s["orders"], 2026),
    }
    by_statements = statements.run_reports(spark, shop, 2026, 1, 2, 1)
    for name, want in [
        ("enriched_events", enriched),
        ("purchase_order_details", details),
        ("customer_revenue", revenue),
    ]:
        assert_same_rows(by_frames[name], want)
        assert_same_rows(by_statements[name], want)
    one_tenant = reports.tenant_customer_revenue(s["customers"], s["events"], s["orders"], "t2", 2026)
    assert_same_rows(one_tenant, revenue[2:])


def test_stored_statements_equal_the_dataframe_reports(spark, odd):
    frames = {name: read_extract(spark, odd, extract) for name, extract in EXTRACT_OF_TABLE.items()}
    results = statements.run_reports(spark, frames, 2026, 1, 2, 1)
    for name, result in results.items():
        assert_same_rows(result, [tuple(r) for r in getattr(jobs, name)(spark, odd).collect()])
