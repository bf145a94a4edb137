"""Customer activity: deduplicated events, cohorts, funnels, sessions, KPIs.

Distinct counts are computed as two aggregations (first to one row per
group and customer, then per group), each with map-side partial aggregation,
so a hot customer collapses to one row per group before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import (
    ADD_TO_CART,
    PRODUCT_VIEW,
    PURCHASE,
    month_start,
    normalized,
    whole_seconds,
)
from tidewater.operators.asof import latest_before
from tidewater.operators.dedup import distinct_events, first_delivery
from tidewater.operators.sessions import sessionize


def event_dedup(events: DataFrame) -> DataFrame:
    """One row per event id: its first delivery (earliest arrival, then batch)."""
    return first_delivery(events, ["event_id"], ["ingested_at", "batch_id"]).select(*events.columns)


EVENT_DEDUP_CHECK_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, batch_id) AS rn
  FROM shop_events) WHERE rn = 1
"""


def months_apart(start: F.Column, end: F.Column) -> F.Column:
    """Whole calendar months from the month of ``start`` to that of ``end``."""
    return ((F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))).cast("int")


def signup_cohort_retention(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Active customers of each signup-month cohort in every month with activity."""
    cohort = customers.where(F.col("signup_date").isNotNull()).select(
        "customer_id", month_start("signup_date").alias("cohort_month")
    )
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        events.select("customer_id", month_start("event_date").alias("activity_month"))
        .where(F.col("activity_month").isNotNull())
        .distinct()
    )
    return (
        active.join(cohort, "customer_id")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "activity_month",
            months_apart(F.col("cohort_month"), F.col("activity_month")).alias("months_since"),
            "active_customers",
            "cohort_size",
        )
    )


SIGNUP_COHORT_RETENTION_CHECK_SQL = """
WITH c AS (SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month
           FROM shop_customers WHERE signup_date IS NOT NULL),
     a AS (SELECT DISTINCT customer_id, date_trunc('month', event_date)::DATE AS activity_month
           FROM shop_events WHERE event_date IS NOT NULL),
     s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, a.activity_month,
       ((year(a.activity_month) * 12 + month(a.activity_month))
        - (year(c.cohort_month) * 12 + month(c.cohort_month)))::INTEGER AS months_since,
       COUNT(*)::BIGINT AS active_customers, MAX(s.cohort_size)::BIGINT AS cohort_size
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY 1, 2
"""


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Per tenant and day: distinct viewers, carters and buyers.

    Event types are trimmed and upper-cased first. Each customer first
    collapses to one row per tenant and day with three flags.
    """
    kind = normalized("event_type")
    per_customer = events.groupBy("tenant_id", "event_date", "customer_id").agg(
        F.max((kind == PRODUCT_VIEW).cast("int")).alias("v"),
        F.max((kind == ADD_TO_CART).cast("int")).alias("c"),
        F.max((kind == PURCHASE).cast("int")).alias("b"),
    )
    return per_customer.groupBy("tenant_id", "event_date").agg(
        F.sum("v").cast("bigint").alias("viewers"),
        F.sum("c").cast("bigint").alias("carters"),
        F.sum("b").cast("bigint").alias("buyers"),
    )


CONVERSION_FUNNEL_CHECK_SQL = """
SELECT tenant_id, event_date,
  COUNT(DISTINCT CASE WHEN upper(trim(event_type)) = 'PRODUCT_VIEW' THEN customer_id END)::BIGINT AS viewers,
  COUNT(DISTINCT CASE WHEN upper(trim(event_type)) = 'ADD_TO_CART' THEN customer_id END)::BIGINT AS carters,
  COUNT(DISTINCT CASE WHEN upper(trim(event_type)) = 'PURCHASE' THEN customer_id END)::BIGINT AS buyers
FROM shop_events GROUP BY 1, 2
"""


def session_summary(events: DataFrame) -> DataFrame:
    """Per recorded (session, customer): events, time span, purchases and revenue."""
    is_purchase = normalized("event_type") == PURCHASE
    return (
        distinct_events(events)
        .where(F.col("session_id").isNotNull())
        .groupBy("session_id", "customer_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.count(F.when(is_purchase, F.lit(1))).alias("purchases"),
            F.sum(F.when(is_purchase, F.col("amount"))).alias("revenue"),
        )
        .select(
            "session_id",
            "customer_id",
            "events",
            "first_ts",
            "last_ts",
            whole_seconds("first_ts", "last_ts").alias("duration_seconds"),
            "purchases",
            "revenue",
        )
    )


SESSION_SUMMARY_CHECK_SQL = """
WITH e AS (SELECT * FROM shop_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, batch_id) = 1)
SELECT session_id, customer_id, COUNT(*)::BIGINT AS events,
       MIN(event_ts) AS first_ts, MAX(event_ts) AS last_ts,
       floor(epoch_us(MAX(event_ts) - MIN(event_ts)) / 1000000)::BIGINT AS duration_seconds,
       COUNT(CASE WHEN upper(trim(event_type)) = 'PURCHASE' THEN 1 END)::BIGINT AS purchases,
       SUM(CASE WHEN upper(trim(event_type)) = 'PURCHASE' THEN amount END)::DECIMAL(22,2) AS revenue
FROM e WHERE session_id IS NOT NULL GROUP BY 1, 2
"""


def sessionize_by_gap(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Browsing sessions rebuilt from event times; the stored session id is ignored."""
    timed = events.where(F.col("event_ts").isNotNull())
    return sessionize(distinct_events(timed), "customer_id", "event_ts", gap_seconds)


SESSIONIZE_BY_GAP_CHECK_SQL = """
WITH e AS (SELECT event_id, customer_id, event_ts FROM shop_events WHERE event_ts IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, batch_id) = 1),
     g AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                            OR event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
           FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY event_ts)),
     n AS (SELECT *, SUM(s) OVER (PARTITION BY customer_id ORDER BY event_ts
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM g)
SELECT customer_id, MIN(event_ts) AS session_start, MAX(event_ts) AS session_end,
       COUNT(*)::BIGINT AS events
FROM n GROUP BY customer_id, k
"""


def daily_active_customers(events: DataFrame) -> DataFrame:
    """Exact distinct customers with any event, per tenant and day."""
    return events.groupBy("tenant_id", "event_date").agg(
        F.count_distinct("customer_id").alias("active_customers")
    )


DAILY_ACTIVE_CUSTOMERS_CHECK_SQL = """
SELECT tenant_id, event_date, COUNT(DISTINCT customer_id)::BIGINT AS active_customers
FROM shop_events GROUP BY 1, 2
"""


def tenant_daily_kpis(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Per tenant and day: orders, order revenue, buyers and distinct events."""
    order_side = (
        orders.where(F.col("order_date").isNotNull())
        .distinct()
        .groupBy("tenant_id", F.col("order_date").alias("day"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("total_amount").alias("order_revenue"),
            F.count_distinct("customer_id").alias("buyers"),
        )
    )
    event_side = events.groupBy("tenant_id", F.col("event_date").alias("day")).agg(
        F.count_distinct("event_id").alias("events")
    )
    return order_side.join(event_side, ["tenant_id", "day"], "full").select(
        "tenant_id",
        "day",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "order_revenue",
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
    )


TENANT_DAILY_KPIS_CHECK_SQL = """
WITH o AS (SELECT tenant_id, order_date AS day, COUNT(DISTINCT order_id) AS orders,
                  SUM(total_amount) AS order_revenue, COUNT(DISTINCT customer_id) AS buyers
           FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_date IS NOT NULL GROUP BY 1, 2),
     e AS (SELECT tenant_id, event_date AS day, COUNT(DISTINCT event_id) AS events
           FROM shop_events GROUP BY 1, 2)
SELECT COALESCE(o.tenant_id, e.tenant_id) AS tenant_id, COALESCE(o.day, e.day) AS day,
       COALESCE(o.orders, 0)::BIGINT AS orders, o.order_revenue::DECIMAL(22,2) AS order_revenue,
       COALESCE(o.buyers, 0)::BIGINT AS buyers, COALESCE(e.events, 0)::BIGINT AS events
FROM o FULL JOIN e ON o.tenant_id = e.tenant_id AND o.day = e.day
"""


def customer_rfm(events: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency, frequency and monetary value of each known buying customer.

    Purchases are distinct event ids whose type, trimmed and upper-cased, is
    ``PURCHASE``. Aggregating first leaves one row per buyer for the
    semi-join against the customer table.
    """
    purchases = distinct_events(events.where(normalized("event_type") == PURCHASE))
    per_customer = purchases.groupBy("customer_id").agg(
        F.max("event_date").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").alias("monetary"),
    )
    known = customers.select("customer_id")
    return per_customer.join(known, "customer_id", "left_semi").select(
        "customer_id",
        "last_purchase_date",
        F.datediff(F.lit(as_of), F.col("last_purchase_date")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


CUSTOMER_RFM_CHECK_SQL = """
WITH p AS (SELECT * FROM (SELECT * FROM shop_events WHERE upper(trim(event_type)) = 'PURCHASE'
                          QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, batch_id) = 1)
           WHERE customer_id IN (SELECT customer_id FROM shop_customers))
SELECT customer_id, MAX(event_date) AS last_purchase_date,
       (DATE '2026-04-01' - MAX(event_date))::INTEGER AS recency_days,
       COUNT(*)::BIGINT AS frequency, SUM(amount)::DECIMAL(22,2) AS monetary
FROM p GROUP BY 1
"""


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Per tenant and day: recorded sessions that added to cart, and how many did not buy.

    Sessions are (tenant, session id, customer) over distinct events; a
    session counts on the day of its first event. Event types are trimmed and
    upper-cased. Each session first collapses to one row with two flags, with
    map-side partial aggregation, so a very active customer costs one row per
    session.
    """
    kind = normalized("event_type")
    sessions = (
        distinct_events(events)
        .where(F.col("session_id").isNotNull())
        .groupBy("tenant_id", "session_id", "customer_id")
        .agg(
            F.min("event_date").alias("day"),
            F.max((kind == ADD_TO_CART).cast("int")).alias("carted"),
            F.max((kind == PURCHASE).cast("int")).alias("bought"),
        )
        .where(F.col("carted") == 1)
    )
    return (
        sessions.groupBy("tenant_id", "day")
        .agg(
            F.count(F.lit(1)).alias("carted_sessions"),
            F.count(F.when(F.col("bought") == 0, F.lit(1))).alias("abandoned_sessions"),
        )
        .withColumn(
            "abandonment_rate", (F.col("abandoned_sessions") / F.col("carted_sessions")).cast("double")
        )
    )


CART_ABANDONMENT_CHECK_SQL = """
WITH e AS (SELECT * FROM shop_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, batch_id) = 1),
     s AS (SELECT tenant_id, session_id, customer_id, MIN(event_date) AS day,
                  MAX(CASE WHEN upper(trim(event_type)) = 'ADD_TO_CART' THEN 1 ELSE 0 END) AS carted,
                  MAX(CASE WHEN upper(trim(event_type)) = 'PURCHASE' THEN 1 ELSE 0 END) AS bought
           FROM e WHERE session_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT tenant_id, day, COUNT(*)::BIGINT AS carted_sessions,
       COUNT(CASE WHEN bought = 0 THEN 1 END)::BIGINT AS abandoned_sessions,
       (COUNT(CASE WHEN bought = 0 THEN 1 END) / COUNT(*))::DOUBLE AS abandonment_rate
FROM s WHERE carted = 1 GROUP BY 1, 2
"""


def view_to_purchase(events: DataFrame) -> DataFrame:
    """Each purchase with the customer's last earlier view of the same product.

    Works on distinct events. A view at the very time of the purchase does not
    count, and one view may precede several purchases. Purchases without a
    view, a product or a time stay, with an empty view.
    """
    seen = distinct_events(
        events.select("event_id", "customer_id", "product_id", "event_type", "event_ts", "ingested_at", "batch_id")
    ).where(F.col("event_type").isin(PRODUCT_VIEW, PURCHASE))
    matched = latest_before(
        seen.select("event_id", "customer_id", "product_id", "event_type", "event_ts"),
        keys=["customer_id", "product_id"],
        ts="event_ts",
        tie="event_id",
        candidate=F.col("event_type") == PRODUCT_VIEW,
        name="view",
    )
    return matched.where(F.col("event_type") == PURCHASE).select(
        "event_id",
        "customer_id",
        "product_id",
        F.col("event_ts").alias("purchase_ts"),
        F.col("view.event_id").alias("view_event_id"),
        F.col("view.event_ts").alias("view_ts"),
        whole_seconds("view.event_ts", "event_ts").alias("seconds_to_purchase"),
    )


VIEW_TO_PURCHASE_CHECK_SQL = """
WITH e AS (SELECT * FROM shop_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, batch_id) = 1)
SELECT p.event_id, p.customer_id, p.product_id, p.event_ts AS purchase_ts,
       v.event_id AS view_event_id, v.event_ts AS view_ts,
       floor((epoch_us(p.event_ts) - epoch_us(v.event_ts)) / 1000000)::BIGINT AS seconds_to_purchase
FROM e p LEFT JOIN e v
  ON v.event_type = 'PRODUCT_VIEW' AND v.customer_id = p.customer_id
 AND v.product_id = p.product_id AND v.event_ts < p.event_ts
WHERE p.event_type = 'PURCHASE'
QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY v.event_ts DESC NULLS LAST, v.event_id DESC) = 1
"""
