"""The four sales reports, as DataFrame operators over the model tables.

Each report takes DataFrames (stored tables or raw extracts with the model's
column names) and parameters, and returns a lazy DataFrame. Filters on events
come first so that Catalyst pushes them into the scan; joins carry no strategy
hint: the planner broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both sides,
and adaptive execution revisits that choice with runtime sizes.

Each ``*_CHECK_SQL`` constant states a summary's result in DuckDB SQL over
views named after the raw extracts; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import PURCHASE, amount_or_zero, line_total

SUMMARY_KEYS = ["event_year", "event_month", "event_day", "event_type"]


def daily_event_summary(events: DataFrame, year: int, months: Sequence[int]) -> DataFrame:
    """Event count and amount per calendar day and event type.

    The stored calendar columns decide which rows belong to the chosen year
    and months, not ``event_ts``. Every stored row counts, re-delivered copies
    included; event types are compared exactly, so ``purchase`` and
    ``PURCHASE`` are separate groups. A missing amount counts as 0.00, so
    ``total_amount`` is never NULL.
    """
    return (
        events.where((F.col("event_year") == year) & F.col("event_month").isin(list(months)))
        .groupBy(*SUMMARY_KEYS)
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.sum(amount_or_zero("amount")).alias("total_amount"),
        )
        .orderBy(*SUMMARY_KEYS)
    )


DAILY_EVENT_SUMMARY_CHECK_SQL = """
SELECT event_year::INTEGER AS event_year, event_month::INTEGER AS event_month,
       event_day::INTEGER AS event_day, event_type,
       COUNT(*)::BIGINT AS event_count,
       SUM(COALESCE(amount, 0))::DECIMAL(22,2) AS total_amount
FROM shop_events
WHERE event_year = 2026 AND event_month IN (1, 2)
GROUP BY ALL
ORDER BY 1, 2, 3, 4
"""


def tenant_daily_event_summary(events: DataFrame, year: int, months: Sequence[int]) -> DataFrame:
    """The daily event summary computed separately for every tenant.

    Adding ``tenant_id`` to the grouping keys computes every tenant's
    summary in one pass; summing over tenants gives ``daily_event_summary``.
    """
    keys = ["tenant_id", *SUMMARY_KEYS]
    return (
        events.where((F.col("event_year") == year) & F.col("event_month").isin(list(months)))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.sum(amount_or_zero("amount")).alias("total_amount"),
        )
        .orderBy(*keys)
    )


TENANT_DAILY_EVENT_SUMMARY_CHECK_SQL = """
SELECT tenant_id, event_year::INTEGER AS event_year, event_month::INTEGER AS event_month,
       event_day::INTEGER AS event_day, event_type,
       COUNT(*)::BIGINT AS event_count,
       SUM(COALESCE(amount, 0))::DECIMAL(22,2) AS total_amount
FROM shop_events
WHERE event_year = 2026 AND event_month IN (1, 2)
GROUP BY ALL
"""


def enriched_events(
    events: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    year: int,
    month: int,
) -> DataFrame:
    """One month of events with the customer's and the product's name.

    Events of unknown customers are dropped (inner join); an unknown or NULL
    product keeps the event with a NULL name (left join). Names are returned
    as stored.
    """
    ev = events.where((F.col("event_year") == year) & (F.col("event_month") == month)).select(
        "event_date", "event_id", "customer_id", "product_id", "event_type", "quantity", "amount"
    )
    cust = customers.select("customer_id", "customer_name")
    prod = products.select(F.col("product_id").alias("p_product_id"), "product_name")
    return (
        ev.join(cust, "customer_id", "inner")
        .join(prod, F.col("product_id") == F.col("p_product_id"), "left")
        .select(
            "event_date",
            "event_id",
            "customer_name",
            "event_type",
            "product_name",
            "quantity",
            "amount",
        )
        .orderBy("event_date", "event_id")
    )


def purchase_order_details(
    events: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    year: int,
    months: Sequence[int],
) -> DataFrame:
    """Purchase events of chosen months beside the order line they record.

    A ``PURCHASE`` event (exact spelling) pairs with every order row of the
    same order, customer and date, every customer row, every order line of the
    same order, product and date, and its product row. All must match and NULL
    never matches, so a purchase logged after midnight of the order day
    disappears, and copies of an event, replayed order rows and a product on
    two lines of one order each multiply rows.
    """
    ev = events.where(
        (F.col("event_type") == PURCHASE)
        & (F.col("event_year") == year)
        & F.col("event_month").isin(list(months))
    ).select(
        "event_date",
        "event_year",
        "event_month",
        "event_day",
        "order_id",
        "customer_id",
        "product_id",
        F.col("quantity").alias("event_qty"),
        F.col("amount").alias("event_amount"),
    )
    o = orders.select(
        F.col("order_id").alias("o_order_id"),
        F.col("customer_id").alias("o_customer_id"),
        F.col("order_date").alias("o_order_date"),
        "status",
    )
    c = customers.select(F.col("customer_id").alias("c_customer_id"), "customer_name", "region")
    li = order_lines.select(
        F.col("order_id").alias("l_order_id"),
        F.col("product_id").alias("l_product_id"),
        F.col("order_date").alias("l_order_date"),
        "qty",
        "unit_price",
    )
    p = products.select(F.col("product_id").alias("p_product_id"), "product_name")
    joined = (
        ev.join(
            o,
            (F.col("order_id") == F.col("o_order_id"))
            & (F.col("customer_id") == F.col("o_customer_id"))
            & (F.col("event_date") == F.col("o_order_date")),
        )
        .join(
            li,
            (F.col("order_id") == F.col("l_order_id"))
            & (F.col("product_id") == F.col("l_product_id"))
            & (F.col("event_date") == F.col("l_order_date")),
        )
        .join(c, F.col("customer_id") == F.col("c_customer_id"))
        .join(p, F.col("product_id") == F.col("p_product_id"))
    )
    return joined.select(
        "event_date",
        "event_year",
        "event_month",
        "event_day",
        "order_id",
        "customer_name",
        "region",
        "product_name",
        "qty",
        "unit_price",
        "event_qty",
        "event_amount",
        line_total("qty", "unit_price").alias("order_line_total"),
        "status",
    ).orderBy("event_date", "order_id", "product_name")


def customer_revenue(
    customers: DataFrame, events: DataFrame, orders: DataFrame, year: int
) -> DataFrame:
    """Buyers of one year: purchase count, event revenue and order revenue.

    Each ``PURCHASE`` event of the year pairs with every order row of its
    order id, or with none (the event is kept). ``order_revenue`` therefore
    adds an order's total once per paired row: an order with two purchase
    events counts twice. That is the report's stated meaning and is kept;
    ``SUM(DISTINCT)`` would not be a correction, since two orders can share a
    total. Neither sum replaces NULL.

    The purchases are aggregated per customer before the customer names are
    attached, so only one row per buyer reaches that join (customer ids are
    unique in the customer table, which makes this equal to joining first).
    """
    ev = events.where((F.col("event_type") == PURCHASE) & (F.col("event_year") == year)).select(
        "customer_id", "order_id", "amount"
    )
    o = orders.select(F.col("order_id").alias("o_order_id"), "total_amount")
    per_customer = (
        ev.join(o, F.col("order_id") == F.col("o_order_id"), "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_events"),
            F.sum("amount").alias("event_revenue"),
            F.sum("total_amount").alias("order_revenue"),
        )
    )
    cust = customers.select("customer_id", "customer_name", "region")
    return (
        per_customer.join(cust, "customer_id", "inner")
        .select(
            "customer_id",
            "customer_name",
            "region",
            "purchase_events",
            "event_revenue",
            "order_revenue",
        )
        .orderBy(F.col("event_revenue").desc_nulls_last())
    )


def for_tenant(df: DataFrame, tenant: str) -> DataFrame:
    """Rows of one tenant (exact match), as if read from its own namespace."""
    return df.where(F.col("tenant_id") == tenant)


def tenant_customer_revenue(
    customers: DataFrame, events: DataFrame, orders: DataFrame, tenant: str, year: int
) -> DataFrame:
    """``customer_revenue`` over one tenant's rows only.

    Every table is restricted to the tenant before any join, so rows of other
    tenants can never pair with the tenant's events.
    """
    return customer_revenue(
        for_tenant(customers, tenant), for_tenant(events, tenant), for_tenant(orders, tenant), year
    )
