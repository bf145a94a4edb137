"""Nested documents for applications that read whole orders at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import line_total


def order_documents(orders: DataFrame, customers: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order, with its customer and, in ``lines``, all its lines by ascending id.

    Copies of an order count once; lines belong to it whatever their date. Unknown
    customers and products leave their columns NULL, and an order without lines has an
    empty list. Lines are gathered by order before anything else is attached, and an
    order has few, so a busy customer's orders stay spread over all tasks.
    """
    named = order_lines.join(products.select("product_id", "product_name"), "product_id", "left")
    line = F.struct(
        "order_item_id", "product_id", "product_name", "qty", "unit_price", line_total().alias("line_total")
    )
    lines = named.where("order_id IS NOT NULL").groupBy("order_id").agg(F.sort_array(F.collect_list(line)).alias("lines"))
    known = customers.select("customer_id", "customer_name", "region")
    return (
        orders.select("order_id", "tenant_id", "customer_id", "order_ts", "status", "total_amount")
        .distinct()
        .join(lines, "order_id", "left")
        .join(known, "customer_id", "left")
        .select(
            "order_id",
            "tenant_id",
            "customer_id",
            "customer_name",
            "region",
            "order_ts",
            "status",
            "total_amount",
            F.coalesce("lines", F.array().cast(lines.schema["lines"].dataType)).alias("lines"),
        )
    )


ORDER_DOCUMENTS_CHECK_SQL = """
WITH o AS (SELECT DISTINCT order_id, tenant_id, customer_id, order_ts, status, total_amount FROM shop_orders),
     l AS (SELECT l.*, p.product_name FROM shop_order_lines l LEFT JOIN shop_products p USING (product_id))
SELECT o.order_id, o.tenant_id, o.customer_id, any_value(c.customer_name) AS customer_name, any_value(c.region) AS region, o.order_ts, o.status,
       o.total_amount,
       coalesce(list({'order_item_id': l.order_item_id, 'product_id': l.product_id, 'product_name': l.product_name,
                      'qty': l.qty, 'unit_price': l.unit_price,
                      'line_total': CAST(l.qty AS DECIMAL(10, 0)) * l.unit_price} ORDER BY l.order_item_id)
                FILTER (l.order_item_id IS NOT NULL), []) AS lines
FROM o LEFT JOIN shop_customers c USING (customer_id) LEFT JOIN l ON l.order_id = o.order_id
GROUP BY o.order_id, o.tenant_id, o.customer_id, o.order_ts, o.status, o.total_amount
"""
