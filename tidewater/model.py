"""The sales model: one declared schema and layout per table.

The same spec drives reading (CSV and JSON need declared types), table DDL and
writing. Keys are declared non-null in the read schemas; Spark's readers do not
enforce that, so loaders check keys themselves where it matters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
PRICE = T.DecimalType(10, 2)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), False),
        T.StructField("customer_name", T.StringType(), True),
        T.StructField("signup_date", T.DateType(), True),
        T.StructField("region", T.StringType(), True),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType(), False),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("price", PRICE, True),
        T.StructField("updated_at", T.TimestampNTZType(), True),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType(), False),
        T.StructField("customer_id", T.LongType(), False),
        T.StructField("order_ts", T.TimestampNTZType(), True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("total_amount", MONEY, True),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_item_id", T.LongType(), False),
        T.StructField("order_id", T.LongType(), False),
        T.StructField("product_id", T.LongType(), False),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("qty", T.IntegerType(), True),
        T.StructField("unit_price", PRICE, True),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("customer_id", T.LongType(), False),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("order_id", T.LongType(), True),
        T.StructField("session_id", T.StringType(), True),
        T.StructField("event_type", T.StringType(), False),
        T.StructField("event_ts", T.TimestampNTZType(), True),
        T.StructField("event_date", T.DateType(), True),
        T.StructField("event_year", T.IntegerType(), False),
        T.StructField("event_month", T.IntegerType(), False),
        T.StructField("event_day", T.IntegerType(), False),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("amount", MONEY, True),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """How one model table is typed and laid out in storage.

    ``partition_by`` names stored columns; ``derived`` maps a derived
    partition column (for example the month of a date) to the SQL expression
    computing it, because Parquet tables cannot partition by a transform.
    ``cluster_by`` are the keys rows are shuffled on before writing so that a
    task writes whole partitions and buckets; ``sort_by`` orders rows inside
    each file.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    derived: dict[str, str] = field(default_factory=dict)
    bucket_by: str | None = None
    buckets: int = 0
    sort_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


SPECS: dict[str, TableSpec] = {
    "customers": TableSpec(
        "customers",
        CUSTOMERS,
        key=("customer_id",),
        partition_by=("signup_date",),
        sort_by=("customer_id", "signup_date"),
        cluster_by=("signup_date",),
    ),
    "products": TableSpec(
        "products",
        PRODUCTS,
        key=("product_id",),
        bucket_by="product_id",
        buckets=8,
        sort_by=("product_id",),
    ),
    "orders": TableSpec(
        "orders",
        ORDERS,
        key=("order_id",),
        partition_by=("order_month",),
        derived={"order_month": "trunc(order_date, 'MM')"},
        bucket_by="customer_id",
        buckets=16,
        sort_by=("order_date", "customer_id", "order_id"),
        cluster_by=("order_month",),
    ),
    "order_items": TableSpec(
        "order_items",
        ORDER_ITEMS,
        key=("order_item_id",),
        partition_by=("order_month",),
        derived={"order_month": "trunc(order_date, 'MM')"},
        bucket_by="order_id",
        buckets=16,
        sort_by=("order_date", "order_id", "product_id"),
        cluster_by=("order_month",),
    ),
    "events": TableSpec(
        "events",
        EVENTS,
        key=("event_id",),
        partition_by=("event_year", "event_month", "event_day"),
        bucket_by="customer_id",
        buckets=16,
        sort_by=("customer_id", "event_ts"),
        cluster_by=("event_year", "event_month", "event_day"),
    ),
}

# Raw shop extracts (one Parquet file or folder per table) and the model table
# each one feeds, in load order.
EXTRACT_OF_TABLE: dict[str, str] = {
    "customers": "shop_customers",
    "products": "shop_products",
    "orders": "shop_orders",
    "order_items": "shop_order_lines",
    "events": "shop_events",
}
