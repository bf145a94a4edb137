"""Row counts of loaded tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table, in the given order: its name and stored row count.

    Each count is a global aggregate (partial counts per task, one final sum),
    and the per-table results are unioned into one small frame.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_CHECK_SQL = """
SELECT 'customers' AS table_name, COUNT(*)::BIGINT AS row_count FROM shop_customers
UNION ALL SELECT 'products', COUNT(*) FROM shop_products
UNION ALL SELECT 'orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'order_items', COUNT(*) FROM shop_order_lines
UNION ALL SELECT 'events', COUNT(*) FROM shop_events
"""
