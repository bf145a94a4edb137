"""Change feeds: validity histories, incremental extracts, watermarks, audits.

Tenant settings are one row per tenant and table, so they are joined by
broadcast once their row count is checked; the change rows themselves are
never shuffled on the tenant id, which would put a dominant tenant's rows
into one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.ingest.merge import ORDER_KEY, PRODUCT_KEY
from tidewater.operators.broadcast import broadcast_if_small
from tidewater.operators.versions import pick_winner, validity_history


def order_status_history(order_updates: DataFrame) -> DataFrame:
    """Validity history of each order's status and total from the change feed.

    Identical change rows count once; of several versions with one update
    time the one with the greatest extract time, then status, then total (NULL
    lowest) is kept, so the history is the same on every run.
    """
    versions = pick_winner(
        order_updates.where(F.col("order_id").isNotNull()).distinct(),
        [*ORDER_KEY, "updated_at"],
        [
            F.col("extracted_at").desc_nulls_last(),
            F.col("status").desc_nulls_last(),
            F.col("total_amount").desc_nulls_last(),
        ],
    )
    return validity_history(versions, ORDER_KEY).select(
        "tenant_id", "order_id", "valid_from", "valid_to", "status", "total_amount", "is_current"
    )


ORDER_STATUS_HISTORY_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_updates WHERE order_id IS NOT NULL),
     k AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY tenant_id, order_id, updated_at
                        ORDER BY extracted_at DESC NULLS LAST, status DESC NULLS LAST,
                                 total_amount DESC NULLS LAST) = 1)
SELECT tenant_id, order_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY tenant_id, order_id ORDER BY updated_at) AS valid_to,
       status, total_amount,
       lead(updated_at) OVER (PARTITION BY tenant_id, order_id ORDER BY updated_at) IS NULL AS is_current
FROM k
"""


def product_price_history(products: DataFrame, product_updates: DataFrame) -> DataFrame:
    """Validity history of each product's price from the catalog and its changes.

    Catalog rows with an update time and (distinct) change rows are the
    versions; for one update time a change beats the catalog row, then the
    greatest extract time, then the greatest price wins.
    """
    catalog = products.where(F.col("updated_at").isNotNull()).select(
        *PRODUCT_KEY,
        "updated_at",
        "price",
        F.lit(None).cast("timestamp_ntz").alias("extracted_at"),
        F.lit(0).alias("_is_change"),
    )
    changes = (
        product_updates.where(F.col("product_id").isNotNull())
        .distinct()
        .select(*PRODUCT_KEY, "updated_at", "price", "extracted_at", F.lit(1).alias("_is_change"))
    )
    versions = pick_winner(
        catalog.unionByName(changes),
        [*PRODUCT_KEY, "updated_at"],
        [
            F.col("_is_change").desc(),
            F.col("extracted_at").desc_nulls_last(),
            F.col("price").desc_nulls_last(),
        ],
    )
    return validity_history(versions, PRODUCT_KEY).select(
        "tenant_id", "product_id", "valid_from", "valid_to", "price", "is_current"
    )


PRODUCT_PRICE_HISTORY_CHECK_SQL = """
WITH v AS (SELECT tenant_id, product_id, updated_at, price, NULL::TIMESTAMP AS extracted_at, 0 AS c
           FROM shop_products WHERE updated_at IS NOT NULL
           UNION ALL
           SELECT DISTINCT tenant_id, product_id, updated_at, price, extracted_at, 1 AS c
           FROM (SELECT DISTINCT * FROM product_updates) WHERE product_id IS NOT NULL),
     k AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY tenant_id, product_id, updated_at
                        ORDER BY c DESC, extracted_at DESC NULLS LAST, price DESC NULLS LAST) = 1)
SELECT tenant_id, product_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY tenant_id, product_id ORDER BY updated_at) AS valid_to,
       price,
       lead(updated_at) OVER (PARTITION BY tenant_id, product_id ORDER BY updated_at) IS NULL AS is_current
FROM k
"""


def source_settings(tenant_sources: DataFrame, table_name: str, enabled_only: bool = True) -> DataFrame:
    """Settings rows of one source table, small enough to broadcast."""
    cond = F.col("table_name") == table_name
    if enabled_only:
        cond = cond & F.col("enabled")
    return broadcast_if_small(tenant_sources.where(cond))


def incremental_extract(
    changes: DataFrame, tenant_sources: DataFrame, table_name: str, high: dt.datetime
) -> DataFrame:
    """Each enabled tenant's change rows with ``low <= updated_at <= high``.

    ``low`` is the stored timestamp watermark; reading again from it
    (inclusive) is safe because the merge absorbs repeats. No watermark means
    a full load up to ``high``. The upper bound is fixed by the caller before
    extracting, so rows arriving during the run wait for the next one.
    """
    settings = source_settings(tenant_sources, table_name).select(
        F.col("tenant_id").alias("_tenant"), F.col("watermark_ts").alias("_low")
    )
    bounded = changes.where(F.col("updated_at") <= F.lit(high).cast("timestamp_ntz"))
    return (
        bounded.join(settings, F.col("tenant_id") == F.col("_tenant"))
        .where(F.col("_low").isNull() | (F.col("updated_at") >= F.col("_low")))
        .select(*changes.columns)
    )


INCREMENTAL_EXTRACT_CHECK_SQL = """
SELECT u.* FROM order_updates u
JOIN tenant_sources s ON s.tenant_id = u.tenant_id AND s.table_name = 'orders' AND s.enabled
WHERE u.updated_at <= TIMESTAMP '2026-03-01 00:00:00'
  AND (s.watermark_ts IS NULL OR u.updated_at >= s.watermark_ts)
"""


def advance_watermarks(
    tenant_sources: DataFrame,
    feeds: dict[str, tuple[DataFrame, str]],
    high: dt.datetime,
) -> DataFrame:
    """New timestamp watermark per tenant and table after loading a batch.

    ``feeds`` maps a table name to its change feed and key column. For each
    settings row of those tables: if enabled, the greatest ``updated_at`` of
    its loaded batch (non-NULL key, within the bounds of
    ``incremental_extract``) advances the stored value; otherwise, or with an
    empty batch, the stored value stays. Running twice gives the same result.
    """
    parts = []
    for table_name, (feed, key) in feeds.items():
        settings = broadcast_if_small(
            tenant_sources.where(F.col("table_name") == table_name).select(
                "tenant_id", "table_name", "enabled", "watermark_ts"
            )
        )
        batch = incremental_extract(
            feed.where(F.col(key).isNotNull()), tenant_sources, table_name, high
        )
        top = batch.groupBy("tenant_id").agg(F.max("updated_at").alias("_batch_max"))
        parts.append(
            settings.join(broadcast_if_small(top, 100_000), "tenant_id", "left").select(
                "tenant_id",
                "table_name",
                F.when(F.col("enabled"), F.greatest("watermark_ts", "_batch_max"))
                .otherwise(F.col("watermark_ts"))
                .alias("watermark_ts"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ADVANCE_WATERMARK_CHECK_SQL = """
WITH b AS (
  SELECT 'orders' AS table_name, u.tenant_id, MAX(u.updated_at) AS m FROM order_updates u
  JOIN tenant_sources s ON s.tenant_id = u.tenant_id AND s.table_name = 'orders' AND s.enabled
  WHERE u.order_id IS NOT NULL AND u.updated_at <= TIMESTAMP '2026-03-01 00:00:00'
    AND (s.watermark_ts IS NULL OR u.updated_at >= s.watermark_ts) GROUP BY 1, 2
  UNION ALL
  SELECT 'products', u.tenant_id, MAX(u.updated_at) FROM product_updates u
  JOIN tenant_sources s ON s.tenant_id = u.tenant_id AND s.table_name = 'products' AND s.enabled
  WHERE u.product_id IS NOT NULL AND u.updated_at <= TIMESTAMP '2026-03-01 00:00:00'
    AND (s.watermark_ts IS NULL OR u.updated_at >= s.watermark_ts) GROUP BY 1, 2)
SELECT s.tenant_id, s.table_name,
       CASE WHEN s.enabled THEN greatest(s.watermark_ts, b.m) ELSE s.watermark_ts END AS watermark_ts
FROM tenant_sources s LEFT JOIN b ON b.tenant_id = s.tenant_id AND b.table_name = s.table_name
WHERE s.table_name IN ('orders', 'products')
"""


def load_audit(
    changes: DataFrame,
    key: str,
    loaded_at: dt.datetime,
    group: Sequence[str] = ("tenant_id", "batch_id"),
) -> DataFrame:
    """Per tenant and extract batch: extracted and loaded rows, key range, load time."""
    loaded = F.col(key).isNotNull()
    return changes.groupBy(*group).agg(
        F.count(F.lit(1)).alias("extracted_rows"),
        F.count(F.when(loaded, F.lit(1))).alias("loaded_rows"),
        F.min(F.when(loaded, F.col("updated_at"))).alias("min_key"),
        F.max(F.when(loaded, F.col("updated_at"))).alias("max_key"),
        F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"),
    )


LOAD_AUDIT_CHECK_SQL = """
SELECT tenant_id, batch_id, COUNT(*)::BIGINT AS extracted_rows, COUNT(order_id)::BIGINT AS loaded_rows,
       MIN(CASE WHEN order_id IS NOT NULL THEN updated_at END) AS min_key,
       MAX(CASE WHEN order_id IS NOT NULL THEN updated_at END) AS max_key,
       TIMESTAMP '2026-04-15 00:00:00' AS loaded_at
FROM order_updates GROUP BY 1, 2
"""
