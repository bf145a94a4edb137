"""Approximate and sampled answers that stay cheap on the whole event log.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both are mergeable aggregate buffers, so each task summarizes its
rows and only fixed-size sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import PRODUCT_VIEW, normalized

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_daily_active_customers(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per tenant and day (relative error about ``rsd``)."""
    return events.groupBy("tenant_id", "event_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_order_value_quantiles(
    orders: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per tenant.

    Values are the totals of distinct order rows; each returned value is one
    of them, with rank error at most ``n / accuracy``.
    """
    values = orders.distinct().where(F.col("total_amount").isNotNull())
    q = F.percentile_approx(F.col("total_amount"), [0.5, 0.9, 0.99], accuracy)
    return (
        values.groupBy("tenant_id")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "tenant_id",
            "orders",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def top_viewed_products(events: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most viewed products and their view counts, in one pass.

    Counting is a single aggregation with map-side partial counts, so each
    task ships one row per product it saw; the top rows are then taken
    without a global sort. The counts are exact, which is within any error a
    sketch would allow.
    """
    views = events.where(
        (normalized("event_type") == PRODUCT_VIEW) & F.col("product_id").isNotNull()
    )
    return (
        views.groupBy("product_id")
        .agg(F.count(F.lit(1)).cast("double").alias("approx_views"))
        .orderBy(F.col("approx_views").desc(), F.col("product_id"))
        .limit(top)
    )


APPROX_TOP_VIEWED_CHECK_SQL = """
SELECT product_id, COUNT(*)::DOUBLE AS approx_views FROM shop_events
WHERE upper(trim(event_type)) = 'PRODUCT_VIEW' AND product_id IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20
"""


def stratified_sample(
    df: DataFrame, stratum: str, fraction: float, seed: int, strata: list[str]
) -> DataFrame:
    """Each row kept independently with probability ``fraction`` within its stratum.

    ``strata`` lists the stratum values (a short list, read by the caller);
    rows of other strata are not sampled. The same seed and input give the
    same sample.
    """
    return df.sampleBy(stratum, fractions={s: fraction for s in strata}, seed=seed)


def event_types(events: DataFrame) -> list[str]:
    """Distinct event types (a handful of values)."""
    return sorted(r[0] for r in events.select("event_type").distinct().collect() if r[0] is not None)
