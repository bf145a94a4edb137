"""Multi-tenant incremental ingestion: extract, land, conform, merge, audit, advance.

For every enabled tenant source of a change-feed table the run

1. fixes the upper bound ``high`` before extracting,
2. extracts the tenant's changes with ``low <= updated_at <= high``,
3. lands those of all tenants in one scan of the feed, under tenant, table, ingest date
   and batch,
4. reads the landed batch back, casts it to the target table's column types
   and stamps ``batch_id`` and ``ingested_at`` (``tenant_id`` is a column of
   the feed),
5. creates the tenant namespace and table if absent,
6. merges by tenant and key (NULL keys are rejected),
7. writes the audit rows of the batch, and
8. advances the watermark, last.

Restart safety: the bounds of a batch are written to a run log before
anything else, and a rerun of the same batch id reuses them instead of the
advanced watermark. Landing, auditing and the watermark write replace their
own batch's output, and the merge depends only on the set of versions, so a
rerun after a stop at any step gives the same tables, audit and watermarks.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.ingest import merge
from tidewater.session import ensure_namespace
from tidewater.sources import landing
from tidewater.streaming.sinks import add_version, latest_version


@dataclass(frozen=True)
class FeedSpec:
    """A change feed and how it maps onto its tenant table."""

    table_name: str
    feed: DataFrame
    initial: DataFrame
    key: list[str]
    columns: list[str]
    precedence: list[Column]
    partition_column: str | None = None
    partition_expr: str | None = None


def order_feed(order_updates: DataFrame, orders: DataFrame) -> FeedSpec:
    return FeedSpec(
        "orders",
        order_updates,
        orders.distinct(),
        merge.ORDER_KEY,
        [*merge.ORDER_COLUMNS, "updated_at"],
        merge.order_precedence(),
        "order_month",
        "trunc(order_date, 'MM')",
    )


def product_feed(product_updates: DataFrame, products: DataFrame) -> FeedSpec:
    return FeedSpec(
        "products",
        product_updates,
        products,
        merge.PRODUCT_KEY,
        merge.PRODUCT_COLUMNS,
        merge.product_precedence(),
    )


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("tenant_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("extracted_rows", T.LongType()),
        T.StructField("loaded_rows", T.LongType()),
        T.StructField("min_key", T.TimestampNTZType()),
        T.StructField("max_key", T.TimestampNTZType()),
        T.StructField("new_watermark", T.TimestampNTZType()),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("tenant_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("low", T.TimestampNTZType()),
        T.StructField("high", T.TimestampNTZType()),
    ]
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _write_batch_partition(df: DataFrame, path: str) -> None:
    """Replace only this batch's partition of a ``batch_id``-partitioned folder."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.coalesce(1).write.mode("overwrite").partitionBy("batch_id").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def watermark_state(spark: SparkSession, state_path: str, settings: DataFrame) -> DataFrame:
    """Current watermark per tenant and table: the newest stored state, else the settings."""
    stored = latest_version(spark, state_path)
    return settings.select("tenant_id", "table_name", "watermark_ts") if stored is None else stored


def tenant_ingest(
    spark: SparkSession,
    settings: DataFrame,
    feeds: list[FeedSpec],
    high: dt.datetime,
    batch_id: str,
    ingested_at: dt.datetime,
    root: str,
    namespace_prefix: str = "",
) -> DataFrame:
    """Run one ingestion batch for every enabled tenant source of ``feeds``.

    ``root`` holds the landing zone, the tenant tables, the run log, the audit
    table and the watermark state. Tenant tables live in the namespace named
    by the settings, after ``namespace_prefix``. Returns the audit rows of
    this batch.
    """
    landing_root = f"{root}/landing"
    run_log = f"{root}/run_log"
    audit_path = f"{root}/audit"
    state_path = f"{root}/watermarks"
    high_col = F.lit(high).cast("timestamp_ntz")
    names = [f.table_name for f in feeds]

    enabled = settings.where(F.col("table_name").isin(names) & F.col("enabled")).select(
        "tenant_id", "table_name", "namespace"
    )
    plan = enabled.collect()

    logged = _read_or_empty(spark, run_log, RUN_LOG_SCHEMA).where(F.col("batch_id") == batch_id)
    if logged.limit(1).count() == 0:
        state = watermark_state(spark, state_path, settings)
        bounds = enabled.join(state, ["tenant_id", "table_name"], "left").select(
            F.lit(batch_id).alias("batch_id"),
            "tenant_id",
            "table_name",
            F.col("watermark_ts").alias("low"),
            high_col.alias("high"),
        )
        _write_batch_partition(bounds, run_log)
    bounds_rows = {
        (r.tenant_id, r.table_name): r
        for r in _read_or_empty(spark, run_log, RUN_LOG_SCHEMA)
        .where(F.col("batch_id") == batch_id)
        .collect()
    }

    audits = []
    for spec in feeds:
        sources = [p for p in plan if p.table_name == spec.table_name]
        if not sources:
            continue
        lows = [(p.tenant_id, bounds_rows[(p.tenant_id, spec.table_name)].low) for p in sources]
        bounds = F.broadcast(spark.createDataFrame(lows, "tenant_id string, low timestamp_ntz"))
        high_of_batch = F.lit(bounds_rows[(sources[0].tenant_id, spec.table_name)].high)
        extract = (
            spec.feed.where(F.col("updated_at") <= high_of_batch)
            .join(bounds, "tenant_id")
            .where("low IS NULL OR updated_at >= low")
            .select(*spec.feed.columns)
        )
        all_landed = landing.land_for_tenants(extract, landing_root, spec.table_name, ingested_at.date(), batch_id)
        for row in sources:
            tenant = row.tenant_id
            b = bounds_rows[(tenant, spec.table_name)]
            landed = all_landed.where(F.col(landing.FOR_TENANT) == tenant).select(*spec.feed.columns)
            target_types = {f.name: f.dataType for f in spec.initial.schema.fields}
            conformed = [
                F.col(c).try_cast(target_types[c]).alias(c) if c in target_types else F.col(c)
                for c in spec.feed.columns
                if c != "batch_id"
            ]
            stamped = landed.select(
                *conformed,
                F.lit(batch_id).alias("batch_id"),
                F.lit(ingested_at).cast("timestamp_ntz").alias("ingested_at"),
            )

            ns = f"{namespace_prefix}{row.namespace}"
            ensure_namespace(spark, ns, f"{root}/tables/{ns}")
            table = f"{ns}.{spec.table_name}"
            if not spark.catalog.tableExists(table):
                initial = merge.original_rows(spec.initial.where(F.col("tenant_id") == tenant)).select(
                    *spec.columns, "extracted_at"
                )
                writer = initial.write.option("path", f"{root}/tables/{ns}/{spec.table_name}")
                if spec.partition_column:
                    initial = initial.withColumn(spec.partition_column, F.expr(spec.partition_expr))
                    writer = initial.hint("rebalance", spec.partition_column).write.option(
                        "path", f"{root}/tables/{ns}/{spec.table_name}"
                    ).partitionBy(spec.partition_column)
                writer.saveAsTable(table)
            merge.merge_into_table(
                spark,
                table,
                stamped,
                spec.key,
                spec.columns,
                spec.precedence,
                versions_path=f"{root}/versions/{batch_id}/{tenant}/{spec.table_name}",
                partition_column=spec.partition_column,
                partition_expr=spec.partition_expr,
            )

            key_ok = F.lit(True)
            for k in spec.key:
                key_ok = key_ok & F.col(k).isNotNull()
            stats = stamped.agg(
                F.count(F.lit(1)).alias("extracted_rows"),
                F.count(F.when(key_ok, F.lit(1))).alias("loaded_rows"),
                F.min(F.when(key_ok, F.col("updated_at"))).alias("min_key"),
                F.max(F.when(key_ok, F.col("updated_at"))).alias("max_key"),
            )
            audits.append(
                stats.select(
                    F.lit(tenant).alias("tenant_id"),
                    F.lit(spec.table_name).alias("table_name"),
                    "extracted_rows",
                    "loaded_rows",
                    "min_key",
                    "max_key",
                    F.coalesce(
                        F.col("max_key"), F.lit(b.low).cast("timestamp_ntz")
                    ).alias("new_watermark"),
                )
            )

    audit = spark.createDataFrame([], AUDIT_SCHEMA)
    for a in audits:
        audit = audit.unionByName(a)
    _write_batch_partition(audit.withColumn("batch_id", F.lit(batch_id)), audit_path)
    stored_schema = T.StructType([*AUDIT_SCHEMA.fields]).add("batch_id", T.StringType())
    this_audit = spark.read.schema(stored_schema).parquet(audit_path).where(F.col("batch_id") == batch_id).drop("batch_id")

    state = watermark_state(spark, state_path, settings)
    advanced = (
        state.join(
            this_audit.select(
                "tenant_id", "table_name", F.col("new_watermark").alias("_new")
            ),
            ["tenant_id", "table_name"],
            "left",
        )
        .select(
            "tenant_id",
            "table_name",
            F.greatest(F.col("watermark_ts"), F.col("_new")).alias("watermark_ts"),
        )
    )
    add_version(advanced, state_path)
    return this_audit.select(*AUDIT_SCHEMA.names)


TENANT_INGEST_CHECK_SQL = """
WITH u AS (SELECT 'orders' AS table_name, tenant_id, order_id AS k, updated_at FROM order_updates
           UNION ALL SELECT 'products', tenant_id, product_id, updated_at FROM product_updates)
SELECT s.tenant_id, s.table_name,
       COUNT(u.updated_at)::BIGINT AS extracted_rows, COUNT(u.k)::BIGINT AS loaded_rows,
       MIN(CASE WHEN u.k IS NOT NULL THEN u.updated_at END) AS min_key,
       MAX(CASE WHEN u.k IS NOT NULL THEN u.updated_at END) AS max_key,
       COALESCE(MAX(CASE WHEN u.k IS NOT NULL THEN u.updated_at END), s.watermark_ts) AS new_watermark
FROM tenant_sources s
LEFT JOIN u ON u.tenant_id = s.tenant_id AND u.table_name = s.table_name
           AND u.updated_at <= TIMESTAMP '2026-03-01 00:00:00'
           AND (s.watermark_ts IS NULL OR u.updated_at >= s.watermark_ts)
WHERE s.enabled AND s.table_name IN ('orders', 'products')
GROUP BY s.tenant_id, s.table_name, s.watermark_ts
"""
