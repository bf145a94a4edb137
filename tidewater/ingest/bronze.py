"""Bronze loading: stamping extracts, conforming them to the model, appending.

Bronze keeps the source shape and adds ``tenant_id``, ``batch_id`` and
``ingested_at``. Conforming casts a source extract to the mapped target schema
and rejects rows that lack a column the tenant's settings require.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.broadcast import broadcast_if_small
from tidewater.sinks.files import stored

BRONZE_COLUMNS = ("tenant_id", "batch_id", "ingested_at")


def stamp_bronze(df: DataFrame, tenant: str, batch_id: str, ingested_at: dt.datetime) -> DataFrame:
    """The extract unchanged, followed by tenant, batch and ingestion time."""
    return df.select(
        *df.columns,
        F.lit(tenant).alias("tenant_id"),
        F.lit(batch_id).alias("batch_id"),
        F.lit(ingested_at).cast("timestamp_ntz").alias("ingested_at"),
    )


def append_by_name(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Append ``df`` to ``table`` matching columns by name; stored rows never change."""
    stored = spark.table(table).columns
    df.select(*stored).write.insertInto(table, overwrite=False)


def append_batches(spark: SparkSession, table: str, feed: DataFrame, staging: str, batch: str = "batch_id") -> int:
    """Append every batch of ``feed`` to ``table`` in ascending order; returns how many there were.

    Each batch is an append of its own. The feed is stored by batch first, so that an
    append reads only its own rows.
    """
    by_batch = stored(spark, feed.withColumn("batch", F.col(batch)).hint("rebalance", "batch"), staging, ["batch"])
    batches = by_batch.select("batch").distinct().orderBy("batch").collect()
    for row in batches:
        append_by_name(spark, table, by_batch.where(F.col("batch").eqNullSafe(row.batch)))
    return len(batches)


def create_table_like(
    spark: SparkSession, table: str, schema: T.StructType, location: str, partition_by=()
) -> None:
    """Create an empty Parquet table with ``schema`` at ``location`` unless it exists."""
    empty = spark.createDataFrame([], schema)
    writer = empty.write.format("parquet").option("path", location).mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


ORDER_TARGET = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_ts", T.TimestampNTZType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_amount", T.DecimalType(12, 2)),
    ]
)


class MissingRequiredColumn(ValueError):
    """The source extract lacks a column that a tenant's settings require."""


@dataclass
class Conformed:
    """Rows to be written once, and what was rejected, known when that is done."""

    rows: DataFrame
    _counts: Observation
    _tenants: list[str]

    def rejected_per_tenant(self) -> dict[str, int]:
        """Rejected rows of each tenant with settings. Waits until ``rows`` are written."""
        counts = self._counts.get if self._tenants else {}
        return {tenant: counts[f"rejected_{i}"] for i, tenant in enumerate(self._tenants)}


def conform_schema(
    source: DataFrame,
    target: T.StructType,
    settings: DataFrame,
    table_name: str,
) -> Conformed:
    """Cast ``source`` to ``target`` and keep rows with every required column.

    Required columns come from each row's tenant in ``settings``
    (``required_columns`` of the row for ``table_name``). Other source columns
    are dropped and ``tenant_id`` is added last. Fails with
    ``MissingRequiredColumn`` when the source lacks a required column: that
    check reads only the small settings table. Rejected rows are counted while the
    others are written, without another scan.
    """
    cfg = settings.where(F.col("table_name") == table_name).select(
        F.col("tenant_id").alias("_tenant"), F.col("required_columns").alias("_required")
    )
    needed = {
        c
        for r in cfg.select(F.explode("_required").alias("c")).distinct().collect()
        for c in [r["c"]]
    }
    missing = sorted(needed - set(source.columns))
    if missing:
        raise MissingRequiredColumn(f"source lacks required columns: {', '.join(missing)}")

    typed = source.select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in target.fields], "tenant_id"
    )
    null_names = F.array_compact(
        F.array(*[F.when(F.col(f.name).isNull(), F.lit(f.name)) for f in target.fields])
    )
    flagged = typed.join(
        broadcast_if_small(cfg), F.col("tenant_id") == F.col("_tenant"), "left"
    ).withColumn(
        "_reject", F.coalesce(F.arrays_overlap(F.col("_required"), null_names), F.lit(False))
    )
    cols = [f.name for f in target.fields] + ["tenant_id"]
    tenants = sorted(r[0] for r in cfg.select("_tenant").distinct().collect())
    counts = Observation()
    if tenants:
        rejected = [
            F.count_if(F.col("_reject") & (F.col("tenant_id") == tenant)).alias(f"rejected_{i}")
            for i, tenant in enumerate(tenants)
        ]
        flagged = flagged.observe(counts, *rejected)
    return Conformed(flagged.where(~F.col("_reject")).select(*cols), counts, tenants)


CONFORM_ORDERS_CHECK_SQL = """
SELECT u.order_id, u.customer_id, u.order_ts, u.order_date, u.status, u.total_amount, u.tenant_id
FROM order_updates u
LEFT JOIN (SELECT * FROM tenant_sources WHERE table_name = 'orders') s ON s.tenant_id = u.tenant_id
WHERE s.required_columns IS NULL OR NOT (
     (list_contains(s.required_columns, 'order_id') AND u.order_id IS NULL)
  OR (list_contains(s.required_columns, 'customer_id') AND u.customer_id IS NULL)
  OR (list_contains(s.required_columns, 'order_ts') AND u.order_ts IS NULL)
  OR (list_contains(s.required_columns, 'order_date') AND u.order_date IS NULL)
  OR (list_contains(s.required_columns, 'status') AND u.status IS NULL)
  OR (list_contains(s.required_columns, 'total_amount') AND u.total_amount IS NULL))
"""
