"""Streaming versions of the event and order jobs (Structured Streaming).

Each ``start_*`` function takes a streaming DataFrame (files, a message bus,
any source with the extract's schema), wires the transformation to an
exactly-once sink with a checkpoint, and starts it with the given trigger,
for example ``{"processingTime": "1 minute"}`` in production or
``{"availableNow": True}`` to drain what has arrived and stop. Restarting
with the same checkpoint resumes where the last committed batch ended.

Zone-less times are mapped to instants through UTC for watermarks and
windows (``as_instant``), and back for output (``as_wall_clock``).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.columns import PURCHASE, amount_or_zero, as_instant, as_wall_clock
from tidewater.ingest import merge
from tidewater.operators.dedup import first_delivery

Trigger = dict[str, Any]

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
CALENDAR_PARTITIONS = 4  # for state with a row per hour or day
CUSTOMER_PARTITIONS = 32  # for state with rows per customer


def _start(writer, trigger: Trigger) -> StreamingQuery:
    return writer.trigger(**trigger).start()


def _start_stateful(spark: SparkSession, writer, trigger: Trigger, state_partitions: int) -> StreamingQuery:
    """Start a query that keeps its state in at most ``state_partitions`` partitions.

    Every micro-batch loads and stores each partition of the state, even an
    empty one, so a session's setting for large batch jobs is too many; a
    smaller setting holds. Spark stores the number in the checkpoint: a query
    that is started again keeps the one it began with.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(state_partitions, int(before))))
    try:
        return _start(writer, trigger)
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


# Deduplication ----------------------------------------------------------------


# Running summaries -------------------------------------------------------------


# Event-time windows -----------------------------------------------------------------


def hourly_revenue(events: DataFrame, lateness_hours: int = 6) -> DataFrame:
    """Purchase count and revenue per event-time hour, with a watermark on event time."""
    purchases = events.where(
        (F.col("event_type") == PURCHASE) & F.col("event_ts").isNotNull()
    ).withColumn("_et", as_instant("event_ts"))
    return (
        purchases.withWatermark("_et", f"{lateness_hours} hours")
        .groupBy(F.window("_et", "1 hour"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("revenue"))
        .select(
            as_wall_clock("window.start").alias("window_start"),
            as_wall_clock("window.end").alias("window_end"),
            "purchases",
            "revenue",
        )
    )


def start_session_windows(
    events: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: Trigger,
    gap_minutes: int = 30,
    state_partitions: int = CUSTOMER_PARTITIONS,
) -> StreamingQuery:
    """Session windows per customer, emitted once closed by ``gap_minutes`` of inactivity.

    As in the batch sessionization, a gap of exactly ``gap_minutes``
    continues a session (Spark's session window splits at the gap itself, so
    the window gap is one microsecond longer). A session closes when the
    event-time watermark passes its last event plus the gap; sessions still
    open when a run stops are emitted by a later run.
    """
    timed = events.where(F.col("event_ts").isNotNull()).withColumn("_et", as_instant("event_ts"))
    gap = f"{gap_minutes} minutes 1 microsecond"
    sessions = (
        timed.withWatermark("_et", f"{gap_minutes} minutes")
        .groupBy("customer_id", F.session_window("_et", gap))
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.upper(F.trim("event_type")) == PURCHASE, F.lit(1))).alias("purchases"),
        )
        .select("customer_id", "session_start", "session_end", "events", "purchases")
    )
    writer = (
        sessions.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start_stateful(events.sparkSession, writer, trigger, state_partitions)


# Enrichment -------------------------------------------------------------------


def start_purchase_enrichment(
    events: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Append each arriving purchase with its customer's and product's name.

    The joins are shuffled: a broadcast would send both tables through Spark's
    driver again with every batch.
    """
    ev = events.where(F.col("event_type") == PURCHASE)
    cust = customers.select("customer_id", "customer_name")
    prod = products.select(F.col("product_id").alias("p_product_id"), "product_name")
    enriched = (
        ev.join(cust.hint("merge"), "customer_id")
        .join(prod.hint("merge"), F.col("product_id") == F.col("p_product_id"), "left")
        .select(
            "event_id",
            "batch_id",
            "event_ts",
            "customer_id",
            "customer_name",
            "product_id",
            "product_name",
            "order_id",
            "quantity",
            "amount",
        )
    )
    writer = (
        enriched.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, trigger)


# Change feeds -----------------------------------------------------------------


def start_order_upsert(
    changes: DataFrame,
    table: str,
    versions_root: str,
    checkpoint: str,
    trigger: Trigger,
    partition_column: str = "order_month",
    partition_expr: str = "trunc(order_date, 'MM')",
) -> StreamingQuery:
    """Merge each micro-batch of order changes into the stored orders table.

    The merge keeps the greatest version per key, so late or replayed changes
    never overwrite a newer one and a replayed batch changes nothing.
    """

    def apply(df: DataFrame, epoch: int) -> None:
        batch = df.persist()
        merge.merge_into_table(
            df.sparkSession,
            table,
            batch,
            merge.ORDER_KEY,
            [*merge.ORDER_COLUMNS, "updated_at"],
            merge.order_precedence(),
            versions_path=f"{versions_root}/{epoch}",
            partition_column=partition_column,
            partition_expr=partition_expr,
        )
        batch.unpersist()

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _start(writer, trigger)


# Landed files -----------------------------------------------------------------

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("tenant_id", T.StringType()),
        T.StructField("batch_id", T.StringType()),
    ]
)


def read_files_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """A stream of the ``*.json`` files landed anywhere below ``folder``, one row per new file.

    The folder is searched as a whole: a pattern that matches each file would
    make Spark list every file by a task of its own, in every search.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.text(folder, wholetext=True).select("value", "_metadata")
