"""Gap-based sessionization that stays balanced when one key is hot.

A plain ``lag`` over ``Window.partitionBy(customer)`` puts every event of a
customer into one task; an automated account with a tenth of all events would
then sort a tenth of the log alone. Here each customer's timeline is cut into
fixed time slices. Gaps are found inside each (customer, slice) window, and
the only cross-slice facts needed (the last event time and the last session
start before a slice) come from a per-slice summary whose size is bounded by
the time span, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import epoch_micros


def sessionize(
    events: DataFrame,
    key: str = "customer_id",
    ts: str = "event_ts",
    gap_seconds: int = 1800,
    slice_seconds: int = 3600,
) -> DataFrame:
    """One row per session: ``key``, ``session_start``, ``session_end``, ``events``.

    A session starts at a key's first event and whenever the gap to the
    previous event exceeds ``gap_seconds``; a gap of exactly ``gap_seconds``
    continues the session. Rows with a NULL ``ts`` are ignored.
    """
    gap = gap_seconds * 1_000_000
    width = slice_seconds * 1_000_000
    e = (
        events.where(F.col(ts).isNotNull())
        .select(key, ts)
        .withColumn("_us", epoch_micros(ts))
        .withColumn("_slice", F.floor(F.col("_us") / F.lit(width)).cast("bigint"))
    )
    in_slice = Window.partitionBy(key, "_slice").orderBy("_us")
    e = e.withColumn("_prev", F.lag("_us").over(in_slice))
    inner_start = F.col("_prev").isNotNull() & ((F.col("_us") - F.col("_prev")) > gap)

    by_slice = Window.partitionBy(key).orderBy("_slice")
    summary = (
        e.groupBy(key, "_slice")
        .agg(
            F.min("_us").alias("_first"),
            F.max("_us").alias("_last"),
            F.max(F.when(inner_start, F.col("_us"))).alias("_last_inner_start"),
        )
        .withColumn("_prev_last", F.lag("_last").over(by_slice))
        .withColumn(
            "_first_starts",
            F.col("_prev_last").isNull() | ((F.col("_first") - F.col("_prev_last")) > gap),
        )
        .withColumn(
            "_last_start",
            F.greatest(
                F.col("_last_inner_start"), F.when(F.col("_first_starts"), F.col("_first"))
            ),
        )
        .withColumn(
            "_carried_start",
            F.max("_last_start").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select(key, "_slice", "_first_starts", "_carried_start")
    )

    starts = e.join(summary, [key, "_slice"]).withColumn(
        "_is_start",
        F.when(F.col("_prev").isNull(), F.col("_first_starts")).otherwise(inner_start),
    )
    # A range frame gives rows with equal times the same session start; their
    # order among themselves is arbitrary and may differ from the lag window's.
    running = in_slice.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = starts.withColumn(
        "_session",
        F.coalesce(
            F.max(F.when(F.col("_is_start"), F.col("_us"))).over(running),
            F.col("_carried_start"),
        ),
    )
    return tagged.groupBy(key, "_session").agg(
        F.min(ts).alias("session_start"),
        F.max(ts).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
    ).select(key, "session_start", "session_end", "events")
