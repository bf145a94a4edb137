"""Keeping one row per key out of an at-least-once delivery log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_delivery(
    df: DataFrame,
    key: Sequence[str] = ("event_id",),
    order: Sequence[str] = ("ingested_at", "batch_id"),
) -> DataFrame:
    """One row per ``key``: the copy that sorts first by ``order``.

    Copies of one key are few and hash evenly across tasks, so the window
    sort per key stays small however large the log grows.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return (
        df.withColumn("_copy_rank", F.row_number().over(w))
        .where(F.col("_copy_rank") == 1)
        .drop("_copy_rank")
    )


def distinct_events(events: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per event id.

    Copies of an event normally agree on every event column, but a damaged
    re-delivery may not (a copy can lose its session id). When the delivery
    columns are present the first delivery wins, as in ``first_delivery``, so
    every report sees the same version of an event; otherwise any copy is kept.
    """
    if {"ingested_at", "batch_id"} <= set(events.columns):
        return first_delivery(events, [key], ["ingested_at", "batch_id"])
    return events.dropDuplicates([key])
