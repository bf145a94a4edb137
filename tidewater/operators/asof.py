"""The latest earlier row of the same key, balanced when one key is hot.

A plain window over ``Window.partitionBy(key)`` sorts all rows of a key in one
task. Here each key's timeline is cut into time slices. Most answers lie in a
row's own slice; the latest candidate before a slice comes from a summary with
one row per slice, whose size is bounded by the time span.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import epoch_micros


def latest_before(
    rows: DataFrame,
    keys: Sequence[str],
    ts: str,
    tie: str,
    candidate: Column,
    name: str = "latest",
    slice_seconds: int = 3600,
) -> DataFrame:
    """``rows`` with a struct ``name`` of ``ts`` and ``tie`` of an earlier row.

    It is the row with equal ``keys`` for which ``candidate`` holds and whose
    ``ts`` is the latest one strictly before the row's own; among equal times
    the greatest ``tie`` wins. The struct is NULL where there is no such row, or
    where a key or ``ts`` is NULL. ``tie`` must be a whole number.
    """
    micros = epoch_micros(ts)
    # Rows without a time match nothing; their tie spreads them over tasks.
    part = F.coalesce(F.floor(micros / F.lit(slice_seconds * 1_000_000)).cast("bigint"), F.col(tie).cast("bigint"))
    sliced = rows.withColumns(
        {
            "_us": micros,
            "_slice": part,
            "_candidate": F.when(candidate & F.col(ts).isNotNull(), F.struct(ts, tie)),
        }
    )
    by_slice = [*keys, "_slice"]
    before = Window.partitionBy(*by_slice).orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    earlier_slices = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        sliced.groupBy(*by_slice)
        .agg(F.max("_candidate").alias("_last"))
        .select(*by_slice, F.max("_last").over(earlier_slices).alias("_carried"))
    )
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in [*keys, ts]])
    return (
        sliced.withColumn("_near", F.max("_candidate").over(before))
        .join(carried, by_slice, "left")
        .select(*[F.col(c) for c in rows.columns], F.when(complete, F.coalesce("_near", "_carried")).alias(name))
    )
