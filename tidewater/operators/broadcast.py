"""Broadcasting a join side only after its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 10_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    Used for settings and other small tables whose join key is skewed on the
    other side (one tenant holding most rows). The check runs one cheap
    count, stopping after ``max_rows + 1`` rows; a larger side is left to the
    planner, which shuffles and, with adaptive execution, splits skewed
    partitions.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
