"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node) of every node in ``edges`` (a, b).

    Each round a node takes the smallest label among its neighbours, then the
    label that its label has by now, which halves the way to go. Rounds go on
    until no label changes. Every round is written to the shared folder.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.where("a != b").distinct(), "edges")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = (
            both.join(labels.select(F.col("a").alias("b"), "label"), "b")
            .groupBy("a")
            .agg(F.min("label").alias("near"))
        )
        moved = labels.join(near, "a").select("a", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        ahead = labels.select(F.col("a").alias("label"), F.col("label").alias("ahead"))
        new = stored(
            moved.join(ahead, "label", "left").select("a", "old", F.least("label", "ahead").alias("label")), "labels"
        )
        if new.where("label != old").isEmpty():
            return new.select(F.col("a").alias("node"), F.col("label").alias("component"))
        labels = new.select("a", "label")
