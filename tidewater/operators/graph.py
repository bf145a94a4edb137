"""Graph algorithms on the bought-together graph, without materializing pairs.

Two products are linked when they share an order. Listing every pair of an
order would grow with the square of its size, so both algorithms work on the
bipartite graph of orders and their distinct products instead:

* Connected components: min-label propagation alternates between orders
  (smallest label of their products) and products (smallest label of their
  orders) until no label changes. Two products are in one component exactly
  when the bipartite graph connects them.
* PageRank: the walk from product ``p`` to ``q`` with probability
  ``w(p, q) / W(p)``, where ``w`` counts shared orders, equals choosing an
  order of ``p`` with weight ``k_o - 1`` and then another of its ``k_o``
  products uniformly. Each order collects ``sum(rank(p) / W(p))`` of its
  products and hands it to each of its products, minus that product's own
  share. Ranks and orders meet by shuffled joins: a broadcast would send the
  whole rank table through Spark's driver in every iteration.

Iterations cut their lineage with ``checkpoint()`` into the session's shared
checkpoint folder, so a lost executor recomputes at most a few iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 4


def linking_memberships(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (order, product) pairs of known products, in orders with two or more products."""
    known = products.select("product_id").distinct()
    members = lines.select("order_id", "product_id").distinct().join(known, "product_id", "left_semi")
    sizes = members.groupBy("order_id").agg(F.count(F.lit(1)).alias("k"))
    return members.join(sizes.where(F.col("k") >= 2), "order_id")


def connected_components(members: DataFrame) -> DataFrame:
    """``product_id``, ``component_id`` (smallest member id) and ``component_size``."""
    pairs = members.select("order_id", "product_id").persist()
    labels = pairs.select("product_id").distinct().withColumn("label", F.col("product_id"))
    for i in count():
        order_label = pairs.join(labels, "product_id").groupBy("order_id").agg(
            F.min("label").alias("label")
        )
        new = pairs.join(order_label, "order_id").groupBy("product_id").agg(
            F.min("label").alias("label")
        )
        new = new.checkpoint() if (i + 1) % CHECKPOINT_EVERY == 0 else new.persist()
        changed = (
            new.join(labels.withColumnRenamed("label", "_old"), "product_id")
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels.unpersist()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    pairs.unpersist()
    return labels.join(sizes, "label").select(
        "product_id", F.col("label").alias("component_id"), "component_size"
    )


def weighted_pagerank(
    members: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """``product_id`` and ``rank``: stationary PageRank over co-purchase weights."""
    m = members.select("order_id", "product_id", "k").repartition("product_id").persist()
    by_order = m.select("order_id", "product_id").repartition("order_id").persist()
    out_weight = m.groupBy("product_id").agg(
        F.sum(F.col("k") - 1).alias("W"), F.count(F.lit(1)).alias("n_orders")
    )
    nodes = out_weight.count()
    teleport = (1.0 - damping) / nodes
    ranks = out_weight.select("product_id", "W", "n_orders", F.lit(1.0 / nodes).alias("rank"))
    cached = None
    for i in count():
        share = ranks.select("product_id", (F.col("rank") / F.col("W")).alias("s"))
        per_order = m.join(share.hint("merge"), "product_id").groupBy("order_id").agg(F.sum("s").alias("S"))
        received = (
            by_order.join(per_order.hint("merge"), "order_id").groupBy("product_id").agg(F.sum("S").alias("R"))
        )
        new = (
            ranks.join(received.hint("merge"), "product_id")
            .withColumn(
                "new_rank",
                F.lit(teleport)
                + F.lit(damping) * (F.col("R") - F.col("n_orders") * F.col("rank") / F.col("W")),
            )
            .select("product_id", "W", "n_orders", F.col("rank").alias("_old"), F.col("new_rank").alias("rank"))
        )
        if (i + 1) % CHECKPOINT_EVERY == 0:
            new = new.checkpoint()
        else:
            new = new.persist()
        delta = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).collect()[0][0]
        if cached is not None:
            cached.unpersist()
        cached = new
        ranks = new.drop("_old")
        if delta is not None and delta < tolerance:
            break
    m.unpersist()
    by_order.unpersist()
    return ranks.select("product_id", "rank")
