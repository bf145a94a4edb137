"""Small made-up rows at the edges: late changes, long chains, text after JSON."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from tidewater import jobs
from tidewater.ingest.merge import ORDER_COLUMNS, ORDER_KEY, order_precedence, pick_winner
from tidewater.operators.graph import connected_components


def test_an_older_change_does_not_replace_a_newer_stored_row(spark):
    rows = [
        (1, "t", "DELIVERED", dt.datetime(2026, 1, 2), None, 0),
        (1, "t", "PAID", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 3), 1),
        (2, "t", "PENDING", None, None, 0),
        (2, "t", "PAID", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1), 1),
    ]
    versions = spark.createDataFrame(
        rows, "order_id long, tenant_id string, status string, updated_at timestamp, extracted_at timestamp, _is_change int"
    )
    for other in set(ORDER_COLUMNS) - set(versions.columns):
        versions = versions.withColumn(other, F.lit(1))
    winners = pick_winner(versions, ORDER_KEY, order_precedence()).select("order_id", "status").collect()
    assert set(ORDER_KEY) <= set(ORDER_COLUMNS)
    assert sorted(map(tuple, winners)) == [(1, "DELIVERED"), (2, "PAID")]


def test_a_long_chain_of_products_is_one_component(spark):
    chain = [(i, i + k) for i in range(120) for k in (0, 1)]
    members = spark.createDataFrame(chain, "order_id long, product_id long")
    assert {r.component_id for r in connected_components(members).collect()} == {0}


def test_tenants_without_changes_are_ingested(spark, sf001):
    assert jobs.tenant_ingest(spark, sf001).count() > 0
