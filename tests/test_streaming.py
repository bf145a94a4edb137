import datetime as dt

import pytest

from tidewater.streaming import queries

EVENTS = (
    "event_id bigint, batch_id string, ingested_at timestamp_ntz, event_ts timestamp_ntz, event_type string, "
    "event_year int, customer_id bigint, product_id bigint, order_id bigint, quantity int, amount decimal(12,2)"
)
DRAIN = {"availableNow": True}


def _event(event_id, batch_id, day, customer_id=1, product_id=7):
    at = dt.datetime(2026, 1, day)
    return (event_id, batch_id, at, at, "PURCHASE", 2026, customer_id, product_id, 5, 1, None)


@pytest.fixture
def landed(spark, tmp_path):
    """Adds a file of events to a folder and streams the folder, one file a batch."""

    def land(rows):
        spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/events")
        return spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", "1").parquet(f"{tmp_path}/events")

    return land


@pytest.fixture
def many_partitions(spark):
    """A session set up for large batch jobs."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    yield
    assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _state_partitions(query):
    query.awaitTermination()
    return {s.numShufflePartitions for p in query.recentProgress for s in p.stateOperators}


def test_session_state_does_not_follow_the_session_setting(landed, tmp_path, many_partitions):
    query = queries.start_session_windows(
        landed([_event(1, "a", 1), _event(2, "a", 2)]), f"{tmp_path}/sessions", f"{tmp_path}/c", DRAIN
    )
    assert _state_partitions(query) == {32}
