"""Models over shop activity: customer segments, purchase propensity, revenue forecasts.

Features are built with DataFrame aggregations and stored once per run, so
that fitting and scoring read them back instead of aggregating the event log
again for every step; models are Spark ML estimators that train on
partitioned data, except the per-tenant forecast,
whose input is one short daily series per tenant (one row per day, however
many events the days hold), fitted with NumPy inside ``applyInPandas``.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import (
    ADD_TO_CART,
    PRODUCT_VIEW,
    PURCHASE,
    normalized,
    whole_seconds,
)
from tidewater.operators.dedup import distinct_events
from tidewater.plans.activity import customer_rfm
from tidewater.session import run_folder
from tidewater.sinks.files import stored

RFM_FEATURES = ["recency_days", "log_frequency", "log_monetary"]


def _stored_features(features: DataFrame, name: str) -> DataFrame:
    spark = features.sparkSession
    return stored(spark, features, f"{run_folder(spark, 'features')}/{name}")


def customer_segments(
    events: DataFrame, customers: DataFrame, as_of: dt.date, k: int = 4, seed: int = 42
) -> DataFrame:
    """K-means segments of buying customers by recency, frequency and spend.

    Frequency and spend are log-scaled and all three features standardized,
    so no single unit dominates the distance.
    """
    rfm = customer_rfm(events, customers, as_of).select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        F.log1p("frequency").alias("log_frequency"),
        F.log1p(F.greatest(F.coalesce(F.col("monetary").cast("double"), F.lit(0.0)), F.lit(0.0))).alias(
            "log_monetary"
        ),
    )
    rfm = _stored_features(rfm, "customers")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=RFM_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(rfm)
    return model.transform(rfm).select(
        "customer_id",
        F.col("segment").cast("int").alias("segment"),
        "recency_days",
        "frequency",
        "monetary",
        vector_to_array("features").alias("scaled_features"),
    )


SESSION_FEATURES = [
    "views",
    "carts",
    "removes",
    "searches",
    "products_viewed",
    "browse_events",
    "duration_seconds",
    "start_hour",
]


def session_features(events: DataFrame) -> DataFrame:
    """One row per recorded (session, customer): browsing features and whether it bought.

    Features use only the session's non-purchase events, so the label does
    not leak into them. Sessions are short, so their few columns are brought
    together once and every figure is taken from there.
    """
    e = (
        distinct_events(events)
        .where(F.col("session_id").isNotNull())
        .select("session_id", "customer_id", "event_type", "event_ts", "product_id")
        .repartition("session_id", "customer_id")
    )
    kind = normalized("event_type")
    browsing = kind != PURCHASE
    return (
        e.groupBy("session_id", "customer_id")
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max(F.when(browsing, F.col("event_ts"))).alias("_last_browse"),
            F.count(F.when(kind == PRODUCT_VIEW, F.lit(1))).alias("views"),
            F.count(F.when(kind == ADD_TO_CART, F.lit(1))).alias("carts"),
            F.count(F.when(kind == "REMOVE_FROM_CART", F.lit(1))).alias("removes"),
            F.count(F.when(kind == "SEARCH", F.lit(1))).alias("searches"),
            F.count_distinct(F.when(kind == PRODUCT_VIEW, F.col("product_id"))).alias(
                "products_viewed"
            ),
            F.count(F.when(browsing, F.lit(1))).alias("browse_events"),
            F.max((kind == PURCHASE).cast("int")).alias("purchased"),
        )
        .where(F.col("session_start").isNotNull())
        .withColumn(
            "duration_seconds",
            F.coalesce(whole_seconds("session_start", "_last_browse"), F.lit(0)).cast("double"),
        )
        .withColumn("start_hour", F.hour("session_start").cast("double"))
        .drop("_last_browse")
    )


def purchase_propensity(events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Chance that each session ends in a purchase, learned from sessions before ``cutoff``.

    A logistic regression is trained on sessions that started before
    ``cutoff`` and scores every session; ``split`` says which side of the
    cutoff a session is on, so later sessions are scored out of sample.
    """
    feats = _stored_features(session_features(events), "sessions").withColumn(
        "split",
        F.when(F.col("session_start") < F.lit(cutoff).cast("timestamp_ntz"), F.lit("train")).otherwise(
            F.lit("score")
        ),
    )
    for c in SESSION_FEATURES:
        feats = feats.withColumn(c, F.col(c).cast("double"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SESSION_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="features", labelCol="label", maxIter=50, regParam=0.01
            ),
        ]
    )
    train = feats.where(F.col("split") == "train").withColumn("label", F.col("purchased").cast("double"))
    model = pipeline.fit(train)
    scored = model.transform(feats.withColumn("label", F.col("purchased").cast("double")))
    return scored.select(
        "session_id",
        "customer_id",
        "session_start",
        "split",
        F.col("purchased").cast("boolean").alias("purchased"),
        vector_to_array("probability")[1].alias("propensity"),
    )


def daily_purchase_revenue(events: DataFrame, until: dt.date | None = None) -> DataFrame:
    """Purchase revenue per tenant and day, with days without purchases as zero.

    Only days before ``until`` (when given) count; each tenant's calendar runs
    from its first to its last day with purchases.
    """
    p = distinct_events(events.where(normalized("event_type") == PURCHASE))
    if until is not None:
        p = p.where(F.col("event_date") < F.lit(until))
    daily = p.groupBy("tenant_id", "event_date").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("revenue")
    )
    span = daily.groupBy("tenant_id").agg(F.min("event_date").alias("a"), F.max("event_date").alias("b"))
    calendar = span.select("tenant_id", F.explode(F.sequence("a", "b")).alias("event_date"))
    return calendar.join(daily, ["tenant_id", "event_date"], "left").select(
        "tenant_id", "event_date", F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )


FORECAST_SCHEMA = (
    "tenant_id string, forecast_date date, forecast_revenue double, lower double, upper double"
)


def _fit_and_forecast(horizon: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("event_date")
        dates = pd.to_datetime(pdf["event_date"])
        y = pdf["revenue"].to_numpy(dtype=float)
        t = np.arange(len(y), dtype=float)

        def design(tt, dow):
            cols = [np.ones_like(tt), tt]
            cols += [(dow == d).astype(float) for d in range(1, 7)]
            return np.column_stack(cols)

        x = design(t, dates.dt.dayofweek.to_numpy())
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        resid = y - x @ coef
        sigma = float(np.std(resid)) if len(y) > 1 else 0.0
        future = pd.date_range(dates.iloc[-1] + pd.Timedelta(days=1), periods=horizon, freq="D")
        tf = np.arange(len(y), len(y) + horizon, dtype=float)
        pred = np.maximum(design(tf, future.dayofweek.to_numpy()) @ coef, 0.0)
        return pd.DataFrame(
            {
                "tenant_id": pdf["tenant_id"].iloc[0],
                "forecast_date": future.date,
                "forecast_revenue": pred,
                "lower": np.maximum(pred - 1.96 * sigma, 0.0),
                "upper": pred + 1.96 * sigma,
            }
        )

    return fit


def daily_revenue_forecast(
    events: DataFrame, horizon: int = 14, until: dt.date | None = None
) -> DataFrame:
    """Each tenant's daily purchase revenue for the ``horizon`` days after its history.

    The model is a linear trend plus day-of-week effects fitted by least
    squares to the tenant's daily series; bounds are +/- 1.96 residual
    standard deviations. Spark groups the series by tenant, so tenants are
    fitted in parallel.
    """
    series = daily_purchase_revenue(events, until)
    return series.groupBy("tenant_id").applyInPandas(_fit_and_forecast(horizon), FORECAST_SCHEMA)
