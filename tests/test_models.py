import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tidewater import jobs
from tidewater.plans import models
from tidewater.sources.extracts import Extracts


def test_segments_assign_nearest_center(spark, sf01):
    df = jobs.customer_segments_kmeans(spark, sf01)
    rows = df.collect()
    assert len({r.customer_id for r in rows}) == len(rows)
    x = np.array([r.scaled_features for r in rows])
    seg = np.array([r.segment for r in rows])
    assert set(seg) <= set(range(jobs.SEGMENTS))
    centers = np.array([x[seg == k].mean(axis=0) for k in sorted(set(seg))])
    labels = sorted(set(seg))
    nearest = np.array([labels[i] for i in np.argmin(((x[:, None, :] - centers[None]) ** 2).sum(-1), axis=1)])
    assert (nearest == seg).mean() > 0.95


def _auc(scores, labels):
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_propensity_beats_chance_out_of_sample(spark, sf01):
    df = jobs.purchase_propensity(spark, sf01).where(F.col("split") == "score")
    rows = df.select("propensity", "purchased").collect()
    scores = np.array([r.propensity for r in rows])
    labels = np.array([int(r.purchased) for r in rows])
    assert 0 < labels.sum() < len(labels)
    assert _auc(scores, labels) > 0.6


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_models_score_stored_features(spark, sf01):
    """Scoring reads the stored features back; it never aggregates the event log again."""
    for job in (jobs.purchase_propensity, jobs.customer_segments_kmeans):
        plan = _plan(job(spark, sf01))
        assert "FileScan" in plan
        assert "Aggregate" not in plan and "Exchange" not in plan


def test_forecast_beats_zero_on_held_out_days(spark, sf01):
    events = Extracts(spark, sf01).events
    cutoff = dt.date(2026, 3, 18)
    fc = models.daily_revenue_forecast(events, 14, until=cutoff)
    actual = models.daily_purchase_revenue(events).where(
        (F.col("event_date") >= F.lit(cutoff)) & (F.col("event_date") < F.lit(cutoff + dt.timedelta(days=14)))
    )
    j = fc.join(actual, (fc.tenant_id == actual.tenant_id) & (fc.forecast_date == actual.event_date)).collect()
    assert j
    err = np.mean([abs(r.forecast_revenue - r.revenue) for r in j])
    zero = np.mean([abs(r.revenue) for r in j])
    assert err < zero
    full = jobs.daily_revenue_forecast(spark, sf01)
    per_tenant = dict(full.groupBy("tenant_id").count().collect())
    assert set(per_tenant.values()) == {14}
