import math
from collections import defaultdict

import numpy as np
from helpers import assert_schema, duck_rows

from tidewater import jobs
from tidewater.operators import graph
from tidewater.plans import activity, approx


def test_approx_daily_active_within_five_percent(spark, sf01):
    df = jobs.approx_daily_active_customers(spark, sf01)
    assert_schema(df, "tenant_id string, event_date date, approx_customers double")
    exact = {(r[0], r[1]): r[2] for r in duck_rows(sf01, activity.DAILY_ACTIVE_CUSTOMERS_CHECK_SQL)}
    got = {(r[0], r[1]): r[2] for r in df.collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_quantiles_rank_error(spark, sf01):
    df = jobs.approx_order_value_quantiles(spark, sf01)
    assert_schema(df, "tenant_id string, orders bigint, p50 double, p90 double, p99 double")
    values = defaultdict(list)
    for t, v in duck_rows(sf01, "SELECT tenant_id, total_amount FROM (SELECT DISTINCT * FROM shop_orders) WHERE total_amount IS NOT NULL"):
        values[t].append(float(v))
    for r in df.collect():
        vs = sorted(values[r.tenant_id])
        n = len(vs)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            exact = vs[target - 1]
            assert any(abs(k - target) <= 0.01 * n for k in ranks) or abs(got - exact) <= 0.05 * abs(exact)


def test_top_viewed_products_exact(spark, sf01):
    df = jobs.approx_top_viewed_products(spark, sf01)
    assert_schema(df, "product_id bigint, approx_views double")
    want = duck_rows(sf01, approx.APPROX_TOP_VIEWED_CHECK_SQL)
    assert len(df.collect()) == len(want) == 20
    c20 = want[-1][1]
    got = {r.product_id: r.approx_views for r in df.collect()}
    counts = dict(duck_rows(sf01, "SELECT product_id, COUNT(*) FROM shop_events WHERE upper(trim(event_type)) = 'PRODUCT_VIEW' AND product_id IS NOT NULL GROUP BY 1"))
    for p, c in counts.items():
        if c > 1.05 * c20:
            assert p in got
        if c < 0.95 * c20:
            assert p not in got
    for p, v in got.items():
        assert abs(v - counts[p]) <= 0.05 * counts[p]


def test_stratified_sample_bounds_and_repeatability(spark, sf01):
    a = jobs.stratified_event_sample(spark, sf01)
    b = jobs.stratified_event_sample(spark, sf01)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    stored = spark.read.parquet(f"{sf01}/shop_events.parquet")
    assert a.exceptAll(stored).count() == 0
    n = dict(stored.groupBy("event_type").count().collect())
    k = dict(a.groupBy("event_type").count().collect())
    for t, total in n.items():
        lo = 0.01 * total - 4 * math.sqrt(0.0099 * total) - 1
        hi = 0.01 * total + 4 * math.sqrt(0.0099 * total) + 1
        assert lo <= k.get(t, 0) <= hi


def _graph(sf01):
    known = {r[0] for r in duck_rows(sf01, "SELECT product_id FROM shop_products")}
    orders = defaultdict(set)
    for o, p in duck_rows(sf01, "SELECT order_id, product_id FROM shop_order_lines"):
        if p in known:
            orders[o].add(p)
    weights = defaultdict(int)
    for ps in orders.values():
        for p in ps:
            for q in ps:
                if p != q:
                    weights[(p, q)] += 1
    return weights


def test_components_against_union_find(spark, sf01):
    weights = _graph(sf01)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, q in weights:
        parent[find(p)] = find(q)
    groups = defaultdict(list)
    for p in parent:
        groups[find(p)].append(p)
    want = {p: (min(g), len(g)) for g in groups.values() for p in g}
    df = jobs.copurchase_components(spark, sf01)
    assert_schema(df, "product_id bigint, component_id bigint, component_size bigint")
    got = {r.product_id: (r.component_id, r.component_size) for r in df.collect()}
    assert got == want


def test_pagerank_against_power_iteration(spark, sf01):
    weights = _graph(sf01)
    nodes = sorted({p for p, _ in weights})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (p, q), w in weights.items():
        m[idx[q], idx[p]] += w
    m /= m.sum(axis=0, keepdims=True)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r = (1 - 0.85) / n + 0.85 * m @ r
    df = jobs.product_copurchase_rank(spark, sf01)
    assert_schema(df, "product_id bigint, rank double")
    got = {row.product_id: row.rank for row in df.collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for p in nodes:
        assert abs(got[p] - r[idx[p]]) < 1e-8


def test_pagerank_steps_broadcast_nothing(spark):
    members = spark.createDataFrame(
        [(1, 10, 2), (1, 11, 2), (2, 11, 2), (2, 12, 2)], "order_id bigint, product_id bigint, k bigint"
    )
    one_step = graph.weighted_pagerank(members, tolerance=10.0)
    plan = one_step._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert abs(sum(r["rank"] for r in one_step.collect()) - 1.0) < 1e-12
