"""State merge, identity clusters and estimates against exact versions."""

import math

from pyspark.sql import functions as F

import json

from builders import frame, order, ts
from compare import normalize
from conftest import data_dir
from refpay.functions.text import non_empty, normalize_email
from refpay.functions.time import utc_date
from refpay.operators.approx import approx_daily_buyers, approx_referrer_reach, approx_subtotal_quantiles
from refpay.operators.attribution import extract_referrers
from refpay.operators.identity import buyer_identity_clusters, contact_links
from refpay.operators.subscriptions import merge_subscription_changes, state_view, subscription_current_state
from refpay.sources.tables import load_sources


def test_day_by_day_merge_equals_catch_up_and_is_idempotent(spark):
    history = load_sources(spark, data_dir("sf0.001")).history
    days = sorted(r[0] for r in history.select(utc_date(F.col("_synced_at")).alias("d")).distinct().collect())[:40]
    sample = history.where(utc_date(F.col("_synced_at")).isin(days))
    state = None
    for d in days:
        batch = sample.where(utc_date(F.col("_synced_at")) == F.lit(d))
        state = merge_subscription_changes(state, batch).checkpoint()
    twice = merge_subscription_changes(state, sample.where(utc_date(F.col("_synced_at")) == F.lit(days[-1])))
    want = subscription_current_state(sample).select("id", "customer_id", "created", "end_date", "status")
    assert normalize(state_view(state).collect()) == normalize(want.collect())
    assert normalize(state_view(twice).collect()) == normalize(want.collect())


def _brute_force_clusters(orders, customers, history):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        parent[find(a)] = find(b)

    sub_customer = {}
    for r in history:
        find(("c", r.customer_id))
        sub_customer.setdefault(r.id, set()).add(r.customer_id)
    for r in customers:
        find(("c", r.id))
        e = (r.email or "").strip().lower()
        if e:
            union(("c", r.id), ("e", e))
    for r in orders:
        find(("o", r.id))
        e = (r.email or "").strip().lower()
        if e:
            union(("o", r.id), ("e", e))
        for c in sub_customer.get(r.sub, ()):
            union(("o", r.id), ("c", c))
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    out = {}
    for members in groups.values():
        custs = sorted(x[1] for x in members if x[0] == "c")
        n_orders = len({x[1] for x in members if x[0] == "o"})
        for c in custs:
            out[c] = (custs[0], len(custs), n_orders)
    return out


def test_identity_clusters_match_brute_force(spark):
    # Made-up customers, subscriptions and orders forming a few chains and a shared email hub.
    customers = frame(spark, "billing_customer", [
        {"id": "cus_b", "email": "Hub@x.com", "created": ts("2024-01-01 00:00:00")},
        {"id": "cus_a", "email": "hub@x.com ", "created": ts("2024-01-01 00:00:00")},
        {"id": "cus_c", "email": "c@x.com", "created": ts("2024-01-01 00:00:00")},
        {"id": "cus_d", "email": None, "created": ts("2024-01-01 00:00:00")},
        {"id": "cus_e", "email": "", "created": ts("2024-01-01 00:00:00")},
    ])
    history = frame(spark, "subscription_history", [
        {"id": "sub_1", "customer_id": "cus_c", "created": ts("2024-01-01 00:00:00"), "status": "active", "_synced_at": ts("2024-01-01 00:00:00")},
        {"id": "sub_2", "customer_id": "cus_d", "created": ts("2024-01-01 00:00:00"), "status": "active", "_synced_at": ts("2024-01-01 00:00:00")},
        {"id": "sub_3", "customer_id": "cus_z", "created": ts("2024-01-01 00:00:00"), "status": "active", "_synced_at": ts("2024-01-01 00:00:00")},
    ])

    rows = [
        (1, "HUB@x.com", "sub_1"), (2, "c@x.com", None), (3, "other@x.com", "sub_2"), (4, None, "sub_3"), (5, "", None), (1, "HUB@x.com", "sub_1"),
    ]
    orders = frame(spark, "tracking_orders", [
        order(i, e, "2024-01-01 10:00:00", json.dumps({"purchase": {"subscription_id": s}})) for i, e, s in rows
    ])
    got = {r.customer_id: (r.cluster, r.cluster_size, r.orders) for r in buyer_identity_clusters(orders, customers, history).collect()}

    class O:
        def __init__(self, i, e, s):
            self.id, self.email, self.sub = i, e, s

    want = _brute_force_clusters([O(*r) for r in rows], customers.collect(), history.collect())
    assert got == want
    assert got["cus_a"] == ("cus_a", 3, 2)


def test_estimates_are_within_bounds(spark):
    src = load_sources(spark, data_dir("sf0.01"))
    buyer = non_empty(normalize_email(F.col("email")))
    exact = src.orders.where(F.col("funnel_id") == "4417").groupBy(F.to_date("dt").alias("day")).agg(F.count_distinct(buyer).alias("exact"), F.count("*").alias("n"))
    joined = approx_daily_buyers(src.orders).join(exact, "day").collect()
    assert joined and all(abs(r.buyers - r.exact) <= (2 if r.exact < 40 else 0.05 * r.exact) and r.orders == r.n for r in joined)

    reach = approx_referrer_reach(src.orders).collect()
    named = extract_referrers(src.orders).where(F.col("referrer_id").isNotNull())
    people = src.orders.select("id", buyer.alias("buyer")).dropDuplicates(["id"])
    counts = named.join(people, "id").groupBy("referrer_id").agg(F.count_distinct("buyer").alias("buyers"), F.count("*").alias("orders"))
    exact = {r.referrer_id: r for r in counts.collect()}
    assert reach and {r.referrer_id for r in reach} == set(exact)
    assert all(abs(r.buyers - exact[r.referrer_id].buyers) <= max(2, 0.05 * r.buyers) and r.orders == exact[r.referrer_id].orders for r in reach)

    q = {r.status: r for r in approx_subtotal_quantiles(src.invoices).collect()}
    for status, r in q.items():
        values = sorted(x[0] for x in src.invoices.where((F.col("status") == status) & F.col("subtotal").isNotNull()).select("subtotal").collect())
        n = len(values)
        assert r.n == n
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_identity_graph_grows_with_people_not_orders(spark):
    # Made up: 1,000 orders, each there twice, by one email and one customer; the last one names a second email.
    contacts = spark.sql("select id % 1000 as order, explode(array('e:a@example.com', 'c:1')) as contact from range(2000)")
    contacts = contacts.union(spark.sql("select 999L, 'e:b@example.com'"))
    assert sorted(map(tuple, contact_links(contacts).collect())) == [("c:1", "c:1", 1000), ("c:1", "e:a@example.com", 1000), ("c:1", "e:b@example.com", 1)]
