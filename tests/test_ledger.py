"""The ledger walk-through, reruns, resumption and the refresh guard. All rows are made up for the tests."""

import datetime as dt
import json

import pytest

from builders import affiliate, order, sources, ts
from refpay.operators.payouts import payout_payload, pending_payouts
from refpay.plans.daily import RunStopped, full_refresh, run_daily, RunTimeError, RUN_TABLES
from refpay.plans.store import TableStore


def good_trial(n: int, email: str, referrer: str, plan: str, day: str):
    """Rows that make one good trial: order, customer, subscription, item, paid invoice."""
    return {
        "orders": [order(n, email, f"{day} 10:00:00", affiliate(referrer))],
        "customers": [{"id": f"cus_{n}", "email": email, "created": ts(f"{day} 00:00:00")}],
        "history": [{"id": f"sub_{n}", "customer_id": f"cus_{n}", "created": ts(f"{day} 18:00:00"), "status": "active", "_synced_at": ts(f"{day} 18:00:00")}],
        "items": [{"id": f"si_{n}", "subscription_id": f"sub_{n}", "plan_id": plan, "quantity": 1, "created": ts(f"{day} 18:00:00")}],
        "invoices": [{"id": f"in_{n}", "subscription_id": f"sub_{n}", "customer_id": f"cus_{n}", "status": "paid", "subtotal": 97, "currency": "usd", "due_date": ts(f"{day} 20:00:00")}],
    }


PRODUCTS = [
    {"product": "plan_core", "sub_category": "core", "subscription_type": "subscription"},
    {"product": "plan_inner", "sub_category": "inner", "subscription_type": "subscription"},
    {"product": "plan_starter", "sub_category": "starter", "subscription_type": "subscription"},
]


def world(spark, trials, point_rules=None):
    rows = {"orders": [], "customers": [], "history": [], "items": [], "invoices": []}
    for t in trials:
        for k, v in good_trial(*t).items():
            rows[k] += v
    return sources(spark, products=PRODUCTS, point_rules=point_rules, **rows)


A1 = (1, "a1@example.com", "A", "plan_core", "2024-01-10")
A2 = (2, "a2@example.com", "A", "plan_inner", "2024-02-10")
B1 = (3, "b1@example.com", "B", "plan_inner", "2024-02-11")
B2 = (4, "b2@example.com", "B", "plan_core", "2024-03-01")

RUN = [dt.datetime(2024, 4, d, 5) for d in (1, 2, 3, 4)]


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def ledger_rows(store, run_ts):
    rows = store.read("ledger").where(f"row_load_date_time = timestamp'{run_ts.isoformat(sep=' ')}Z'").collect()
    return {r.referrer_id: ((r.credits_agg_new, r.credits_agg_old, r.credits), (r.points_agg_new, r.points_agg_old, r.points)) for r in rows}


def test_ledger_walk_through(spark, store):
    run_daily(world(spark, [A1]), store, RUN[0])
    assert ledger_rows(store, RUN[0]) == {"A": ((100, 0, 100), (1000, 0, 1000))}
    run_daily(world(spark, [A1, A2, B1]), store, RUN[1])
    assert ledger_rows(store, RUN[1]) == {"A": ((400, 100, 300), (4000, 1000, 3000)), "B": ((400, None, 400), (3000, None, 3000))}
    report = run_daily(world(spark, [A1, A2, B1]), store, RUN[2])
    assert report.added == {"referrers": 0, "referrals": 0, "credits": 0, "ledger": 0}
    run_daily(world(spark, [A1, A2, B1, B2]), store, RUN[3])
    assert ledger_rows(store, RUN[3]) == {"B": ((400, 400, 0), (4000, 3000, 1000))}

    body = json.loads(payout_payload(pending_payouts(store.read("ledger"))).first().body)
    assert body == {"payload": [
        {"affiliate_code": "A", "credits": 40000, "points": 4000, "cumulative_points": 4000},
        {"affiliate_code": "B", "credits": 40000, "points": 4000, "cumulative_points": 4000},
    ]}
    with pytest.raises(RunTimeError):
        run_daily(world(spark, [A1]), store, RUN[0])


def test_points_below_first_tier_leave_credits_null(spark, store):
    rules = [{"sub_category": "starter", "points": 500}]
    run_daily(world(spark, [(1, "s@example.com", "S", "plan_starter", "2024-01-10")], rules), store, RUN[0])
    row = store.read("ledger").first()
    assert (row.credits_agg_new, row.credits, row.points) == (None, None, 500)
    payout = pending_payouts(store.read("ledger")).first()
    assert (payout.credits, payout.points, payout.cumulative_points) == (0, 500, 500)


def test_resume_after_stop_equals_one_run(spark, tmp_path):
    src = world(spark, [A1, A2, B1])
    stopped = TableStore(spark, str(tmp_path / "stopped"))
    with pytest.raises(RunStopped):
        run_daily(src, stopped, RUN[0], stop_after="referrals")
    assert stopped.read("credits") is None
    run_daily(src, stopped, RUN[0])
    whole = TableStore(spark, str(tmp_path / "whole"))
    run_daily(src, whole, RUN[0])
    for name, key in [("referrers", "referrer_id"), ("referrals", "id_tracking_order"), ("credits", "pk"), ("ledger", "pk")]:
        assert sorted(r[0] for r in stopped.read(name).select(key).collect()) == sorted(r[0] for r in whole.read(name).select(key).collect())


def test_full_refresh_refuses_the_ledger(spark, store):
    src = world(spark, [A1, A2, B1])
    run_daily(src, store, RUN[0])
    before = {t: store.count(t) for t in RUN_TABLES}
    ledger_before = sorted(store.read("ledger").collect())
    refused = full_refresh(src, store, RUN[0], RUN_TABLES)
    assert refused == {t: t == "ledger" for t in RUN_TABLES}
    assert {t: store.count(t) for t in RUN_TABLES} == before
    assert sorted(store.read("ledger").collect()) == ledger_before


def test_ledger_deltas_add_up(spark, store):
    run_daily(world(spark, [A1]), store, RUN[0])
    run_daily(world(spark, [A1, A2, B1, B2]), store, RUN[1])
    sums = {r.referrer_id: (r.c, r.p) for r in store.read("ledger").groupBy("referrer_id").agg({"credits": "sum", "points": "sum"}).withColumnsRenamed({"sum(credits)": "c", "sum(points)": "p"}).collect()}
    assert sums == {"A": (400, 4000), "B": (400, 4000)}
