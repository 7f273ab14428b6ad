"""Backfills replay daily runs in order and resume at the first unfinished day. Rows are made up for the tests."""

import datetime as dt

from builders import sources
from refpay.plans.daily import backfill, run_daily, visible_as_of
from refpay.plans.store import TableStore
from test_ledger import PRODUCTS, good_trial


def world(spark):
    rows = {"orders": [], "customers": [], "history": [], "items": [], "invoices": []}
    trials = [
        (1, "a1@example.com", "A", "plan_core", "2024-06-01"),
        (2, "a2@example.com", "A", "plan_inner", "2024-06-02"),
        (3, "b1@example.com", "B", "plan_inner", "2024-06-02"),
        (4, "b2@example.com", "B", "plan_core", "2024-06-03"),
    ]
    for t in trials:
        for k, v in good_trial(*t).items():
            rows[k] += v
    # Orders reach the warehouse the evening they happen; invoices fall due the same day.
    for o in rows["orders"]:
        o["loaded_at"] = o["dt"] + dt.timedelta(hours=8)
    return sources(spark, products=PRODUCTS, **rows)


def ledger_of(store):
    return sorted((r.referrer_id, r.credits_agg_new, r.points_agg_new, r.row_load_date_time) for r in store.read("ledger").collect())


def test_backfill_resumes_and_matches_manual_runs(spark, tmp_path):
    src = world(spark)
    first, last = dt.date(2024, 6, 2), dt.date(2024, 6, 5)

    whole = TableStore(spark, str(tmp_path / "whole"))
    backfill(src, whole, first, last)

    resumed = TableStore(spark, str(tmp_path / "resumed"))
    backfill(src, resumed, first, dt.date(2024, 6, 3))
    reports = backfill(src, resumed, first, last)
    assert [r.run_ts.date() for r in reports] == [dt.date(2024, 6, 4), dt.date(2024, 6, 5)]
    assert ledger_of(resumed) == ledger_of(whole)

    manual = TableStore(spark, str(tmp_path / "manual"))
    day = first
    while day <= last:
        midnight = dt.datetime.combine(day, dt.time())
        run_daily(visible_as_of(src, midnight, midnight), manual, midnight + dt.timedelta(hours=5))
        day += dt.timedelta(days=1)
    assert ledger_of(manual) == ledger_of(whole)
    # A: first trial on day 2, second on day 3; B: trials become visible on days 3 and 4.
    assert [r[0] for r in ledger_of(whole)] == ["A", "A", "B", "B"]
