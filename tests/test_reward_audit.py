"""Audit trail, refunds, the looser affiliate filter and the log of deliveries; all rows are made up for the tests."""

import datetime as dt

import pytest

from refpay.operators.attribution import attribute_trials, extract_referrers
from refpay.operators.ledger import audit_trail
from refpay.operators.payouts import DeliveryError, deliver, delivery_report
from refpay.operators.rewards import refund_exposure
from refpay.plans.store import TableStore
from refpay.streaming.orders import first_touch_updates

INVOICE = "id string, subscription_id string, status string, subtotal long, due_date timestamp"


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n, 5, tzinfo=dt.timezone.utc)


def test_awards_are_counted_by_the_next_ledger_row(spark):
    awards = [(1, "a", 5, "s1", day(1)), (2, "a", 5, "s2", day(1)), (3, "a", 7, "s3", day(2)), (4, "a", 9, None, day(4)), (5, "b", 1, "s1", day(1))]
    referrals = spark.createDataFrame(awards, "id_tracking_order long, referrer_id string, points long, subscription_id_mm string, row_load_date_time timestamp")
    ledger = spark.createDataFrame([("a", day(1)), ("a", day(3)), ("c", day(1))], "referrer_id string, row_load_date_time timestamp")
    bills = [("i3", "s1", "paid", 41, day(9)), ("i2", "s1", "paid", 41, day(9)), ("i1", "s1", "paid", 41, None), ("i0", "s1", "paid", 40, day(1)), ("i9", "s2", "paid", 99, None), ("i8", "s3", "Paid", 99, day(1))]
    found = audit_trail(referrals, ledger, spark.createDataFrame(bills, INVOICE)).collect()
    utc = lambda t: t and t.astimezone(dt.timezone.utc).day
    assert {r[0]: (utc(r["ledger_time"]), r["invoice_id"]) for r in found} == {1: (1, "i2"), 2: (1, "i9"), 3: (3, None), 4: (None, None), 5: (None, "i2")}


def test_refunds_expose_what_no_other_payment_supports(spark):
    referrals = spark.createDataFrame([("a", 10, "s1"), ("a", 20, "s2"), ("b", 5, "s3")], "referrer_id string, points long, subscription_id_mm string")
    bills = [("i1", "s1", "paid", 50, None), ("i2", "s1", "paid", 60, None), ("i3", "s2", "paid", 50, None), ("i4", "s3", "paid", None, None)]
    refunds = spark.createDataFrame([("i1", 50), ("i3", 5), ("i3", 5)], "invoice_id string, refunded long")
    tiers = spark.createDataFrame([(10, 100), (30, 1_000)], "points long, credits long")
    found = {r["referrer_id"]: tuple(r)[1:] for r in refund_exposure(referrals, spark.createDataFrame(bills, INVOICE), refunds, tiers).collect()}
    assert found == {"a": (2, 1, 30, 10, 1_100, 100), "b": (1, 1, 5, 0, 0, 0)}


def test_any_character_may_join_affiliate_and_id(spark):
    text = '{"purchase": {"contact": {"cart_affiliate_id": "{\\"%s\\": \\"af%d\\"}"}}}'
    keys = ["affiliate_id", "affiliate-id", "affiliateid", "Affiliate-id", "affiliate--id"]
    rows = [(k, f"{k}@x", dt.datetime(2024, 1, 1), "4417", text % (key, k)) for k, key in enumerate(keys)]
    orders = spark.createDataFrame(rows, "id long, email string, dt timestamp_ntz, funnel_id string, json string")
    assert {r["referrer_id"] for r in attribute_trials(orders).collect()} == {"af0", "af1"}
    assert {r["referrer_id"] for r in first_touch_updates(orders).collect()} == {"af0", "af1"}
    assert {r["referrer_id"] for r in extract_referrers(orders).collect()} == {"af0", None}


def test_refused_batches_are_resent_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = [(f"k{n}", f"aff{n}", 100, 1_000, 1_000, 1_000, day(1)) for n in range(6)]
    store.append("ledger", spark.createDataFrame(rows, "pk string, referrer_id string, credits long, points_agg_new long, points long, credits_agg_new long, row_load_date_time timestamp"))
    with pytest.raises(DeliveryError):
        deliver(store, lambda batch_id, body: 500 if "aff0" in body else 200, dt.datetime(2024, 1, 2), 2)
    assert store.count("applied") == 4
    assert deliver(store, lambda batch_id, body: 200, dt.datetime(2024, 1, 3), 2) == 2
    report = {r["pk"]: (r["sends"], r["bodies"], r["credits_sent"]) for r in delivery_report(store).collect()}
    assert report == {f"k{n}": (2 if n < 2 else 1, 1, 10_000) for n in range(6)}
