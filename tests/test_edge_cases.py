"""Hand-built cases for attribution and qualification. All rows are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from builders import affiliate, order, payload, sources, ts
from refpay.operators.attribution import attribute_trials, extract_referrers_by_key
from refpay.operators.qualification import qualify_trials
from refpay.operators.rewards import award_points
from refpay.operators.subscriptions import enrich_subscriptions
from refpay.plans.replay import FIRST_RUN_TS
from refpay.sources.rules import RuleError, load_reward_rules

BUYER = "buyer@example.com"


def base(**overrides):
    rows = {
        "orders": [order(1, BUYER, "2024-03-15 10:00:00", affiliate("A1"))],
        "customers": [{"id": "cus_1", "email": " Buyer@Example.com ", "created": ts("2024-03-01 00:00:00")}],
        "history": [{"id": "sub_1", "customer_id": "cus_1", "created": ts("2024-03-15 18:00:00"), "status": "active", "_synced_at": ts("2024-03-15 18:00:00")}],
        "items": [{"id": "si_1", "subscription_id": "sub_1", "plan_id": "plan_core", "quantity": 1, "created": ts("2024-03-15 18:00:00")}],
        "invoices": [{"id": "in_1", "subscription_id": "sub_1", "customer_id": "cus_1", "status": "paid", "subtotal": 97, "currency": "usd", "due_date": ts("2024-03-16 00:00:00")}],
        "products": [
            {"product": "plan_core", "sub_category": "core", "subscription_type": "subscription"},
            {"product": "plan_odd", "sub_category": "unlisted", "subscription_type": "subscription"},
            {"product": "plan_promo", "sub_category": "core", "subscription_type": "Subscription"},
        ],
    }
    rows.update(overrides)
    return rows


def other_subscription(created: str, end: str | None, sub="sub_old"):
    history = {"id": sub, "customer_id": "cus_1", "created": ts(created), "cancel_at": ts(end) if end else None, "status": "active", "_synced_at": ts(created)}
    item = {"id": f"si_{sub}", "subscription_id": sub, "plan_id": "plan_promo", "quantity": 1, "created": ts(created)}
    return history, item


def status_of(spark, rows, recency="as_written"):
    src = sources(spark, **rows)
    trials = attribute_trials(src.orders)
    versions = enrich_subscriptions(src.history, src.items, src.customers, src.products)
    return qualify_trials(trials, versions, src.invoices, recency=recency), src


def only(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_base_case_is_good_and_earns_points(spark):
    status, src = status_of(spark, base())
    row = only(status)
    assert (row.is_good_referral, row.rejection_reason, row.referrer_id) == (1, None, "A1")
    assert row.subscription_id == "cf_1" and row.email == BUYER
    assert only(award_points(status, src.point_rules, FIRST_RUN_TS)).points == 1000


@pytest.mark.parametrize("raw_dt,reason", [("2024-03-14 17:00:00", None), ("2024-03-14 16:59:59", "no_matching_subscription")])
def test_seven_hour_shift_decides_the_day(spark, raw_dt, reason):
    row = only(status_of(spark, base(orders=[order(1, BUYER, raw_dt, affiliate("A1"))]))[0])
    assert row.rejection_reason == reason


def test_first_touch_rules(spark):
    orders = [
        order(5, BUYER, "2024-03-15 10:00:00", affiliate("A1")),
        order(9, BUYER, "2024-03-15 12:00:00", affiliate("B2")),
        order(3, "other@example.com", "2024-03-15 10:00:00", affiliate("C3")),
        order(2, "other@example.com", "2024-03-15 10:00:00", affiliate("C4")),
        order(1, " Other@Example.com", "2024-03-15 09:00:00", affiliate("")),
        order(4, None, "2024-03-15 09:00:00", affiliate("N1")),
        order(6, None, "2024-03-15 08:00:00", affiliate("N2")),
        order(7, "", "2024-03-15 08:00:00", affiliate("E1")),
        order(8, "late@example.com", "2024-03-15 08:00:00", affiliate("X"), funnel="04417"),
        order(5, BUYER, "2024-03-15 10:00:00", affiliate("A1")),
    ]
    trials = {r.email: r for r in attribute_trials(sources(spark, orders=orders).orders).collect()}
    assert trials[BUYER].referrer_id == "A1"
    assert trials["other@example.com"].id_tracking_order == 2
    assert trials[None].referrer_id == "N2"
    assert trials[""].referrer_id == "E1"
    assert "late@example.com" not in trials
    assert len(trials) == 4


def test_referrer_extraction_variants(spark):
    inner = json.dumps({"x": "y", "affiliate_id": "A2"})
    orders = [
        order(1, "a@example.com", "2024-03-15 10:00:00", payload(inner)),
        order(2, "b@example.com", "2024-03-15 10:00:00", payload({"affiliate_id": "OBJ"})),
        order(3, "c@example.com", "2024-03-15 10:00:00", payload("direct")),
        order(4, "d@example.com", "2024-03-15 10:00:00", payload(None)),
        order(5, "e@example.com", "2024-03-15 10:00:00", affiliate("A5")[:-5]),
        order(6, "f@example.com", "2024-03-15 10:00:00", payload(json.dumps({"affiliateId": "Z"}))),
        order(7, "g@example.com", "2024-03-15 10:00:00", affiliate(" Sp ")),
    ]
    src = sources(spark, orders=orders)
    by_position = {r.id_tracking_order: r.referrer_id for r in attribute_trials(src.orders).collect()}
    assert by_position == {1: "y", 2: "OBJ", 7: " Sp "}
    by_key = {r.id: r.referrer_id for r in extract_referrers_by_key(src.orders).collect()}
    assert by_key == {1: "A2", 2: "OBJ", 3: None, 4: None, 5: None, 6: None, 7: " Sp "}


@pytest.mark.parametrize("subtotal,reason", [(40, "no_good_payment"), (41, None), (None, "no_good_payment")])
def test_subtotal_bound_is_strict(spark, subtotal, reason):
    inv = base()["invoices"][0] | {"subtotal": subtotal}
    assert only(status_of(spark, base(invoices=[inv]))[0]).rejection_reason == reason


def test_null_due_date_is_still_paid(spark):
    inv = base()["invoices"][0] | {"due_date": None}
    row = only(status_of(spark, base(invoices=[inv]))[0])
    assert row.is_good_referral == 1 and row.first_paid is None


@pytest.mark.parametrize(
    "created,end,as_written,lookback",
    [
        ("2019-01-01 00:00:00", "2019-06-01 00:00:00", "recent_subscription", None),
        ("2023-01-01 00:00:00", None, None, "recent_subscription"),
        ("2024-01-01 00:00:00", "2024-09-15 00:00:00", None, "recent_subscription"),
        ("2024-01-01 00:00:00", "2024-09-14 00:00:00", "recent_subscription", "recent_subscription"),
    ],
)
def test_recency_rules(spark, created, end, as_written, lookback):
    h, i = other_subscription(created, end)
    rows = base(history=base()["history"] + [h], items=base()["items"] + [i])
    assert only(status_of(spark, rows, "as_written")[0]).rejection_reason == as_written
    assert only(status_of(spark, rows, "lookback")[0]).rejection_reason == lookback


def test_missing_or_ineligible_item_is_unmatched(spark):
    assert only(status_of(spark, base(items=[]))[0]).rejection_reason == "no_matching_subscription"
    promo = base()["items"][0] | {"plan_id": "plan_promo"}
    assert only(status_of(spark, base(items=[promo]))[0]).rejection_reason == "no_matching_subscription"


def test_open_same_day_subscription_wins(spark):
    h2 = {"id": "sub_2", "customer_id": "cus_1", "created": ts("2024-03-15 19:00:00"), "cancel_at": ts("2024-04-15 00:00:00"), "status": "canceled", "_synced_at": ts("2024-03-15 19:00:00")}
    i2 = {"id": "si_2", "subscription_id": "sub_2", "plan_id": "plan_core", "quantity": 1, "created": ts("2024-03-15 19:00:00")}
    paid_cancelled = base()["invoices"][0] | {"subscription_id": "sub_2"}
    rows = base(history=base()["history"] + [h2], items=base()["items"] + [i2], invoices=[paid_cancelled])
    row = only(status_of(spark, rows)[0])
    assert (row.subscription_id_mm, row.rejection_reason) == ("sub_1", "no_good_payment")


def test_repeated_history_row_gives_one_trial(spark):
    h = base()["history"][0]
    cancelled = h | {"cancel_at": ts("2024-05-01 00:00:00"), "_synced_at": ts("2024-04-01 00:00:00")}
    row = only(status_of(spark, base(history=[h, h, cancelled]))[0])
    assert row.is_good_referral == 1


def test_null_emails_match_through_the_hashed_key(spark):
    h = base()["history"][0] | {"customer_id": "cus_missing"}
    inv = base()["invoices"][0] | {"customer_id": "cus_missing"}
    rows = base(orders=[order(1, None, "2024-03-15 10:00:00", affiliate("A1"))], history=[h], invoices=[inv])
    row = only(status_of(spark, rows)[0])
    assert row.is_good_referral == 1 and row.email is None


def test_unlisted_category_is_good_but_earns_nothing(spark):
    item = base()["items"][0] | {"plan_id": "plan_odd"}
    status, src = status_of(spark, base(items=[item]))
    assert only(status).is_good_referral == 1
    assert award_points(status, src.point_rules, FIRST_RUN_TS).count() == 0


def test_rule_tables_are_validated(spark):
    ok = sources(spark)
    assert load_reward_rules(ok.point_rules, ok.credit_tiers).count() == 5
    twice = sources(spark, point_rules=[{"sub_category": "core", "points": 1}, {"sub_category": "core", "points": 2}])
    with pytest.raises(RuleError):
        load_reward_rules(twice.point_rules, twice.credit_tiers)
    falling = sources(spark, credit_tiers=[{"level": 1, "points": 2000, "credits": 1}, {"level": 2, "points": 1000, "credits": 1}])
    with pytest.raises(RuleError):
        load_reward_rules(falling.point_rules, falling.credit_tiers)
    big = sources(spark, credit_tiers=[{"level": 1, "points": 1, "credits": 999999999999}])
    assert load_reward_rules(big.point_rules, big.credit_tiers).where(F.col("amount") == 999999999999).count() == 1


def test_attribution_by_key_and_unfiltered_products(spark):
    inner = json.dumps({"x": "y", "affiliate_id": "A2"})
    rows = base(orders=[order(1, BUYER, "2024-03-15 10:00:00", payload(inner))])
    src = sources(spark, **rows)
    assert only(attribute_trials(src.orders)).referrer_id == "y"
    assert only(attribute_trials(src.orders, extract="key")).referrer_id == "A2"

    promo = base()["items"][0] | {"plan_id": "plan_promo"}
    src = sources(spark, **base(items=[promo]))
    trials = attribute_trials(src.orders)
    strict = enrich_subscriptions(src.history, src.items, src.customers, src.products)
    loose = enrich_subscriptions(src.history, src.items, src.customers, src.products, product_type=None)
    assert only(qualify_trials(trials, strict, src.invoices)).rejection_reason == "no_matching_subscription"
    assert only(qualify_trials(trials, loose, src.invoices)).rejection_reason is None
