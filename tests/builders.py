"""Small hand-built inputs for tests. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from refpay.sources.tables import SOURCE_SCHEMAS, Sources

UTC = dt.timezone.utc


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    cols = SOURCE_SCHEMAS[name]
    ddl = ", ".join(f"`{c}` {t}" for c, t in cols.items())
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], ddl)


def payload(referrer_field, subscription_id: str = "cf_1") -> str:
    """An order payload; ``referrer_field`` is the raw cart_affiliate_id value (any JSON value)."""
    return json.dumps({"purchase": {"subscription_id": subscription_id, "contact": {"cart_affiliate_id": referrer_field}}})


def affiliate(code: str) -> str:
    """The usual JSON-encoded string form of an affiliate field."""
    return payload(json.dumps({"affiliate_id": code}))


def ts(text: str) -> dt.datetime:
    """An instant given as UTC wall time."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def local(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def order(i: int, email: str | None, local_dt: str, body: str, funnel: str = "4417", loaded: str | None = None) -> dict:
    return {"id": i, "email": email, "dt": local(local_dt), "funnel_id": funnel, "json": body, "loaded_at": local(loaded or local_dt)}


def sources(
    spark: SparkSession,
    orders=(),
    customers=(),
    history=(),
    items=(),
    invoices=(),
    products=(),
    point_rules=None,
    credit_tiers=None,
) -> Sources:
    if point_rules is None:
        point_rules = [{"sub_category": "core", "points": 1000}, {"sub_category": "inner", "points": 3000}]
    if credit_tiers is None:
        credit_tiers = [
            {"level": 1, "points": 1000, "credits": 100},
            {"level": 2, "points": 2000, "credits": 100},
            {"level": 3, "points": 3000, "credits": 200},
        ]
    return Sources(
        orders=frame(spark, "tracking_orders", list(orders)),
        customers=frame(spark, "billing_customer", list(customers)),
        history=frame(spark, "subscription_history", list(history)),
        items=frame(spark, "subscription_item", list(items)),
        invoices=frame(spark, "invoice", list(invoices)),
        products=frame(spark, "dim_products", list(products)),
        point_rules=frame(spark, "point_rules", point_rules),
        credit_tiers=frame(spark, "credit_tiers", credit_tiers),
    )
