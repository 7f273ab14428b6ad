"""Trial attribution: which affiliate gets credit for each buyer.

A trial is the first affiliate-attributed checkout order of a buyer (by
normalised email) in the rewarded funnel. Filters run before the ranking, so
the winner is the earliest *attributed* order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refpay.functions.keys import surrogate_key
from refpay.functions.payload import (
    affiliate_text,
    mentions_affiliate,
    names_affiliate_key,
    payload_subscription_id,
    referrer_by_position,
    referrer_in_text,
)
from refpay.functions.text import normalize_email
from refpay.functions.time import shift_hours
from refpay.operators.relational import with_computed

REWARDED_FUNNEL = "4417"
LOCAL_TO_UTC_HOURS = 7

def funnel_orders(orders: DataFrame, funnel_id: str | int = REWARDED_FUNNEL) -> DataFrame:
    """Orders of one checkout funnel, compared as exact text.

    The parameter is turned into text, never the column into a number, so
    ids such as ``04417`` or `` 4417`` do not match and non-numeric ids cannot
    fail the job.
    """
    return orders.where(F.col("funnel_id") == F.lit(str(funnel_id))).select("id", "email", "dt", "funnel_id", "json")


def attributed_orders(
    orders: DataFrame,
    funnel_id: str | int = REWARDED_FUNNEL,
    shift: int = LOCAL_TO_UTC_HOURS,
    normalize: Callable[[Column], Column] = normalize_email,
    extract: str = "position",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Funnel orders whose payload mentions an affiliate and names a non-empty referrer.

    Columns: id_tracking_order, email (normalised), email_orig, dt (shifted to
    UTC), referrer_id, json, then the order columns named in ``keep``. Exact
    copies are kept; callers that count orders dedupe by id.
    """
    return with_referrer(affiliate_orders(orders, funnel_id, shift, normalize, keep), extract)


def affiliate_orders(
    orders: DataFrame,
    funnel_id: str | int = REWARDED_FUNNEL,
    shift: int = LOCAL_TO_UTC_HOURS,
    normalize: Callable[[Column], Column] = normalize_email,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Funnel orders whose payload names the affiliate key, with that field's text as ``affiliate``.

    Every way to read the referrer starts from these rows, so payloads are parsed once for all.
    """
    scanned = orders.where(F.col("funnel_id") == F.lit(str(funnel_id))).select("id", "email", "dt", "json", *keep)
    return (
        with_computed(scanned, _raw=affiliate_text(F.col("json")))
        .where(names_affiliate_key(F.col("_raw")))
        .select(
            F.col("id").alias("id_tracking_order"),
            normalize(F.col("email")).alias("email"),
            F.col("email").alias("email_orig"),
            shift_hours(F.col("dt"), shift).alias("dt"),
            F.col("_raw").alias("affiliate"),
            F.col("json"),
            *keep,
        )
    )


def with_referrer(rows: DataFrame, extract: str = "position") -> DataFrame:
    """``affiliate_orders`` with the referrer in place of the affiliate text, by ``position`` or ``key``; those without one go."""
    ways = {"position": referrer_by_position, "key": referrer_in_text}
    if extract not in ways:
        raise ValueError(f"unknown referrer extraction {extract!r}")
    named = rows.withColumn("affiliate", ways[extract](F.col("affiliate"))).withColumnRenamed("affiliate", "referrer_id")
    return named.where(F.col("referrer_id").isNotNull())


def first_touch(attributed: DataFrame) -> DataFrame:
    """One row per email: the earliest order by (dt, id).

    A min over a struct is an aggregate, so each partition collapses its rows
    per email before the shuffle; one shared checkout address holding a large
    share of all orders costs one row per partition, not one task's memory.
    NULL emails form one group and empty emails another.
    """
    winner = F.min(F.struct("dt", "id_tracking_order", "email_orig", "referrer_id", "json")).alias("w")
    return attributed.groupBy("email").agg(winner).select("email", "w.*")


def attribute_trials(
    orders: DataFrame,
    funnel_id: str | int = REWARDED_FUNNEL,
    shift: int = LOCAL_TO_UTC_HOURS,
    normalize: Callable[[Column], Column] = normalize_email,
    extract: str = "position",
) -> DataFrame:
    """Credit each buyer's trial to the first affiliate-attributed order.

    Keyed by id_tracking_order (one row per normalised email). The same-day
    match key is a digest of (email, UTC date of the shifted order time).
    """
    return trials_from_attributed(attributed_orders(orders, funnel_id, shift, normalize, extract))


def trials_from_attributed(attributed: DataFrame) -> DataFrame:
    """Trials (first touch per email) from attributed orders, with the same-day match key."""
    trials = first_touch(attributed)
    return trials.select(
        "id_tracking_order",
        "email",
        "email_orig",
        "dt",
        surrogate_key(F.col("email"), F.to_date("dt")).alias("uq_email_created"),
        payload_subscription_id(F.col("json")).alias("subscription_id"),
        "referrer_id",
        "json",
    )


def extract_referrers(orders: DataFrame) -> DataFrame:
    """Per distinct order id: whether the payload mentions an affiliate and its positional referrer."""
    rows = with_computed(orders, _raw=affiliate_text(F.col("json")))
    mentions = mentions_affiliate(F.col("_raw"))
    # Copies go last, so that no payload is shuffled.
    return rows.select(
        "id",
        mentions.alias("mentions"),
        F.when(mentions, referrer_by_position(F.col("_raw"))).alias("referrer_id"),
    ).dropDuplicates(["id"])


def extract_referrers_by_key(orders: DataFrame) -> DataFrame:
    """Per distinct order id: the affiliate code read by field name."""
    rows = with_computed(orders, _raw=affiliate_text(F.col("json")))
    return rows.select("id", referrer_in_text(F.col("_raw")).alias("referrer_id")).dropDuplicates(["id"])


def attribution_conflicts(orders: DataFrame, funnel_id: str | int = REWARDED_FUNNEL) -> DataFrame:
    """Buyers whose attributed orders name several affiliates: first-touch versus last-touch winner."""
    att = attributed_orders(orders, funnel_id).dropDuplicates(["id_tracking_order"]).where(F.col("email").isNotNull())
    by_time = F.struct("dt", "id_tracking_order", "referrer_id")
    return (
        att.groupBy("email")
        .agg(
            F.min(by_time).alias("first"),
            F.max(by_time).alias("last"),
            F.count_distinct("referrer_id").alias("referrers"),
            F.count("*").alias("orders"),
        )
        .where(F.col("referrers") >= 2)
        .select(
            "email",
            F.col("first.referrer_id").alias("first_referrer"),
            F.col("last.referrer_id").alias("last_referrer"),
            "referrers",
            "orders",
        )
    )
