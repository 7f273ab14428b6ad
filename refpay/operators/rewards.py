"""Rewards: referrers, points per good referral, and credits per tier reached.

These operators return *candidate* rows for one run. The table store keeps
only candidates whose key is not stored yet, so awards are fixed at first
insert: never revoked and never repriced.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refpay.functions.keys import surrogate_key
from refpay.functions.time import utc_instant
from refpay.operators.qualification import MIN_SUBTOTAL, qualifying_invoices


def run_time(run_ts: _dt.datetime):
    """The run's load time as a timestamp literal (the run's clock, in UTC)."""
    return utc_instant(run_ts).alias("row_load_date_time")


def register_referrers(trials: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Every affiliate with an attributed trial, good or not, stamped with the run time."""
    return trials.select("referrer_id").where(F.col("referrer_id").isNotNull()).distinct().select("referrer_id", run_time(run_ts))


def award_points(trial_status: DataFrame, point_rules: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Points for each good referral whose category has a point rule.

    Unlisted and NULL categories earn nothing.
    """
    rules = point_rules.select("sub_category", "points")
    good = trial_status.where(F.col("is_good_referral") == 1)
    return good.join(rules, "sub_category", "inner").select(*trial_status.columns, "points", run_time(run_ts))


def referrer_point_totals(referrers: DataFrame, referrals: DataFrame) -> DataFrame:
    """Points and referral count per registered referrer that has referrals."""
    sums = referrals.groupBy("referrer_id").agg(F.sum("points").alias("points"), F.count("*").alias("n_referrals"))
    return referrers.select("referrer_id").join(sums, "referrer_id", "inner")


def tiers_reached(totals: DataFrame, credit_tiers: DataFrame) -> DataFrame:
    """One row per (referrer, tier) whose threshold the referrer's total reaches, inclusive.

    Each referrer meets at most as many rows as there are tiers.
    """
    tiers = credit_tiers.select("level", F.col("points").alias("tier_points"), "credits")
    return totals.join(tiers, totals["points"] >= tiers["tier_points"], "inner").select(
        "referrer_id", "level", "tier_points", "credits", F.col("points").alias("total")
    )


def refund_exposure(referrals: DataFrame, invoices: DataFrame, refunds: DataFrame, credit_tiers: DataFrame, min_subtotal: int = MIN_SUBTOTAL) -> DataFrame:
    """Per referrer: how many of its points and credits rest on payments refunded since.

    ``refunds`` (invoice_id, refunded) has what was paid back of invoices. A referral is
    refunded when what remains of no invoice of its subscription qualifies any
    more. points_kept and credits_kept are what the other referrals alone would
    have earned; rewards themselves are never taken back.
    """
    back = refunds.groupBy("invoice_id").agg(F.sum("refunded").alias("_back"))
    net = invoices.join(back, invoices["id"] == back["invoice_id"], "left").withColumn("subtotal", F.col("subtotal") - F.coalesce("_back", F.lit(0)))
    paid = qualifying_invoices(net, min_subtotal).select(F.col("subscription_id").alias("_paid")).distinct()
    kept = F.col("_paid").isNotNull()
    totals = referrals.join(paid, referrals["subscription_id_mm"] == paid["_paid"], "left").groupBy("referrer_id").agg(
        F.count("*").alias("referrals"),
        F.count_if(~kept).alias("refunded"),
        F.sum("points").alias("points"),
        F.coalesce(F.sum(F.when(kept, F.col("points"))), F.lit(0)).alias("points_kept"),
    )
    tiers = credit_tiers.select(F.col("points").alias("_tier"), F.col("credits").alias("_credits"))
    reached = totals.join(tiers, F.col("points") >= F.col("_tier"), "left")
    earned = lambda total: F.coalesce(F.sum(F.when(F.col(total) >= F.col("_tier"), F.col("_credits"))), F.lit(0)).cast("long")
    return reached.groupBy(*totals.columns).agg(earned("points").alias("credits"), earned("points_kept").alias("credits_kept"))


def award_credits(referrers: DataFrame, referrals: DataFrame, credit_tiers: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """One credit row per (referrer, tier) reached; ``points`` is the tier threshold."""
    reached = tiers_reached(referrer_point_totals(referrers, referrals), credit_tiers)
    return reached.select(
        surrogate_key(F.col("referrer_id"), F.col("level")).alias("pk"),
        "referrer_id",
        "level",
        F.col("tier_points").alias("points"),
        "credits",
        run_time(run_ts),
    )
