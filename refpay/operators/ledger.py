"""The payout ledger: one row per referrer and run in which its totals rose.

Each row carries the new totals, the previous totals and their difference, so
the ledger is append-only and the latest row per referrer is the baseline of
the next run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refpay.functions.keys import surrogate_key
from refpay.operators.qualification import MIN_SUBTOTAL, qualifying_invoices
from refpay.operators.rewards import run_time

LEDGER_COLUMNS = [
    "pk",
    "referrer_id",
    "credits_agg_new",
    "credits_agg_old",
    "credits",
    "points_agg_new",
    "points_agg_old",
    "points",
    "row_load_date_time",
]

# Run times enter ledger keys in this fixed text form (microsecond precision).
_KEY_STRFTIME = "%Y-%m-%d %H:%M:%S.%f"


def current_totals(referrers: DataFrame, referrals: DataFrame, credits: DataFrame) -> DataFrame:
    """Per registered referrer: total credits and total points, NULL when it has none."""
    c = credits.groupBy("referrer_id").agg(F.sum("credits").alias("credits_agg_new"))
    p = referrals.groupBy("referrer_id").agg(F.sum("points").alias("points_agg_new"))
    return referrers.select("referrer_id").join(c, "referrer_id", "left").join(p, "referrer_id", "left")


def latest_ledger_rows(ledger: DataFrame) -> DataFrame:
    """Each referrer's most recent ledger totals (the next run's baseline)."""
    latest = F.max(F.struct("row_load_date_time", "credits_agg_new", "points_agg_new")).alias("l")
    return ledger.groupBy("referrer_id").agg(latest).select(
        "referrer_id",
        F.col("l.credits_agg_new").alias("credits_agg_old"),
        F.col("l.points_agg_new").alias("points_agg_old"),
        F.col("l.row_load_date_time").alias("row_load_date_time"),
    )


def ledger_deltas(
    referrers: DataFrame,
    referrals: DataFrame,
    credits: DataFrame,
    ledger: DataFrame | None,
    run_ts: _dt.datetime,
) -> DataFrame:
    """Ledger rows to append for this run.

    First run (no ledger yet): previous totals are 0 and a row is emitted when
    either total is positive. Later runs: previous totals come from each
    referrer's latest row (NULL for a newcomer); a row is emitted when either
    difference is positive, even if the other fell. New totals are not
    coalesced, so credits stay NULL below the first tier.
    """
    totals = current_totals(referrers, referrals, credits)
    pk = surrogate_key(F.col("referrer_id"), F.lit(run_ts.strftime(_KEY_STRFTIME))).alias("pk")
    if ledger is None:
        rows = totals.select(
            pk,
            "referrer_id",
            "credits_agg_new",
            F.lit(0).cast("long").alias("credits_agg_old"),
            F.col("credits_agg_new").alias("credits"),
            "points_agg_new",
            F.lit(0).cast("long").alias("points_agg_old"),
            F.col("points_agg_new").alias("points"),
            run_time(run_ts),
        )
    else:
        old = latest_ledger_rows(ledger).drop("row_load_date_time")
        rows = totals.join(old, "referrer_id", "left").select(
            pk,
            "referrer_id",
            "credits_agg_new",
            "credits_agg_old",
            (F.col("credits_agg_new") - F.coalesce("credits_agg_old", F.lit(0))).alias("credits"),
            "points_agg_new",
            "points_agg_old",
            (F.col("points_agg_new") - F.coalesce("points_agg_old", F.lit(0))).alias("points"),
            run_time(run_ts),
        )
    return rows.where((F.col("credits") > 0) | (F.col("points") > 0))


def audit_trail(referrals: DataFrame, ledger: DataFrame, invoices: DataFrame, min_subtotal: int = MIN_SUBTOTAL) -> DataFrame:
    """Per rewarded order: the ledger row that first counted it, and the invoice that qualified it.

    ledger_time is that of the referrer's next ledger row, at the time of the award
    or later; NULL if none has been written yet. invoice_id is the qualifying
    invoice with the earliest due date (unknown ones last), then the lowest id.

    A referrer's awards are first collapsed to their few distinct times, so one with
    a large share of all awards is no hot key.
    """
    times = referrals.select("referrer_id", "row_load_date_time", F.lit(None).cast("timestamp").alias("written")).distinct()
    written = ledger.select("referrer_id", "row_load_date_time", F.col("row_load_date_time").alias("written")).distinct()
    # At equal times the ledger row comes last, so that it counts for the awards of its own run.
    onward = Window.partitionBy("referrer_id").orderBy("row_load_date_time", F.col("written").isNotNull()).rowsBetween(0, Window.unboundedFollowing)
    following = times.unionByName(written).withColumn("ledger_time", F.first("written", ignorenulls=True).over(onward)).where("written is null")
    good = qualifying_invoices(invoices, min_subtotal).groupBy("subscription_id").agg(F.min(F.struct(F.col("due_date").isNull().alias("undated"), "due_date", "id"))["id"].alias("invoice_id"))
    awarded = referrals.join(following.select("referrer_id", "row_load_date_time", "ledger_time"), ["referrer_id", "row_load_date_time"], "left")
    return awarded.join(good, awarded["subscription_id_mm"] == good["subscription_id"], "left").select("id_tracking_order", "referrer_id", "points", "ledger_time", "invoice_id")


def ledger_run_totals(ledger: DataFrame) -> DataFrame:
    """Per run: affiliates with a ledger row, summed credit and point deltas (NULL as 0).

    The payout liability each daily run added, for finance reconciliation.
    """
    return ledger.groupBy("row_load_date_time").agg(
        F.count_distinct("referrer_id").alias("affiliates"),
        F.coalesce(F.sum("credits"), F.lit(0)).cast("long").alias("credits"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("points"),
    )
