"""Trial qualification: is a trial a good referral, and if not, which rule failed first.

A trial is good when its buyer took an eligible subscription the same day, that
subscription has a qualifying paid invoice, and the buyer held no earlier
subscription that the recency rule counts.

Every join here meets one row per key on at least one side: versions are
collapsed per (email, day) before matching and per (email, created day)
before the recency test, and invoices per subscription before the payment
check. A buyer email shared by a large share of all subscriptions therefore
never meets the trials as one huge group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refpay.functions.time import OPEN_END_DATE, utc_date
from refpay.operators.subscriptions import end_sort_key

MIN_SUBTOTAL = 40
LOOKBACK_MONTHS = 6
PAID_STATUS = "paid"

RECENT = "recent_subscription"
UNMATCHED = "no_matching_subscription"
UNPAID = "no_good_payment"

MATCH_COLUMNS = ["customer_id", "subscription_id_mm", "created", "cancel_date", "product", "sub_category"]


def eligible_by_match_key(versions: DataFrame) -> DataFrame:
    """One row per same-day match key: the preferred eligible version and how many matched.

    Preference: latest end (open counts as latest), then latest created, then
    highest subscription id, sub_category and customer_id.
    """
    best = F.max(
        F.struct(
            end_sort_key(F.col("cancel_date")).alias("end_key"),
            "created",
            "subscription_id_mm",
            "sub_category",
            "customer_id",
            "product",
            "cancel_date",
        )
    ).alias("best")
    return (
        versions.where(F.col("is_good_subscription"))
        .groupBy("uq_email_created")
        .agg(best, F.count("*").alias("n_matches"))
        .select("uq_email_created", "best.*", "n_matches")
        .drop("end_key")
    )


def match_trial_subscription(trials: DataFrame, versions: DataFrame) -> DataFrame:
    """Each trial with an eligible version taken by its buyer on the trial's UTC day."""
    by_key = eligible_by_match_key(versions)
    return trials.select("id_tracking_order", "uq_email_created").join(by_key, "uq_email_created", "inner").select(
        "id_tracking_order",
        "subscription_id_mm",
        "customer_id",
        "created",
        "cancel_date",
        "product",
        "sub_category",
        "n_matches",
    )


def _versions_by_email_day(versions: DataFrame) -> DataFrame:
    """Versions with a known email collapsed per (email, UTC created day): earliest and latest end day."""
    end_day = F.coalesce(utc_date(F.col("cancel_date")), F.lit(OPEN_END_DATE))
    return (
        versions.where(F.col("email").isNotNull())
        .groupBy("email", utc_date(F.col("created")).alias("created_day"))
        .agg(F.min(end_day).alias("min_end_day"), F.max(end_day).alias("max_end_day"))
    )


def prior_subscription(
    trials: DataFrame, versions: DataFrame, recency: str = "as_written", months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Trials whose buyer held an earlier subscription that the recency rule counts.

    ``as_written``: some version of the same email was created before the trial
    day and the trial day is later than its end minus ``months`` (open
    versions end on 9000-12-31). This is the production rule: an end long before
    the trial disqualifies, an open subscription never does.

    ``lookback``: some version created before the trial day was still running
    ``months`` before it (open versions never end), the rule the label
    suggests.

    Any product counts; NULL emails never match.
    """
    return _with_prior_subscription(trials, versions, recency, months, "id_tracking_order")


def _with_prior_subscription(trials: DataFrame, versions: DataFrame, recency: str, months: int, key: str) -> DataFrame:
    """The column ``key`` of the trials that ``prior_subscription`` finds."""
    spans = _versions_by_email_day(versions).withColumnRenamed("email", "_email")
    t = trials.where(F.col("email").isNotNull()).select(key, "email", F.to_date("dt").alias("_day"))
    earlier = F.col("_day") > F.col("created_day")
    if recency == "as_written":
        counts = F.col("_day") > F.add_months(F.col("min_end_day"), -months)
    elif recency == "lookback":
        counts = F.col("max_end_day") > F.add_months(F.col("_day"), -months)
    else:
        raise ValueError(f"unknown recency rule {recency!r}")
    cond = (t["email"] == spans["_email"]) & earlier & counts
    return t.join(spans, cond, "left_semi").select(key)


def qualifying_invoices(invoices: DataFrame, min_subtotal: int = MIN_SUBTOTAL, status: str = PAID_STATUS) -> DataFrame:
    """Invoices of a subscription that are paid and above the threshold."""
    good = (F.col("status") == F.lit(status)) & (F.col("subtotal") > F.lit(min_subtotal))
    return invoices.where(good & F.col("subscription_id").isNotNull())


def paid_invoices_by_subscription(
    invoices: DataFrame, min_subtotal: int = MIN_SUBTOTAL, status: str = PAID_STATUS
) -> DataFrame:
    """Per subscription: earliest due date and number of qualifying paid invoices."""
    return (
        qualifying_invoices(invoices, min_subtotal, status)
        .groupBy("subscription_id")
        .agg(F.min("due_date").alias("first_paid"), F.count("*").alias("n_paid"))
    )


def first_good_payment(matches: DataFrame, invoices: DataFrame, min_subtotal: int = MIN_SUBTOTAL) -> DataFrame:
    """Matched trials whose subscription has qualifying paid invoices, with the earliest due date."""
    paid = paid_invoices_by_subscription(invoices, min_subtotal)
    return matches.join(paid, matches["subscription_id_mm"] == paid["subscription_id"], "inner").select(
        "id_tracking_order", "first_paid", "n_paid"
    )


def qualify_trials(
    trials: DataFrame,
    versions: DataFrame,
    invoices: DataFrame,
    min_subtotal: int = MIN_SUBTOTAL,
    months: int = LOOKBACK_MONTHS,
    recency: str = "as_written",
) -> DataFrame:
    """Decide each trial: good referral, or the first failed rule.

    Reasons in order: recent_subscription, no_matching_subscription,
    no_good_payment. Rejected trials keep their matched columns, and a good
    referral may have a NULL first_paid when all its qualifying due dates are
    NULL.
    """
    by_key = eligible_by_match_key(versions).select("uq_email_created", *[c for c in MATCH_COLUMNS if c != "cancel_date"])
    paid = paid_invoices_by_subscription(invoices, min_subtotal).withColumnRenamed("subscription_id", "_paid_sid")
    # The rule looks at email and day only, as the match key does: by that key, wide trials are shuffled just once.
    recent = _with_prior_subscription(trials, versions, recency, months, "uq_email_created").distinct().withColumn("_recent", F.lit(True))

    # Payments join the subscriptions first: joined to the trials, all unmatched trials would meet on a NULL key.
    matches = by_key.join(paid, F.col("subscription_id_mm") == F.col("_paid_sid"), "left")
    spine = trials.join(matches, "uq_email_created", "left").join(recent, "uq_email_created", "left")
    is_recent = F.col("_recent").isNotNull()
    matched = F.col("subscription_id_mm").isNotNull()
    is_paid = F.col("_paid_sid").isNotNull()
    reason = (
        F.when(is_recent, F.lit(RECENT))
        .when(~matched, F.lit(UNMATCHED))
        .when(~is_paid, F.lit(UNPAID))
        .otherwise(F.lit(None).cast("string"))
    )
    return spine.select(
        "id_tracking_order",
        "email",
        "email_orig",
        "dt",
        "uq_email_created",
        "subscription_id",
        "referrer_id",
        "json",
        "customer_id",
        "subscription_id_mm",
        F.col("created").alias("created_date_mm"),
        "product",
        "sub_category",
        "first_paid",
        F.when(~is_recent & is_paid, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("is_good_referral"),
        reason.alias("rejection_reason"),
    )

