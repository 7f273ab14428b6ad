"""Reports over trials, rewards, orders and billing, for operations and partners.

All are aggregations planned by Catalyst; skewed keys (one shared checkout
email, one very large affiliate) are absorbed by partial aggregation before
each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refpay.functions.keys import row_digest
from refpay.functions.payload import affiliate_text, is_valid_json, mentions_affiliate, referrer_by_position
from refpay.functions.text import non_empty, normalize_email
from refpay.functions.time import local_micros, month_start, utc_date
from refpay.operators.attribution import REWARDED_FUNNEL, attributed_orders
from refpay.operators.qualification import PAID_STATUS, RECENT, UNMATCHED, UNPAID
from refpay.operators.relational import with_computed


def rejection_reasons_by_month(status: DataFrame) -> DataFrame:
    """Trials per month of the (shifted) trial time and outcome, with the share of the month."""
    per = status.groupBy(month_start(F.col("dt")).alias("month"), F.coalesce("rejection_reason", F.lit("good")).alias("reason")).agg(
        F.count("*").alias("trials")
    )
    month_total = F.sum("trials").over(Window.partitionBy("month"))
    return per.select("month", "reason", "trials", (F.col("trials") / month_total).alias("share"))


def referrer_conversion(status: DataFrame) -> DataFrame:
    """Per affiliate: trials, good referrals, each rejection reason and the conversion rate."""
    reason = F.col("rejection_reason")
    return status.groupBy("referrer_id").agg(
        F.count("*").alias("trials"),
        F.count_if(F.col("is_good_referral") == 1).alias("good"),
        F.count_if(reason == RECENT).alias("recent"),
        F.count_if(reason == UNMATCHED).alias("unmatched"),
        F.count_if(reason == UNPAID).alias("unpaid"),
    ).withColumn("rate", F.col("good") / F.col("trials"))


def funnel_daily_orders(orders: DataFrame) -> DataFrame:
    """Per funnel and local day: orders, distinct buyers and affiliate-tagged orders (copies once)."""
    raw = F.col("_raw")
    tagged = F.coalesce(mentions_affiliate(raw) & referrer_by_position(raw).isNotNull(), F.lit(False))
    buyer = non_empty(normalize_email(F.col("email")))
    rows = with_computed(orders, _raw=affiliate_text(F.col("json"))).select(
        "id", "funnel_id", F.to_date("dt").alias("day"), buyer.alias("buyer"), tagged.alias("tagged")
    )
    return rows.dropDuplicates(["id"]).groupBy("funnel_id", "day").agg(
        F.count("*").alias("orders"),
        F.count_distinct("buyer").alias("buyers"),
        F.count_if("tagged").alias("tagged"),
    )


def days_to_first_payment(status: DataFrame) -> DataFrame:
    """Days from trial to first qualifying payment for good referrals, by trial month."""
    days = F.datediff(utc_date(F.col("first_paid")), F.to_date("dt")).cast("long")
    good = status.where((F.col("is_good_referral") == 1) & F.col("first_paid").isNotNull()).select(
        month_start(F.col("dt")).alias("month"), days.alias("days")
    )
    return good.groupBy("month").agg(
        F.count("*").alias("referrals"),
        F.avg("days").alias("avg_days"),
        F.min("days").alias("min_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("long").alias("median_days"),
        F.max("days").alias("max_days"),
    )


def referral_survival(referrals: DataFrame, current_state: DataFrame, horizons: tuple[int, ...] = (30, 90, 180)) -> DataFrame:
    """Per referrer: rewarded referrals whose subscription ended within each horizon after it started."""
    ends = current_state.select(F.col("id").alias("subscription_id_mm"), "end_date")
    joined = referrals.select("referrer_id", "subscription_id_mm", "created_date_mm").join(ends, "subscription_id_mm", "left")
    lasted = F.unix_micros("end_date") - F.unix_micros("created_date_mm")
    aggs = [F.count("*").alias("referrals")]
    for days in horizons:
        within = F.col("end_date").isNotNull() & (lasted <= F.lit(days * 86_400_000_000))
        aggs.append(F.count_if(within).alias(f"ended_{days}"))
    return joined.groupBy("referrer_id").agg(*aggs)


def payout_reconciliation(ledger: DataFrame, credits: DataFrame, referrals: DataFrame) -> DataFrame:
    """Per ledger referrer: summed deltas, latest totals and award totals, and whether they agree."""
    sums = ledger.groupBy("referrer_id").agg(
        F.coalesce(F.sum("credits"), F.lit(0)).alias("sum_credit_deltas"),
        F.coalesce(F.sum("points"), F.lit(0)).alias("sum_point_deltas"),
        F.max(F.struct("row_load_date_time", "credits_agg_new", "points_agg_new")).alias("l"),
    )
    awarded_c = credits.groupBy("referrer_id").agg(F.sum("credits").alias("award_credits_total"))
    awarded_p = referrals.groupBy("referrer_id").agg(F.sum("points").alias("award_points_total"))
    out = (
        sums.join(awarded_c, "referrer_id", "left")
        .join(awarded_p, "referrer_id", "left")
        .select(
            "referrer_id",
            F.col("sum_credit_deltas").cast("long").alias("sum_credit_deltas"),
            F.coalesce("l.credits_agg_new", F.lit(0)).cast("long").alias("latest_credits"),
            F.coalesce("award_credits_total", F.lit(0)).cast("long").alias("award_credits_total"),
            F.col("sum_point_deltas").cast("long").alias("sum_point_deltas"),
            F.coalesce("l.points_agg_new", F.lit(0)).cast("long").alias("latest_points"),
            F.coalesce("award_points_total", F.lit(0)).cast("long").alias("award_points_total"),
        )
    )
    balanced = (
        (F.col("sum_credit_deltas") == F.col("latest_credits"))
        & (F.col("latest_credits") == F.col("award_credits_total"))
        & (F.col("sum_point_deltas") == F.col("latest_points"))
        & (F.col("latest_points") == F.col("award_points_total"))
    )
    return out.withColumn("balanced", balanced)


def highest_levels(totals: DataFrame, reached: DataFrame) -> DataFrame:
    """Per referrer with points: highest tier reached (0 below the first) and its cumulative tier credits."""
    top = reached.groupBy("referrer_id").agg(F.max("level").alias("top_level"), F.sum("credits").alias("tier_credits"))
    return totals.select("referrer_id", "points").join(top, "referrer_id", "left")


def tier_distribution(totals: DataFrame, reached: DataFrame, credit_tiers: DataFrame) -> DataFrame:
    """Referrers per highest tier reached, level 0 meaning a positive total below the first tier."""
    levels = highest_levels(totals.where(F.col("points") > 0), reached).select(
        F.coalesce("top_level", F.lit(0)).alias("level"), F.coalesce("tier_credits", F.lit(0)).alias("tier_credits")
    )
    counts = levels.groupBy("level").agg(F.count("*").alias("referrers"), F.sum("tier_credits").alias("credits_paid"))
    all_levels = F.broadcast(
        credit_tiers.select(F.count("*").alias("n")).select(F.explode(F.sequence(F.lit(0).cast("long"), F.col("n").cast("long"))).alias("level"))
    )
    return all_levels.join(counts, "level", "left").select(
        "level",
        F.coalesce("referrers", F.lit(0)).cast("long").alias("referrers"),
        F.coalesce("credits_paid", F.lit(0)).cast("long").alias("credits_paid"),
    )


def referrer_leaderboard(totals: DataFrame, referrals: DataFrame, trials: DataFrame, reached: DataFrame, top: int = 20) -> DataFrame:
    """Top affiliates by points (ties at the boundary kept), with trials, good referrals and top tier.

    The rank is 1 + the number of referrers with more points. A distributed
    top-k finds the points of the ``top``-th referrer; only referrers at or
    above it (``top`` plus boundary ties) are ranked together.
    """
    cutoff = totals.orderBy(F.desc("points")).limit(top).agg(F.min("points").alias("_cut"))
    candidates = totals.join(F.broadcast(cutoff), F.col("points") >= F.col("_cut")).drop("_cut")
    board = candidates.withColumn("rank", F.rank().over(Window.orderBy(F.desc("points"))).cast("long"))
    good = referrals.groupBy("referrer_id").agg(F.count("*").alias("good"))
    tried = trials.groupBy("referrer_id").agg(F.count("*").alias("trials"))
    tops = reached.groupBy("referrer_id").agg(F.max("level").alias("top_level"))
    return (
        board.join(good, "referrer_id", "left")
        .join(tried, "referrer_id", "left")
        .join(tops, "referrer_id", "left")
        .select(
            "rank",
            "referrer_id",
            F.col("points").cast("long").alias("points"),
            F.coalesce("good", F.lit(0)).cast("long").alias("good"),
            F.coalesce("trials", F.lit(0)).cast("long").alias("trials"),
            F.col("top_level").cast("long").alias("top_level"),
        )
    )


def points_by_category_month(referrals: DataFrame) -> DataFrame:
    """Points awarded per product category and trial month."""
    return referrals.groupBy(month_start(F.col("dt")).alias("month"), "sub_category").agg(
        F.count("*").alias("referrals"), F.sum("points").cast("long").alias("points")
    )


def trial_customer_match_rate(trials: DataFrame, customers: DataFrame) -> DataFrame:
    """Per trial month: trials whose email is a billing customer's normalised email."""
    known = customers.select(normalize_email(F.col("email")).alias("email")).where(F.col("email").isNotNull()).distinct()
    flagged = trials.join(known.withColumn("_known", F.lit(True)), "email", "left")
    return (
        flagged.groupBy(month_start(F.col("dt")).alias("month"))
        .agg(
            F.count("*").alias("trials"),
            F.count_if(F.col("_known").isNotNull()).alias("matched"),
            F.count_if(F.col("email").isNull() | (F.col("email") == "")).alias("null_email"),
        )
        .withColumn("rate", F.col("matched") / F.col("trials"))
    )


def referrer_id_variants(referrers: DataFrame) -> DataFrame:
    """Affiliate codes that differ only by case or surrounding spaces (input: id, referrer_id)."""
    rows = referrers.where(F.col("referrer_id").isNotNull()).withColumn("canonical", normalize_email(F.col("referrer_id")))
    return (
        rows.groupBy("canonical")
        .agg(F.count_distinct("referrer_id").alias("variants"), F.count("*").alias("orders"))
        .where(F.col("variants") >= 2)
    )


def referred_revenue(status: DataFrame, invoices: DataFrame) -> DataFrame:
    """Paid invoice revenue of each affiliate's good referrals, per currency."""
    good = status.where(F.col("is_good_referral") == 1).select("id_tracking_order", "referrer_id", "subscription_id_mm")
    paid = invoices.where((F.col("status") == PAID_STATUS) & F.col("subtotal").isNotNull()).select(
        F.col("subscription_id").alias("subscription_id_mm"), F.col("id").alias("invoice_id"), "currency", "subtotal"
    )
    return (
        good.join(paid, "subscription_id_mm")
        .groupBy("referrer_id", "currency")
        .agg(
            F.count_distinct("id_tracking_order").alias("referrals"),
            F.count_distinct("invoice_id").alias("invoices"),
            F.sum("subtotal").cast("long").alias("revenue"),
        )
    )


def shared_email_customers(customers: DataFrame) -> DataFrame:
    """Normalised billing emails held by several customer ids, with the earliest customer."""
    rows = customers.select("id", "created", non_empty(normalize_email(F.col("email"))).alias("email_norm")).where(
        F.col("email_norm").isNotNull()
    )
    return (
        rows.groupBy("email_norm")
        .agg(F.count_distinct("id").alias("customers"), F.min(F.struct("created", "id")).alias("first"))
        .where(F.col("customers") >= 2)
        .select("email_norm", "customers", F.col("first.id").alias("first_customer"))
    )


def replicated_order_copies(orders: DataFrame) -> DataFrame:
    """Order ids delivered more than once, and whether the copies agree."""
    per_row = orders.groupBy("id", "loaded_at", row_digest(*orders.columns).alias("_row")).agg(F.count("*").alias("_n"))
    return (
        per_row.groupBy("id")
        .agg(
            F.sum("_n").alias("copies"),
            F.count("*").alias("distinct_versions"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .where(F.col("copies") > 1)
        .select("id", F.col("copies").cast("long"), F.col("distinct_versions").cast("long"), "first_loaded", "last_loaded")
    )


def attribution_drop_causes(orders: DataFrame, funnel_id: str = REWARDED_FUNNEL) -> DataFrame:
    """Why rewarded-funnel orders carry no usable affiliate, by month of order and first cause."""
    wanted = orders.where(F.col("funnel_id") == F.lit(funnel_id))
    rows = with_computed(wanted, _valid=F.coalesce(is_valid_json(F.col("json")), F.lit(False)))
    rows = with_computed(rows, _raw=affiliate_text(F.col("json")))
    raw = F.col("_raw")
    cause = (
        F.when(~F.col("_valid"), F.lit("bad_json"))
        .when(raw.isNull(), F.lit("no_field"))
        .when(~mentions_affiliate(raw), F.lit("no_mention"))
        .when(referrer_by_position(raw).isNull(), F.lit("empty_referrer"))
        .otherwise(F.lit("attributed"))
    )
    found = rows.select("id", month_start(F.col("dt")).alias("month"), cause.alias("cause")).dropDuplicates(["id"])
    return found.groupBy("month", "cause").agg(F.count("*").alias("orders"))


def invoice_collection_summary(invoices: DataFrame, min_subtotal: int = 40) -> DataFrame:
    """Per subscription: invoices by outcome, paid total and first qualifying due date."""
    status = F.col("status")
    paid = status == PAID_STATUS
    qualifying = paid & (F.col("subtotal") > min_subtotal)
    unpaid = status.isin("open", "uncollectible")
    return (
        invoices.where(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id")
        .agg(
            F.count("*").alias("invoices"),
            F.count_if(paid).alias("paid"),
            F.count_if(F.coalesce(qualifying, F.lit(False))).alias("qualifying"),
            F.count_if(unpaid).alias("unpaid"),
            F.count_if(~paid & ~unpaid).alias("other"),
            F.coalesce(F.sum(F.when(paid, F.col("subtotal"))), F.lit(0)).cast("long").alias("paid_total"),
            F.min(F.when(qualifying, F.col("due_date"))).alias("first_qualifying_due"),
        )
    )


def referrer_order_bursts(orders: DataFrame, window_hours: int = 1, threshold: int = 20) -> DataFrame:
    """Affiliates with at least ``threshold`` attributed orders inside some ``window_hours`` span.

    An order's span holds the orders before its end less those before its start,
    so two running counts over the sorted orders do, however dense they are. One
    affiliate can hold a large share of all orders, so its orders are first cut
    into buckets of the span's length: a span only reaches into its own bucket
    and the next, whose orders are attached.
    """
    att = attributed_orders(orders).select("id_tracking_order", "referrer_id", "dt").dropDuplicates(["id_tracking_order"])
    span = window_hours * 3_600_000_000
    t = local_micros(F.col("dt"))
    rows = att.select("referrer_id", "dt", t.alias("_t"), F.floor(t / span).alias("_bucket"), F.lit(True).alias("_starts"))
    both = rows.unionByName(rows.withColumns({"_bucket": F.col("_bucket") - 1, "_starts": F.lit(False)}))
    group = Window.partitionBy("referrer_id", "_bucket")
    before = both.withColumn("_before", F.rank().over(group.orderBy("_t")) - 1)
    order = F.struct(F.col("_t").alias("at"), F.lit(1).alias("is_order"))
    end = F.struct((F.col("_t") + span).alias("at"), F.lit(0).alias("is_order"))
    events = before.select("*", F.inline(F.when(F.col("_starts"), F.array(order, end)).otherwise(F.array(order))))
    # An order at the very end of a span is outside, so ends come first.
    running = F.sum("is_order").over(group.orderBy("at", "is_order").rowsBetween(Window.unboundedPreceding, 0))
    counted = events.withColumn("_burst", running - F.col("_before")).where("is_order = 0")
    per_ref = counted.groupBy("referrer_id").agg(
        F.max(F.struct("_burst", F.negative("_t").alias("_neg_t"), "dt")).alias("best"), F.count("*").alias("orders")
    )
    return per_ref.where(F.col("best._burst") >= threshold).select(
        "referrer_id",
        F.col("best._burst").cast("long").alias("max_burst"),
        F.col("best.dt").alias("burst_start"),
        F.col("orders").cast("long").alias("orders"),
    )


def double_rewarded_emails(referrals: DataFrame) -> DataFrame:
    """Emails holding more than one reward, from late orders that moved their first touch."""
    return (
        referrals.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(
            F.count("*").alias("rewards"),
            F.sum("points").cast("long").alias("points"),
            F.count_distinct("referrer_id").alias("referrers"),
        )
        .where(F.col("rewards") > 1)
    )

