"""Runnable jobs: each takes a Spark session and the folder holding the source tables.

Read-only jobs return a lazy DataFrame over the sources. Jobs that run the
daily pipeline write into a fresh store under the session's shared
checkpoint folder and return what they read back from it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refpay.functions.keys import surrogate_key
from refpay.functions.text import normalize_email
from refpay.functions.time import shift_hours, utc_date, utc_instant
from refpay.operators import approx
from refpay.operators import attribution as attr
from refpay.operators import identity as ident
from refpay.operators import ledger as led
from refpay.operators import payouts as pay
from refpay.operators import qualification as qual
from refpay.operators import quality
from refpay.operators import reports as rep
from refpay.operators import rewards as rew
from refpay.operators import subscriptions as subs
from refpay.operators import telemetry as tel
from refpay.plans.daily import (
    backfill,
    INCREMENTAL_KEYS,
    RUN_TABLES,
    RunConfig,
    RunStopped,
    RunTimeError,
    build_trial_status,
    full_refresh,
    output_key_checks,
    run_daily,
    visible_as_of,
)
from refpay.plans.replay import FIRST_RUN_TS, SECOND_RUN_TS, compare_configs, first_run_tables, two_day_replay
from refpay.plans.store import TableStore
from refpay.plans.upserts import UpsertTable
from refpay.session import scratch_store_path
from refpay.sources.rules import load_reward_rules as _load_rules
from refpay.sources.tables import Sources, load_sources, load_telemetry, read_source

# ---------------------------------------------------------------- inputs


def _sources(spark: SparkSession, folder: str) -> Sources:
    return load_sources(spark, folder)


def _trials(src: Sources) -> DataFrame:
    return attr.attribute_trials(src.orders)


def _versions(src: Sources) -> DataFrame:
    return subs.enrich_subscriptions(src.history, src.items, src.customers, src.products)


def _status(src: Sources) -> DataFrame:
    return build_trial_status(src, RunConfig(), _trials(src))


def _fresh_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, scratch_store_path(spark, label))


# ---------------------------------------------------------------- scans and building blocks


def funnel_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of the rewarded checkout funnel, as declared."""
    return attr.funnel_orders(read_source(spark, folder, "tracking_orders"), 4417)


def load_reward_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Point rules and credit tiers, typed and validated."""
    src = _sources(spark, folder)
    return _load_rules(src.point_rules, src.credit_tiers)


def eligible_products(spark: SparkSession, folder: str) -> DataFrame:
    """Rewardable plan ids with their category."""
    return subs.eligible_products(read_source(spark, folder, "dim_products"))


def normalize_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct stored email of orders and customers with its comparable form."""
    src = _sources(spark, folder)
    emails = src.orders.select("email").unionByName(src.customers.select("email")).where(F.col("email").isNotNull()).distinct()
    return emails.select("email", normalize_email(F.col("email")).alias("email_norm"))


def extract_referrer(spark: SparkSession, folder: str) -> DataFrame:
    """Positional affiliate code of each order payload."""
    return attr.extract_referrers(read_source(spark, folder, "tracking_orders"))


def extract_referrer_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Affiliate code of each order payload, read by field name."""
    return attr.extract_referrers_by_key(read_source(spark, folder, "tracking_orders"))


def email_day_key(spark: SparkSession, folder: str) -> DataFrame:
    """Same-person, same-day match keys of orders and subscription versions."""
    src = _sources(spark, folder)
    orders = src.orders.dropDuplicates(["id"]).select(
        F.lit("order").alias("source"),
        F.col("id").cast("string").alias("row_id"),
        normalize_email(F.col("email")).alias("email_norm"),
        F.to_date(shift_hours(F.col("dt"), attr.LOCAL_TO_UTC_HOURS)).alias("day"),
    )
    people = src.customers.select(F.col("id").alias("_cid"), normalize_email(F.col("email")).alias("email_norm"))
    versions = (
        src.history.select("id", "created", "customer_id")
        .dropDuplicates(["id", "created"])
        .join(people, F.col("customer_id") == F.col("_cid"), "left")
        .select(
            F.lit("subscription").alias("source"),
            F.concat_ws("|", "id", F.unix_micros("created").cast("string")).alias("row_id"),
            "email_norm",
            utc_date(F.col("created")).alias("day"),
        )
    )
    both = orders.unionByName(versions)
    return both.withColumn("match_key", surrogate_key(F.col("email_norm"), F.col("day")))


def latest_subscription_item(spark: SparkSession, folder: str) -> DataFrame:
    """Each subscription's current plan line."""
    return subs.latest_items(read_source(spark, folder, "subscription_item"))


def tied_latest_items(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions whose current plan is ambiguous."""
    return subs.tied_latest_items(read_source(spark, folder, "subscription_item"))


def subscription_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest captured state of every subscription."""
    return subs.subscription_current_state(read_source(spark, folder, "subscription_history"))


def subscription_plan_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions that changed plan, with first and current plan."""
    src = _sources(spark, folder)
    return subs.subscription_plan_changes(src.items, src.products)


def enrich_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription versions with plan, email, category, end and match key."""
    return _versions(_sources(spark, folder))


def attribute_trials(spark: SparkSession, folder: str) -> DataFrame:
    """First-touch trial attribution, written as the trials table."""
    src = _sources(spark, folder)
    return _fresh_store(spark, "trials").replace("trials", _trials(src), ["id_tracking_order"])


def match_trial_subscription(spark: SparkSession, folder: str) -> DataFrame:
    """Trials with their same-day eligible subscription."""
    src = _sources(spark, folder)
    return qual.match_trial_subscription(_trials(src), _versions(src))


def prior_subscription_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Trials rejected by the production recency rule."""
    src = _sources(spark, folder)
    return qual.prior_subscription(_trials(src), _versions(src), "as_written")


def prior_subscription_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Trials whose buyer had a subscription running in the six months before."""
    src = _sources(spark, folder)
    return qual.prior_subscription(_trials(src), _versions(src), "lookback")


def first_good_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Matched trials with their first qualifying paid invoice."""
    src = _sources(spark, folder)
    return qual.first_good_payment(qual.match_trial_subscription(_trials(src), _versions(src)), src.invoices)


def qualify_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Every trial's verdict, written as the trial status table."""
    src = _sources(spark, folder)
    store = _fresh_store(spark, "trial-status")
    trials = store.replace("trials", _trials(src), ["id_tracking_order"])
    return store.replace("trial_status", build_trial_status(src, RunConfig(), trials), ["id_tracking_order"])


# ---------------------------------------------------------------- runs with state


def register_referrers(spark: SparkSession, folder: str) -> DataFrame:
    """Referrers after two consecutive daily runs."""
    return two_day_replay(spark, folder).read("referrers")


AWARD_POINTS_COLUMNS = ["id_tracking_order", "email", "referrer_id", "sub_category", "first_paid", "points", "row_load_date_time"]


def award_points(spark: SparkSession, folder: str) -> DataFrame:
    """Referral points after two consecutive daily runs."""
    return two_day_replay(spark, folder).read("referrals").select(*AWARD_POINTS_COLUMNS)


def award_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Tier credits after two consecutive daily runs."""
    return two_day_replay(spark, folder).read("credits")


def ledger_first_run(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after the first daily run."""
    store = _fresh_store(spark, "ledger-first")
    run_daily(_sources(spark, folder), store, FIRST_RUN_TS)
    return store.read("ledger").select(*led.LEDGER_COLUMNS)


def ledger_second_run(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after two consecutive daily runs."""
    return two_day_replay(spark, folder).read("ledger").select(*led.LEDGER_COLUMNS)


def latest_ledger_row(spark: SparkSession, folder: str) -> DataFrame:
    """Each referrer's ledger baseline after two daily runs."""
    return led.latest_ledger_rows(two_day_replay(spark, folder).read("ledger"))


def daily_reward_run(spark: SparkSession, folder: str) -> DataFrame:
    """One full daily run from empty state, returning the payouts it leaves pending."""
    store = _fresh_store(spark, "daily")
    run_daily(_sources(spark, folder), store, FIRST_RUN_TS)
    return pay.pending_payouts(store.read("ledger"), store.read("applied"))


def rerun_adds_nothing(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each incremental table gains when a run repeats over unchanged inputs."""
    src = _sources(spark, folder)
    store = _fresh_store(spark, "rerun")
    run_daily(src, store, FIRST_RUN_TS)
    counts = {name: store.count(name) for name in INCREMENTAL_KEYS}
    second = run_daily(src, store, SECOND_RUN_TS)
    rows = [(name, counts[name], second.added[name]) for name in INCREMENTAL_KEYS]
    return spark.createDataFrame(rows, "table_name string, rows_after_first bigint, rows_added bigint")


def _row_keys(store: TableStore) -> DataFrame:
    parts = [
        store.read("referrers").select(F.lit("referrers").alias("table_name"), F.col("referrer_id").alias("row_key")),
        store.read("referrals").select(F.lit("referrals").alias("table_name"), F.col("id_tracking_order").cast("string").alias("row_key")),
        store.read("credits").select(
            F.lit("credits").alias("table_name"), F.concat_ws("|", "referrer_id", F.col("level").cast("string")).alias("row_key")
        ),
        store.read("ledger").select(F.lit("ledger").alias("table_name"), F.col("referrer_id").alias("row_key")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """A run stopped after its referrals append, then rerun in full with the same run time."""
    src = _sources(spark, folder)
    store = _fresh_store(spark, "resume")
    try:
        run_daily(src, store, FIRST_RUN_TS, stop_after="referrals")
    except RunStopped:
        pass
    run_daily(src, store, FIRST_RUN_TS)
    return _row_keys(store)


def ledger_refresh_guard(spark: SparkSession, folder: str) -> DataFrame:
    """A full refresh of every table after a run: refused for the ledger only."""
    src = _sources(spark, folder)
    store = _fresh_store(spark, "refresh")
    run_daily(src, store, FIRST_RUN_TS)
    before = {name: store.count(name) for name in RUN_TABLES}
    refused = full_refresh(src, store, FIRST_RUN_TS, RUN_TABLES)
    rows = [(name, refused[name], before[name], store.count(name)) for name in RUN_TABLES]
    return spark.createDataFrame(rows, "table_name string, refused boolean, rows_before bigint, rows_after bigint")


# A third run at an earlier time than the second must be refused.
LATE_RUN_TS = _dt.datetime(2025, 1, 1, 4)


def run_summary_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log of two daily runs and of a third that comes too late, with the rows that each added."""
    store = two_day_replay(spark, folder)
    try:
        run_daily(_sources(spark, folder), store, LATE_RUN_TS)
    except RunTimeError:
        pass
    return store.read("run_log").drop("trials")


def ledger_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """For each order rewarded in two daily runs, the ledger row that counted it and the invoice that qualified it."""
    store = two_day_replay(spark, folder)
    return led.audit_trail(store.read("referrals"), store.read("ledger"), read_source(spark, folder, "invoice"))


# Corrections of two suspect rules of the reward job.
RULE_CHANGES = {"referrer_by_key": RunConfig(extract="key"), "recency_lookback": RunConfig(recency="lookback")}


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Each affiliate's points and credits in a first run now, and under each correction of a rule."""
    return compare_configs(_sources(spark, folder), _fresh_store(spark, "rule-changes"), RULE_CHANGES)


def check_output_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key checks of the keyed outputs of one daily run."""
    store = _fresh_store(spark, "keys")
    run_daily(_sources(spark, folder), store, FIRST_RUN_TS)
    return output_key_checks(store)


def referrer_point_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Points and referrals per referrer after a first run."""
    t = first_run_tables(_sources(spark, folder))
    return rew.referrer_point_totals(t["referrers"], t["referrals"])


def tiers_reached(spark: SparkSession, folder: str) -> DataFrame:
    """Every credit tier each referrer's total reaches."""
    src = _sources(spark, folder)
    t = first_run_tables(src)
    return rew.tiers_reached(rew.referrer_point_totals(t["referrers"], t["referrals"]), src.credit_tiers)


def referrer_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Top affiliates by points after a first run."""
    src = _sources(spark, folder)
    t = first_run_tables(src)
    totals = rew.referrer_point_totals(t["referrers"], t["referrals"])
    return rep.referrer_leaderboard(totals, t["referrals"], t["trials"], rew.tiers_reached(totals, src.credit_tiers))


def tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Referrers per highest tier reached after a first run."""
    src = _sources(spark, folder)
    t = first_run_tables(src)
    totals = rew.referrer_point_totals(t["referrers"], t["referrals"])
    return rep.tier_distribution(totals, rew.tiers_reached(totals, src.credit_tiers), src.credit_tiers)


def referral_survival(spark: SparkSession, folder: str) -> DataFrame:
    """How soon rewarded referrals' subscriptions ended, per referrer."""
    src = _sources(spark, folder)
    t = first_run_tables(src)
    return rep.referral_survival(t["referrals"], subs.subscription_current_state(src.history))


def points_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Points awarded per category and trial month after a first run."""
    return rep.points_by_category_month(first_run_tables(_sources(spark, folder))["referrals"])


def double_rewarded_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers rewarded twice across two daily runs."""
    return rep.double_rewarded_emails(two_day_replay(spark, folder).read("referrals"))


def payout_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger deltas against latest totals and awards after two daily runs."""
    store = two_day_replay(spark, folder)
    return rep.payout_reconciliation(store.read("ledger"), store.read("credits"), store.read("referrals"))


# Invoices count as visible to a run once due before local midnight (UTC 07:00).
LATE_PAYMENT_INVOICES_BEFORE = _dt.datetime(2025, 1, 1, 7, 0, 0)


def late_payment_requalification(spark: SparkSession, folder: str) -> DataFrame:
    """Trials whose verdict changed between two runs because orders or payments arrived late."""
    src = _sources(spark, folder)
    early = visible_as_of(src, _dt.datetime(2025, 1, 1), LATE_PAYMENT_INVOICES_BEFORE)
    first = _status(early).select("id_tracking_order", F.col("rejection_reason").alias("rejection_reason_1"), F.col("is_good_referral").alias("_g1"))
    second = _status(src).select(
        "id_tracking_order", "referrer_id", F.col("rejection_reason").alias("rejection_reason_2"), F.col("is_good_referral").alias("_g2")
    )
    both = first.join(second, "id_tracking_order")
    changed = (F.col("rejection_reason_1").isNotNull() & (F.col("_g2") == 1)) | ((F.col("_g1") == 1) & F.col("rejection_reason_2").isNotNull())
    return both.where(changed).select("id_tracking_order", "referrer_id", "rejection_reason_1", "rejection_reason_2")


# The month replayed by the ledger backfill.
BACKFILL_FIRST_DAY = _dt.date(2024, 6, 1)
BACKFILL_LAST_DAY = _dt.date(2024, 6, 30)


def backfill_daily_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger rebuilt by replaying one month of daily runs."""
    store = _fresh_store(spark, "backfill")
    backfill(_sources(spark, folder), store, BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY)
    return store.read("ledger").select(*[c for c in led.LEDGER_COLUMNS if c != "pk"])


# ---------------------------------------------------------------- quality


def source_key_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Key health of the raw sources."""
    tables = {name: read_source(spark, folder, name) for name, _ in quality.SOURCE_KEYS}
    return quality.source_key_checks(tables)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """References that point nowhere."""
    src = _sources(spark, folder)
    return quality.orphan_references(src.history, src.items, src.customers, src.invoices, src.products)


def validate_tracking_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the order rows set aside and why; the rows themselves are written to a quarantine table."""
    store = _fresh_store(spark, "quarantine")
    return store.replace("order_quarantine", quality.quarantine_orders(read_source(spark, folder, "tracking_orders"))).select("id", "reason")


# ---------------------------------------------------------------- reports


def rejection_reasons_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Trials per month and outcome (good or the failed rule), with each outcome's share of the month."""
    return rep.rejection_reasons_by_month(_status(_sources(spark, folder)))


def referrer_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per affiliate: trials, good referrals, rejections by reason and conversion rate."""
    return rep.referrer_conversion(_status(_sources(spark, folder)))


def funnel_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, distinct buyers and affiliate-tagged orders per funnel and local day."""
    return rep.funnel_daily_orders(read_source(spark, folder, "tracking_orders"))


def attribution_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers whose attributed orders name several affiliates, with first- and last-touch winners."""
    return attr.attribution_conflicts(read_source(spark, folder, "tracking_orders"))


def days_to_first_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Days from trial to first qualifying payment of good referrals, per trial month."""
    return rep.days_to_first_payment(_status(_sources(spark, folder)))


def trial_customer_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per trial month, how many trials find their buyer among billing customers."""
    src = _sources(spark, folder)
    return rep.trial_customer_match_rate(_trials(src), src.customers)


def referrer_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Affiliate codes that differ only by case or surrounding spaces."""
    return rep.referrer_id_variants(attr.extract_referrers(read_source(spark, folder, "tracking_orders")))


def referred_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Paid invoice revenue of each affiliate's good referrals, per currency."""
    src = _sources(spark, folder)
    return rep.referred_revenue(_status(src), src.invoices)


def shared_email_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Billing emails held by several customer records."""
    return rep.shared_email_customers(read_source(spark, folder, "billing_customer"))


def replicated_order_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids delivered more than once, and whether the copies agree."""
    return rep.replicated_order_copies(read_source(spark, folder, "tracking_orders"))


def attribution_drop_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Why rewarded-funnel orders carry no usable affiliate, by month and cause."""
    return rep.attribution_drop_causes(read_source(spark, folder, "tracking_orders"))


def invoice_collection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each subscription's invoices by outcome, paid total and first qualifying due date."""
    return rep.invoice_collection_summary(read_source(spark, folder, "invoice"))


def referrer_order_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Affiliates with bursts of attributed orders inside one hour."""
    return rep.referrer_order_bursts(read_source(spark, folder, "tracking_orders"))


# ---------------------------------------------------------------- telemetry


def summarize_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One summary per build run: node counts by status class, time, billed GB, error and warning lists."""
    return tel.summarize_runs(*load_telemetry(spark, folder))


def run_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The chat notification or scheduler error each build run causes."""
    return tel.run_alerts(*load_telemetry(spark, folder))


def billed_gigabytes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse usage per day of build runs, in billed gigabytes."""
    return tel.billed_gigabytes_by_day(*load_telemetry(spark, folder))


def build_duration_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Build durations, failures and runs over the time limit per month."""
    return tel.build_duration_trend(read_source(spark, folder, "build_runs"))


def node_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per build node: how often it fails, warns or is skipped."""
    return tel.node_failure_rates(read_source(spark, folder, "run_nodes"))



# ---------------------------------------------------------------- identity, estimates, state merge


def buyer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records grouped into buyers through shared emails and subscriptions."""
    src = _sources(spark, folder)
    return ident.buyer_identity_clusters(src.orders, src.customers, src.history)


def approx_daily_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per local day in the rewarded funnel."""
    return approx.approx_daily_buyers(read_source(spark, folder, "tracking_orders"))


def approx_subtotal_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile subtotals per invoice status."""
    return approx.approx_subtotal_quantiles(read_source(spark, folder, "invoice"))


def approx_referrer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers each affiliate touched across all funnels."""
    return approx.approx_referrer_reach(read_source(spark, folder, "tracking_orders"))


def merge_subscription_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The current state of every subscription, from a table into which each day's captured changes were merged."""
    history = read_source(spark, folder, "subscription_history")
    return subs.state_view(merge_days(_fresh_store(spark, "subscription-state"), history))


def merge_days(store: TableStore, history: DataFrame, days_at_once: int = 100) -> DataFrame:
    """Bring the store's ``subscription_state`` up to date with the captured changes, and return it.

    Each UTC day of capture is a batch of its own, and later days replace
    earlier ones. The first merged day is the last one that the table has, since more of
    it may have been captured by now; so a daily run merges a day or two, and a
    stopped run goes on where it was. To catch up, ``days_at_once`` days are
    written by one job. Changes without a time of capture count as the oldest.
    """
    table = UpsertTable(store, "subscription_state", ["id"])
    captured = F.col("_synced_at")
    first, last = history.agg(F.min(utc_date(captured)), F.max(utc_date(captured))).first()
    state = table.read()
    merged = state.agg(F.max(utc_date(captured))).first()[0] if state is not None else None
    if first and merged:
        first = max(first, merged)
    starts = [first + _dt.timedelta(d) for d in range(0, (last - first).days + 1, days_at_once)] if first else []
    wanted = captured.isNull()
    for start in starts or [None]:
        if start:
            begin, end = (utc_instant(_dt.datetime.combine(d, _dt.time())) for d in (start, start + _dt.timedelta(days_at_once)))
            wanted = wanted | ((captured >= begin) & (captured < end))
        table.add(subs.merge_order(history.where(wanted)), utc_date(captured))
        wanted = F.lit(False)
    return table.read()


def ledger_run_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Payout liability added by each of two consecutive daily runs."""
    return led.ledger_run_totals(two_day_replay(spark, folder).read("ledger"))
