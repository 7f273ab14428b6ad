"""Replays of the daily run over stored history, as the data stood at each run.

A replay runs the daily job at given run times into a fresh store, each run
seeing only the orders loaded (and optionally the invoices due) before its
cut-off. Comparing the runs shows how late data changes attribution and
rewards; a one-run replay over all data is the job's first production run.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refpay.operators.attribution import affiliate_orders, with_referrer
from refpay.operators.ledger import ledger_deltas
from refpay.operators.rewards import award_credits, award_points, register_referrers
from refpay.plans.daily import RunConfig, build_trial_status, build_trials, prepare_runs, prepare_versions, run_daily, visible_as_of
from refpay.plans.store import TableStore
from refpay.session import scratch_store_path
from refpay.sources.rules import validate_rules
from refpay.sources.tables import Sources, load_sources

# The standard pair of consecutive daily runs: the first sees orders loaded
# before the new year, the second one day later sees everything.
FIRST_RUN_TS = _dt.datetime(2025, 1, 1, 5, 0, 0)
FIRST_RUN_ORDERS_BEFORE = _dt.datetime(2025, 1, 1)
SECOND_RUN_TS = _dt.datetime(2025, 1, 2, 5, 0, 0)


@dataclass(frozen=True)
class ReplayRun:
    run_ts: _dt.datetime
    orders_loaded_before: _dt.datetime | None = None
    invoices_due_before: _dt.datetime | None = None


TWO_DAY_RUNS = [ReplayRun(FIRST_RUN_TS, FIRST_RUN_ORDERS_BEFORE), ReplayRun(SECOND_RUN_TS)]


def replay(spark: SparkSession, sources: Sources, runs: list[ReplayRun], config: RunConfig = RunConfig(), label: str = "replay") -> TableStore:
    """Run the daily job once per entry, in order, into a fresh store."""
    store = TableStore(spark, scratch_store_path(spark, label))
    prepared = prepare_runs(sources, store, config) if len(runs) > 1 else sources
    for run in runs:
        view = visible_as_of(prepared, run.orders_loaded_before, run.invoices_due_before)
        run_daily(view, store, run.run_ts, config)
    return store


def two_day_replay(spark: SparkSession, folder: str, config: RunConfig = RunConfig()) -> TableStore:
    return replay(spark, load_sources(spark, folder), TWO_DAY_RUNS, config, "two-day")


def first_run_tables(sources: Sources, run_ts: _dt.datetime = FIRST_RUN_TS, config: RunConfig = RunConfig()) -> dict[str, DataFrame]:
    """Every table of a first run with empty state, as lazy DataFrames.

    With nothing stored yet, each incremental table equals its candidates, so
    read-only reports over a first run need no writes.
    """
    trials = build_trials(sources, config)
    status = build_trial_status(sources, config, trials)
    referrers = register_referrers(trials, run_ts)
    point_rules, tiers = validate_rules(sources.point_rules, sources.credit_tiers)
    referrals = award_points(status, point_rules, run_ts)
    credits = award_credits(referrers, referrals, tiers, run_ts)
    ledger = ledger_deltas(referrers, referrals, credits, None, run_ts)
    return {
        "trials": trials,
        "trial_status": status,
        "referrers": referrers,
        "referrals": referrals,
        "credits": credits,
        "ledger": ledger,
    }


def compare_configs(sources: Sources, store: TableStore, changes: dict[str, RunConfig], now: RunConfig = RunConfig()) -> DataFrame:
    """What each referrer earns in a first run over all data under ``now``, and under each of the changed configurations.

    One row per change and referrer with a trial in either: points_now, credits_now,
    points_then and credits_then, 0 if there are none. The order feed is read and
    parsed once for all; the changes may differ in how the referrer is read and in
    the rules of qualification, not in the funnel or the clock.
    """
    shared = store.replace("affiliate_orders", affiliate_orders(sources.orders, now.funnel_id, now.shift_hours))
    prepared = sources.with_(versions=prepare_versions(sources, store, now))

    def earned(config: RunConfig, when: str) -> DataFrame:
        tables = first_run_tables(prepared.with_(attributed=with_referrer(shared, config.extract)), config=config)
        totals = tables["referrers"].select("referrer_id")
        for table, value in (("referrals", "points"), ("credits", "credits")):
            sums = tables[table].groupBy("referrer_id").agg(F.sum(value).alias(f"{value}_{when}"))
            totals = totals.join(sums, "referrer_id", "left")
        return totals

    # Stored, as every change is compared with it.
    present = store.replace("earned_now", earned(now, "now"))
    for change, config in changes.items():
        both = present.join(earned(config, "then"), "referrer_id", "full").fillna(0)
        store.append("rule_changes", both.select(F.lit(change).alias("change"), "referrer_id", "points_now", "credits_now", "points_then", "credits_then"))
    return store.read("rule_changes")
