"""The daily reward run and its replays.

One run builds, in order: trials and trial status (replaced), referrers,
referrals and credits (new keys appended), checks the keys of the four keyed
outputs, and appends the ledger deltas. It is one transaction: its tables and its
log row are published together, so a run that fails or is stopped anywhere leaves
all tables as they were, and nothing is paid from a broken one. Every table is read
back from storage before later steps use it, which cuts lineage.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refpay.functions.time import ntz_literal, utc_instant
from refpay.operators.attribution import (
    LOCAL_TO_UTC_HOURS,
    REWARDED_FUNNEL,
    attribute_trials,
    attributed_orders,
    trials_from_attributed,
)
from refpay.operators.ledger import ledger_deltas
from refpay.operators.qualification import LOOKBACK_MONTHS, MIN_SUBTOTAL, qualify_trials
from refpay.operators.quality import KEYED_OUTPUTS, check_output_keys
from refpay.operators.rewards import award_credits, award_points, register_referrers
from refpay.operators.subscriptions import REWARDED_TYPE, enrich_subscriptions
from refpay.plans.store import KeyCheckError, RefreshRefused, TableStore
from refpay.sources.rules import validate_rules
from refpay.sources.tables import Sources

INCREMENTAL_KEYS = {
    "referrers": ["referrer_id"],
    "referrals": ["id_tracking_order"],
    "credits": ["pk"],
    "ledger": ["pk"],
}
REPLACED_KEYS = {"trials": ["id_tracking_order"], "trial_status": ["id_tracking_order"]}
RUN_TABLES = ["trials", "trial_status", "referrers", "referrals", "credits", "ledger"]

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_ts", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("trials", T.LongType()),
        T.StructField("referrers_added", T.LongType()),
        T.StructField("referrals_added", T.LongType()),
        T.StructField("credits_added", T.LongType()),
        T.StructField("ledger_added", T.LongType()),
    ]
)


class RunStopped(RuntimeError):
    """A run was stopped on request part-way (used to exercise resumption)."""


class RunTimeError(ValueError):
    """The run time is not later than rows already in the ledger."""


@dataclass(frozen=True)
class RunConfig:
    """Business parameters of the reward run."""

    funnel_id: str = REWARDED_FUNNEL
    shift_hours: int = LOCAL_TO_UTC_HOURS
    extract: str = "position"
    product_type: str | None = REWARDED_TYPE
    min_subtotal: int = MIN_SUBTOTAL
    months: int = LOOKBACK_MONTHS
    recency: str = "as_written"


@dataclass
class RunReport:
    run_ts: _dt.datetime
    trials: int = 0
    added: dict[str, int] = field(default_factory=dict)


def visible_as_of(
    sources: Sources,
    orders_loaded_before: _dt.datetime | None = None,
    invoices_due_before: _dt.datetime | None = None,
) -> Sources:
    """The inputs as a run at some moment saw them.

    Orders count once they reached the warehouse (``loaded_at``, checkout-local
    clock); invoices once they fell due (UTC), with undated invoices always
    visible. Replays and backfills use this view.
    """
    out = sources
    if orders_loaded_before is not None:
        loaded = F.col("loaded_at") < ntz_literal(orders_loaded_before)
        out = out.with_(orders=out.orders.where(loaded))
        if out.attributed is not None:
            out = out.with_(attributed=out.attributed.where(loaded))
    if invoices_due_before is not None:
        due = F.col("due_date")
        out = out.with_(invoices=out.invoices.where(due.isNull() | (due < utc_instant(invoices_due_before))))
    return out


def subscription_versions(sources: Sources, config: RunConfig = RunConfig()) -> DataFrame:
    return enrich_subscriptions(sources.history, sources.items, sources.customers, sources.products, config.product_type)


def build_trials(sources: Sources, config: RunConfig) -> DataFrame:
    """Trials of a run, from prepared attributed orders when the sources carry them."""
    if sources.attributed is not None:
        return trials_from_attributed(sources.attributed)
    return attribute_trials(sources.orders, config.funnel_id, config.shift_hours, extract=config.extract)


def build_trial_status(sources: Sources, config: RunConfig, trials: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    if versions is None:
        versions = sources.versions if sources.versions is not None else subscription_versions(sources, config)
    return qualify_trials(trials, versions, sources.invoices, config.min_subtotal, config.months, config.recency)


def _refuse_past(store: TableStore, run_ts: _dt.datetime) -> None:
    """Raise unless the run time is later than every ledger row."""
    ledger = store.read("ledger")
    if ledger is not None and not ledger.where(F.col("row_load_date_time") >= utc_instant(run_ts)).isEmpty():
        raise RunTimeError(f"run time {run_ts} is not later than every ledger row")


@contextmanager
def _logged_run(store: TableStore, run_ts: _dt.datetime) -> Iterator[RunReport]:
    """Publish a run's tables and its log row together; of a run that fails, only the log row."""
    report = RunReport(run_ts)
    try:
        with store.transaction():
            _refuse_past(store, run_ts)
            yield report
            _log_run(store, report, "success")
    except Exception:
        _log_run(store, RunReport(run_ts), "failed")
        raise


def _rules(sources: Sources) -> tuple[DataFrame, DataFrame]:
    if sources.rules_checked:
        return sources.point_rules, sources.credit_tiers
    return validate_rules(sources.point_rules, sources.credit_tiers)


def _add_to_ledger(store: TableStore, report: RunReport) -> None:
    """Check the keys of all outputs, then append what rose since each referrer's latest ledger row."""
    failed = output_key_checks(store).where(~F.col("passed")).collect()
    if failed:
        raise KeyCheckError("key checks failed: " + ", ".join(f"{r.table_name}.{r.key_column} {r.check}" for r in failed))
    deltas = ledger_deltas(*map(store.read, ("referrers", "referrals", "credits", "ledger")), report.run_ts)
    report.added["ledger"] = store.append_new("ledger", deltas, INCREMENTAL_KEYS["ledger"]).rows_added


def run_daily(
    sources: Sources,
    store: TableStore,
    run_ts: _dt.datetime,
    config: RunConfig = RunConfig(),
    stop_after: str | None = None,
) -> RunReport:
    """One daily reward run over ``sources`` into ``store`` at ``run_ts`` (UTC).

    Refused before it writes if the ledger has a row of that time or later.
    Sources from ``prepare_runs`` carry derived tables shared by a series of
    runs; the results are the same as from the raw sources.
    """
    with _logged_run(store, run_ts) as report:
        point_rules, tiers = _rules(sources)
        trials = store.replace("trials", build_trials(sources, config), REPLACED_KEYS["trials"])
        report.trials = store.last_rows
        status = store.replace("trial_status", build_trial_status(sources, config, trials), REPLACED_KEYS["trial_status"])

        def append(name: str, candidates: DataFrame) -> None:
            report.added[name] = store.append_new(name, candidates, INCREMENTAL_KEYS[name]).rows_added

        append("referrers", register_referrers(trials, run_ts))
        append("referrals", award_points(status, point_rules, run_ts))
        if stop_after == "referrals":
            raise RunStopped("stopped after the referrals append")
        append("credits", award_credits(store.read("referrers"), store.read("referrals"), tiers, run_ts))
        _add_to_ledger(store, report)
    return report


def reprice(sources: Sources, store: TableStore, run_ts: _dt.datetime, config: RunConfig = RunConfig()) -> RunReport:
    """A run that applies the present rules to past awards too.

    Referrers, referrals and credits are rebuilt from all sources. The ledger keeps
    its rows and gains one for each referrer of whom a total rose; totals that
    fell stay as they were paid.
    """
    with _logged_run(store, run_ts) as report:
        full_refresh(sources, store, run_ts, [t for t in RUN_TABLES if t not in store.protected], config)
        report.trials = store.count("trials")
        report.added.update({name: store.count(name) for name in INCREMENTAL_KEYS if name != "ledger"})
        _add_to_ledger(store, report)
    return report


def _log_run(store: TableStore, report: RunReport, status: str) -> None:
    added = [report.added.get(name, 0) for name in INCREMENTAL_KEYS]
    values = [utc_instant(report.run_ts), F.lit(status), F.lit(report.trials), *map(F.lit, added)]
    row = [value.cast(column.dataType).alias(column.name) for value, column in zip(values, RUN_LOG_SCHEMA, strict=True)]
    store.append("run_log", store.spark.range(1, numPartitions=1).select(*row))


def full_refresh(sources: Sources, store: TableStore, run_ts: _dt.datetime, tables: list[str], config: RunConfig = RunConfig()) -> dict[str, bool]:
    """Rebuild the named tables from scratch; returns which requests were refused.

    Protected tables (the ledger) refuse before anything is written; the others
    are rebuilt from their inputs in dependency order.
    """
    refused: dict[str, bool] = {}
    point_rules, tiers = validate_rules(sources.point_rules, sources.credit_tiers)
    for name in RUN_TABLES:
        if name not in tables:
            continue
        try:
            if name in store.protected:
                raise RefreshRefused(f"{name} may not be rebuilt")
            if name == "trials":
                store.replace(name, build_trials(sources, config), REPLACED_KEYS[name])
            elif name == "trial_status":
                store.replace(name, build_trial_status(sources, config, store.read("trials")), REPLACED_KEYS[name])
            elif name == "referrers":
                store.refresh_incremental(name, register_referrers(store.read("trials"), run_ts), INCREMENTAL_KEYS[name])
            elif name == "referrals":
                store.refresh_incremental(name, award_points(store.read("trial_status"), point_rules, run_ts), INCREMENTAL_KEYS[name])
            elif name == "credits":
                candidates = award_credits(store.read("referrers"), store.read("referrals"), tiers, run_ts)
                store.refresh_incremental(name, candidates, INCREMENTAL_KEYS[name])
            refused[name] = False
        except RefreshRefused:
            refused[name] = True
    return refused


def prepare_versions(sources: Sources, store: TableStore, config: RunConfig = RunConfig()) -> DataFrame:
    """Subscription versions written once, for runs that share the same billing tables."""
    return store.replace("subscription_versions", subscription_versions(sources, config))


def prepare_runs(sources: Sources, store: TableStore, config: RunConfig = RunConfig()) -> Sources:
    """Sources for a series of runs over one history, with the costly derived tables written once.

    Order payloads are parsed once into attributed orders that keep their load
    time, so each run only filters them; subscription versions are built once,
    as every run sees the whole billing tables; the rule tables are validated
    once.
    """
    point_rules, tiers = validate_rules(sources.point_rules, sources.credit_tiers)
    attributed = attributed_orders(sources.orders, config.funnel_id, config.shift_hours, extract=config.extract, keep=["loaded_at"])
    return sources.with_(
        point_rules=point_rules,
        credit_tiers=tiers,
        rules_checked=True,
        attributed=store.replace("prepared_attributed_orders", attributed),
        versions=prepare_versions(sources, store, config),
    )


def completed_runs(store: TableStore) -> set[_dt.datetime]:
    """Run times (UTC, naive) of runs that finished, from the run log."""
    log = store.read("run_log")
    if log is None:
        return set()
    done = log.where(F.col("status") == "success").select(F.unix_micros("run_ts").alias("us")).distinct().collect()
    epoch = _dt.datetime(1970, 1, 1)
    return {epoch + _dt.timedelta(microseconds=r.us) for r in done}


def backfill(
    sources: Sources,
    store: TableStore,
    first_day: _dt.date,
    last_day: _dt.date,
    run_hour: int = 5,
    config: RunConfig = RunConfig(),
) -> list[RunReport]:
    """Replay the daily run for each day in order, as the data stood that day.

    Day ``d`` runs at ``d`` + ``run_hour`` seeing orders loaded before ``d`` and
    invoices due before ``d``. State carries from day to day; days already in
    the run log are skipped, so a stopped backfill resumes at the first
    unfinished day.
    """
    done = completed_runs(store)
    prepared = prepare_runs(sources, store, config)
    reports = []
    day = first_day
    while day <= last_day:
        midnight = _dt.datetime.combine(day, _dt.time())
        run_ts = midnight + _dt.timedelta(hours=run_hour)
        if run_ts not in done:
            view = visible_as_of(prepared, orders_loaded_before=midnight, invoices_due_before=midnight)
            reports.append(run_daily(view, store, run_ts, config))
        day += _dt.timedelta(days=1)
    return reports


def output_key_checks(store: TableStore) -> DataFrame:
    """Key checks of the four keyed outputs as stored."""
    return check_output_keys({name: store.read(name) for name, _ in KEYED_OUTPUTS})


@dataclass
class PipelineReport:
    run: RunReport
    delivered: int


def run_pipeline(
    sources: Sources,
    store: TableStore,
    run_ts: _dt.datetime,
    transport,
    config: RunConfig = RunConfig(),
    batch_size: int | None = None,
) -> PipelineReport:
    """The whole daily job: build and check every table, then deliver pending payouts.

    Delivery runs only after a run that was published; one that fails raises first,
    so nothing is sent from a broken table.
    """
    from refpay.operators.payouts import BATCH_AFFILIATES, deliver

    report = run_daily(sources, store, run_ts, config)
    delivered = deliver(store, transport, run_ts, batch_size or BATCH_AFFILIATES)
    return PipelineReport(report, delivered)
