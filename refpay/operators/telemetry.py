"""Build-run telemetry: per-run summaries, alerts and usage trends.

The scheduler's per-run log and chat alert become tables with one row per
run, so a history of runs can be queried like any other data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refpay.functions.time import round_half_up_tenths, utc_date, utc_month_start

SUCCESS = ["success", "pass"]
WARN = ["warn"]
ERROR = ["error", "fail"]
SKIPPED = ["skipped"]
BYTES_PER_GB = 1_000_000_000
TIME_LIMIT_SECONDS = 300
# Heading of the chat alert of a successful run with warnings or errors.
ALERT_HEADING = "reward build:"
EMPTY_RUN_ERROR = "No results from build run"


def _lines(nodes: DataFrame, statuses: list[str], sep: str) -> Column:
    """Text of one line per matching node in position order; '' when none."""
    line = F.when(
        F.col("status").isin(*statuses),
        F.struct("position", F.concat(F.col("node_name"), F.lit(sep), F.coalesce("message", F.lit("")), F.lit("\n")).alias("t")),
    )
    return F.array_join(F.transform(F.array_sort(F.collect_list(line)), lambda s: s["t"]), "")


def node_counts(nodes: DataFrame) -> DataFrame:
    """Per run: nodes by status class (exact status match) and in total."""
    status = F.col("status")
    return nodes.groupBy("run_id").agg(
        F.count_if(status.isin(*SUCCESS)).alias("num_success"),
        F.count_if(status.isin(*WARN)).alias("num_warn"),
        F.count_if(status.isin(*ERROR)).alias("num_error"),
        F.count_if(status.isin(*SKIPPED)).alias("num_skip"),
        F.count("*").alias("num_total"),
    )


def summarize_runs(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """One summary per build run: counts by class, elapsed time, billed GB, error and warning lists.

    A run is successful (1) only when every node succeeded, so a warning gives
    0 and a run without nodes gives 1. Billed gigabytes round half up to one
    decimal.
    """
    per_run = node_counts(nodes).join(
        nodes.groupBy("run_id").agg(
            F.sum("bytes_billed").alias("_bytes"),
            _lines(nodes, ERROR, " - ").alias("errors"),
            _lines(nodes, WARN, " - ").alias("warnings"),
        ),
        "run_id",
    )
    joined = runs.select("run_id", "elapsed_time").join(per_run, "run_id", "left")
    zero = F.lit(0).cast("long")
    counts = {c: F.coalesce(F.col(c), zero).alias(c) for c in ["num_success", "num_warn", "num_error", "num_skip", "num_total"]}
    return joined.select(
        "run_id",
        F.when(F.coalesce("num_success", zero) == F.coalesce("num_total", zero), 1).otherwise(0).cast("long").alias("is_success"),
        counts["num_success"],
        counts["num_warn"],
        counts["num_error"],
        counts["num_skip"],
        counts["num_total"],
        "elapsed_time",
        round_half_up_tenths(F.coalesce("_bytes", zero), BYTES_PER_GB).alias("gb_processed"),
        F.coalesce("errors", F.lit("")).alias("errors"),
        F.coalesce("warnings", F.lit("")).alias("warnings"),
    )


def run_alerts(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per run, the chat notification or the scheduler error it causes, if any.

    notify: a successful run with error, fail or warn nodes; raise: a failed
    run with such nodes (their lines), or a successful run without any node.
    A failed run without such nodes raises nothing.
    """
    per_run = nodes.groupBy("run_id").agg(
        F.nullif(_lines(nodes, ERROR + WARN, ": "), F.lit("")).alias("message"), F.count("*").alias("_nodes")
    )
    joined = runs.select("run_id", "success").join(per_run, "run_id", "left")
    msg = F.col("message")
    no_nodes = F.coalesce(F.col("_nodes"), F.lit(0)) == 0
    kind = F.when(F.col("success") & msg.isNotNull(), F.lit("notify")).when(~F.col("success") & msg.isNotNull(), F.lit("raise")).when(
        F.col("success") & no_nodes, F.lit("raise")
    )
    text = F.when(F.col("success") & msg.isNotNull(), F.concat(F.lit(ALERT_HEADING + "\n"), msg)).when(
        ~F.col("success") & msg.isNotNull(), msg
    ).when(F.col("success") & no_nodes, F.lit(EMPTY_RUN_ERROR))
    return joined.select("run_id", kind.alias("kind"), text.alias("text")).where(F.col("kind").isNotNull())


def billed_gigabytes_by_day(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per UTC day of run start: runs, billed bytes and gigabytes, failed runs."""
    bytes_per_run = nodes.groupBy("run_id").agg(F.sum("bytes_billed").alias("_bytes"))
    joined = runs.join(bytes_per_run, "run_id", "left")
    return (
        joined.groupBy(utc_date(F.col("started_at")).alias("day"))
        .agg(
            F.count("*").alias("runs"),
            F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("bytes"),
            F.count_if(~F.col("success")).alias("failed_runs"),
        )
        .select("day", "runs", "bytes", round_half_up_tenths(F.col("bytes"), BYTES_PER_GB).alias("gb"), "failed_runs")
    )


def build_duration_trend(runs: DataFrame, limit_seconds: float = TIME_LIMIT_SECONDS) -> DataFrame:
    """Per UTC month of run start: runs, failures, mean and max duration, runs over the time limit."""
    return runs.groupBy(utc_month_start(F.col("started_at")).alias("month")).agg(
        F.count("*").alias("runs"),
        F.count_if(~F.col("success")).alias("failed"),
        F.avg("elapsed_time").alias("avg_elapsed"),
        F.max("elapsed_time").alias("max_elapsed"),
        F.count_if(F.col("elapsed_time") > limit_seconds).alias("over_limit"),
    )


def node_failure_rates(nodes: DataFrame) -> DataFrame:
    """Per node name: runs, failures, warnings, skips, other statuses, failure rate, last failed run."""
    status = F.col("status")
    failed = status.isin(*ERROR)
    known = ERROR + WARN + SKIPPED
    return nodes.groupBy("node_name").agg(
        F.count("*").alias("runs"),
        F.count_if(failed).alias("failures"),
        F.count_if(status.isin(*WARN)).alias("warnings"),
        F.count_if(status.isin(*SKIPPED)).alias("skips"),
        F.count_if(~status.isin(*known)).alias("other"),
        (F.count_if(failed) / F.count("*")).alias("failure_rate"),
        F.max(F.when(failed, F.col("run_id"))).alias("last_failed_run"),
    )
