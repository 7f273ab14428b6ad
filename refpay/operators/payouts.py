"""Payouts: undelivered ledger rows, their request bodies, batches and delivery.

Delivery is at least once: a crash between a send and its acknowledgement
sends again. Batches are therefore stored, with ids derived from their ledger
keys, *before* anything is sent, every resend of a batch is identical, and
the id travels with the request so the receiver can drop repeats.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refpay.functions.time import utc_instant
from refpay.session import checkpoint_root

CREDIT_SCALE = 100
BATCH_AFFILIATES = 500
PAYOUT_FIELDS = ["affiliate_code", "credits", "points", "cumulative_points"]


def pending_rows(ledger: DataFrame, applied: DataFrame | None) -> DataFrame:
    """Ledger rows whose key has not been acknowledged."""
    return ledger if applied is None else ledger.join(applied.select("pk"), "pk", "left_anti")


def pending_payouts(
    ledger: DataFrame, applied: DataFrame | None = None, scale: int = CREDIT_SCALE, by: list[str] | None = None
) -> DataFrame:
    """One payout per affiliate (and per ``by`` columns) over its undelivered ledger rows.

    credits = sum of ``scale`` x credits and points = sum of points, NULL
    counted as 0; cumulative_points = the largest new points total. Rows
    without an affiliate are never paid.
    """
    rows = pending_rows(ledger, applied).where(F.col("referrer_id").isNotNull())
    return rows.groupBy(*(by or []), F.col("referrer_id").alias("affiliate_code")).agg(
        F.coalesce(F.sum(F.col("credits") * F.lit(scale)), F.lit(0)).cast("long").alias("credits"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("points"),
        F.max("points_agg_new").cast("long").alias("cumulative_points"),
    )


def _records_json(payouts: DataFrame, group: list[str]) -> DataFrame:
    record = F.struct(*PAYOUT_FIELDS)
    grouped = payouts.groupBy(*group) if group else payouts.groupBy()
    body = F.to_json(F.struct(F.col("records").alias("payload")), {"ignoreNullFields": "false"})
    return (
        grouped.agg(F.array_sort(F.collect_list(record)).alias("records"))
        .where(F.size("records") > 0)
        .select(*group, body.alias("body"))
    )


def payout_payload(payouts: DataFrame) -> DataFrame:
    """The single request body ``{"payload": [...]}``, records ordered by affiliate_code.

    No row when nothing is pending. The body holds every pending affiliate,
    so its size grows with one day's payouts; ``payout_batches`` bounds it.
    """
    return _records_json(payouts, [])


def dense_rank(df: DataFrame, col: str) -> DataFrame:
    """0-based dense rank of the distinct values of ``col``, computed without a single-task sort.

    Values are range-partitioned and materialised with their partition id
    (a reliable checkpoint, so recomputation cannot move them); each partition
    ranks locally and adds the sizes of the partitions before it, a table with
    one row per partition.
    """
    checkpoint_root(df.sparkSession)
    values = df.select(col).distinct().repartitionByRange(col).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = values.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(col)) - 1)
    sizes = values.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    return local.join(F.broadcast(offsets), "_part").select(col, (F.col("_offset") + F.col("_local")).alias("rank"))


def payout_batches(pending: DataFrame, batch_size: int = BATCH_AFFILIATES) -> DataFrame:
    """Assign each pending ledger row (pk, affiliate_code) to a batch of at most ``batch_size`` affiliates.

    Affiliates are packed in code order, so there are ceil(affiliates /
    batch_size) batches; an affiliate's rows share one batch. batch_id is a
    digest of the batch's sorted ledger keys only.
    """
    ranks = dense_rank(pending, "affiliate_code").select("affiliate_code", F.floor(F.col("rank") / batch_size).alias("_batch"))
    rows = pending.select("pk", "affiliate_code").join(ranks, "affiliate_code")
    ids = rows.groupBy("_batch").agg(F.sha2(F.concat_ws(",", F.array_sort(F.collect_list("pk"))), 256).alias("batch_id"))
    return rows.join(ids, "_batch").select("pk", "affiliate_code", "batch_id")


def batch_bodies(batches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Request body per batch, from the batch's ledger rows."""
    rows = batches.select("pk", "batch_id").join(ledger, "pk")
    return _records_json(pending_payouts(rows, None, by=["batch_id"]), ["batch_id"])


Transport = Callable[[str, str], int]


def send_batches(bodies: DataFrame, transport: Transport) -> DataFrame:
    """Send each (batch_id, body) through ``transport`` on the executors; returns the status per batch and the body's digest.

    ``transport(batch_id, body)`` returns an HTTP-like status; only 200
    acknowledges. It must be picklable, as it runs inside Python workers.
    """

    def send(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            statuses = [int(transport(b, body)) for b, body in zip(part["batch_id"], part["body"])]
            digests = [hashlib.sha256(body.encode()).hexdigest() for body in part["body"]]
            yield pd.DataFrame({"batch_id": part["batch_id"], "status": statuses, "body_sha256": digests})

    return bodies.mapInPandas(send, "batch_id string, status int, body_sha256 string")


class DeliveryError(RuntimeError):
    """Some batches were not acknowledged."""


def store_batches(store, batch_size: int = BATCH_AFFILIATES) -> None:
    """Put the ledger rows that are in no batch yet into new stored batches."""
    ledger, stored = store.read("ledger"), store.read("payout_batches")
    if ledger is None:
        return
    rows = pending_rows(ledger, store.read("applied")).select("pk", F.col("referrer_id").alias("affiliate_code"))
    fresh = (rows if stored is None else rows.join(stored.select("pk"), "pk", "left_anti")).checkpoint()
    if not fresh.isEmpty():
        store.append("payout_batches", payout_batches(fresh, batch_size))


def send_stored(store, transport: Transport, run_ts: _dt.datetime) -> int:
    """Send every stored batch that is not acknowledged; see ``deliver``."""
    ledger, stored = store.read("ledger"), store.read("payout_batches")
    if ledger is None or stored is None:
        return 0
    unsent = stored.join(pending_rows(ledger, store.read("applied")).select("pk"), "pk", "left_semi")
    if unsent.isEmpty():
        return 0
    attempt = uuid.uuid4().hex
    # Writing the log is what sends, so every answer is stored before anything depends on it.
    sent = send_batches(batch_bodies(unsent, ledger), transport)
    store.append("payout_sends", sent.select(F.lit(attempt).alias("attempt"), "*", utc_instant(run_ts).alias("sent_at")))
    results = store.read("payout_sends").where(F.col("attempt") == attempt)
    accepted, failed = (results.where(c).select("batch_id") for c in ("status = 200", "status != 200"))
    before = store.count("applied")
    if not accepted.isEmpty():
        store.append("applied", unsent.join(accepted, "batch_id", "left_semi").select("pk", utc_instant(run_ts).alias("row_load_date_time")))
    failed = failed.count()
    if failed:
        raise DeliveryError(f"{failed} payout batches were not acknowledged")
    return store.count("applied") - before


def deliver(store, transport: Transport, run_ts: _dt.datetime, batch_size: int = BATCH_AFFILIATES) -> int:
    """Deliver pending payouts in stored batches and record acknowledged ledger keys.

    Batches still unacknowledged from an earlier attempt are resent unchanged;
    new pending rows form new batches, stored before sending. Every attempt is
    logged in ``payout_sends`` with the answer and a digest of the body. Successful
    batches are acknowledged even when others fail, then the failure is
    raised. Returns the number of ledger keys acknowledged.
    """
    store_batches(store, batch_size)
    return send_stored(store, transport, run_ts)


def delivery_report(store) -> DataFrame:
    """Per ledger row in a batch: how often the batch was sent, in how many different bodies, and the body's figures for the affiliate."""
    ledger, batches = store.read("ledger"), store.read("payout_batches")
    sends = store.read("payout_sends").groupBy("batch_id").agg(F.count("*").alias("sends"), F.count_distinct("body_sha256").alias("bodies"))
    figures = pending_payouts(ledger.join(batches.select("pk", "batch_id"), "pk"), by=["batch_id"])
    figures = figures.select("batch_id", "affiliate_code", F.col("credits").alias("credits_sent"), F.col("points").alias("points_sent"))
    return batches.join(sends, "batch_id").join(figures, ["batch_id", "affiliate_code"]).drop("affiliate_code")
