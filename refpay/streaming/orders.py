"""Streaming operators over the checkout order feed and build node results.

No watermark is used: late orders must still count, so the state keeps one
row per key (email, order id, funnel hour, day, run) for as long as the
stream runs. Spark keeps that state in its checkpointed state store, so a
restarted stream continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refpay.functions.payload import payload_subscription_id
from refpay.functions.time import local_hour, local_micros, shift_hours
from refpay.operators.attribution import LOCAL_TO_UTC_HOURS, attributed_orders
from refpay.operators.telemetry import node_counts

MICROS_PER_HOUR = 3_600_000_000


def first_touch_updates(orders: DataFrame) -> DataFrame:
    """Per email, the earliest attributed order seen so far (dt, then id); for update mode.

    The same rule as batch attribution: a late order with an earlier dt
    replaces the winner, repeated copies change nothing.
    """
    att = attributed_orders(orders)
    winner = F.min(F.struct("dt", "id_tracking_order", "referrer_id", payload_subscription_id(F.col("json")).alias("subscription_id"))).alias("w")
    return att.groupBy("email").agg(winner).select(
        "email",
        F.col("w.id_tracking_order").alias("id_tracking_order"),
        F.col("w.dt").alias("dt"),
        F.col("w.referrer_id").alias("referrer_id"),
        F.col("w.subscription_id").alias("subscription_id"),
    )


def funnel_hourly_updates(orders: DataFrame) -> DataFrame:
    """Distinct order ids per funnel and local hour; copies of an id count once."""
    return (
        orders.dropDuplicates(["id"])
        .groupBy("funnel_id", local_hour(F.col("dt")).alias("hour"))
        .agg(F.count("*").alias("orders"))
    )


def late_order_updates(orders: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per local order day: distinct orders, those loaded more than ``late_hours`` after they happened, the largest lag."""
    lag_us = local_micros(F.col("loaded_at")) - local_micros(shift_hours(F.col("dt"), LOCAL_TO_UTC_HOURS))
    return (
        orders.dropDuplicates(["id"])
        .withColumn("_lag", lag_us)
        .groupBy(F.to_date("dt").alias("day"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("_lag") > F.lit(late_hours * MICROS_PER_HOUR)).alias("late"),
            (F.max("_lag") / F.lit(float(MICROS_PER_HOUR))).alias("max_lag_hours"),
        )
    )


def order_dedup(orders: DataFrame) -> DataFrame:
    """Each order id once, from its first arriving row."""
    return orders.dropDuplicates(["id"])


def run_health_updates(nodes: DataFrame) -> DataFrame:
    """Node counts per build run as node results arrive."""
    return node_counts(nodes)
