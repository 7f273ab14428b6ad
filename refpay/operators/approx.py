"""Cheap estimates for partner and pricing reports: HyperLogLog++ distinct counts and GK quantiles.

Both are mergeable sketches, so Spark aggregates them partially on the map
side and memory per group stays fixed however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refpay.functions.payload import affiliate_text, mentions_affiliate, referrer_by_position
from refpay.functions.text import non_empty, normalize_email
from refpay.operators.attribution import REWARDED_FUNNEL
from refpay.operators.relational import with_computed

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_buyers(orders: DataFrame, funnel_id: str = REWARDED_FUNNEL, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per local day in the funnel: estimated distinct buyers and exact orders (copies included)."""
    buyer = non_empty(normalize_email(F.col("email")))
    return (
        orders.where(F.col("funnel_id") == F.lit(funnel_id))
        .groupBy(F.to_date("dt").alias("day"))
        .agg(F.approx_count_distinct(buyer, rsd).alias("buyers"), F.count("*").alias("orders"))
    )


def approx_subtotal_quantiles(invoices: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per invoice status: count and estimated 50th, 90th and 99th percentile subtotals."""
    q = F.percentile_approx("subtotal", [0.5, 0.9, 0.99], accuracy)
    return (
        invoices.where(F.col("subtotal").isNotNull())
        .groupBy("status")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select("status", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_referrer_reach(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per affiliate over every funnel: estimated distinct buyers and exact orders (copies once)."""
    raw = F.col("_raw")
    referrer = F.when(mentions_affiliate(raw), referrer_by_position(raw))
    buyer = non_empty(normalize_email(F.col("email")))
    return (
        with_computed(orders, _raw=affiliate_text(F.col("json")))
        .select("id", referrer.alias("referrer_id"), buyer.alias("buyer"))
        .dropDuplicates(["id"])
        .where(F.col("referrer_id").isNotNull())
        .groupBy("referrer_id")
        .agg(F.approx_count_distinct("buyer", rsd).alias("buyers"), F.count("*").alias("orders"))
    )
