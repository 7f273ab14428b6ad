"""Billing-side views: current plan lines, eligible products, enriched subscription versions."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refpay.functions.keys import surrogate_key
from refpay.functions.text import normalize_email
from refpay.functions.time import OPEN_END_DATE, utc_date, utc_instant

REWARDED_TYPE = "subscription"
# Subscriptions still running at this instant count as open.
DEFAULT_STATE_AS_OF = _dt.datetime(2025, 7, 1)


def latest_items(items: DataFrame) -> DataFrame:
    """Each subscription's current plan line: latest created, then highest plan_id, then highest id.

    A max over a struct aggregates partially on the map side.
    """
    best = F.max(F.struct("created", "plan_id", "id")).alias("b")
    return items.groupBy("subscription_id").agg(best).select(
        "subscription_id", F.col("b.id").alias("id"), F.col("b.plan_id").alias("plan_id"), F.col("b.created").alias("created")
    )


def eligible_products(products: DataFrame, product_type: str | None = REWARDED_TYPE) -> DataFrame:
    """Distinct (product, sub_category) of rewardable products.

    ``subscription_type`` must equal ``product_type`` exactly (case and spaces
    matter); ``None`` keeps every product, as a development copy of the
    dimension does.
    """
    rows = products if product_type is None else products.where(F.col("subscription_type") == F.lit(product_type))
    return rows.select("product", "sub_category").distinct()


def product_categories(products: DataFrame, product_type: str | None = REWARDED_TYPE) -> DataFrame:
    """One row per eligible product with its category, so duplicate dimension rows never multiply."""
    return eligible_products(products, product_type).groupBy("product").agg(F.max("sub_category").alias("sub_category"))


def enrich_subscriptions(
    history: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    product_type: str | None = REWARDED_TYPE,
    normalize: Callable[[Column], Column] = normalize_email,
) -> DataFrame:
    """Every subscription version with its latest plan line, buyer email, category, end and match key.

    Versions of subscriptions without any item drop out; a missing customer or
    product leaves NULLs. History rows are not deduplicated: each captured
    version competes in matching and counts in the recency test.
    """
    current = latest_items(items).select(F.col("subscription_id").alias("_sid"), F.col("plan_id").alias("product"))
    people = customers.select(F.col("id").alias("_cid"), normalize(F.col("email")).alias("email"))
    dims = product_categories(products, product_type).select(
        F.col("product").alias("_pid"), "sub_category"
    )
    joined = (
        history.join(current, history["id"] == current["_sid"], "inner")
        .join(people, history["customer_id"] == people["_cid"], "left")
        .join(dims, F.col("product") == dims["_pid"], "left")
    )
    return joined.select(
        F.col("id").alias("subscription_id_mm"),
        "customer_id",
        "created",
        F.coalesce("cancel_at", "canceled_at").alias("cancel_date"),
        "email",
        surrogate_key(F.col("email"), utc_date(F.col("created"))).alias("uq_email_created"),
        "product",
        "sub_category",
        F.col("_pid").isNotNull().alias("is_good_subscription"),
    )


def end_sort_key(cancel_date: Column) -> Column:
    """End of a version for ordering: open versions end last."""
    return F.coalesce(cancel_date, utc_instant(_dt.datetime.combine(OPEN_END_DATE, _dt.time())))


def subscription_current_state(history: DataFrame, as_of: _dt.datetime = DEFAULT_STATE_AS_OF) -> DataFrame:
    """Latest captured state of each subscription, with its effective end.

    The latest ``_synced_at`` wins; among different versions captured at the
    same time, one with a scheduled end, then the latest ``cancel_at``, then
    the latest ``canceled_at``.
    """
    version = F.struct(
        "_synced_at",
        F.col("cancel_at").isNotNull().alias("has_cancel_at"),
        "cancel_at",
        "canceled_at",
        "customer_id",
        "created",
        "status",
    )
    everything = F.struct(*history.columns)
    state = history.groupBy("id").agg(F.max(version).alias("v"), F.count_distinct(everything).alias("n_versions"))
    end_date = F.coalesce("v.cancel_at", "v.canceled_at")
    return state.select(
        "id",
        F.col("v.customer_id").alias("customer_id"),
        F.col("v.created").alias("created"),
        end_date.alias("end_date"),
        F.col("v.status").alias("status"),
        (end_date.isNull() | (end_date > utc_instant(as_of))).alias("is_open"),
        "n_versions",
    )


def tied_latest_items(items: DataFrame) -> DataFrame:
    """Subscriptions whose latest plan lines tie on creation time.

    Items are first counted per (subscription, created), then the latest
    creation time per subscription is kept: two partial aggregations, so a
    subscription with very many items never gathers them in one task.
    """
    per_time = items.groupBy("subscription_id", "created").agg(
        F.count("*").alias("tied"),
        F.count_distinct("plan_id").alias("plans"),
        F.max("plan_id").alias("chosen_plan"),
    )
    latest = per_time.groupBy("subscription_id").agg(F.max(F.struct("created", "tied", "plans", "chosen_plan")).alias("l"))
    return latest.where(F.col("l.tied") >= 2).select(
        "subscription_id", F.col("l.tied").alias("tied"), F.col("l.plans").alias("plans"), F.col("l.chosen_plan").alias("chosen_plan")
    )


def subscription_plan_changes(items: DataFrame, products: DataFrame) -> DataFrame:
    """Subscriptions that changed plan, their first and current plan and the current category."""
    per_sub = (
        items.groupBy("subscription_id")
        .agg(
            F.count_distinct("plan_id").alias("plans"),
            F.min(F.struct("created", "plan_id")).alias("first"),
            F.max(F.struct("created", "plan_id", "id")).alias("last"),
        )
        .where(F.col("plans") >= 2)
    )
    dims = product_categories(products)
    return per_sub.join(dims, F.col("last.plan_id") == dims["product"], "left").select(
        "subscription_id",
        "plans",
        F.col("first.plan_id").alias("first_plan"),
        F.col("last.plan_id").alias("last_plan"),
        F.col("sub_category").alias("last_category"),
    )


STATE_COLUMNS = ["id", "customer_id", "created", "cancel_at", "canceled_at", "status", "_synced_at"]


def _version(df: DataFrame) -> Column:
    return F.struct(
        "_synced_at",
        F.col("cancel_at").isNotNull().alias("has_cancel_at"),
        "cancel_at",
        "canceled_at",
        "customer_id",
        "created",
        "status",
    )


def merge_subscription_changes(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Upsert captured history rows into a current-state table keyed by id.

    A row replaces the stored one when captured later, or at the same time
    with the tie rules of ``subscription_current_state``; exact repeats change
    nothing and unseen ids are inserted. The merge keeps the greatest version
    per id, so it is associative and idempotent: merging a batch twice, or
    several days at once, gives the same table as merging day by day.
    """
    rows = changes.select("id", _version(changes).alias("v"))
    if state is not None:
        rows = state.select("id", _version(state).alias("v")).unionByName(rows)
    merged = rows.groupBy("id").agg(F.max("v").alias("v"))
    return merged.select("id", *[F.col(f"v.{c}").alias(c) for c in STATE_COLUMNS if c != "id"])


def merge_order(changes: DataFrame) -> DataFrame:
    """Captured changes with their columns in the order in which versions of a subscription are compared."""
    return changes.select("id", _version(changes).alias("v")).select("id", "v.*")


def state_view(state: DataFrame) -> DataFrame:
    """The current-state table as reported: id, customer_id, created, end_date, status."""
    return state.select("id", "customer_id", "created", F.coalesce("cancel_at", "canceled_at").alias("end_date"), "status")
