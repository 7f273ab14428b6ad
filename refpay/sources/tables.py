"""Declared source tables and how to read them.

Each source is read with its declared columns only, cast to the declared types,
so Parquet scans prune every other column and a drifting upstream type fails
early instead of changing results.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared columns of every input the reward job reads, in Spark DDL types.
SOURCE_SCHEMAS: dict[str, dict[str, str]] = {
    "tracking_orders": {
        "id": "bigint",
        "email": "string",
        "dt": "timestamp_ntz",
        "funnel_id": "string",
        "json": "string",
        "loaded_at": "timestamp_ntz",
    },
    "billing_customer": {"id": "string", "email": "string", "created": "timestamp"},
    "subscription_history": {
        "id": "string",
        "customer_id": "string",
        "created": "timestamp",
        "cancel_at": "timestamp",
        "canceled_at": "timestamp",
        "status": "string",
        "_synced_at": "timestamp",
    },
    "subscription_item": {
        "id": "string",
        "subscription_id": "string",
        "plan_id": "string",
        "quantity": "bigint",
        "created": "timestamp",
    },
    "invoice": {
        "id": "string",
        "subscription_id": "string",
        "customer_id": "string",
        "status": "string",
        "subtotal": "bigint",
        "currency": "string",
        "due_date": "timestamp",
        "memo": "string",
    },
    "dim_products": {"product": "string", "sub_category": "string", "subscription_type": "string"},
    "point_rules": {"sub_category": "string", "points": "bigint"},
    "credit_tiers": {"level": "bigint", "points": "bigint", "credits": "bigint"},
    "build_runs": {"run_id": "bigint", "started_at": "timestamp", "success": "boolean", "elapsed_time": "double"},
    "run_nodes": {
        "run_id": "bigint",
        "position": "bigint",
        "node_name": "string",
        "status": "string",
        "message": "string",
        "bytes_billed": "bigint",
    },
}


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one declared source from ``folder/name.parquet`` with its declared types."""
    columns = SOURCE_SCHEMAS[name]
    raw = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    present = set(raw.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{name} lacks declared columns {missing}")
    return raw.select([F.col(c).cast(t).alias(c) for c, t in columns.items()])


@dataclass(frozen=True)
class Sources:
    """The inputs of one reward run, as lazy DataFrames."""

    orders: DataFrame
    customers: DataFrame
    history: DataFrame
    items: DataFrame
    invoices: DataFrame
    products: DataFrame
    point_rules: DataFrame
    credit_tiers: DataFrame
    # Derived tables prepared once for several runs (see plans.daily.prepare_runs):
    # attributed orders with their load time, and enriched subscription versions.
    attributed: DataFrame | None = None
    versions: DataFrame | None = None
    # True once the rule tables above have passed validation.
    rules_checked: bool = False

    def with_(self, **changes) -> "Sources":
        """A copy with some tables swapped; new rule tables must be validated again."""
        if ("point_rules" in changes or "credit_tiers" in changes) and "rules_checked" not in changes:
            changes["rules_checked"] = False
        return replace(self, **changes)


def load_sources(spark: SparkSession, folder: str) -> Sources:
    """Lazy handles on every reward input under ``folder``."""

    def read(name: str) -> DataFrame:
        return read_source(spark, folder, name)

    return Sources(
        orders=read("tracking_orders"),
        customers=read("billing_customer"),
        history=read("subscription_history"),
        items=read("subscription_item"),
        invoices=read("invoice"),
        products=read("dim_products"),
        point_rules=read("point_rules"),
        credit_tiers=read("credit_tiers"),
    )


def load_telemetry(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Build runs and their node results."""
    return read_source(spark, folder, "build_runs"), read_source(spark, folder, "run_nodes")
