"""Data-quality checks: key health of outputs and sources, orphaned references, order quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refpay.functions.keys import row_digest
from refpay.functions.payload import has_purchase_object, is_valid_json
from refpay.functions.text import trim_space

# The keyed outputs of a daily run and their key columns.
KEYED_OUTPUTS = [
    ("trial_status", "id_tracking_order"),
    ("referrals", "id_tracking_order"),
    ("credits", "pk"),
    ("referrers", "referrer_id"),
]

# Source tables and the column that should identify their rows.
SOURCE_KEYS = [
    ("tracking_orders", "id"),
    ("billing_customer", "id"),
    ("subscription_history", "id"),
    ("subscription_item", "id"),
    ("invoice", "id"),
    ("dim_products", "product"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_output_keys(tables: dict[str, DataFrame], keyed: list[tuple[str, str]] = KEYED_OUTPUTS) -> DataFrame:
    """Unique and not-NULL checks of each keyed output, planned as one job.

    ``unique`` counts distinct non-NULL key values held by several rows;
    ``not_null`` counts rows with a NULL key.
    """
    spark = next(iter(tables.values())).sparkSession
    # Every table gets a key that no row holds, so that one without rows has zero violations.
    named = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(k).alias("key_column"), F.lit(None).cast("string").alias("k"), F.lit(0).alias("n")) for t, k in keyed])
    keys = [tables[t].select(F.lit(t).alias("table_name"), F.lit(k).alias("key_column"), F.col(k).cast("string").alias("k"), F.lit(1).alias("n")) for t, k in keyed]
    per_key = _union([spark.range(1).select(F.inline(named)), *keys]).groupBy("table_name", "key_column", "k").agg(F.sum("n").alias("n"))
    full = per_key.groupBy("table_name", "key_column").agg(
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("not_null"),
        F.count_if(F.col("k").isNotNull() & (F.col("n") > 1)).cast("long").alias("unique"),
    )
    checks = F.array(
        F.struct(F.lit("unique").alias("check"), F.col("unique").alias("violations")),
        F.struct(F.lit("not_null").alias("check"), F.col("not_null").alias("violations")),
    )
    return full.select("table_name", "key_column", F.inline(checks)).select(
        "table_name", "key_column", "check", "violations", (F.col("violations") == 0).alias("passed")
    )


def source_key_checks(tables: dict[str, DataFrame], keys: list[tuple[str, str]] = SOURCE_KEYS) -> DataFrame:
    """Per source: rows, NULL keys, repeated keys and exact repeated rows."""
    parts = []
    for table, key in keys:
        df = tables[table]
        per_row = df.groupBy(key, row_digest(*df.columns).alias("_row")).agg(F.count("*").alias("n"))
        per_key = per_row.groupBy(key).agg(F.sum("n").alias("n"), F.count("*").alias("versions"))
        stats = per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
            F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("repeated_keys"),
            F.coalesce(F.sum("versions"), F.lit(0)).alias("distinct_rows"),
        )
        parts.append(
            stats.select(
                F.lit(table).alias("table_name"),
                F.lit(key).alias("key_column"),
                F.col("rows").cast("long").alias("rows"),
                F.col("null_keys").cast("long").alias("null_keys"),
                F.col("repeated_keys").cast("long").alias("repeated_keys"),
                (F.col("rows") - F.col("distinct_rows")).cast("long").alias("exact_repeats"),
            )
        )
    return _union(parts)


def orphan_references(history: DataFrame, items: DataFrame, customers: DataFrame, invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Counts of references that point nowhere and so drop or blank rewards."""

    def missing(name: str, refs: DataFrame, targets: DataFrame) -> DataFrame:
        ref_col, tgt_col = refs.columns[0], targets.columns[0]
        t = targets.select(F.col(tgt_col).alias("_t")).distinct()
        absent = refs.distinct().join(t, F.col(ref_col) == F.col("_t"), "left_anti")
        return absent.agg(F.count("*").cast("long").alias("missing")).select(F.lit(name).alias("check_name"), "missing")

    return _union(
        [
            missing("history_customer", history.select("customer_id"), customers.select("id")),
            missing("item_plan", items.select("plan_id"), products.select("product")),
            missing(
                "invoice_subscription",
                invoices.where(F.col("subscription_id").isNotNull()).select("subscription_id"),
                history.select("id"),
            ),
            missing("subscription_without_item", history.select("id"), items.select("subscription_id")),
        ]
    )


def quarantine_orders(orders: DataFrame) -> DataFrame:
    """Distinct order rows the reward job cannot use, whole, with the first failed check as ``reason``.

    Checks in order: bad_json (NULL or unparsable payload), no_purchase
    (``purchase`` absent or not an object), missing_email (NULL or blank),
    duplicate_id (another, different row has the same id). Exact copies are
    not a failure. Rows are judged by digest, and only then fetched.
    """
    digest = row_digest(*orders.columns).alias("_row")
    email = trim_space(F.col("email"))
    own = (
        F.when(~F.coalesce(is_valid_json(F.col("json")), F.lit(False)), F.lit("bad_json"))
        .when(~has_purchase_object(F.col("json")), F.lit("no_purchase"))
        .when(F.col("email").isNull() | (email == ""), F.lit("missing_email"))
    )
    versions = F.count("*").over(Window.partitionBy("id"))
    judged = orders.select("id", digest, own.alias("_own")).distinct().withColumn("_versions", versions)
    reason = F.coalesce("_own", F.when(F.col("_versions") > 1, F.lit("duplicate_id")))
    failed = judged.select("_row", reason.alias("reason")).where(F.col("reason").isNotNull())
    return orders.select("*", digest).join(failed, "_row").dropDuplicates(["_row"]).drop("_row")
