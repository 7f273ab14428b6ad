"""Streaming jobs: read a source table as a stream, keep state, write a restartable sink.

Each job processes everything available (``availableNow``) and returns the
sink's current contents; run on a schedule or with a continuous trigger, the
same query keeps the sink up to date. Checkpoints and sinks live under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refpay.plans.store import TableStore
from refpay.plans.upserts import UpsertTable
from refpay.session import scratch_store_path
from refpay.sources.tables import SOURCE_SCHEMAS
from refpay.streaming import orders as so
from refpay.streaming.sinks import run_to_end, upsert_writer


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The source table ``folder/name.parquet``, a file or a folder of files, as a stream with its declared schema."""
    ddl = ", ".join(f"`{c}` {t}" for c, t in SOURCE_SCHEMAS[name].items())
    reader = spark.readStream.schema(ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a single file only by a pattern; this one matches just the table's own name.
    return reader.parquet(f"{folder}/{name}.parque[t]")


def upsert_stream(updates: DataFrame, root: str, key: list[str]) -> DataFrame:
    """Run an update-mode aggregate into a table under ``root`` and return its current rows.

    A later call with the same ``root`` goes on where this one ended.
    """
    spark = updates.sparkSession
    table = UpsertTable(TableStore(spark, f"{root}/tables"), "current", key)
    run_to_end(updates.writeStream.outputMode("update").foreachBatch(upsert_writer(table)), f"{root}/checkpoint")
    current = table.read()
    return spark.createDataFrame([], updates.schema) if current is None else current


def first_touch_stream(orders: DataFrame, root: str) -> DataFrame:
    return upsert_stream(so.first_touch_updates(orders), root, ["email"])


def stream_first_touch(spark: SparkSession, folder: str) -> DataFrame:
    """First-touch attribution maintained from the order stream."""
    return first_touch_stream(read_stream(spark, folder, "tracking_orders"), scratch_store_path(spark, "stream-first-touch"))


def stream_funnel_hourly_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders per funnel and local hour from the order stream."""
    updates = so.funnel_hourly_updates(read_stream(spark, folder, "tracking_orders"))
    return upsert_stream(updates, scratch_store_path(spark, "stream-funnel-hourly"), ["funnel_id", "hour"])


def stream_late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Late-arriving orders per local day from the order stream."""
    updates = so.late_order_updates(read_stream(spark, folder, "tracking_orders"))
    return upsert_stream(updates, scratch_store_path(spark, "stream-late"), ["day"])


def stream_run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Node counts per build run from the node result stream."""
    updates = so.run_health_updates(read_stream(spark, folder, "run_nodes"))
    return upsert_stream(updates, scratch_store_path(spark, "stream-run-health"), ["run_id"])


def dedup_stream(orders: DataFrame, root: str) -> DataFrame:
    """Append each order id once to a Parquet table; the file sink's log makes it exactly once."""
    out, checkpoint = f"{root}/orders", f"{root}/checkpoint"
    writer = so.order_dedup(orders).writeStream.outputMode("append").format("parquet").option("path", out)
    run_to_end(writer, checkpoint)
    return orders.sparkSession.read.parquet(out)


def stream_order_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The order feed delivered to the warehouse table once per id."""
    return dedup_stream(read_stream(spark, folder, "tracking_orders"), scratch_store_path(spark, "stream-dedup"))
