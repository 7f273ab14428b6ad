"""Streaming jobs agree with their batch versions across micro-batches and restarts."""

import os

from pyspark.sql import functions as F

from compare import normalize
from conftest import data_dir
from refpay.operators.attribution import attribute_trials
from refpay.sources.tables import read_source
from refpay.streaming.jobs import dedup_stream, first_touch_stream, read_stream, stream_order_dedup
from refpay.streaming.orders import funnel_hourly_updates
from refpay.streaming.jobs import upsert_stream

ORDER_DDL = "id bigint, email string, dt timestamp_ntz, funnel_id string, json string, loaded_at timestamp_ntz"


def split_into_files(spark, tmp_path, parts=4):
    """Copies of the order table cut into files by id range, to arrive as several micro-batches."""
    orders = read_source(spark, data_dir("sf0.001"), "tracking_orders")
    bounds = orders.approxQuantile("id", [i / parts for i in range(1, parts)], 0.0)
    pieces, lo = [], None
    for hi in bounds + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("id") > lo)
        if hi is not None:
            cond = cond & (F.col("id") <= hi)
        pieces.append(orders.where(cond))
        lo = hi
    folders = []
    for i, piece in enumerate(pieces):
        path = str(tmp_path / f"part{i}")
        piece.orderBy("loaded_at").coalesce(1).write.parquet(path)
        folders.append(path)
    return orders, folders


def stream_of(spark, folder):
    return spark.readStream.schema(ORDER_DDL).option("maxFilesPerTrigger", 1).parquet(folder)


def test_first_touch_stream_survives_restart(spark, tmp_path):
    orders, folders = split_into_files(spark, tmp_path)
    feed = tmp_path / "feed"
    os.makedirs(feed)
    root = str(tmp_path / "state")
    for i, folder in enumerate(folders):
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f), feed / f"{i}-{f}")
        if i in (1, len(folders) - 1):
            result = first_touch_stream(stream_of(spark, str(feed)), root)
    want = attribute_trials(orders).select("email", "id_tracking_order", "dt", "referrer_id", "subscription_id")
    assert normalize(result.collect()) == normalize(want.collect())


def test_dedup_and_hourly_counts(spark, tmp_path):
    orders, folders = split_into_files(spark, tmp_path, parts=2)
    feed = tmp_path / "feed"
    os.makedirs(feed)
    for i, folder in enumerate(folders):
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f), feed / f"{i}-{f}")
    deduped = dedup_stream(stream_of(spark, str(feed)), str(tmp_path / "dedup"))
    assert deduped.count() == orders.select("id").distinct().count()
    hourly = upsert_stream(funnel_hourly_updates(stream_of(spark, str(feed))), str(tmp_path / "hourly"), ["funnel_id", "hour"])
    want = orders.dropDuplicates(["id"]).groupBy("funnel_id", F.date_trunc("hour", "dt").alias("hour")).count()
    assert normalize(hourly.collect()) == normalize(want.collect())


def test_late_orders_and_run_health_match_batch(spark, tmp_path):
    from refpay.operators.telemetry import node_counts
    from refpay.streaming.orders import late_order_updates, run_health_updates

    orders, folders = split_into_files(spark, tmp_path, parts=3)
    feed = tmp_path / "feed"
    os.makedirs(feed)
    for i, folder in enumerate(folders):
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f), feed / f"{i}-{f}")
    late = upsert_stream(late_order_updates(stream_of(spark, str(feed))), str(tmp_path / "late"), ["day"])
    assert normalize(late.collect()) == normalize(late_order_updates(orders).collect())

    nodes = read_source(spark, data_dir("sf0.001"), "run_nodes")
    node_dir = str(tmp_path / "nodes")
    nodes.repartition(3).write.parquet(node_dir)
    ddl = "run_id bigint, position bigint, node_name string, status string, message string, bytes_billed bigint"
    stream = spark.readStream.schema(ddl).option("maxFilesPerTrigger", 1).parquet(node_dir)
    health = upsert_stream(run_health_updates(stream), str(tmp_path / "health"), ["run_id"])
    assert normalize(health.collect()) == normalize(node_counts(nodes).collect())


def test_streams_read_tables_of_one_file_or_many(spark, tmp_path):
    # Orders made up for the test; each comes twice.
    orders = spark.sql("select cast(id % 50 as bigint) as id, 'a@example.com' as email, timestamp_ntz'2024-06-01' as dt, '4417' as funnel_id, '[]' as json, timestamp_ntz'2024-06-02' as loaded_at from range(100)")
    orders.repartition(3).write.parquet(str(tmp_path / "many" / "tracking_orders.parquet"))
    os.makedirs(tmp_path / "one")
    orders.coalesce(1).write.parquet(str(tmp_path / "written"))
    (part,) = (tmp_path / "written").glob("part-*.parquet")
    os.link(part, tmp_path / "one" / "tracking_orders.parquet")
    for folder in ("many", "one"):
        assert sorted(r.id for r in stream_order_dedup(spark, str(tmp_path / folder)).collect()) == list(range(50))
        hourly = upsert_stream(funnel_hourly_updates(read_stream(spark, str(tmp_path / folder), "tracking_orders")), str(tmp_path / f"{folder}-hourly"), ["funnel_id", "hour"])
        assert [r.orders for r in hourly.collect()] == [50]
