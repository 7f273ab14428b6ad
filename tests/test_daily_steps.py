"""What a daily run's steps cost: jobs started, columns shuffled, files written. Rows are made up for the tests."""

import re
import uuid

import pyarrow.parquet as pq

from refpay.operators.qualification import qualify_trials
from refpay.plans.daily import RunConfig, build_trials, subscription_versions
from refpay.plans.store import TableStore
from test_backfill import world


def test_reading_a_table_written_before_starts_no_job(spark, tmp_path):
    store, group = TableStore(spark, str(tmp_path)), uuid.uuid4().hex
    with store.transaction():
        store.replace("numbers", spark.range(3), ["id"])
        spark.sparkContext.setJobGroup(group, "reading")
        rows = store.read("numbers")
        assert list(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) == []
        assert rows.count() == 3
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_qualification_shuffles_payloads_once(spark):
    src = world(spark)
    trials = build_trials(src, RunConfig()).localCheckpoint()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        status = qualify_trials(trials, subscription_versions(src), src.invoices)
        plan = status._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert len(shuffled) > 3 and sum("json#" in columns for columns in shuffled) == 1


def test_stored_tables_are_compressed_well(spark, tmp_path):
    TableStore(spark, str(tmp_path)).replace("numbers", spark.range(3).coalesce(1))
    (file,) = tmp_path.glob("numbers/*/part-*.parquet")
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
