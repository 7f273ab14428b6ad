"""Results do not depend on the session time zone."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import data_dir
from refpay.plans import jobs


def snapshot(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name) for f in df.schema.fields]
    return Counter(tuple(r) for r in df.select(cols).collect())


@pytest.mark.parametrize("name", ["qualify_trials", "summarize_runs", "billed_gigabytes_by_day", "subscription_current_state", "email_day_key"])
def test_same_result_in_any_session_zone(spark, name):
    folder = data_dir("sf0.001")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = snapshot(getattr(jobs, name)(spark, folder))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = snapshot(getattr(jobs, name)(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other and sum(utc.values()) > 0
