"""Streaming jobs' final state against DuckDB statements over the same tables."""

import pytest

from compare import assert_same
from conftest import data_dir
from refpay.operators.sql import reference_sql
from refpay.streaming import jobs

NAMES = ["stream_first_touch", "stream_funnel_hourly_orders", "stream_order_dedup", "stream_late_orders", "stream_run_health"]


@pytest.mark.parametrize("name", NAMES)
def test_stream_matches_statement(spark, name):
    folder = data_dir("sf0.01")
    assert assert_same(getattr(jobs, name)(spark, folder), reference_sql(name), folder) > 0
