"""Spark operators against DuckDB statements over the real tables."""

import os

import pytest

from compare import assert_same
from conftest import data_dir
from refpay.operators.attribution import attribute_trials
from refpay.operators.qualification import qualify_trials
from refpay.operators.sql import reference_sql
from refpay.operators.subscriptions import enrich_subscriptions
from refpay.sources.tables import load_sources

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _folder(name):
    path = data_dir(name) if name != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize("name", FOLDERS)
def test_attribute_trials(spark, name):
    folder = _folder(name)
    src = load_sources(spark, folder)
    assert assert_same(attribute_trials(src.orders), reference_sql("attribute_trials"), folder) > 0
