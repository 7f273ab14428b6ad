"""Tables that take batches of changed rows: repeats, merging into a snapshot, and runs that were stopped."""

import pytest
from pyspark.sql import functions as F

from compare import normalize
from conftest import data_dir
from refpay.operators.subscriptions import state_view, subscription_current_state
from refpay.plans import upserts
from refpay.plans.jobs import merge_days
from refpay.plans.store import TableStore
from refpay.plans.upserts import UpsertTable
from refpay.sources.tables import read_source


def test_latest_batch_counts_and_repeats_change_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "MOST_BATCHES", 2)
    store = TableStore(spark, str(tmp_path))
    table = UpsertTable(store, "t", ["k"])
    assert table.read() is None
    batches = [[("a", 9), (None, 1)], [("a", 2), ("b", 5)], [("b", None)], [("c", 7)]]
    for number, rows in enumerate(batches):
        for _ in range(2):
            table.add(spark.createDataFrame(rows, "k string, v int"), F.lit(number))
        assert store.folders("t") <= 2
    assert {(r["k"], r["v"]) for r in table.read().collect()} == {(None, 1), ("a", 2), ("b", None), ("c", 7)}


class _StopsAfter(TableStore):
    """A store that fails once it has taken some additions."""

    left = 2

    def append(self, name, rows):
        if not self.left:
            raise RuntimeError("stopped")
        self.left -= 1
        super().append(name, rows)


def test_stopped_merge_of_days_goes_on_in_the_same_folder(spark, tmp_path):
    history = read_source(spark, data_dir("sf0.001"), "subscription_history")
    undated = history.limit(3).withColumns({"_synced_at": F.lit(None).cast("timestamp"), "id": F.concat(F.lit("undated-"), "id")})
    history = history.unionByName(undated).checkpoint()
    with pytest.raises(RuntimeError, match="stopped"):
        merge_days(_StopsAfter(spark, str(tmp_path)), history, days_at_once=300)
    store = TableStore(spark, str(tmp_path))
    assert 0 < store.count("subscription_state")
    want = normalize(subscription_current_state(history).select("id", "customer_id", "created", "end_date", "status").collect())
    for _ in range(2):
        assert normalize(state_view(merge_days(store, history, days_at_once=300)).collect()) == want


def test_merge_of_no_changes_is_an_empty_table(spark, tmp_path):
    history = read_source(spark, data_dir("sf0.001"), "subscription_history").limit(0)
    assert merge_days(TableStore(spark, str(tmp_path)), history).count() == 0
