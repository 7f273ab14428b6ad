"""Pending payouts, request bodies, batches and delivery. Ledger rows and the transport are made up for the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from refpay.operators.payouts import DeliveryError, deliver, payout_batches, payout_payload, pending_payouts
from refpay.plans.store import TableStore

LEDGER_DDL = "pk string, referrer_id string, credits_agg_new bigint, credits_agg_old bigint, credits bigint, points_agg_new bigint, points_agg_old bigint, points bigint, row_load_date_time timestamp"


def ledger(spark, rows):
    when = dt.datetime(2024, 1, 1, 5, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(pk, ref, None, None, c, p_new, None, p, when) for pk, ref, c, p_new, p in rows], LEDGER_DDL)


def test_pending_payouts_collapse_and_nulls(spark):
    rows = [("k1", "A", 100, 1000, 1000), ("k2", "A", 300, 4000, 3000), ("k3", "B", None, None, None), ("k4", None, 5, 5, 5)]
    applied = spark.createDataFrame([("k1",)], "pk string")
    got = {r.affiliate_code: tuple(r)[1:] for r in pending_payouts(ledger(spark, rows), applied).collect()}
    assert got == {"A": (30000, 3000, 4000), "B": (0, 0, None)}


def test_payload_is_sorted_and_keeps_nulls(spark):
    rows = [("k2", "b", None, None, None), ("k1", "B", 1, 2, 2), ("k3", "a", 999999999999, 10, 10)]
    body = json.loads(payout_payload(pending_payouts(ledger(spark, rows))).first().body)
    assert [r["affiliate_code"] for r in body["payload"]] == ["B", "a", "b"]
    assert body["payload"][1]["credits"] == 99999999999900
    assert body["payload"][2] == {"affiliate_code": "b", "credits": 0, "points": 0, "cumulative_points": None}
    assert payout_payload(pending_payouts(ledger(spark, rows).limit(0))).count() == 0


def test_batches_are_bounded_complete_and_stable(spark):
    pending = spark.createDataFrame([(f"k{i}", f"aff{i % 5}") for i in range(12)], "pk string, affiliate_code string")
    first = payout_batches(pending, batch_size=2).collect()
    again = payout_batches(pending.repartition(3), batch_size=2).collect()
    assert sorted(first) == sorted(again)
    assert len(first) == 12
    per_batch = {}
    for r in first:
        per_batch.setdefault(r.batch_id, set()).add(r.affiliate_code)
    assert len(per_batch) == 3 and all(len(v) <= 2 for v in per_batch.values())
    homes = {}
    for r in first:
        homes.setdefault(r.affiliate_code, set()).add(r.batch_id)
    assert all(len(v) == 1 for v in homes.values())


class FolderTransport:
    """A fake rewards API for tests: records each request body in a folder and answers with a fixed status."""

    def __init__(self, folder: str, status: int):
        self.folder, self.status = folder, status

    def __call__(self, batch_id: str, body: str) -> int:
        os.makedirs(self.folder, exist_ok=True)
        with open(os.path.join(self.folder, f"{batch_id}.{len(os.listdir(self.folder))}.json"), "w") as fh:
            fh.write(body)
        return self.status


def test_deliver_acknowledges_only_after_success_and_resends_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    rows = [(f"k{i}", f"aff{i % 3}", 100, 1000 * (i + 1), 1000) for i in range(6)]
    store.append("ledger", ledger(spark, rows))
    sent = str(tmp_path / "sent")
    with pytest.raises(DeliveryError):
        deliver(store, FolderTransport(sent, 500), dt.datetime(2024, 1, 1, 6), batch_size=2)
    assert store.read("applied") is None
    first_bodies = sorted(open(os.path.join(sent, f)).read() for f in os.listdir(sent))
    assert deliver(store, FolderTransport(sent, 200), dt.datetime(2024, 1, 1, 7), batch_size=2) == 6
    all_bodies = sorted(open(os.path.join(sent, f)).read() for f in os.listdir(sent))
    assert sorted(set(all_bodies)) == sorted(set(first_bodies))
    assert store.read("applied").count() == 6
    assert deliver(store, FolderTransport(sent, 200), dt.datetime(2024, 1, 1, 8), batch_size=2) == 0
    assert store.read("payout_batches").select(F.countDistinct("batch_id")).first()[0] == 2
