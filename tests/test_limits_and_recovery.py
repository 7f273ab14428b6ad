"""Chains, rule tables and stops that earlier limits did not allow; all rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from refpay.functions.payload import affiliate_text, has_purchase_object, is_valid_json
from refpay.functions.time import local_hour, round_half_up_tenths
from refpay.operators.components import connected_components
from refpay.plans.daily import RUN_TABLES, RunTimeError, completed_runs, run_daily, visible_as_of
from refpay.plans.store import KeyCheckError, TableStore
from refpay.session import scratch_store_path
from refpay.sources.rules import RuleError, read_rule_files, validate_rules
from refpay.sources.tables import load_sources


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(150).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst")).union(spark.createDataFrame([(900, 901), (901, 900), (7, 7), (None, 3)], "src long, dst long"))
    found = {r["v"]: r["label"] for r in connected_components(edges).collect()}
    assert found == {**{v: 0 for v in range(151)}, 900: 900, 901: 900}


def test_tenths_are_exact_below_a_half(spark):
    rows = spark.createDataFrame([(n,) for n in (49_999_960, 49_999_999, 50_000_000, 1_249_999_990)], "n long")
    got = [r[0] for r in rows.select(round_half_up_tenths(F.col("n"), 1_000_000_000)).collect()]
    assert got == [0.0, 0.0, 0.1, 1.2]


def test_large_rule_tables_are_accepted(spark):
    points = spark.range(10_001).select(F.concat(F.lit("category "), "id").alias("sub_category"), F.col("id").alias("points"))
    tiers = spark.createDataFrame([(1, 5, 10)], "level long, points long, credits long")
    assert validate_rules(points, tiers)[0].count() == 10_001


def test_payload_must_be_one_json_value(spark):
    good = '{"purchase": {"contact": {"cart_affiliate_id": "a"}}}'
    texts = [good, '{"x": 1, "x": 2, ' + good[1:], good + " rest", good + ', {"x": 1}', good[:-4], "null", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").orderBy("k")
    got = rows.select(is_valid_json(F.col("t")), affiliate_text(F.col("t")), has_purchase_object(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(True, "a", True), (True, "a", True), *[(False, None, False)] * 3, (True, None, False), (None, None, False)]


def test_local_hour_keeps_the_zone_less_type(spark):
    row = spark.sql("select timestamp_ntz'2024-03-10 02:59:59.9' as a, timestamp_ntz'1969-12-31 23:10:00' as b").select(local_hour(F.col("a")).alias("a"), local_hour(F.col("b")).alias("b"))
    assert row.dtypes == [("a", "timestamp_ntz"), ("b", "timestamp_ntz")]
    assert tuple(row.first()) == (dt.datetime(2024, 3, 10, 2), dt.datetime(1969, 12, 31, 23))


def test_rules_from_files(spark, tmp_path):
    (tmp_path / "p.csv").write_bytes('sub_category,points\n" Core, ""Ä"" ",5\nB,9223372036854775807\n'.encode())
    (tmp_path / "t.csv").write_bytes(b"level,points,credits\r\n1,5,999999999999\r\n2,7,1\r\n")
    points, tiers = read_rule_files(spark, str(tmp_path / "p.csv"), str(tmp_path / "t.csv"))
    assert {tuple(r) for r in points.collect()} == {(' Core, "Ä" ', 5), ("B", 2**63 - 1)}
    assert {tuple(r) for r in tiers.collect()} == {(1, 5, 999_999_999_999), (2, 7, 1)}
    for faulty in ("sub_category\nB\n", "sub_category,points\nB,\n", "sub_category,points\nB,1.5\n", "sub_category,points\n,5\n"):
        (tmp_path / "f.csv").write_text(faulty)
        with pytest.raises(RuleError):
            read_rule_files(spark, str(tmp_path / "f.csv"), str(tmp_path / "t.csv"))


def test_a_run_stopped_before_its_log_entry_leaves_nothing(spark, sf_dir, monkeypatch):
    store, run_ts = TableStore(spark, scratch_store_path(spark, "stopped")), dt.datetime(2025, 7, 2, 5)
    sources = load_sources(spark, sf_dir)
    with monkeypatch.context() as stopped:
        stopped.setattr("refpay.plans.daily._log_run", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            run_daily(sources, store, run_ts)
    assert not any(map(store.exists, [*RUN_TABLES, "run_log"]))
    added = run_daily(sources, store, run_ts).added["ledger"]
    assert added == store.count("ledger") > 0
    assert completed_runs(store) == {run_ts}


def test_a_refused_run_changes_no_table_and_is_logged(spark, sf_dir):
    store, sources = TableStore(spark, scratch_store_path(spark, "refused")), load_sources(spark, sf_dir)
    run_daily(visible_as_of(sources, dt.datetime(2024, 1, 1)), store, dt.datetime(2025, 7, 2, 5))
    before = {name: sorted(map(str, store.read(name).collect())) for name in RUN_TABLES}
    for run_ts in (dt.datetime(2025, 7, 2, 5), dt.datetime(2025, 7, 1, 5)):
        with pytest.raises(RunTimeError):
            run_daily(sources, store, run_ts)
    twice = sources.with_(point_rules=sources.point_rules.union(sources.point_rules), rules_checked=True)
    with pytest.raises(KeyCheckError):
        run_daily(twice, store, dt.datetime(2025, 7, 3, 5))
    assert {name: sorted(map(str, store.read(name).collect())) for name in RUN_TABLES} == before
    log = [tuple(r) for r in store.read("run_log").select("status", "ledger_added").collect()]
    assert log.count(("failed", 0)) == 3 and ("success", len(before["ledger"])) in log and len(log) == 4


def test_a_table_of_many_folders_becomes_one(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("refpay.plans.store.MOST_FOLDERS", 3)
    store = TableStore(spark, str(tmp_path))
    for n in range(5):
        store.append_new("t", spark.range(n + 1), ["id"])
    assert sorted(r["id"] for r in store.read("t").collect()) == list(range(5))
    assert len(store._published()[1]["t"]) == 2
