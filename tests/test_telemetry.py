"""Build-run summaries and alerts on hand-built runs (made up for the tests)."""

from builders import frame, ts
from refpay.operators.telemetry import billed_gigabytes_by_day, run_alerts, summarize_runs


def runs_and_nodes(spark):
    runs = frame(spark, "build_runs", [
        {"run_id": 1, "started_at": ts("2024-01-01 05:00:00"), "success": True, "elapsed_time": 10.0},
        {"run_id": 2, "started_at": ts("2024-01-02 05:00:00"), "success": True, "elapsed_time": None},
        {"run_id": 3, "started_at": ts("2024-01-02 05:10:00"), "success": False, "elapsed_time": 400.0},
        {"run_id": 4, "started_at": ts("2024-01-03 05:10:00"), "success": False, "elapsed_time": 5.0},
    ])
    nodes = frame(spark, "run_nodes", [
        {"run_id": 1, "position": 0, "node_name": "seed.a", "status": "success", "message": "ok", "bytes_billed": 100_000_000},
        {"run_id": 1, "position": 2, "node_name": "model.b", "status": "warn", "message": "w\nmore", "bytes_billed": 50_000_000},
        {"run_id": 1, "position": 1, "node_name": "test.c", "status": "pass", "message": "fine", "bytes_billed": None},
        {"run_id": 3, "position": 0, "node_name": "model.d", "status": "error", "message": None, "bytes_billed": 1},
        {"run_id": 3, "position": 1, "node_name": "model.e", "status": "skipped", "message": None, "bytes_billed": None},
        {"run_id": 3, "position": 2, "node_name": "model.f", "status": "runtime error", "message": "x", "bytes_billed": 2},
        {"run_id": 4, "position": 0, "node_name": "model.g", "status": "success", "message": "ok", "bytes_billed": 3},
    ])
    return runs, nodes


def test_summarize_runs(spark):
    got = {r.run_id: r for r in summarize_runs(*runs_and_nodes(spark)).collect()}
    one = got[1]
    assert (one.is_success, one.num_success, one.num_warn, one.num_total) == (0, 2, 1, 3)
    assert one.gb_processed == 0.2  # 0.15 GB rounds half up
    assert one.warnings == "model.b - w\nmore\n" and one.errors == ""
    assert (got[2].is_success, got[2].num_total, got[2].gb_processed, got[2].elapsed_time) == (1, 0, 0.0, None)
    three = got[3]
    assert (three.num_error, three.num_skip, three.num_total, three.errors) == (1, 1, 3, "model.d - \n")


def test_run_alerts(spark):
    got = {r.run_id: (r.kind, r.text) for r in run_alerts(*runs_and_nodes(spark)).collect()}
    assert got == {
        1: ("notify", "reward build:\nmodel.b: w\nmore\n"),
        2: ("raise", "No results from build run"),
        3: ("raise", "model.d: \n"),
    }


def test_billed_gigabytes_by_day(spark):
    got = {str(r.day): (r.runs, r.bytes, r.gb, r.failed_runs) for r in billed_gigabytes_by_day(*runs_and_nodes(spark)).collect()}
    assert got == {"2024-01-01": (1, 150_000_000, 0.2, 0), "2024-01-02": (2, 3, 0.0, 1), "2024-01-03": (1, 3, 0.0, 1)}
