"""Order bursts against a brute-force count. Orders are made up for the test."""

import datetime as dt
import random

from builders import affiliate, frame, order
from refpay.operators.reports import referrer_order_bursts


def brute_force(rows, span, threshold):
    out = {}
    by_ref = {}
    for i, ref, t in rows:
        by_ref.setdefault(ref, []).append(t)
    for ref, times in by_ref.items():
        best = None
        for t in times:
            n = sum(1 for u in times if t <= u < t + span)
            if best is None or n > best[0] or (n == best[0] and t < best[1]):
                best = (n, t)
        if best[0] >= threshold:
            out[ref] = (best[0], best[1], len(times))
    return out


def test_bursts_match_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 5, 1, 0, 0, 0)
    rows = []
    for i in range(1, 400):
        ref = rng.choice(["hot", "hot", "hot", "b", "c"])
        t = base + dt.timedelta(minutes=rng.randrange(0, 60 * 30))
        rows.append((i, ref, t))
    # Exact hour boundaries: the order one hour later is outside the window.
    rows += [(1001, "edge", base), (1002, "edge", base + dt.timedelta(minutes=59, seconds=59)), (1003, "edge", base + dt.timedelta(hours=1))]
    orders = [order(i, f"u{i}@example.com", t.isoformat(sep=" "), affiliate(ref)) for i, ref, t in rows]
    orders.append(orders[0])  # an exact copy counts once
    got = {
        r.referrer_id: (r.max_burst, r.burst_start, r.orders)
        for r in referrer_order_bursts(frame(spark, "tracking_orders", orders), window_hours=1, threshold=2).collect()
    }
    shifted = [(i, ref, t + dt.timedelta(hours=7)) for i, ref, t in rows]
    assert got == brute_force(shifted, dt.timedelta(hours=1), 2)
    assert got["edge"][0] == 2
