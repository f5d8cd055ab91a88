"""Sessions, journeys, polling and id assignment against brute-force
versions on hand-built rows, with many small chunks so that sessions cross
chunk edges."""

from __future__ import annotations

import datetime as dt
import os
import random

from marketlens.operators import analytics
from marketlens.operators import conform
from marketlens.operators import eventlog as ops
from marketlens.streaming import poll
from tests.builders import frame

BASE = dt.datetime(2024, 1, 1)
TYPES = ["transaction", "cart_event", "user_behavior", "search"]


def _log_rows(seed: int = 7, n: int = 300):
    rng = random.Random(seed)
    rows, t = [], {c: BASE for c in (1, 2, 3)}
    for i in range(n):
        customer = rng.choice([1, 1, 1, 2, 3, None])
        key = customer or 1
        t[key] += dt.timedelta(minutes=rng.choice([0, 1, 5, 29, 30, 31, 45, 90]))
        rows.append({"id": i, "event_type": rng.choice(TYPES), "timestamp": t[key], "customer_id": customer,
                     "processed_at": t[key], "raw_data": "{}", "source": "cdc"})
    # An exact duplicate event time for one customer and a copy of a row.
    rows.append(dict(rows[0], id=n))
    return rows


def _brute_sessions(rows, gap_minutes):
    out = []
    by_customer = {}
    for r in rows:
        if r["customer_id"] is not None:
            by_customer.setdefault(r["customer_id"], []).append(r)
    for customer, events in by_customer.items():
        events.sort(key=lambda r: (r["timestamp"], r["id"]))
        current = [events[0]]
        for prev, row in zip(events, events[1:]):
            if row["timestamp"] - prev["timestamp"] > dt.timedelta(minutes=gap_minutes):
                out.append((customer, current))
                current = []
            current.append(row)
        out.append((customer, current))
    result = set()
    for customer, events in out:
        types = [e["event_type"] for e in events]
        outcome = ("conversion" if "transaction" in types else "cart_abandonment" if "cart_event" in types
                   else "bounce")
        start, end = events[0]["timestamp"], events[-1]["timestamp"]
        result.add((customer, start, end, int((end - start).total_seconds()), tuple(types), outcome, len(events)))
    return result


def test_sessions_match_brute_force_across_bucket_edges(spark):
    rows = _log_rows()
    log = frame(spark, "realtime_event", rows)
    for chunks in (1, 3, 16, 64):
        got = {
            (r.customer_id, r.start_time, r.end_time, r.duration_seconds, tuple(r.pages), r.outcome, r.event_count)
            for r in ops.sessionize_events(log, 30, chunks=chunks).collect()
        }
        assert got == _brute_sessions(rows, 30), chunks


def test_journey_transitions_match_brute_force(spark):
    rng = random.Random(3)
    rows, want = [], {}
    for s in range(6):
        t = BASE
        seq = []
        for i in range(rng.randint(1, 40)):
            t += dt.timedelta(minutes=rng.choice([0, 1, 20, 61, 130]))
            kind = rng.choice(["page_view", "search", "add_to_cart", None])
            rows.append({"behavior_id": len(rows), "session_id": f"s{s}" if s else None, "event_type": kind,
                         "timestamp": t})
            if s and kind is not None:
                seq.append(kind)
        for a, b in zip(seq, seq[1:]):
            want[(a, b)] = want.get((a, b), 0) + 1
    behavior = frame(spark, "behavior", rows)
    for chunks in (1, 5, 32):
        got = {(r.from_type, r.to_type): r.transitions
               for r in analytics.customer_journey_transitions(behavior, chunks).collect()}
        assert got == want, chunks


def test_overlapping_polls_send_each_key_once(spark, scratch_dir):
    purchase = frame(spark, "purchase", [
        {"transaction_id": i, "transaction_date": BASE + dt.timedelta(seconds=30 * i), "status": "completed"}
        for i in range(10)
    ])
    outbox = os.path.join(scratch_dir, "outbox")
    for minute in (2, 3, 3, 4):
        poll.run_poll(purchase, "transaction_date", "transaction_id", BASE + dt.timedelta(minutes=minute),
                      outbox, "purchase")
    keys = [r.key for r in poll.read_outbox(spark, outbox).collect()]
    assert sorted(keys) == list(range(9))


def test_new_product_ids_follow_merchant_and_name_order(spark):
    product = frame(spark, "product", [
        {"product_id": 5, "customer_id": 1, "name": "Lamp"},
        {"product_id": 3, "customer_id": 1, "name": "Lamp"},
        {"product_id": 40, "customer_id": 2, "name": "Kite"},
    ])
    pairs = spark.createDataFrame(
        [(1, "Lamp"), (1, "lamp"), (2, "Kite"), (2, "Ball"), (1, "Zebra"), (3, "Ball"), (None, "X"), (1, None),
         (1, "Lamp")],
        "customer_id long, product_name string")
    resolved, added = conform.resolve_products(pairs, product)
    got = {(r.customer_id, r.product_name): (r.product_id, r.is_new) for r in resolved.collect()}
    assert got == {
        (1, "Lamp"): (3, False), (2, "Kite"): (40, False),
        (1, "Zebra"): (41, True), (1, "lamp"): (42, True), (2, "Ball"): (43, True), (3, "Ball"): (44, True),
    }
    assert {(r.product_id, r.currency, r.status) for r in added.collect()} == {
        (41, "USD", "active"), (42, "USD", "active"), (43, "USD", "active"), (44, "USD", "active")}


def test_placeholder_merchants_are_added_once(spark):
    merchant = frame(spark, "merchant", [{"customer_id": 1, "name": "One"}])
    purchase = frame(spark, "purchase", [
        {"transaction_id": i, "customer_id": c} for i, c in enumerate([1, 2, 2, None, 0])])
    once = conform.insert_missing_merchants(merchant, purchase)
    twice = conform.insert_missing_merchants(once, purchase)
    got = sorted((r.customer_id, r.name, r.business_name) for r in twice.collect())
    assert got == [(0, "Customer 0", "Business 0"), (1, "One", None), (2, "Customer 2", "Business 2")]


def test_salted_join_equals_the_plain_join(spark):
    from marketlens.operators.ordering import salted_join

    big = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 5}") for i in range(200)], "id long, k string")
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("k0", 3), ("k1", 4), ("none", 5)], "k string, v long")
    salted = salted_join(big, small, ["k"], salts=7, spread_by=["id"])
    plain = big.join(small, "k")
    assert salted.count() == plain.count()
    assert salted.exceptAll(plain.select(*salted.columns)).count() == 0
