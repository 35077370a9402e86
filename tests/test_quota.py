"""Quota decisions: hand-worked cases, a brute-force replay, and the stream."""

import datetime as dt
import os
import random

from treadwatt import schemas
from treadwatt.config import QuotaRules
from treadwatt.operators import quota as qt
from treadwatt.streaming.quota_stream import read_requests_stream, run_quota_stream

SMALL = QuotaRules(limit=2, window_seconds=60, penalty_minutes=(5, 15), block_after=3, reset_hours=24, idle_minutes=120)
T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def requests(spark, times, client="10.0.0.1", start_id=1):
    rows = [(start_id + i, T0 + dt.timedelta(seconds=s), "/api/v1/energy/summary", None, client)
            for i, s in enumerate(times)]
    return spark.createDataFrame(rows, schemas.REQUESTS)


def decisions(spark, times, rules=SMALL):
    out = qt.quota_decisions(qt.attribute_requests(requests(spark, times)), rules)
    return [r["allowed"] for r in out.orderBy("request_id").collect()]


def test_window_restarts_after_a_minute(spark):
    assert decisions(spark, [0, 1, 62]) == [True, True, True]


def test_over_limit_is_penalised(spark):
    assert decisions(spark, [0, 1, 2, 62]) == [True, True, False, False]


def test_repeated_bursts_block_for_good(spark):
    bursts = [0, 1, 2, 1200, 1201, 1202, 2400, 2401, 2402, 100000]
    got = decisions(spark, bursts)
    assert got[2] is False and got[5] is False and got[8] is False
    assert got[9] is False
    state = qt.quota_state(qt.attribute_requests(requests(spark, bursts)), SMALL).collect()[0]
    assert state["permanently_blocked"] is True and state["violation_count"] == 3


def test_idle_clients_expire(spark):
    state = qt.quota_state(qt.attribute_requests(requests(spark, [0])), SMALL)
    later = T0.replace(tzinfo=dt.timezone.utc) + dt.timedelta(minutes=180)
    assert qt.expire_idle_clients(state, later, 120).count() == 0
    soon = T0.replace(tzinfo=dt.timezone.utc) + dt.timedelta(minutes=60)
    assert qt.expire_idle_clients(state, soon, 120).count() == 1


def test_attribution(spark):
    # Addresses below are documentation examples made up for the test.
    rows = [
        (1, T0, "/api/v1/x", " 203.0.113.7 , 10.0.0.1", "10.9.9.9"),
        (2, T0, "/api/v1/x", "   ", "10.9.9.9"),
        (3, T0, "/api/v1/x", ",203.0.113.8", "10.9.9.9"),
        (4, T0, "/api/v1/x", None, " "),
        (5, T0, "/API/v1/x", None, "10.9.9.9"),
        (6, T0, "/api/v1", None, "10.9.9.9"),
    ]
    got = {r["request_id"]: r["client"] for r in qt.attribute_requests(spark.createDataFrame(rows, schemas.REQUESTS)).collect()}
    assert got == {1: "203.0.113.7", 2: "10.9.9.9", 3: "10.9.9.9", 4: "unknown"}


def brute_force(rows, rules):
    machine = qt.QuotaMachine(rules)
    states, out = {}, {}
    for rid, micros, client in sorted(rows, key=lambda r: (r[2], r[1], r[0])):
        s = states.get(client) or machine.start(micros)
        states[client] = s
        out[rid] = machine.decide(s, micros)
    return out


def test_matches_sequential_replay_across_partitions(spark):
    rnd = random.Random(7)
    rows, t = [], 0
    for rid in range(1, 3001):
        t += rnd.choice([0, 0.2, 0.5, 1, 5, 70, 4000])
        rows.append((rid, T0 + dt.timedelta(seconds=t), "/api/v1/a", None, f"10.0.0.{rnd.randint(1, 6)}"))
    df = spark.createDataFrame(rows, schemas.REQUESTS)
    got = {r["request_id"]: r["allowed"] for r in qt.quota_decisions(qt.attribute_requests(df), SMALL, 4).collect()}
    epoch = dt.datetime(1970, 1, 1)
    want = brute_force([(r[0], (r[1] - epoch) // dt.timedelta(microseconds=1), r[4]) for r in rows], SMALL)
    assert got == want
    assert not all(got.values())


def test_stream_equals_batch_and_restarts(spark, scratch_dir):
    rnd = random.Random(3)
    rows, t = [], 0
    for rid in range(1, 1201):
        t += rnd.choice([0.1, 0.5, 1, 30, 400])
        rows.append((rid, T0 + dt.timedelta(seconds=t), "/api/v1/a", None, f"10.0.1.{rnd.randint(1, 3)}"))
    df = spark.createDataFrame(rows, schemas.REQUESTS)
    src = os.path.join(scratch_dir, "requests")
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")

    def stage(i):
        part = df.filter(f"request_id > {i * 300} and request_id <= {(i + 1) * 300}")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(src, f"part{i}"))

    def run():
        stream = read_requests_stream(spark, os.path.join(src, "*"), max_files_per_trigger=1)
        run_quota_stream(stream, sink, ckpt, SMALL).awaitTermination()

    stage(0)
    stage(1)
    run()
    first = spark.read.parquet(sink).count()
    assert first == 600
    stage(2)
    stage(3)
    run()
    run()
    out = spark.read.parquet(sink).collect()
    got = {r["request_id"]: r["allowed"] for r in out}
    want = {r["request_id"]: r["allowed"] for r in qt.quota_decisions(qt.attribute_requests(df), SMALL).collect()}
    assert len(out) == len(rows)
    assert got == want


def test_idle_clients_leave_the_stream_state(spark, scratch_dir):
    src, sink, ckpt = (os.path.join(scratch_dir, name) for name in ("requests", "sink", "ckpt"))
    batches = [
        [("blocked", t) for t in (0, 1, 2, 1200, 1201, 1202, 2400, 2401, 2402)] + [("gone", 0), ("back", 0)] + [("warned", t) for t in (0, 1, 2)],
        [("busy", 9000)],
        [("busy", 9070)],  # by now the stream knows that two hours have passed
        [("busy", 9080), ("back", 9080), ("blocked", 9080), *[("warned", t) for t in (9080, 9081, 9082, 9500)]],
    ]
    rows = []
    for number, batch in enumerate(batches):
        new = [(len(rows) + i, T0 + dt.timedelta(seconds=t), "/api/v1/a", None, client) for i, (client, t) in enumerate(batch)]
        rows += new
        spark.createDataFrame(new, schemas.REQUESTS).coalesce(1).write.parquet(os.path.join(src, str(number)))
        run_quota_stream(read_requests_stream(spark, os.path.join(src, "*")), sink, ckpt, SMALL, look_every_ms=1).awaitTermination(120)
    got = {r["request_id"]: r["allowed"] for r in spark.read.parquet(sink).collect()}
    assert got == brute_force(_micros(rows), SMALL)
    assert not got[len(rows) - 1]  # the second penalty is longer than a new client's
    held = spark.read.format("statestore").load(ckpt).select("key.*").collect()
    assert sorted(r[0] for r in held) == ["back", "blocked", "busy", "warned"]


def brute_force_state(rows, rules):
    machine = qt.QuotaMachine(rules)
    states = {}
    for rid, micros, client in sorted(rows, key=lambda r: (r[2], r[1], r[0])):
        s = states.get(client) or machine.start(micros)
        states[client] = s
        machine.decide(s, micros)
    return states


def _history(seed, n, clients):
    """Bursts, pauses of minutes and of days, and one client with most of the traffic."""
    rnd = random.Random(seed)
    rows, t = [], 0.0
    for rid in range(1, n + 1):
        t += rnd.choice([0, 0.2, 0.5, 1, 5, 61, 70, 400, 4000, 90000, 200000])
        client = "10.0.0.1" if rnd.random() < 0.4 else f"10.0.0.{rnd.randint(2, clients)}"
        rows.append((rid, T0 + dt.timedelta(seconds=t), "/api/v1/a", None, client))
    return rows


def _micros(rows):
    epoch = dt.datetime(1970, 1, 1)
    return [(r[0], (r[1] - epoch) // dt.timedelta(microseconds=1), r[4]) for r in rows]


def _state_micros(row):
    out = {}
    for k in qt.STATE_FIELDS:
        v = row[k]
        if isinstance(v, dt.datetime):
            v = (v.replace(tzinfo=None) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        out[k] = v
    return out


NO_BLOCK = QuotaRules(limit=2, window_seconds=60, penalty_minutes=(5, 15, 30, 1440), block_after=5, reset_hours=24)
SHORT_RESET = QuotaRules(limit=3, window_seconds=10, penalty_minutes=(1, 2), block_after=4, reset_hours=1)


def test_pieces_of_one_history_match_the_sequential_replay(spark):
    rows = _history(11, 4000, 7)
    df = spark.createDataFrame(rows, schemas.REQUESTS)
    attributed = qt.attribute_requests(df)
    for rules in (SMALL, NO_BLOCK, SHORT_RESET):
        got = {r["request_id"]: r["allowed"] for r in qt.quota_decisions(attributed, rules, 5).collect()}
        assert got == brute_force(_micros(rows), rules), rules
        want_state = {c: dict(zip(qt.STATE_FIELDS, s.as_row()))
                      for c, s in brute_force_state(_micros(rows), rules).items()}
        got_state = {r["client_ip"]: _state_micros(r) for r in qt.quota_state(attributed, rules, 5).collect()}
        assert got_state == want_state, rules
    assert qt.can_block(SMALL) and qt.can_block(SHORT_RESET) and not qt.can_block(NO_BLOCK)


def _bursts(seed, clients, sessions):
    """Per client: bursts of requests a second apart, minutes between bursts, days
    between sessions; enough repeated bursts to reach a permanent block."""
    rnd = random.Random(seed)
    rows = []
    for k in range(clients):
        t = rnd.uniform(0, 3000)
        for _ in range(sessions):
            for _ in range(rnd.randint(1, 6)):
                for _ in range(rnd.randint(1, 7)):
                    rows.append((T0 + dt.timedelta(seconds=t), f"10.0.2.{k}"))
                    t += rnd.choice([0.3, 1.0, 2.0])
                t += rnd.choice([65, 130, 400, 1000])
            t += rnd.choice([3 * 3600, 2 * 86400, 5 * 86400])
    rows.sort()
    return [(i + 1, ts, "/api/v1/a", None, c) for i, (ts, c) in enumerate(rows)]


def test_blocks_carry_over_into_later_pieces(spark):
    rows = _bursts(2, 6, 12)
    attributed = qt.attribute_requests(spark.createDataFrame(rows, schemas.REQUESTS))
    for rules in (SMALL, SHORT_RESET):
        got = {r["request_id"]: r["allowed"] for r in qt.quota_decisions(attributed, rules, 4).collect()}
        assert got == brute_force(_micros(rows), rules), rules
        want_state = {c: dict(zip(qt.STATE_FIELDS, s.as_row()))
                      for c, s in brute_force_state(_micros(rows), rules).items()}
        got_state = {r["client_ip"]: _state_micros(r) for r in qt.quota_state(attributed, rules, 4).collect()}
        assert got_state == want_state, rules
        assert any(s["permanently_blocked"] for s in want_state.values())
    pieces = qt.segment_history(attributed, SHORT_RESET).groupBy("client").agg({"_seg": "count"}).collect()
    assert min(r[1] for r in pieces) > 1


def test_a_busy_client_is_split_into_pieces(spark):
    rows = _history(5, 3000, 4)
    pieces = qt.segment_history(qt.attribute_requests(spark.createDataFrame(rows, schemas.REQUESTS)), SMALL)
    per_piece = pieces.filter("client = '10.0.0.1'").groupBy("_seg").count().collect()
    assert len(per_piece) > 5
    assert max(r["count"] for r in per_piece) < 0.5 * sum(r["count"] for r in per_piece)


def test_default_rules_never_block():
    assert not qt.can_block(qt.DEFAULT_QUOTA)


def test_final_state_matches_the_recursive_walk(spark):
    from sample_tables import duck, sf_dir
    from treadwatt.plans import quota as plans
    from treadwatt.sources.tables import Tables
    data = sf_dir("sf0.01")
    got = sorted(tuple(r) for r in qt.quota_state(qt.attribute_requests(Tables(spark, data).requests)).collect())
    want = sorted(tuple(r) for r in duck(data).execute(plans.QUOTA_STATE_SQL).fetchall())
    assert len(got) == len(want) > 0
    assert got == want
    # Some clients were penalised; the penalty time stays in the state after it passes.
    assert any(r[5] is not None for r in got)
