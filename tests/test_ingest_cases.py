"""Ingest routing on small deliveries built here, one per rule."""

import datetime as dt
import json


from treadwatt import schemas
from treadwatt.operators import ingest

TILE = "0c5d7e21-6a90-4b38-9f14-d3e2b1a09c87"
OLD_TILE = "11111111-1111-4111-8111-111111111111"
GONE_TILE = "22222222-2222-4222-8222-222222222222"
OFF_TILE = "33333333-3333-4333-8333-333333333333"


def event(**over):
    body = {"event_id": "step-001", "event_type": "tile_compression", "tile_id": TILE, "mass_kg": 64.2,
            "impact_multiplier": 1.17, "timestamp": "2024-09-15T09:45:00Z"}
    body.update(over)
    return json.dumps({k: v for k, v in body.items() if v is not ...})


def tiles(spark):
    rows = [
        (1, TILE, 1, 1, "600x600", "Slate", dt.date(2023, 1, 1), None, dt.date(2023, 6, 1), True),
        (2, OLD_TILE, 1, 1, "600x600", "Slate", dt.date(2024, 9, 16), None, dt.date(2024, 7, 1), True),
        (3, GONE_TILE, 1, 1, "600x600", "Slate", dt.date(2023, 1, 1), dt.date(2024, 9, 14), dt.date(2023, 6, 1), True),
        (4, OFF_TILE, 1, 1, "600x600", "Slate", dt.date(2023, 1, 1), None, dt.date(2023, 6, 1), False),
    ]
    return spark.createDataFrame(rows, schemas.TILES)


# Payloads below are made up for the test; several are corrupted on purpose.
DELIVERIES = [
    (0, TILE, event(), "admitted"),
    (1, TILE, "   ", "dropped"),
    (2, TILE, None, "dropped"),
    (3, TILE, "x" * 9000, "payload_too_large"),
    (4, TILE, event(extra=1), "json_parse_error"),
    (5, TILE, event(event_type="pedestrian"), "json_parse_error"),
    (6, TILE, event(event_type=" Tile_Compression\t", event_id="step-006"), "admitted"),
    (7, TILE, event(event_type=""), "json_parse_error"),
    (8, TILE, event(tile_id="not-a-uuid"), "json_parse_error"),
    (9, TILE, event(timestamp="2024-09-15"), "json_parse_error"),
    (10, TILE, event(timestamp="yesterday"), "json_parse_error"),
    (11, TILE, event() + " trailing", "admitted"),
    (12, TILE, "[" + event() + "]", "json_parse_error"),
    (13, TILE, event().replace('"', "'"), "json_parse_error"),
    (14, TILE, event(mass_kg=0), "validation_failed"),
    (15, TILE, event(mass_kg=600), "validation_failed"),
    (16, TILE, event(impact_multiplier=0.9), "validation_failed"),
    (17, TILE, event(impact_multiplier=1.6), "validation_failed"),
    (18, TILE, event(event_type=None, tile_id=None, timestamp=None), "validation_failed"),
    (19, TILE, event(event_id=" ", mass_kg=-5, impact_multiplier=2, timestamp="2099-01-01T00:00:00Z"),
     "validation_failed"),
    (20, TILE, event(mass_kg=...), "validation_failed"),
    (21, TILE, event(tile_id="99999999-9999-4999-8999-999999999999"), "unknown_or_inactive_tile"),
    (22, TILE, event(tile_id=OFF_TILE), "unknown_or_inactive_tile"),
    (23, TILE, event(tile_id=OLD_TILE), "unknown_or_inactive_tile"),
    (24, TILE, event(tile_id=GONE_TILE), "unknown_or_inactive_tile"),
    (25, TILE, event(tile_id=GONE_TILE, timestamp="2024-09-14T23:59:59Z", event_id="step-025"), "admitted"),
    (26, TILE, event(tile_id=TILE.upper(), mass_kg="70.5", event_id="step-026"), "admitted"),
    (27, TILE, event(timestamp=1726393500, event_id="step-027"), "admitted"),
    (28, TILE, event(timestamp="2024-09-15T11:45:00+02:00", event_id="step-028"), "admitted"),
    (29, TILE, event(mass_kg=50.0), "admitted"),
    (30, TILE, event(event_id="e" * 129), "validation_failed"),
    (31, TILE, "42", "json_parse_error"),
    (32, TILE, event(timestamp=""), "validation_failed"),
]


def raw(spark, rows):
    return spark.createDataFrame([(k, v, a) for a, k, v, *_ in rows], schemas.RAW_EVENTS)


def test_every_outcome(spark):
    routed = ingest.route_events(raw(spark, DELIVERIES), tiles(spark), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    got = {r["arrival_seq"]: r["outcome"] for r in routed.collect()}
    want = {a: o for a, _, _, o in DELIVERIES}
    assert got == want


def test_violation_fields(spark):
    as_of = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    out = {r["arrival_seq"]: r["fields"] for r in ingest.event_violations(raw(spark, DELIVERIES), as_of).collect()}
    assert out[18] == ["event_type", "tile_id", "timestamp"]
    assert out[19] == ["event_id", "impact_multiplier", "mass_kg", "timestamp"]
    assert out[20] == ["mass_kg"]


def test_first_delivery_wins_and_outcomes_add_up(spark):
    as_of = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    routed = ingest.route_events(raw(spark, DELIVERIES), tiles(spark), as_of)
    facts = ingest.ingest_facts(raw(spark, DELIVERIES), tiles(spark), as_of)
    by_id = {r["event_id"]: r for r in facts.collect()}
    # step-001 arrives at 0 (64.2 kg) and again at 29 with another mass: the first stays.
    assert by_id["step-001"]["id"] == 0 and by_id["step-001"]["mass_kg"] == 64.2
    assert by_id["step-026"]["tile_id"] == TILE and by_id["step-026"]["mass_kg"] == 70.5
    assert by_id["step-027"]["event_timestamp"] == dt.datetime(2024, 9, 15, 9, 45)
    assert by_id["step-028"]["event_timestamp"] == dt.datetime(2024, 9, 15, 9, 45)
    counts = {r["outcome"]: r["rows"] for r in ingest.outcome_counts(routed).collect()}
    assert counts["stored"] == facts.count() == 6
    assert counts["duplicate"] == 2
    assert sum(counts.values()) == len(DELIVERIES)


def test_dead_letters(spark):
    routed = ingest.route_events(raw(spark, DELIVERIES), tiles(spark), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    letters = {r["arrival_seq"]: r for r in ingest.dead_letters(routed).collect()}
    assert letters[3]["reason"] == "payload_too_large: 9000"
    assert letters[3]["dlq_key"] == TILE + "|payload_too_large: 9000"
    assert letters[4]["payload"] == DELIVERIES[4][2]
    assert len(letters[4]["digest"]) == 16
    assert 1 not in letters and 0 not in letters
    nokey = spark.createDataFrame([(None, "nope", 99)], schemas.RAW_EVENTS)
    row = ingest.dead_letters(ingest.route_events(nokey, tiles(spark))).collect()[0]
    assert row["dlq_key"] == "unknown|json_parse_error"


def test_plan_pushes_and_combines(spark):
    facts = ingest.ingest_facts(raw(spark, DELIVERIES), tiles(spark))
    plan = facts._jdf.queryExecution().toString()
    assert "partial_min" in plan


def test_first_delivery_keeps_the_earliest_arrival_and_exact_tile_ids(spark):
    edge_tiles = ["00000000-0000-0000-0000-000000000000", "ffffffff-ffff-ffff-ffff-ffffffffffff",
                  "80000000-0000-0000-8000-000000000000", "7fffffff-ffff-4fff-bfff-ffffffffffff", TILE]
    t = dt.datetime(2024, 9, 15, 9, 45, 0, 123456)
    rows = []
    for i, tile in enumerate(edge_tiles):
        # Three admitted copies of one event id; the later ones differ in tile and mass.
        rows += [(100 - i, f"e{i}", tile, 80.0 + i, 1.2, t),
                 (200 + i, f"e{i}", OLD_TILE, 10.0, 1.0, t),
                 (50 + 300 * i, f"e{i}", GONE_TILE, 11.0, 1.1, t)]
    df = spark.createDataFrame(rows, "arrival_seq long, event_id string, tile_id string, mass_kg double, "
                                     "impact_multiplier double, event_timestamp timestamp")
    got = {r["event_id"]: r for r in ingest.first_deliveries(df).collect()}
    assert got["e0"]["arrival_seq"] == 50 and got["e0"]["tile_id"] == GONE_TILE
    for i, tile in enumerate(edge_tiles[1:], start=1):
        r = got[f"e{i}"]
        assert (r["arrival_seq"], r["tile_id"], r["mass_kg"], r["deliveries"]) == (100 - i, tile, 80.0 + i, 3)
        assert r["event_timestamp"] == t


def test_large_catalog_is_joined_by_shuffle_with_the_same_outcomes(spark):
    as_of = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    want = {a: o for a, _, _, o in DELIVERIES}
    small = ingest.route_events(raw(spark, DELIVERIES), tiles(spark), as_of)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = ingest.route_events(raw(spark, DELIVERIES), tiles(spark), as_of, max_broadcast_tiles=2)
        plan = large._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert {r["arrival_seq"]: r["outcome"] for r in large.collect()} == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
