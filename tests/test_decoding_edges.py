"""Payloads that decoders trip over. All of them are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from treadwatt.operators import ingest, inventory, scenarios

TILE = "00000000-0000-4000-8000-000000000001"
EVENT = '{"event_id": %s, "event_type": "tile_compression", "tile_id": "' + TILE + '", "mass_kg": 70, "impact_multiplier": 1.1, "timestamp": %s}'


def event(event_id='"e"', time='"2025-12-20T10:00:00Z"'):
    return EVENT % (event_id, time)


CASES = [
    (event(), "admitted"),
    (event(time="1766224800"), "admitted"),
    (event(time="1766224800000000"), "validation_failed"),
    (event(time="1e25"), "validation_failed"),
    (event(time="9" * 60), "validation_failed"),
    (event(time="-" + "9" * 60), "unknown_or_inactive_tile"),
    (event(time='"2025-12-20T10:00Z"'), "admitted"),
    (event(time='"2025-12-20T12:00:00+0200"'), "admitted"),
    (event() + "\n\t\r\n ", "admitted"),
    (event() + "x}", "admitted"),
    ("x" + event(), "json_parse_error"),
    (event(time='" "'), "validation_failed"),
    (" 　\n", "dropped"),
    (" ", "json_parse_error"),
    (event('{"a": 1}'), "json_parse_error"),
    (event("[1]"), "json_parse_error"),
    (event('"{a}"'), "admitted"),
]


def test_each_payload_gets_its_outcome(spark):
    raw = spark.createDataFrame([(None, value, i) for i, (value, _) in enumerate(CASES)], "key string, value string, arrival_seq long")
    tiles = spark.createDataFrame([(TILE, True, dt.date(2025, 1, 1), None)],
                                  "tile_id string, is_active boolean, installation_date date, removal_date date")
    got = {r["arrival_seq"]: r["outcome"] for r in ingest.route_events(raw, tiles).select("arrival_seq", "outcome").collect()}
    assert [got[i] for i in range(len(CASES))] == [outcome for _, outcome in CASES]


def test_violations_parse_each_payload_once(spark):
    raw = spark.createDataFrame([(None, event('""'), 1)], "key string, value string, arrival_seq long")
    found = ingest.event_violations(raw)
    assert found.collect()[0]["fields"] == ["event_id"]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_long_numbers_sort_by_value(spark):
    numbers = ["9" * 21, "1" + "0" * 21, "0007", "12", "a2", "a10"]
    rows = spark.createDataFrame([(n,) for n in numbers], "n string").orderBy(inventory.natural_key(F.col("n")))
    assert [r["n"] for r in rows.collect()] == ["0007", "12", "9" * 21, "1" + "0" * 21, "a2", "a10"]


@pytest.mark.parametrize("count", [3, 10_001])
def test_any_number_of_devices(spark, count):
    devices = spark.range(count).select(F.col("id").cast("string").alias("id"), F.lit(2.0).alias("daily_required_wh"))
    scored = spark.createDataFrame([(1, 4.0)], "scenario_id long, total_watt_hours double")
    assert scenarios.scenario_device_cards(scored, devices).filter("runtime_days = 2").count() == count
