"""Event export as a round trip through the decoder, and the metric and device gates."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from treadwatt import schemas
from treadwatt.operators import ingest, publish, quality

TILE = "e94b2f60-17c3-4d8a-a5b9-08f6c1d27e35"
FIELDS = ["event_id", "tile_id", "mass_kg", "impact_multiplier", "event_timestamp"]


def _raw(spark, payloads):
    return spark.createDataFrame([(TILE, p, i + 1) for i, p in enumerate(payloads)], schemas.RAW_EVENTS)


def _event(**over):
    body = {"event_id": "evt-1", "event_type": "tile_compression", "tile_id": TILE, "mass_kg": 80.5,
            "impact_multiplier": 1.2, "timestamp": "2025-03-01T10:00:00.123456Z"}
    body.update(over)
    return json.dumps(body)


def test_published_messages_decode_to_the_same_events(spark):
    payloads = [
        _event(),
        _event(event_id="evt-2", tile_id=TILE.upper(), mass_kg="72", timestamp="2025-03-01T12:00:00+02:00"),
        _event(event_id="evt-3", timestamp=1740823200, impact_multiplier=1.5),
        _event(event_id="evt-4", event_type=" Tile_Compression ", mass_kg=500),
        _event(event_id="evt-5", timestamp="2031-01-01T00:00:00Z"),
    ]
    raw = _raw(spark, payloads)
    out = publish.publish_raw_events(raw)
    assert out.filter(~F.col("published")).count() == 0
    again = spark.createDataFrame([(r["key"], r["value"], r["arrival_seq"]) for r in out.collect()],
                                  schemas.RAW_EVENTS)
    before = {r["arrival_seq"]: tuple(r[f] for f in FIELDS)
              for r in ingest.decode_events(ingest.gate_payloads(raw)).collect()}
    decoded = ingest.decode_events(ingest.gate_payloads(again)).collect()
    assert all(r["decode_ok"] for r in decoded)
    assert {r["arrival_seq"]: tuple(r[f] for f in FIELDS) for r in decoded} == before
    assert all(r["key"] == TILE for r in out.collect())


def test_out_of_range_and_oversized_messages_are_refused(spark):
    payloads = [
        _event(mass_kg=0),
        _event(event_id="evt-b", impact_multiplier=1.6),
        _event(event_id="x" * 129),
        _event(event_id="evt-d", timestamp=None),
        _event(event_id="evt-e"),
        "not json",
    ]
    out = {r["arrival_seq"]: r for r in publish.publish_raw_events(_raw(spark, payloads)).collect()}
    assert [out[i]["refusal"] for i in (1, 2, 3, 4)] == ["out_of_range"] * 4
    assert out[5]["published"] and 6 not in out
    typed = ingest.decode_events(ingest.gate_payloads(_raw(spark, [_event()])))
    assert [r["refusal"] for r in publish.publish_events(typed, max_bytes=120).collect()] == ["payload_too_large"]
    assert [r["refusal"] for r in publish.publish_events(typed).collect()] == [None]


SITE_SCHEMA = ("city string, location string, total_joules string, total_watt_hours string, "
               "total_compressions string, successful_activations string")


def test_site_rows_are_all_or_nothing(spark):
    good = [("Haifa", "Port", "7200", "2.0", "3.9", "2"), ("Haifa", "Beach", "0", "0", "0", "0")]
    checked = quality.check_site_rows(spark.createDataFrame(good, SITE_SCHEMA)).orderBy("location").collect()
    assert [(r["location"], r["total_joules"], r["total_compressions"]) for r in checked] == \
        [("Beach", 0.0, 0), ("Port", 7200.0, 3)]
    for bad in [("Haifa", None, "1", "1", "1", "1"), ("Haifa", "X", "NaN", "1", "1", "1"),
                ("Haifa", "X", "1", "Infinity", "1", "1"), ("Haifa", "X", "1", "1", "-1", "1"),
                ("Haifa", "X", "1", "1", "1", "many")]:
        with pytest.raises(Exception, match="site metrics rejected"):
            quality.check_site_rows(spark.createDataFrame(good + [bad], SITE_SCHEMA)).collect()


def test_series_rows_drop_bad_rows(spark):
    t = dt.datetime(2025, 3, 1)
    rows = [(t, "Haifa", "10", "0.003", "2.7", "1"), (None, "Haifa", "1", "1", "1", "1"),
            (t, "Acre", "nan", "1", "1", "1"), (t, "Jaffa", "1", "1", "-2", "0")]
    df = spark.createDataFrame(rows, "bucket_start timestamp, city string, total_joules string, "
                                     "total_watt_hours string, total_compressions string, "
                                     "successful_activations string")
    kept = quality.check_series_rows(df).collect()
    assert [(r["city"], r["total_joules"], r["total_compressions"]) for r in kept] == [("Haifa", 10.0, 2)]


def test_device_catalog_gate(spark):
    ok = [("a", "A", 1.0), ("b", "B", 0.0)]
    assert quality.check_devices(spark.createDataFrame(ok, schemas.DEVICES)).count() == 2
    for bad in [(" ", "C", 1.0), ("c", None, 1.0), ("c", "C", float("nan")), ("c", "C", -0.5), ("c", "C", None)]:
        with pytest.raises(Exception, match="device catalog rejected"):
            quality.check_devices(spark.createDataFrame(ok + [bad], schemas.DEVICES)).collect()
