"""The fact store over many loads: topic records, catalog changes, retries and report tables. All
events are made up for the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from treadwatt import schemas
from treadwatt.operators.inventory import tile_activity
from treadwatt.operators.timeseries import series_window
from treadwatt.sources.reports import refresh_reports
from treadwatt.sources.store import FOLD, FactStore
from treadwatt.streaming.ingest_stream import ingest_stream, load_batch, read_topic_stream, retry_dead_letters

UTC = dt.timezone.utc
TILES = [f"{n:08d}-1111-4222-8333-444455556666" for n in range(4)]
NOW = dt.datetime(2026, 1, 1, tzinfo=UTC)


def tile_rows(spark, off=()):
    day = dt.date(2020, 1, 1)
    return spark.createDataFrame([(n, t, n // 2 + 1, 1, "M", "grey", day, dt.date(2025, 3, 10) if n in off else None, day, n not in off) for n, t in enumerate(TILES)], schemas.TILES)


def payload(event, tile=0, at="2025-03-01T10:00:00Z", mass=70.0):
    return json.dumps({"event_id": event, "event_type": "tile_compression", "tile_id": TILES[tile], "mass_kg": mass, "impact_multiplier": 1.2, "timestamp": at})


def raw(spark, *rows):
    return spark.createDataFrame([("k", value, seq) for seq, value in rows], schemas.RAW_EVENTS)


def table(df):
    return sorted(map(str, df.collect()))


def record(offset, value, at, partition=0):
    return (partition, offset, dt.datetime.fromisoformat(at + "+00:00"), "k", value)


RECORDS = [
    record(1, payload("a"), "2025-03-01 10:00:00"),                                  # exactly at its own time
    record(2, payload("b", at="2025-03-01T10:00:03Z"), "2025-03-01 10:00:02"),       # one second ahead
    record(1, payload("c", 1, mass=50.0), "2025-03-02 00:00:00", 1),
    record(3, payload("a", 2, mass=90.0), "2025-03-02 00:00:00"),                    # "a" again, later
    record(5, payload("d", 1, mass=60.0), "2025-03-03 00:00:00"),
    record(4, payload("d", 2, mass=61.0), "2025-03-03 00:00:00", 1),                 # same time, smaller id
    record(6, "{", "2025-03-04 00:00:00"),
    record(7, payload("e", 3), "2025-03-10 23:59:59"),
    record(8, payload("f", 3), "2025-03-11 00:00:00"),
]


@pytest.mark.parametrize("cuts", [[], [1, 3, 5, 7]])
def test_topic_records_in_any_split(spark, scratch_dir, cuts):
    source, root, checkpoint = (os.path.join(scratch_dir, name) for name in ("topic", "store", "checkpoint"))
    tile_rows(spark).write.parquet(os.path.join(scratch_dir, "tiles"))
    edges = [0, *cuts, len(RECORDS)]
    for i, (start, end) in enumerate(zip(edges, edges[1:])):
        again = RECORDS[max(start - 2, 0):start]  # the pieces of the dump overlap
        spark.createDataFrame([*RECORDS[start:end], *again, RECORDS[start]], schemas.TOPIC_RECORDS).coalesce(1).write.parquet(os.path.join(source, f"{i}"))
        # Each piece is taken in by a stream that starts anew from its checkpoint.
        ingest_stream(read_topic_stream(spark, os.path.join(source, "*")), lambda: os.path.join(scratch_dir, "tiles"), root, checkpoint).awaitTermination()
    store = FactStore(spark, root)
    facts = store.facts()
    assert {(r["event_id"], r["id"], r["mass_kg"]) for r in facts.collect()} == {
        ("a", 1 << 16, 70.0), ("c", (1 << 16) + 1, 50.0), ("d", (4 << 16) + 1, 61.0), ("e", 7 << 16, 70.0), ("f", 8 << 16, 70.0)}
    assert sorted((r["arrival_seq"], r["reason"]) for r in store.dead_letters().collect()) == [(2 << 16, "validation_failed"), (6 << 16, "json_parse_error")]
    assert table(store.activity()) == table(tile_activity(facts))


def test_a_tile_switched_off_between_batches_is_refused(spark, scratch_dir):
    source, root = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "store")
    current = [os.path.join(scratch_dir, "tiles-1")]
    tile_rows(spark).write.parquet(current[0])
    tile_rows(spark, off=(1,)).write.parquet(os.path.join(scratch_dir, "tiles-2"))

    def run(number, rows):
        spark.createDataFrame(rows, schemas.TOPIC_RECORDS).coalesce(1).write.parquet(os.path.join(source, str(number)))
        ingest_stream(read_topic_stream(spark, os.path.join(source, "*")), lambda: current[0], root, os.path.join(scratch_dir, "checkpoint")).awaitTermination()

    run(1, [record(1, payload("a", 1), "2025-03-02 00:00:00")])
    current[0] = os.path.join(scratch_dir, "tiles-2")
    run(2, [record(2, payload("b", 1), "2025-03-03 00:00:00"), record(3, payload("c", 0), "2025-03-03 00:00:00")])
    store = FactStore(spark, root)
    assert sorted(r["event_id"] for r in store.facts().collect()) == ["a", "c"]
    assert store.begin(0, current[0])[1].endswith("tiles-1")  # a batch that runs again reads its own catalog


def test_a_retry_moves_dead_letters_once(spark, scratch_dir, monkeypatch):
    store, tiles, late = FactStore(spark, scratch_dir), tile_rows(spark), "2026-06-01T00:00:00Z"
    load_batch(store, raw(spark, (10, payload("seen", 1)), (3, payload("new", 0, late)), (4, payload("new", 1, late)),
                          (5, payload("seen", 0, late)), (6, "{"), (7, payload("far", 0, "2029-01-01T00:00:00Z"))), tiles, 0, NOW)
    before = table(store.facts()), table(store.dead_letters()), table(store.activity())
    assert {r["outcome"] for r in retry_dead_letters(store, tiles, NOW).collect()} == {"validation_failed", "json_parse_error"}
    assert (table(store.facts()), table(store.dead_letters()), table(store.activity())) == before

    write = FactStore._write
    monkeypatch.setattr(FactStore, "_write", lambda self, df, name, *rest: 1 / 0 if name == "finished" else write(self, df, name, *rest))
    with pytest.raises(ZeroDivisionError):
        retry_dead_letters(store, tiles, dt.datetime(2027, 1, 1, tzinfo=UTC))
    monkeypatch.setattr(FactStore, "_write", write)
    assert (table(store.facts()), table(store.dead_letters()), table(store.activity())) == before

    outcomes = {r["arrival_seq"]: r["outcome"] for r in retry_dead_letters(store, tiles, dt.datetime(2027, 1, 1, tzinfo=UTC)).collect()}
    assert outcomes == {3: "recovered", 4: "duplicate", 5: "duplicate", 6: "json_parse_error", 7: "validation_failed"}
    assert sorted((r["id"], r["event_id"]) for r in store.facts().collect()) == [(3, "new"), (10, "seen")]
    assert sorted(r["arrival_seq"] for r in store.dead_letters().collect()) == [6, 7]
    assert table(store.activity()) == table(tile_activity(store.facts()))
    assert sorted(r["outcome"] for r in retry_dead_letters(store, tiles, dt.datetime(2027, 1, 1, tzinfo=UTC)).collect()) == ["json_parse_error", "validation_failed"]


def test_activity_is_written_for_changed_tiles_only(spark, scratch_dir):
    store, tiles = FactStore(spark, scratch_dir), tile_rows(spark)
    for batch, tile in enumerate([0, 1, 2, 1]):
        load_batch(store, raw(spark, (batch, payload(f"e{batch}", tile))), tiles, FOLD - 2 + batch, NOW)
    written = {i: store.one_part("activity", i).count() for i in store.batch_ids()}
    assert written == {FOLD - 2: 1, FOLD - 1: 1, FOLD: 3, FOLD + 1: 1}
    assert table(store.activity()) == table(tile_activity(store.facts()))


def test_reports_follow_loads_and_retries(spark, scratch_dir, monkeypatch):
    tiles = tile_rows(spark)
    chokepoints = spark.createDataFrame([(1, 1, 1, "A", "North"), (2, 1, 1, "B", "South")], schemas.CHOKEPOINTS)
    cities = spark.createDataFrame([(1, "X", "Town")], schemas.CITIES)
    rows = [(i, payload(f"e{i}", i % 4, f"2025-03-0{i % 5 + 1}T10:00:00Z", 40.0 + i)) for i in range(20)]
    rows += [(20, payload("edge", 0, "2026-01-01T00:00:00Z")), (21, payload("old", 0, "2021-01-01T00:00:00Z")), (22, payload("late", 0, "2026-01-01T00:00:01Z"))]

    def reports(store):
        return sorted(tuple(round(v, 6) if isinstance(v, float) else str(v) for v in r) for r in refresh_reports(store, tiles, chokepoints, cities, series_window()).collect())

    whole = FactStore(spark, os.path.join(scratch_dir, "whole"))
    load_batch(whole, raw(spark, *rows), tiles, 0, NOW)
    parts = FactStore(spark, os.path.join(scratch_dir, "parts"))
    for number, start in enumerate((0, 9)):
        load_batch(parts, raw(spark, *rows[start:start + (9 if not start else 99)]), tiles, number, NOW)
        reports(parts)
    want = reports(whole)
    assert reports(parts) == want and sum(r[0] == "daily_total" for r in want) == 6
    read = []
    monkeypatch.setattr(FactStore, "facts_written", lambda self, batch: read.append(batch))
    reports(parts)
    assert read == []  # nothing new to add up
    monkeypatch.undo()

    retry_dead_letters(parts, tiles, dt.datetime(2027, 1, 1, tzinfo=UTC))
    load_batch(whole, raw(spark, rows[-1]), tiles, 1, dt.datetime(2027, 1, 1, tzinfo=UTC))
    after = reports(parts)
    assert after == reports(whole) and after != want
    # The recovered event lies after the window, on a day that is in it for one moment.
    assert [r for r in after if r[0].startswith("daily")] == [r for r in want if r[0].startswith("daily")]


def test_reports_stop_if_facts_cannot_be_read(spark, scratch_dir):
    store, tiles = FactStore(spark, scratch_dir), tile_rows(spark)
    load_batch(store, raw(spark, (1, payload("a"))), tiles, 0, NOW)
    folder = os.path.join(scratch_dir, "facts", "batch_id=0")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            with open(os.path.join(folder, name), "wb") as file:
                file.write(b"deliberately corrupted for the test")
    with pytest.raises(Exception):
        refresh_reports(store, tiles, spark.createDataFrame([], schemas.CHOKEPOINTS), spark.createDataFrame([], schemas.CITIES), series_window())
    assert not os.path.exists(os.path.join(scratch_dir, "reports"))
