"""Ingest as repeated batch loads and as a stream: replays, restarts and late copies."""

import os

from pyspark.sql import functions as F

from sample_tables import sf_dir
from treadwatt.operators import ingest
from treadwatt.operators.inventory import tile_activity
from treadwatt.sources.store import FactStore
from treadwatt.sources.tables import Tables
import pytest

from treadwatt.config import DEFAULT_AS_OF
from treadwatt.plans import streams
from treadwatt.streaming.ingest_stream import ingest_batch, ingest_stream, load_batch, read_raw_stream


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


FACT_KEY = ["id", "event_id", "tile_id", "calculated_energy_joules"]
ACT_KEY = ["tile_id", "first_compression_at", "last_compression_at", "total_compressions"]


def test_batch_load_twice_changes_nothing(spark, scratch_dir):
    t = Tables(spark, sf_dir("sf0.001"))
    root = os.path.join(scratch_dir, "store")
    store = ingest_batch(spark, t.raw_events, t.tiles, root)
    facts1, letters1 = _rows(store.facts(), FACT_KEY), store.dead_letters().count()
    act1 = _rows(store.activity(), ACT_KEY)
    ingest_batch(spark, t.raw_events, t.tiles, root)
    assert _rows(store.facts(), FACT_KEY) == facts1
    assert store.dead_letters().count() == letters1
    assert _rows(store.activity(), ACT_KEY) == act1
    assert facts1 == _rows(ingest.ingest_facts(t.raw_events, t.tiles), FACT_KEY)


def test_replayed_batch_writes_same_rows(spark, scratch_dir):
    t = Tables(spark, sf_dir("sf0.001"))
    store = FactStore(spark, os.path.join(scratch_dir, "store"))
    first = t.raw_events.filter("arrival_seq < 1000")
    second = t.raw_events.filter("arrival_seq >= 1000")
    load_batch(store, first, t.tiles, 0)
    load_batch(store, second, t.tiles, 1)
    before = _rows(store.facts(), FACT_KEY), _rows(store.activity(), ACT_KEY), store.dead_letters().count()
    load_batch(store, second, t.tiles, 1)
    after = _rows(store.facts(), FACT_KEY), _rows(store.activity(), ACT_KEY), store.dead_letters().count()
    assert before == after
    whole = ingest.ingest_facts(t.raw_events, t.tiles)
    assert before[0] == _rows(whole, FACT_KEY)
    assert before[1] == _rows(tile_activity(whole), ACT_KEY)


def test_stream_in_many_batches_with_restart(spark, scratch_dir):
    t = Tables(spark, sf_dir("sf0.01"))
    src = os.path.join(scratch_dir, "raw")
    bounds = [0, 4000, 9000, 15000, 10 ** 9]

    def stage(i):
        part = t.raw_events.filter((F.col("arrival_seq") >= bounds[i]) & (F.col("arrival_seq") < bounds[i + 1]))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(src, f"part{i}"))

    root, ckpt = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "ckpt")

    def run():
        stream = read_raw_stream(spark, os.path.join(src, "*"), max_files_per_trigger=1)
        ingest_stream(stream, t.tiles, root, ckpt, DEFAULT_AS_OF).awaitTermination()

    stage(0)
    stage(1)
    run()
    stage(2)
    stage(3)
    run()
    run()
    store = FactStore(spark, root)
    assert len(store.batch_ids()) == 4
    whole = ingest.ingest_facts(t.raw_events, t.tiles)
    assert _rows(store.facts(), FACT_KEY) == _rows(whole, FACT_KEY)
    assert _rows(store.activity(), ACT_KEY) == _rows(tile_activity(whole), ACT_KEY)
    routed = ingest.route_events(t.raw_events, t.tiles)
    assert store.dead_letters().count() == ingest.dead_letters(routed).count()
    # Events from the whole year are kept: nothing is dropped for lateness.
    months = {r[0] for r in store.facts().select(F.month("event_timestamp")).distinct().collect()}
    assert len(months) == 12


def test_kafka_records_map_to_delivered_events(spark):
    from treadwatt.streaming.ingest_stream import from_kafka_records
    # Made-up records shaped like the Kafka source's rows.
    records = spark.createDataFrame([
        (bytearray(b"tile-a"), bytearray(b'{"event_id": "e1"}'), 0, 7),
        (None, bytearray(b"  "), 3, 7),
        (bytearray(b"tile-b"), None, 1, 8),
        (bytearray(b"tile-a"), bytearray("{\"event_id\": \"é\"}".encode()), 0, 8),
    ], "key binary, value binary, partition int, offset long")
    rows = from_kafka_records(records).collect()
    assert [r["arrival_seq"] for r in rows] == [7 << 16, (7 << 16) + 3, (8 << 16) + 1, 8 << 16]
    assert rows[0]["key"] == "tile-a" and rows[1]["key"] is None and rows[2]["value"] is None
    assert rows[3]["value"] == '{"event_id": "é"}'
    # Within a partition the sequence follows the offsets.
    assert rows[0]["arrival_seq"] < rows[3]["arrival_seq"]


def test_compacted_facts_prune_by_date(spark, scratch_dir):
    import datetime as dt
    from treadwatt.sources.store import read_facts_by_date
    t = Tables(spark, sf_dir("sf0.01"))
    store = FactStore(spark, os.path.join(scratch_dir, "store"))
    mid = t.raw_events.agg(F.percentile_approx("arrival_seq", 0.5)).first()[0]
    load_batch(store, t.raw_events.filter(F.col("arrival_seq") <= mid), t.tiles, 0)
    load_batch(store, t.raw_events.filter(F.col("arrival_seq") > mid), t.tiles, 1)
    target = store.compact_by_date(os.path.join(scratch_dir, "by_date"), 4)
    cols = ["id", "event_id", "tile_id", "calculated_energy_joules", "event_timestamp"]
    assert _rows(read_facts_by_date(spark, target), cols) == _rows(store.facts(), cols)
    since, until = dt.date(2025, 6, 1), dt.date(2025, 6, 30)
    june = read_facts_by_date(spark, target, since, until)
    plan = june._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    want = store.facts().filter(F.col("event_timestamp").between(dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 30, 23, 59, 59, 999999)))
    assert _rows(june, cols) == _rows(want, cols) and june.count() > 0


def test_not_seen_same_rows_with_and_without_broadcast(spark):
    from treadwatt.streaming.ingest_stream import not_seen
    history = spark.range(0, 50_000).selectExpr("concat('e', id) AS event_id")
    batch = spark.createDataFrame([(f"e{i}", i) for i in (3, 49_999, 50_000, 77_777)] + [("e3", 9)],
                                  "event_id string, n long")
    small = not_seen(batch, history, "event_id")
    plan = small._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    assert sorted(r["n"] for r in small.collect()) == [50_000, 77_777]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = not_seen(batch, history, "event_id", max_broadcast_keys=2)
        assert "SortMergeJoin" in large._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["n"] for r in large.collect()) == [50_000, 77_777]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_a_stopped_load_is_completed_by_the_next(spark, scratch_dir, monkeypatch, writes):
    t = Tables(spark, sf_dir("sf0.001"))
    whole = ingest_batch(spark, t.raw_events, t.tiles, os.path.join(scratch_dir, "whole"))
    write, done = FactStore._write, []

    def stops(self, *args):
        if len(done) == writes:
            raise RuntimeError("stopped")
        done.append(args)
        write(self, *args)

    root = os.path.join(scratch_dir, "stopped")
    monkeypatch.setattr(FactStore, "_write", stops)
    with pytest.raises(RuntimeError):
        ingest_batch(spark, t.raw_events, t.tiles, root)
    assert FactStore(spark, root).facts().count() == 0
    monkeypatch.setattr(FactStore, "_write", write)
    again = ingest_batch(spark, t.raw_events, t.tiles, root)
    for name in ("facts", "dead_letters", "activity"):
        assert sorted(map(str, getattr(again, name)().collect())) == sorted(map(str, getattr(whole, name)().collect()))


def test_streams_read_tables_kept_as_folders(spark, scratch_dir):
    t = Tables(spark, sf_dir("sf0.001"))
    for name in ("raw_events", "requests", "tiles"):
        getattr(t, name).repartition(3).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    for job in (streams.ingest_events_stream, streams.tile_activity_stream):
        assert sorted(map(str, job(spark, scratch_dir).collect())) == sorted(map(str, job(spark, sf_dir("sf0.001")).collect()))
    assert streams.quota_decisions_stream(spark, scratch_dir).count() == streams.quota_decisions_stream(spark, sf_dir("sf0.001")).count()
