"""Ingest as a batch load or a stream of micro-batches into a ``FactStore``.

Each batch (a load, or one micro-batch of the stream) is routed once; the routed rows are
cached because they feed three writes. New facts are the batch's first deliveries whose
event id no earlier batch stored; there is no watermark, so events of any age are kept
and ids are remembered for ever. Each write replaces only the batch's own partition, so a
replayed micro-batch (after a failure or a restart) rewrites identical rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..config import DEFAULT_AS_OF, MAX_BROADCAST_BATCH_KEYS, MAX_PAYLOAD_BYTES
from ..operators import ingest
from ..operators.inventory import activity_with_first, changed_activity
from ..sources.store import FACT, LETTER, FactStore, empty_frame

RECOVERED = "recovered"


def not_seen(batch: DataFrame, history: DataFrame, key: str,
             max_broadcast_keys: int = MAX_BROADCAST_BATCH_KEYS) -> DataFrame:
    """Rows of ``batch`` whose ``key`` does not occur in ``history``.

    When a count shows the batch has at most ``max_broadcast_keys`` rows, its keys are
    broadcast and the history is only scanned against them (a semi-join with no shuffle
    of the history); the few keys found again, at most one per batch row, are then
    broadcast back to an anti-join. A larger batch falls back to a shuffled anti-join.
    ``batch`` is evaluated more than once, so pass a persisted frame."""
    if batch.count() > max_broadcast_keys:
        return batch.join(history.select(key), key, "left_anti")
    seen = history.select(key).join(F.broadcast(batch.select(key)), key, "left_semi")
    return batch.join(F.broadcast(seen), key, "left_anti")


def give_way(store: FactStore, winners: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The ``winners`` that came in before the stored fact of their event id, if there is one, and
    the stored facts (``id``, ``tile_id``) that give way to them."""
    found = winners.count() <= MAX_BROADCAST_BATCH_KEYS
    hint = F.broadcast if found else (lambda df: df)
    stored = (store.facts(before=batch_id).join(hint(winners.select("event_id")), "event_id", "left_semi")
              .select("event_id", F.col("id").alias("_id"), F.col("created_at").alias("_at"), F.col("tile_id").alias("_tile")))
    met = winners.join(hint(stored), "event_id", "left")
    earlier = F.struct("recorded_at", "arrival_seq") < F.struct("_at", "_id")
    met = met.filter(F.col("_id").isNull() | earlier).persist()
    return met.select(*winners.columns), met.filter("_id is not null").select(F.col("_id").alias("id"), F.col("_tile").alias("tile_id"))


def corrected_activity(store: FactStore, gone: DataFrame, batch_id: int) -> DataFrame:
    """The activity, before batch ``batch_id``, of the tiles that lose the facts ``gone``."""
    tiles = gone.select("tile_id").distinct()
    left = store.facts(before=batch_id).join(tiles, "tile_id", "left_semi").join(gone.select("id"), "id", "left_anti")
    return (tiles.join(activity_with_first(left), "tile_id", "left")
            .withColumn("total_compressions", F.coalesce("total_compressions", F.lit(0)).cast("long")))


def load_batch(store: FactStore, raw: DataFrame, tiles: DataFrame, batch_id: int,
               as_of: dt.datetime | None = None, max_bytes: int = MAX_PAYLOAD_BYTES, active: Column | None = None) -> None:
    """Route, de-duplicate against batches before ``batch_id`` and write one batch.

    With a column ``recorded_at``, every record is judged by the time when it came in, copies of a
    record count once, and of an event's records the earliest is its fact: a stored one gives way
    to a record from before it. ``active`` says when a tile is in use (see ``route_events``).

    A micro-batch is bounded by its trigger, while the stored history only grows, so the
    checks against earlier batches broadcast the batch's keys rather than shuffle the
    history (see ``not_seen``). Only rejected payloads are kept while the batch is written."""
    as_of = as_of or DEFAULT_AS_OF
    recorded = "recorded_at" in raw.columns
    routed = ingest.route_events(raw, tiles, F.col("recorded_at") if recorded else as_of, max_bytes, active=active)
    routed = routed.withColumn("value", F.when(F.col("outcome").isin(*ingest.REJECTED), F.col("value"))).persist()
    winners = ingest.first_deliveries(routed.filter(F.col("outcome") == ingest.ADMITTED)).persist()
    letters = ingest.dead_letters(routed)
    letters = (letters.dropDuplicates(["arrival_seq"]) if recorded else letters).persist()
    removed = corrected = None
    try:
        earlier = store.has_batches_before(batch_id)
        new, letters_new = winners, letters
        if earlier:
            letters_new = not_seen(letters, store.letters_ever(batch_id), "arrival_seq")
            if recorded:
                new, gone = give_way(store, winners, batch_id)
                if gone.limit(1).count():
                    removed = gone.select(F.lit(FACT).alias("kind"), "id")
                    corrected = corrected_activity(store, gone, batch_id)
            else:
                new = not_seen(winners, store.facts(before=batch_id), "event_id")
        facts = ingest.to_facts(new, F.col("recorded_at") if recorded else ingest.as_of_literal(as_of)).persist()
        activity = changed_activity(store.activity_with_first(before=batch_id), facts, corrected, store.folds_at(batch_id))
        store.write_batch(batch_id, facts, letters_new, activity, removed)
        facts.unpersist()
    finally:
        letters.unpersist()
        winners.unpersist()
        routed.unpersist()


def retry_dead_letters(store: FactStore, tiles: DataFrame, as_of: dt.datetime,
                       max_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    """Judge all dead letters again at ``as_of`` and move those that now pass into the facts.

    Returns ``arrival_seq``, ``old_reason`` and ``outcome`` per dead letter: the new reason;
    ``recovered``, if it became a fact; or ``duplicate``, if its event is stored already or by a
    dead letter from before it. Recovered and duplicate rows leave the dead letters.

    The retry is a batch of the store like any load: the rows leave one table and enter the other
    when the batch is finished. A run that stopped before that has moved nothing, and the next does
    it all; after one that did finish, nothing is left to recover."""
    batch_id = store.next_batch_id()
    letters = store.dead_letters().select("arrival_seq", F.lit(None).cast("string").alias("key"), F.col("payload").alias("value"), F.col("reason").alias("old_reason"))
    routed = ingest.route_events(letters.drop("old_reason"), tiles, as_of, max_bytes).drop("value").persist()
    try:
        passing = routed.filter(F.col("outcome") == ingest.ADMITTED)
        new = not_seen(ingest.first_deliveries(passing).persist(), store.facts(), "event_id")
        facts = ingest.to_facts(new, ingest.as_of_literal(as_of)).persist()
        outcome = (F.when(F.col("_id").isNotNull(), F.lit(RECOVERED)).when(F.col("outcome") == ingest.ADMITTED, F.lit(ingest.DUPLICATE))
                   .otherwise(F.col("reason")))
        judged = (letters.select("arrival_seq", "old_reason").join(routed.select("arrival_seq", "outcome", "reason"), "arrival_seq")
                  .join(facts.select(F.col("id").alias("_id")), F.col("arrival_seq") == F.col("_id"), "left")
                  .select("arrival_seq", "old_reason", outcome.alias("outcome")))
        store.write_part(judged, "retries", batch_id)
        activity = changed_activity(store.activity_with_first(), facts, whole=store.folds_at(batch_id))
        store.write_batch(batch_id, facts, empty_frame(store.spark, schemas.DEAD_LETTERS), activity,
                          passing.select(F.lit(LETTER).alias("kind"), F.col("arrival_seq").alias("id")))
        facts.unpersist()
    finally:
        routed.unpersist()
    return store.one_part("retries", batch_id)


def ingest_batch(spark: SparkSession, raw: DataFrame, tiles: DataFrame, store_root: str,
                 as_of: dt.datetime | None = None) -> FactStore:
    """Load a table of deliveries as the next batch of the store. Loading the same rows
    again adds nothing: their ids are stored and their dead letters already written."""
    store = FactStore(spark, store_root)
    load_batch(store, raw, tiles, store.next_batch_id(), as_of)
    return store


def read_raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered events as a stream from the Parquet files that ``path`` matches, be it a
    folder or a pattern of folders and files, with the ``key``, ``value`` and
    ``arrival_seq`` columns, oldest files first. A Kafka topic read with
    ``format("kafka")`` and ``arrival_seq`` derived from partition and offset gives the
    same columns."""
    reader = spark.readStream.schema(schemas.RAW_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


# Room for partition numbers in ``arrival_seq``: a topic may have up to 2^16 partitions.
PARTITION_BITS = 16


def from_kafka_records(records: DataFrame, recorded: bool = False) -> DataFrame:
    """Delivered events from Kafka records (``key`` and ``value`` bytes, ``partition``,
    ``offset``): the key and payload as UTF-8 text and ``arrival_seq`` =
    offset * 2^16 + partition. Within a partition the sequence follows the offsets, which
    is the only delivery order Kafka gives; a tile's events share a key and so a
    partition, which is what de-duplication by first arrival needs. With ``recorded``, the records' own
    ``timestamp`` is kept as ``recorded_at``."""
    seq = F.shiftleft(F.col("offset").cast("long"), PARTITION_BITS) + F.col("partition").cast("long")
    return records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                          seq.alias("arrival_seq"), *([F.col("timestamp").alias("recorded_at")] if recorded else []))


def read_raw_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                   max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Delivered events as a stream from a Kafka topic, from the earliest offset, with the
    columns of ``read_raw_stream``. Needs the Spark Kafka connector on the cluster."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return from_kafka_records(reader.load())


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of a dumped topic as a stream, from the Parquet files that ``path`` matches, with
    their own time as ``recorded_at`` (see ``from_kafka_records`` for the other columns)."""
    reader = spark.readStream.schema(schemas.TOPIC_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return from_kafka_records(reader.parquet(path), recorded=True)


def ingest_stream(raw_stream: DataFrame, tiles: DataFrame | Callable[[], str], store_root: str, checkpoint: str,
                  as_of: dt.datetime | None = None, available_now: bool = True,
                  processing_time: str | None = None, active: Column | None = None) -> StreamingQuery:
    """Start the continuous ingest. Each micro-batch is loaded with its epoch id as the
    batch id; progress is kept in ``checkpoint``. Events are judged by ``as_of``, or else by
    the time when their micro-batch first started, or by their ``recorded_at`` if they have one.

    ``tiles`` is the tile table, or a function that names the Parquet table to use now. It is asked
    before each micro-batch, so that changes of the catalog count from the next batch on. The
    store notes the answer, and a batch that runs again reads the same table."""
    spark = raw_stream.sparkSession
    store = FactStore(spark, store_root)

    def process(batch: DataFrame, epoch_id: int) -> None:
        now, path = store.begin(int(epoch_id), tiles() if callable(tiles) else None)
        catalog = spark.read.schema(schemas.TILES).parquet(path) if callable(tiles) else tiles
        load_batch(store, batch, catalog, int(epoch_id), as_of or now, active=active)

    writer = raw_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
