"""Quota decisions as a stream, with each client's state kept between micro-batches.

Within a micro-batch a client's requests are judged in arrival order (request id); the
state carried to the next batch is the client's quota state. Decisions go to an
append-only Parquet sink whose commit log, together with the checkpoint, makes a restart
neither repeat nor lose a decision.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from .. import schemas
from ..config import DEFAULT_QUOTA, QuotaRules
from ..operators.quota import DECISION_SCHEMA, ClientState, QuotaMachine, attribute_requests

EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"

STATE_SCHEMA = T.StructType([
    T.StructField("window_start", T.LongType()),
    T.StructField("request_count", T.IntegerType()),
    T.StructField("violation_count", T.IntegerType()),
    T.StructField("first_violation_at", T.LongType()),
    T.StructField("penalty_until", T.LongType()),
    T.StructField("permanently_blocked", T.BooleanType()),
    T.StructField("last_seen_at", T.LongType()),
])


def _decider(rules: QuotaRules, look_every_ms: int):
    machine = QuotaMachine(rules)

    def decide(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        client = key[0]
        current = ClientState(*[None if pd.isna(v) else v for v in state.get]) if state.exists else None
        if state.hasTimedOut:
            forgotten = machine.forgotten_at(current)
            if forgotten is not None and forgotten <= state.getCurrentWatermarkMs() * 1000:
                state.remove()
                return
        else:
            rows = pd.concat(list(batches), ignore_index=True).sort_values("request_id", kind="stable")
            times = [int(t) for t in rows["_t"].tolist()]
            current = current or machine.start(times[0])
            allowed = [machine.decide(current, t) for t in times]
            state.update(tuple(current.as_row()))
            yield pd.DataFrame({"request_id": rows["request_id"], "client": client, "allowed": allowed})
        if not current.permanently_blocked:
            state.setTimeoutDuration(look_every_ms)

    return decide


def quota_decision_stream(requests_stream: DataFrame, rules: QuotaRules = DEFAULT_QUOTA, lateness: str = "1 hour",
                          look_every_ms: int | None = None) -> DataFrame:
    """Streaming decisions per attributed request.

    A client without requests is looked at every ``look_every_ms`` of the stream's running time (by
    default the rules' idle minutes). Its state is dropped once nothing in it counts any more for a
    request up to ``lateness`` older than the newest one seen, so decisions are the same as with all
    states kept. Clients blocked for good stay. Requests that come later still are judged too, as a
    new client's if the state is gone.

    The timer follows the running time because a timer on the requests' own time would make Spark
    leave out late requests."""
    attributed = (attribute_requests(requests_stream).withWatermark("ts", lateness)
                  .select("client", "request_id", "ts", F.unix_micros("ts").alias("_t")))
    return attributed.groupBy("client").applyInPandasWithState(
        _decider(rules, look_every_ms or rules.idle_minutes * 60_000), DECISION_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.ProcessingTimeTimeout)


def read_requests_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The request log as a stream from the Parquet files that ``path`` matches, be it a folder
    or a pattern of folders and files, oldest files first."""
    reader = spark.readStream.schema(schemas.REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_quota_stream(requests_stream: DataFrame, sink: str, checkpoint: str, rules: QuotaRules = DEFAULT_QUOTA,
                     available_now: bool = True, look_every_ms: int | None = None) -> StreamingQuery:
    """Start the decision stream into a Parquet sink at ``sink``. Idle clients are looked at when new
    requests come in: because of their timers, Spark would otherwise run batches without requests
    for ever, also where the stream is to end with its input."""
    writer = (quota_decision_stream(requests_stream, rules, look_every_ms=look_every_ms).writeStream.format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    settings = requests_stream.sparkSession.conf
    before = settings.get(EMPTY_BATCHES)
    settings.set(EMPTY_BATCHES, "false")
    try:
        return writer.start()  # the stream keeps the settings that it started with
    finally:
        settings.set(EMPTY_BATCHES, before)
