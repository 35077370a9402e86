"""Export events as keyed JSON messages, as the event producer publishes them.

A message is refused when the event breaks the wire model (an id of 1 to 128
characters, the one event type, a UUID tile id, 0 < mass <= 500, impact in the rated
range, a timestamp; a future time is allowed) or when its JSON exceeds the byte limit.
The key is the tile id; the value holds the six snake_case fields, with the time in UTC
to the microsecond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_TILE, MAX_EVENT_ID_LENGTH, MAX_PAYLOAD_BYTES, TileModel
from ..functions.partitioning import spread_narrow_input
from .ingest import computed_once, decode_events, gate_payloads

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def publish_events(events: DataFrame, max_bytes: int = MAX_PAYLOAD_BYTES, tile: TileModel = DEFAULT_TILE) -> DataFrame:
    """For rows with the typed event fields: ``key``, ``value`` (JSON) and ``refusal``
    (``out_of_range``, ``payload_too_large`` or null when published)."""
    eid, m, i = F.col("event_id"), F.col("mass_kg"), F.col("impact_multiplier")
    in_model = (eid.isNotNull() & (F.length(eid) >= 1) & (F.length(eid) <= MAX_EVENT_ID_LENGTH)
                & F.col("event_type").isNotNull() & F.col("tile_id").isNotNull()
                & m.isNotNull() & ~F.isnan(m) & (m > 0) & (m <= F.lit(tile.max_mass_kg))
                & i.isNotNull() & ~F.isnan(i) & (i >= F.lit(tile.min_impact)) & (i <= F.lit(tile.max_impact))
                & F.col("event_timestamp").isNotNull())
    body = F.to_json(F.struct(
        eid.alias("event_id"), F.col("event_type").alias("event_type"), F.col("tile_id").alias("tile_id"),
        m.alias("mass_kg"), i.alias("impact_multiplier"), F.col("event_timestamp").alias("timestamp"),
    ), {"timestampFormat": TIME_FORMAT, "timeZone": "UTC"})
    out = events.withColumns({"_ok": F.coalesce(in_model, F.lit(False)), "key": F.col("tile_id"), "value": body})
    refusal = (F.when(~F.col("_ok"), F.lit("out_of_range"))
               .when(F.octet_length("value") > max_bytes, F.lit("payload_too_large")))
    return out.withColumn("refusal", refusal).drop("_ok")


def publish_raw_events(raw: DataFrame, max_bytes: int = MAX_PAYLOAD_BYTES, tile: TileModel = DEFAULT_TILE) -> DataFrame:
    """Re-publish the decodable payloads of a delivery table: ``arrival_seq``, ``key``,
    ``value``, ``published`` and ``refusal``."""
    decoded = computed_once(decode_events(gate_payloads(spread_narrow_input(raw), max_bytes)), 
                            "arrival_seq", "gate", "decode_ok", "event_id", "event_type", "tile_id", "mass_kg",
                            "impact_multiplier", "event_timestamp")
    decodable = decoded.filter(F.col("gate").isNull() & F.col("decode_ok"))
    out = publish_events(decodable, max_bytes, tile)
    return out.select("arrival_seq", "key", "value", F.col("refusal").isNull().alias("published"), "refusal")
