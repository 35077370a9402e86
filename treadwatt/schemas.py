"""Fixed schemas of the stored tables. Nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_EVENTS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrival_seq", T.LongType()),
])

TILES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("tile_id", T.StringType()),
    T.StructField("chokepoint_id", T.LongType()),
    T.StructField("manufacturer_id", T.LongType()),
    T.StructField("size", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("installation_date", T.DateType()),
    T.StructField("removal_date", T.DateType()),
    T.StructField("last_inspection_date", T.DateType()),
    T.StructField("is_active", T.BooleanType()),
])

CHOKEPOINTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("place_type_id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
])

CITIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
])

MANUFACTURERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

PLACE_TYPES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("traffic_tier", T.StringType()),
])

DEVICES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("daily_required_wh", T.DoubleType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("path", T.StringType()),
    T.StructField("forwarded_for", T.StringType()),
    T.StructField("remote_addr", T.StringType()),
])

SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("mass", T.DoubleType()),
    T.StructField("mass_unit", T.StringType()),
    T.StructField("impact_multiplier", T.DoubleType()),
    T.StructField("compressions", T.LongType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("speed_unit", T.StringType()),
])

TILE_INSTANCE = T.StructType([
    T.StructField("tileId", T.StringType()),
    T.StructField("manufacturer", T.StringType()),
    T.StructField("size", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("installationDate", T.DateType()),
    T.StructField("lastInspectionDate", T.DateType()),
    T.StructField("isActive", T.BooleanType()),
])

REGISTRY_SITE = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("placeType", T.StringType()),
    T.StructField("tileInstances", T.ArrayType(TILE_INSTANCE)),
])

REGISTRY = T.StructType([
    T.StructField("entry_seq", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("chokepoints", T.ArrayType(REGISTRY_SITE)),
])

FACTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("tile_id", T.StringType()),
    T.StructField("mass_kg", T.DoubleType()),
    T.StructField("impact_multiplier", T.DoubleType()),
    T.StructField("calculated_force_newtons", T.DoubleType()),
    T.StructField("calculated_energy_joules", T.DoubleType()),
    T.StructField("activation_successful", T.BooleanType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
])

ACTIVITY = T.StructType([
    T.StructField("tile_id", T.StringType()),
    T.StructField("first_compression_at", T.TimestampType()),
    T.StructField("last_compression_at", T.TimestampType()),
    T.StructField("total_compressions", T.LongType()),
])

STORED_ACTIVITY = T.StructType([ACTIVITY.fields[0], T.StructField("first_id", T.LongType()), *ACTIVITY.fields[1:]])

REMOVED = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("id", T.LongType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("partition", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

CATALOG_FILES = T.StructType([
    T.StructField("file_seq", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("body", T.StringType()),
])

DEAD_LETTERS = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("dlq_key", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("digest", T.StringType()),
])

QUOTA_STATE = T.StructType([
    T.StructField("client_ip", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("request_count", T.IntegerType()),
    T.StructField("violation_count", T.IntegerType()),
    T.StructField("first_violation_at", T.TimestampType()),
    T.StructField("penalty_until", T.TimestampType()),
    T.StructField("permanently_blocked", T.BooleanType()),
    T.StructField("last_seen_at", T.TimestampType()),
])

BY_NAME = {
    "raw_events": RAW_EVENTS,
    "tiles": TILES,
    "chokepoints": CHOKEPOINTS,
    "cities": CITIES,
    "manufacturers": MANUFACTURERS,
    "place_types": PLACE_TYPES,
    "devices": DEVICES,
    "requests": REQUESTS,
    "scenarios": SCENARIOS,
    "registry": REGISTRY,
    "topic_records": TOPIC_RECORDS,
    "catalog_files": CATALOG_FILES,
    "facts": FACTS,
    "activity": ACTIVITY,
    "dead_letters": DEAD_LETTERS,
}
