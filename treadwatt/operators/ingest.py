"""Ingest: from delivered payloads to scored facts, dead letters and outcome counts.

Each delivered row is judged by the first step that applies:

1. null or blank payload: dropped, with no dead letter;
2. more than ``max_bytes`` UTF-8 bytes: dead letter ``payload_too_large: N``;
3. not a strict JSON object with only the six event keys, an unknown or blank event type,
   a bad UUID, number or timestamp: dead letter ``json_parse_error``;
4. a broken field rule: dead letter ``validation_failed``;
5. tile unknown, inactive or out of service on the event's UTC date: dead letter
   ``unknown_or_inactive_tile``;
6. otherwise admitted. Among admitted rows with one event id only the earliest delivery
   (smallest ``arrival_seq``) becomes a fact; later ones are duplicates.

The whole route is one projection over the raw rows and one join with the tile catalog;
de-duplication is an aggregation on the event id with map-side combining, so a hot event
id or tile never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import (DEFAULT_AS_OF, DEFAULT_TILE, EVENT_FIELDS, EVENT_TYPE, MAX_BROADCAST_TILES,
                      MAX_EVENT_ID_LENGTH, MAX_PAYLOAD_BYTES, TileModel)
from ..functions import energy
from ..functions.partitioning import spread_narrow_input
from ..functions.text import (EPOCH_INT_PATTERN, EPOCH_NUMBER_PATTERN, UUID_PATTERN,
                              ZONED_INSTANT_PATTERN, is_blank, is_whitespace_only, jvm_trim, utc_date)

DROPPED = "dropped"
TOO_LARGE = "payload_too_large"
PARSE_ERROR = "json_parse_error"
VALIDATION_FAILED = "validation_failed"
UNKNOWN_TILE = "unknown_or_inactive_tile"
ADMITTED = "admitted"
DUPLICATE = "duplicate"
STORED = "stored"

REJECTED = (TOO_LARGE, PARSE_ERROR, VALIDATION_FAILED, UNKNOWN_TILE)

_WIRE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in EVENT_FIELDS]
    + [T.StructField("_corrupt_record", T.StringType())]
)

# Strict JSON, as the event decoder reads it: no single quotes, no NaN or Infinity tokens.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
}


# The years 1 to 9999 in epoch seconds.
MIN_EPOCH_SECOND, MAX_EPOCH_SECOND = -62_135_596_800, 253_402_300_799


def as_of_literal(as_of: dt.datetime | Column | None) -> Column:
    """A timestamp literal for the job clock (aware datetimes are taken as given). A column, such
    as the time when each record came in, is used as it is."""
    if isinstance(as_of, Column):
        return as_of
    value = as_of or DEFAULT_AS_OF
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def gate_payloads(raw: DataFrame, max_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    """Adds ``gate``: ``dropped`` for null or blank payloads, ``payload_too_large`` for
    oversized ones, else null; and ``payload_bytes``."""
    size = F.octet_length("value")
    return raw.withColumns({
        "payload_bytes": size,
        "gate": F.when(F.col("value").isNull() | is_whitespace_only(F.col("value")), F.lit(DROPPED))
                 .when(size > max_bytes, F.lit(TOO_LARGE)),
    })


def _number_text(text: Column) -> tuple[Column, Column]:
    """(value, ok) for a number field: absent or null reads as 0, a quoted number is
    accepted, anything else fails decoding."""
    parsed = text.try_cast("double")
    value = F.when(text.isNull(), F.lit(0.0)).otherwise(parsed)
    return value, text.isNull() | parsed.isNotNull()


def _timestamp_text(text: Column) -> tuple[Column, Column]:
    """(value, ok) for the timestamp: a zoned ISO-8601 instant or epoch seconds; blank text
    counts as missing."""
    text = F.when(~is_whitespace_only(text), text)
    full = F.regexp_replace(text, r"(T[0-9]{2}:[0-9]{2})(Z|[+-])", "$1:00$2")
    iso = F.when(text.rlike(ZONED_INSTANT_PATTERN), F.regexp_replace(full, "([+-][0-9]{2})([0-9]{2})$", "$1:$2").try_cast("timestamp"))
    # A number beyond the calendar's range, such as microseconds, is its first or last second:
    # still a time, for the rules to judge.
    number = F.when(text.rlike(EPOCH_NUMBER_PATTERN), text.try_cast("double"))
    inside = F.abs(number) <= MAX_EPOCH_SECOND
    epoch_int = F.when(inside & text.rlike(EPOCH_INT_PATTERN), F.timestamp_seconds(text.try_cast("bigint")))
    epoch_num = F.when(inside, text.try_cast("decimal(38,9)").try_cast("timestamp")).otherwise(
        F.when(number > 0, F.timestamp_seconds(F.lit(MAX_EPOCH_SECOND))).when(number < 0, F.timestamp_seconds(F.lit(MIN_EPOCH_SECOND))))
    value = F.coalesce(iso, epoch_int, epoch_num)
    return value, text.isNull() | value.isNotNull()


def decode_events(df: DataFrame) -> DataFrame:
    """Adds the typed event fields and ``decode_ok``.

    The payload must start, white space aside, with a JSON object with no key other than the
    six event keys; what follows the object is ignored. Missing or null fields decode as null, except numbers, which
    read as 0. ``event_type`` must be ``tile_compression`` after trimming, in any case;
    ``tile_id`` a UUID in any case (returned lower-cased)."""
    # Payloads the gate already rejected (blank or oversized) are not parsed at all.
    text = F.when(F.col("gate").isNull(), F.col("value")) if "gate" in df.columns else F.col("value")
    wire = F.from_json(text, _WIRE_SCHEMA, _JSON_OPTIONS)
    keys = F.json_object_keys(text)
    known = F.array(*[F.lit(f) for f in EVENT_FIELDS])
    df = df.withColumns({"_wire": wire, "_keys": keys})
    w = F.col("_wire")
    is_object = F.col("_keys").isNotNull() & w["_corrupt_record"].isNull()
    only_known = F.size(F.array_except(F.col("_keys"), known)) == 0

    # An object or list reads as its JSON text, which a quoted id may look like too.
    id_ok = w["event_id"].isNull() | ~w["event_id"].rlike(r"^[\[{]") | ~text.rlike(r'"event_id"\s*:\s*[\[{]')
    etype_text = w["event_type"]
    etype_ok = etype_text.isNull() | (F.lower(jvm_trim(etype_text)) == F.lit(EVENT_TYPE))
    tile_text = w["tile_id"]
    tile_ok = tile_text.isNull() | tile_text.rlike(UUID_PATTERN)
    mass, mass_ok = _number_text(w["mass_kg"])
    impact, impact_ok = _number_text(w["impact_multiplier"])
    ts, ts_ok = _timestamp_text(w["timestamp"])

    ok = F.coalesce(is_object & only_known & id_ok & etype_ok & tile_ok & mass_ok & impact_ok & ts_ok, F.lit(False))
    return df.withColumns({
        "decode_ok": ok,
        "event_id": w["event_id"],
        "event_type": F.when(etype_text.isNotNull(), F.lit(EVENT_TYPE)),
        "tile_id": F.lower(tile_text),
        "mass_kg": mass,
        "impact_multiplier": impact,
        "event_timestamp": ts,
    }).drop("_wire", "_keys")


def computed_once(df: DataFrame, *columns: str) -> DataFrame:
    """The named columns of ``df``, behind a step that a later filter stays above. Spark would
    otherwise move the filter below decoding and parse the payload again for each condition."""
    return df.select(F.inline(F.array(F.struct(*columns))))


def violations(as_of: dt.datetime | Column | None = None, tile: TileModel = DEFAULT_TILE) -> Column:
    """Sorted names of the broken field rules of a decoded event."""
    eid, m, i, ts = F.col("event_id"), F.col("mass_kg"), F.col("impact_multiplier"), F.col("event_timestamp")
    broken = [
        ("event_id", eid.isNull() | is_blank(eid) | (F.length(eid) > MAX_EVENT_ID_LENGTH)),
        ("event_type", F.col("event_type").isNull()),
        ("impact_multiplier", i.isNull() | F.isnan(i) | (i < F.lit(tile.min_impact)) | (i > F.lit(tile.max_impact))),
        ("mass_kg", m.isNull() | F.isnan(m) | (m <= F.lit(0.0)) | (m > F.lit(tile.max_mass_kg))),
        ("tile_id", F.col("tile_id").isNull()),
        ("timestamp", ts.isNull() | (ts > as_of_literal(as_of))),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in broken]))


def validate_events(df: DataFrame, as_of: dt.datetime | Column | None = None,
                    tile: TileModel = DEFAULT_TILE) -> DataFrame:
    """Adds ``violations``, the broken rules of each decoded row (empty when valid)."""
    return df.withColumn("violations", F.when(F.col("decode_ok"), violations(as_of, tile)))


def _tile_service(tiles: DataFrame, max_broadcast_tiles: int = MAX_BROADCAST_TILES) -> DataFrame:
    """The catalog's service columns, marked for broadcast when the catalog has at most
    ``max_broadcast_tiles`` rows (counted: one small job over the catalog). A larger
    catalog is joined by shuffle, with adaptive skew-join splitting of a hot tile."""
    service = tiles.select(
        F.col("tile_id").alias("_tile_key"),
        F.col("is_active").alias("_active"),
        F.col("installation_date").alias("_installed"),
        F.col("removal_date").alias("_removed"),
    )
    return F.broadcast(service) if tiles.count() <= max_broadcast_tiles else service


def active_now() -> Column:
    """A tile is in use if the catalog says so today."""
    return F.coalesce(F.col("_active"), F.lit(False))


def active_at(moment: Column) -> Column:
    """A tile was in use at ``moment``: it still is, or was removed later, on a known date (UTC)
    whose end counts."""
    return active_now() | F.coalesce(utc_date(moment) <= F.col("_removed"), F.lit(False))


def route_events(raw: DataFrame, tiles: DataFrame, as_of: dt.datetime | Column | None = None,
                 max_bytes: int = MAX_PAYLOAD_BYTES, tile: TileModel = DEFAULT_TILE,
                 max_broadcast_tiles: int = MAX_BROADCAST_TILES, active: Column | None = None) -> DataFrame:
    """Every delivered row with its ``outcome`` (one of the rejection reasons, ``dropped``
    or ``admitted``), its dead-letter ``reason`` and the decoded event fields.

    ``as_of`` may be a column of ``raw``; ``recorded_at`` is kept where ``raw`` has it. ``active``
    says whether a tile is in use, by default today.

    Admission is one left join with the tile catalog, broadcast when the catalog's size
    is checked to be small, so the delivered rows (payloads included) are not shuffled.
    Otherwise rows that cannot be admitted carry a join key that matches no tile and
    spreads evenly, so they never pile up in one partition, and a hot tile is split by
    adaptive skew-join handling."""
    df = validate_events(decode_events(gate_payloads(spread_narrow_input(raw), max_bytes)), as_of, tile)
    candidate = F.col("gate").isNull() & F.col("decode_ok") & (F.size("violations") == 0)
    df = df.withColumn("_candidate", candidate).withColumn(
        "_join_key",
        F.when(F.col("_candidate"), F.col("tile_id"))
        .otherwise(F.concat(F.lit("~"), F.col("arrival_seq").cast("string"))),
    )
    service = _tile_service(tiles, max_broadcast_tiles)
    joined = df.join(service, df["_join_key"] == service["_tile_key"], "left")
    day = utc_date(F.col("event_timestamp"))
    in_service = (
        F.col("_tile_key").isNotNull() & (active_now() if active is None else active)
        & (day >= F.col("_installed"))
        & (F.col("_removed").isNull() | (day <= F.col("_removed")))
    )
    outcome = (
        F.when(F.col("gate").isNotNull(), F.col("gate"))
        .when(~F.col("decode_ok"), F.lit(PARSE_ERROR))
        .when(F.size("violations") > 0, F.lit(VALIDATION_FAILED))
        .when(F.coalesce(in_service, F.lit(False)), F.lit(ADMITTED))
        .otherwise(F.lit(UNKNOWN_TILE))
    )
    reason = F.when(F.col("outcome") == TOO_LARGE,
                    F.concat(F.lit(TOO_LARGE + ": "), F.col("payload_bytes").cast("string"))) \
        .when(F.col("outcome").isin(*REJECTED), F.col("outcome"))
    return (
        joined.withColumn("outcome", outcome)
        .withColumn("reason", reason)
        .select("arrival_seq", "key", "value", "outcome", "reason", "violations",
                "event_id", "event_type", "tile_id", "mass_kg", "impact_multiplier", "event_timestamp",
                *[c for c in ("recorded_at",) if c in raw.columns])
    )


def event_violations(raw: DataFrame, as_of: dt.datetime | None = None,
                     max_bytes: int = MAX_PAYLOAD_BYTES, tile: TileModel = DEFAULT_TILE) -> DataFrame:
    """For each non-blank, not oversized, decodable payload that breaks a rule: its
    ``arrival_seq`` and the sorted names of the broken fields."""
    df = computed_once(validate_events(decode_events(gate_payloads(spread_narrow_input(raw), max_bytes)), as_of, tile),
                       "arrival_seq", "gate", "decode_ok", "violations")
    return (df.filter(F.col("gate").isNull() & F.col("decode_ok") & (F.size("violations") > 0))
            .select("arrival_seq", F.col("violations").alias("fields")))


def _uuid_halves(text: Column) -> tuple[Column, Column]:
    """A canonical UUID's 128 bits as two signed longs."""
    digits = F.regexp_replace(text, "-", "")
    return (F.conv(F.substring(digits, 1, 16), 16, -10).cast("long"),
            F.conv(F.substring(digits, 17, 16), 16, -10).cast("long"))


def _uuid_text(high: Column, low: Column) -> Column:
    """Lower-case canonical UUID text from its two halves."""
    h = F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))
    return F.concat_ws("-", *[F.substring(h, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def _delivery_order(admitted: DataFrame) -> Column:
    """What the first delivery of an event has least of: the time when it came in, if there is a
    ``recorded_at``, and then ``arrival_seq``. Both are one number, which aggregates fast."""
    seq = F.col("arrival_seq")
    if "recorded_at" not in admitted.columns:
        return seq
    return F.unix_micros("recorded_at").cast("decimal(18,0)") * F.lit(Decimal(10) ** 19) + seq.cast("decimal(19,0)")


def first_deliveries(admitted: DataFrame, stored_event_ids: DataFrame | None = None) -> DataFrame:
    """One row per event id: the admitted delivery with the smallest ``arrival_seq``, and
    ``deliveries``, the number of admitted rows of that id. With a column ``recorded_at`` the
    earliest comes first, and ``arrival_seq`` decides between equal times.

    The winner's fields are taken with ``min_by`` (the order is total, so the
    pick is exact). Every aggregated value is a fixed-width number (the admitted tile id
    is a canonical UUID, carried as two longs), so Spark plans a hash aggregate that
    combines map-side before the shuffle. With ``stored_event_ids``, ids already stored
    are left out, however their content differs."""
    order = _delivery_order(admitted)
    high, low = _uuid_halves(F.col("tile_id"))
    recorded = "recorded_at" in admitted.columns
    winners = (admitted.groupBy("event_id").agg(
        F.min_by("arrival_seq", order).alias("arrival_seq"),
        F.min_by(high, order).alias("_tile_high"),
        F.min_by(low, order).alias("_tile_low"),
        F.min_by("mass_kg", order).alias("mass_kg"),
        F.min_by("impact_multiplier", order).alias("impact_multiplier"),
        F.min_by(F.unix_micros("event_timestamp"), order).alias("_micros"),
        *([F.min(F.unix_micros("recorded_at")).alias("_recorded")] if recorded else []),
        F.count(F.lit(1)).alias("deliveries"))
        .select("event_id", "arrival_seq", _uuid_text(F.col("_tile_high"), F.col("_tile_low")).alias("tile_id"),
                "mass_kg", "impact_multiplier", F.timestamp_micros("_micros").alias("event_timestamp"),
                *([F.timestamp_micros("_recorded").alias("recorded_at")] if recorded else []), "deliveries"))
    if stored_event_ids is not None:
        winners = winners.join(stored_event_ids.select("event_id"), "event_id", "left_anti")
    return winners


def score_events(df: DataFrame, tile: TileModel = DEFAULT_TILE) -> DataFrame:
    """Adds force, joules and the activation flag to rows with ``mass_kg`` and
    ``impact_multiplier``."""
    m, i = F.col("mass_kg"), F.col("impact_multiplier")
    return df.withColumns({
        "calculated_force_newtons": energy.force_newtons(m, i, tile),
        "calculated_energy_joules": energy.joules_per_step(m, i, tile),
        "activation_successful": energy.activated(m, i, tile),
    })


FACT_COLUMNS = ("id", "event_id", "event_type", "tile_id", "mass_kg", "impact_multiplier",
                "calculated_force_newtons", "calculated_energy_joules", "activation_successful",
                "event_timestamp", "created_at")


def to_facts(winners: DataFrame, created_at: Column, tile: TileModel = DEFAULT_TILE) -> DataFrame:
    """Fact rows from first deliveries: ``id`` is the delivery's ``arrival_seq``."""
    return (score_events(winners, tile)
            .withColumns({"id": F.col("arrival_seq"), "event_type": F.lit(EVENT_TYPE),
                          "created_at": created_at})
            .select(*FACT_COLUMNS))


def ingest_facts(raw: DataFrame, tiles: DataFrame, as_of: dt.datetime | None = None,
                 max_bytes: int = MAX_PAYLOAD_BYTES, tile: TileModel = DEFAULT_TILE,
                 stored_event_ids: DataFrame | None = None) -> DataFrame:
    """The facts a batch of deliveries yields: routed, de-duplicated and scored.
    ``created_at`` is the load clock ``as_of``, so a replay writes identical rows."""
    routed = route_events(raw, tiles, as_of, max_bytes, tile)
    admitted = routed.filter(F.col("outcome") == ADMITTED)
    return to_facts(first_deliveries(admitted, stored_event_ids), as_of_literal(as_of), tile)


def dead_letters(routed: DataFrame) -> DataFrame:
    """Rejected payloads, unchanged, keyed by the original key (or ``unknown``) and the
    reason, with the first 16 hex digits of the payload's SHA-256 as a digest."""
    return (routed.filter(F.col("outcome").isin(*REJECTED))
            .select(
                "arrival_seq",
                F.concat(F.coalesce(F.col("key"), F.lit("unknown")), F.lit("|"), F.col("reason")).alias("dlq_key"),
                "reason",
                F.col("value").alias("payload"),
                F.substring(F.sha2(F.col("value"), 256), 1, 16).alias("digest"),
            ))


def outcome_counts(routed: DataFrame) -> DataFrame:
    """Rows per outcome: dropped, each rejection reason, duplicate and stored. The
    counts add up to the delivered rows.

    One pass: rows are first counted per (outcome, event id of admitted rows), which
    collapses everything but admitted ids map-side; a second tiny aggregate splits the
    admitted groups into one stored row each and the rest as duplicates."""
    per_id = (routed
              .groupBy("outcome", F.when(F.col("outcome") == ADMITTED, F.col("event_id")).alias("_eid"))
              .agg(F.count(F.lit(1)).alias("_n")))
    admitted = F.col("outcome") == ADMITTED
    expanded = per_id.select(
        F.explode(F.when(admitted, F.array(
            F.struct(F.lit(STORED).alias("outcome"), F.lit(1).cast("bigint").alias("rows")),
            F.struct(F.lit(DUPLICATE).alias("outcome"), (F.col("_n") - 1).alias("rows")),
        )).otherwise(F.array(F.struct(F.col("outcome").alias("outcome"), F.col("_n").alias("rows")))))
        .alias("o")
    ).select("o.*")
    return (expanded.groupBy("outcome").agg(F.sum("rows").alias("rows"))
            .filter(F.col("rows") > 0))
