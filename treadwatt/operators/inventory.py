"""Tile inventory: usage per tile, catalog counts, stale tiles, site summaries and sorting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, STALE_AFTER_DAYS
from ..functions.ordering import small_position, with_position
from ..functions.energy import watt_hours_rounded
from .dimensions import tile_dimension
from .ledger import clamp_size
from .metrics import per_tile_totals

EM_DASH = "—"
DAY_MICROS = 86_400_000_000


def _ts(t: dt.datetime | None) -> Column:
    t = t or DEFAULT_AS_OF
    t = t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(t.timestamp() * 1_000_000)))


def fail_if_empty(df: DataFrame, message: str) -> DataFrame:
    """``df`` unchanged, except that running it fails when it has no rows. The check is
    one extra aggregate in the same job; nothing is collected."""
    first = df.columns[0]
    guard = (df.agg(F.count(F.lit(1)).alias("_n"))
             .select(F.when(F.col("_n") == 0, F.raise_error(F.lit(message))).alias("_g"))
             .filter(F.col("_g").isNotNull()))
    filler = [F.lit(None).cast(df.schema[c].dataType).alias(c) for c in df.columns[1:]]
    return df.unionByName(guard.select(F.col("_g").cast(df.schema[first].dataType).alias(first), *filler))


def tile_activity(facts: DataFrame) -> DataFrame:
    """Per tile with facts: the count, the event time of the first fact to arrive
    (smallest id, not always the earliest time) and the latest event time. All three are
    partial aggregates, so a hot tile is combined map-side."""
    return activity_with_first(facts).drop("first_id")


def activity_with_first(facts: DataFrame) -> DataFrame:
    """Tile activity with ``first_id``, the id of the first fact, by which batches merge."""
    return facts.groupBy("tile_id").agg(
        F.min("id").alias("first_id"),
        F.min_by("event_timestamp", "id").alias("first_compression_at"),
        F.max("event_timestamp").alias("last_compression_at"),
        F.count(F.lit(1)).alias("total_compressions"),
    )


def changed_activity(previous: DataFrame, facts: DataFrame, corrected: DataFrame | None = None, whole: bool = False) -> DataFrame:
    """The activity of the tiles that a batch of new ``facts`` touches, or with ``whole`` of all.

    ``previous`` is the stored activity with ``first_id``. ``corrected`` holds new rows for tiles
    that lost facts, with a count of 0 where none is left. Times and counts of the batch are added
    to these rows; a tile's first fact is the one with the smallest id, whichever batch brings it."""
    rows = previous if corrected is None else previous.join(corrected.select("tile_id"), "tile_id", "left_anti")
    rows = rows.withColumn("_new", F.lit(False)).unionByName(activity_with_first(facts).withColumn("_new", F.lit(True)))
    if corrected is not None:
        rows = rows.unionByName(corrected.withColumn("_new", F.lit(True)))
    merged = rows.groupBy("tile_id").agg(
        F.min("first_id").alias("first_id"),
        F.min_by("first_compression_at", "first_id").alias("first_compression_at"),
        F.max("last_compression_at").alias("last_compression_at"),
        F.sum("total_compressions").alias("total_compressions"),
        F.max("_new").alias("_new"))
    return (merged if whole else merged.filter("_new")).drop("_new")


DETAIL_COLUMNS = ("tile_id", "manufacturer_name", "size", "color", "installation_date", "removal_date",
                  "last_inspection_date", "active", "city_name", "city_code", "chokepoint_name",
                  "chokepoint_code", "place_type_code", "traffic_tier", "first_compression_at",
                  "last_compression_at", "total_compressions")


def tile_details(tiles: DataFrame, chokepoints: DataFrame, cities: DataFrame, manufacturers: DataFrame,
                 place_types: DataFrame, activity: DataFrame) -> DataFrame:
    """Every tile, inactive ones included, with its dimensions and usage: null times and
    a count of 0 without activity. Keeps ``chokepoint_id`` for grouping by site."""
    dim = tile_dimension(tiles, chokepoints, cities, manufacturers, place_types)
    return (dim.join(activity, "tile_id", "left")
            .withColumn("total_compressions", F.coalesce(F.col("total_compressions"), F.lit(0)).cast("bigint"))
            .withColumn("active", F.col("is_active"))
            .select(*DETAIL_COLUMNS, "chokepoint_id", "manufacturer_id"))


def stale_flag(details: DataFrame, as_of: dt.datetime | None = None, days: int = STALE_AFTER_DAYS) -> Column:
    cutoff = _ts(as_of) - F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(days))
    last = F.col("last_compression_at")
    return F.coalesce(F.col("active"), F.lit(False)) & (last.isNull() | (last < cutoff))


def tile_status(details: DataFrame, as_of: dt.datetime | None = None, days: int = STALE_AFTER_DAYS,
                hide_stale: bool = False) -> DataFrame:
    """Each tile's stale flag, status (``stale``, else ``no_activity`` when never used,
    else null) and whole idle days (24-hour periods since the last use; 0 if that lies
    ahead, null if never used). ``hide_stale`` drops stale tiles."""
    last = F.col("last_compression_at")
    elapsed = F.unix_micros(_ts(as_of)) - F.unix_micros(last)
    idle = F.when(last.isNull(), F.lit(None)).when(elapsed < 0, F.lit(0)).otherwise(
        F.floor(elapsed / F.lit(DAY_MICROS)))
    out = details.withColumns({
        "stale": stale_flag(details, as_of, days),
    }).withColumns({
        "status": F.when(F.col("stale"), F.lit("stale")).when(last.isNull(), F.lit("no_activity")),
        "idle_days": idle.cast("bigint"),
    })
    if hide_stale:
        out = out.filter(~F.col("stale"))
    return out


def stale_tiles(details: DataFrame, as_of: dt.datetime | None = None, days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Active tiles never used or last used before ``as_of`` minus ``days`` days."""
    return details.filter(stale_flag(details, as_of, days))


def active_tiles(tiles: DataFrame) -> DataFrame:
    """Ids of active tiles; running it fails when there are none."""
    return fail_if_empty(tiles.filter(F.col("is_active")).select("tile_id"), "no active tiles")


def _active_per_site(tiles: DataFrame) -> DataFrame:
    return (tiles.filter(F.col("is_active")).groupBy("chokepoint_id")
            .agg(F.count(F.lit(1)).alias("active_tile_count")))


def manufacturer_counts(manufacturers: DataFrame, tiles: DataFrame) -> DataFrame:
    """Every manufacturer with its number of active tiles (0 when none)."""
    per = (tiles.filter(F.col("is_active")).groupBy("manufacturer_id")
           .agg(F.count(F.lit(1)).alias("active_tile_count")))
    return (manufacturers.join(per, manufacturers["id"] == per["manufacturer_id"], "left")
            .select("id", "name", F.coalesce("active_tile_count", F.lit(0)).cast("bigint").alias("active_tile_count")))


def city_counts(cities: DataFrame, chokepoints: DataFrame, tiles: DataFrame) -> DataFrame:
    """Every city with its number of sites and of active tiles at them (zeros kept)."""
    sites = chokepoints.groupBy("city_id").agg(F.count(F.lit(1)).alias("chokepoint_count"))
    active = (_active_per_site(tiles)
              .join(chokepoints.select(F.col("id").alias("chokepoint_id"), "city_id"), "chokepoint_id")
              .groupBy("city_id").agg(F.sum("active_tile_count").alias("active_tile_count")))
    return (cities.join(sites, cities["id"] == sites["city_id"], "left").drop("city_id")
            .join(active, cities["id"] == active["city_id"], "left")
            .select("id", "code", "name",
                    F.coalesce("chokepoint_count", F.lit(0)).cast("bigint").alias("chokepoint_count"),
                    F.coalesce("active_tile_count", F.lit(0)).cast("bigint").alias("active_tile_count")))


def chokepoint_counts(cities: DataFrame, chokepoints: DataFrame, place_types: DataFrame, tiles: DataFrame,
                      city_id: int | None = None) -> DataFrame:
    """Sites of one city (or all) with place type and active tile count (0 when none).
    An unknown city gives no rows."""
    sites = chokepoints.join(cities.select(F.col("id").alias("city_id")), "city_id", "left_semi")
    if city_id is not None:
        sites = sites.filter(F.col("city_id") == F.lit(int(city_id)))
    kinds = place_types.select(F.col("id").alias("place_type_id"), F.col("code").alias("place_type_code"),
                               F.col("label").alias("place_type_label"), "traffic_tier")
    active = _active_per_site(tiles)
    return (sites.join(kinds, "place_type_id", "left")
            .join(active, sites["id"] == active["chokepoint_id"], "left")
            .select("id", "city_id", "code", "name", "place_type_code", "place_type_label", "traffic_tier",
                    F.coalesce("active_tile_count", F.lit(0)).cast("bigint").alias("active_tile_count")))


def list_place_types(place_types: DataFrame) -> DataFrame:
    """Place types with their 0-based position by code (binary order)."""
    return small_position(place_types, [F.col("code").asc(), F.col("id").asc()])


def tiles_page(details: DataFrame, chokepoint_id: int, page: int = 0, size: int | None = None) -> DataFrame:
    """One page of a site's tiles, inactive ones included, by tile id."""
    if page is None or page < 0:
        raise ValueError("page must be >= 0")
    n = clamp_size(size)
    order = [F.col("tile_id").asc()]
    top = details.filter(F.col("chokepoint_id") == F.lit(int(chokepoint_id))).orderBy(*order).offset(page * n).limit(n)
    return small_position(top, order)


def inventory_summary(status: DataFrame) -> DataFrame:
    """Per site with tiles: registered, active, inactive and stale tiles, and
    compressions summed over all of them."""
    return status.groupBy("chokepoint_id").agg(
        F.count(F.lit(1)).alias("registered"),
        F.count_if(F.col("active")).alias("active"),
        F.count_if(~F.col("active")).alias("inactive"),
        F.count_if(F.col("stale")).alias("stale"),
        F.sum("total_compressions").cast("bigint").alias("total_compressions"),
        F.max("last_compression_at").alias("last_compression_at"),
    )


def _label(c: Column) -> Column:
    trimmed = F.regexp_replace(c, r"^[\s\u00a0\ufeff]+|[\s\u00a0\ufeff]+$", "")
    return F.when(c.isNull() | (trimmed == ""), F.lit(EM_DASH)).otherwise(trimmed)


def inventory_breakdown(tiles: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """Per site, tile counts by manufacturer, by size and by color, inactive tiles
    included. Labels are trimmed and a blank shows as an em dash; case and accents
    count. One unpivot, then one aggregate."""
    makers = manufacturers.select(F.col("id").alias("manufacturer_id"), F.col("name").alias("_maker"))
    labelled = tiles.join(makers, "manufacturer_id", "left").select(
        "chokepoint_id",
        F.array(
            F.struct(F.lit("manufacturer").alias("dimension"), _label(F.col("_maker")).alias("label")),
            F.struct(F.lit("size").alias("dimension"), _label(F.col("size")).alias("label")),
            F.struct(F.lit("color").alias("dimension"), _label(F.col("color")).alias("label")),
        ).alias("_d"))
    return (labelled.select("chokepoint_id", F.explode("_d").alias("d"))
            .groupBy("chokepoint_id", F.col("d.dimension").alias("dimension"), F.col("d.label").alias("label"))
            .agg(F.count(F.lit(1)).alias("tiles")))


def natural_key(c: Column) -> Column:
    """Text sort key that ignores case and accents and compares digit runs as numbers:
    a digit run loses its leading zeros and is preceded by its length, so a longer number of
    any size comes later; then the result is collated."""
    parts = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(r"(\d+|\D+)"), 1)
    padded = F.transform(parts, lambda t: F.when(t.rlike(r"^\d+$"), F.concat(
        F.lpad(F.length(F.regexp_replace(t, "^0+", "")).cast("string"), 10, "0"), F.regexp_replace(t, "^0+", ""))).otherwise(t))
    return F.collate(F.array_join(padded, ""), "UNICODE_CI_AI")


INVENTORY_SORTS = ("tile_id", "manufacturer", "size", "color", "installation_date", "last_compression_at",
                   "idle_days", "total_compressions")


def sort_inventory(status: DataFrame, sort: str = "tile_id", descending: bool = False) -> DataFrame:
    """Tiles ordered by one column, nulls last in both directions; text ignores case and
    accents and compares numbers inside it by value. Ties go by tile id. Adds ``position``."""
    if sort not in INVENTORY_SORTS:
        raise ValueError(f"sort must be one of {INVENTORY_SORTS}")
    text = {"tile_id": "tile_id", "manufacturer": "manufacturer_name", "size": "size", "color": "color"}
    if sort in text:
        raw = F.col(text[sort])
        key = F.when(raw.isNotNull(), natural_key(raw))
    else:
        key = F.col(sort)
    first = key.desc_nulls_last() if descending else key.asc_nulls_last()
    return with_position(status, [first, F.col("tile_id").asc()])


def tile_lifetime_yield(tiles: DataFrame, facts: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Per tile of the catalog: days in service and harvested energy per day in service,
    to spot weak tiles.

    Service runs from ``installation_date`` to ``removal_date``, or to the UTC date of
    ``as_of`` when the tile is not removed or removed later; both ends count. A tile not
    yet in service has null days and yield. Facts are reduced per tile (map-side, so a
    hot tile costs one row per task) before the join with the catalog; tiles without
    facts have zero energy."""
    now = (as_of or DEFAULT_AS_OF).astimezone(dt.timezone.utc).date()
    end = F.least(F.coalesce(F.col("removal_date"), F.lit(now)), F.lit(now))
    days = F.datediff(end, F.col("installation_date")) + 1
    joules = F.coalesce(F.col("_joules"), F.lit(0.0))
    return (tiles.select("tile_id", "chokepoint_id", "is_active", "installation_date", "removal_date")
            .join(per_tile_totals(facts), "tile_id", "left")
            .select(
                "tile_id", "chokepoint_id", "is_active", "installation_date", end.alias("service_end"),
                F.when(days >= 1, days).cast("int").alias("service_days"),
                F.coalesce(F.col("_count"), F.lit(0)).cast("bigint").alias("total_compressions"),
                watt_hours_rounded(joules).alias("total_watt_hours"),
                F.when(days >= 1, joules / F.lit(3600.0) / days).alias("wh_per_day"),
            ))


def tile_outages(facts: DataFrame, as_of: dt.datetime | None = None, days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Every spell of more than ``days`` days (at least 1) in which a used tile sent nothing:
    ``tile_id``, ``silent_from``, ``silent_until`` (null if still silent at ``as_of``) and whole
    ``idle_days``.

    No such spell lies within one day, so each tile's events are first reduced to the first and
    last of each day; a busy tile then has no more rows than days."""
    if days < 1:
        raise ValueError("days must be at least 1")
    micros = F.unix_micros("event_timestamp")
    used = (facts.groupBy("tile_id", F.floor(micros / DAY_MICROS).alias("_day"))
            .agg(F.min("event_timestamp").alias("_first"), F.max("event_timestamp").alias("silent_from")))
    until = F.lead("_first").over(Window.partitionBy("tile_id").orderBy("_day"))
    idle = F.unix_micros(F.coalesce("silent_until", _ts(as_of))) - F.unix_micros("silent_from")
    return (used.withColumn("silent_until", until).withColumn("_idle", idle).filter(F.col("_idle") > days * DAY_MICROS)
            .select("tile_id", "silent_from", "silent_until", F.floor(F.col("_idle") / DAY_MICROS).cast("bigint").alias("idle_days")))
