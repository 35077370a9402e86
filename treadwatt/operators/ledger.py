"""The event ledger: every fact with its place names, optional filters, sorted pages.

Filters compare raw columns with literals so Parquet can skip row groups; a page is an
``orderBy(...).offset().limit()``, which Spark plans as a per-partition top-k merged at
the end rather than a full sort.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, MAX_BROADCAST_TILES, PAGE_SIZE_DEFAULT, PAGE_SIZE_MAX
from ..functions.ordering import rows_at, small_position
from .dimensions import tile_sites

LEDGER_COLUMNS = ("id", "event_id", "tile_id", "city", "location", "manufacturer_name", "mass_kg",
                  "impact_multiplier", "calculated_force_newtons", "calculated_energy_joules",
                  "activation_successful", "event_timestamp")


def ledger(facts: DataFrame, tiles: DataFrame, chokepoints: DataFrame, cities: DataFrame,
           manufacturers: DataFrame, max_broadcast_tiles: int = MAX_BROADCAST_TILES) -> DataFrame:
    """Each fact with its city, site and manufacturer names (inner joins through the tile).
    The per-tile names are broadcast to the facts when a count shows the catalog within
    ``max_broadcast_tiles``; otherwise the join shuffles."""
    places = tile_sites(tiles, chokepoints, cities).join(
        tiles.select("tile_id", "manufacturer_id"), "tile_id")
    makers = manufacturers.select(F.col("id").alias("manufacturer_id"), F.col("name").alias("manufacturer_name"))
    dim = places.join(makers, "manufacturer_id").select("tile_id", "city", "location", "manufacturer_name")
    if tiles.count() <= max_broadcast_tiles:
        dim = F.broadcast(dim)
    return facts.join(dim, "tile_id").select(*LEDGER_COLUMNS)


PRESET_DAYS = {"1d": 1, "2d": 2, "7d": 7, "30d": 30, "all": 744}


@dataclass(frozen=True)
class LedgerFilter:
    """Optional ledger filters; ``None`` or blank text means absent. Given ones combine
    with AND."""

    since: dt.datetime | None = None
    until: dt.datetime | None = None
    preset: str | None = None
    location: str | None = None
    min_joules: float | None = None
    max_joules: float | None = None
    min_watts: float | None = None
    max_watts: float | None = None
    min_impact: float | None = None
    max_impact: float | None = None
    activated_only: bool | None = None
    event_id_prefix: str | None = None
    tile_id_prefix: str | None = None


def _text(v: str | None) -> str | None:
    return v.strip() if v is not None and v.strip() != "" else None


def _ts(t: dt.datetime) -> Column:
    t = t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(t.timestamp() * 1_000_000)))


def _tighter(a: float | None, b: float | None, pick) -> float | None:
    vals = [v for v in (a, b) if v is not None]
    return pick(vals) if vals else None


def filter_time_range(rows: DataFrame, since: dt.datetime | None = None, until: dt.datetime | None = None,
                      preset: str | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """Event time within [since, until], both inclusive and each optional. A preset
    (``1d``, ``2d``, ``7d``, ``30d`` or ``all``) sets ``since`` to ``as_of`` minus that many
    24-hour days. The bounds are literals on the stored column, so they reach the scan."""
    p = _text(preset)
    if p is not None:
        if p not in PRESET_DAYS:
            raise ValueError(f"preset must be one of {tuple(PRESET_DAYS)}")
        since = (as_of or DEFAULT_AS_OF) - dt.timedelta(days=PRESET_DAYS[p])
    if since is not None:
        rows = rows.filter(F.col("event_timestamp") >= _ts(since))
    if until is not None:
        rows = rows.filter(F.col("event_timestamp") <= _ts(until))
    return rows


def filter_location(rows: DataFrame, text: str | None) -> DataFrame:
    """Rows whose site or city name contains the trimmed text, ignoring case; the text is
    matched literally (``%``, ``_`` and backslash are plain characters)."""
    loc = _text(text)
    if loc is None:
        return rows
    needle = F.lit(loc.lower())
    return rows.filter(F.lower(F.col("location")).contains(needle) | F.lower(F.col("city")).contains(needle))


def filter_energy(rows: DataFrame, min_joules: float | None = None, max_joules: float | None = None,
                  min_watts: float | None = None, max_watts: float | None = None) -> DataFrame:
    """Inclusive joule bounds; watt bounds are joules over a one-second event, and the
    tighter bound of each pair wins."""
    lo = _tighter(min_joules, min_watts, max)
    hi = _tighter(max_joules, max_watts, min)
    if lo is not None:
        rows = rows.filter(F.col("calculated_energy_joules") >= F.lit(float(lo)))
    if hi is not None:
        rows = rows.filter(F.col("calculated_energy_joules") <= F.lit(float(hi)))
    return rows


def filter_impact(rows: DataFrame, min_impact: float | None = None, max_impact: float | None = None) -> DataFrame:
    """Inclusive bounds on the impact multiplier."""
    if min_impact is not None:
        rows = rows.filter(F.col("impact_multiplier") >= F.lit(float(min_impact)))
    if max_impact is not None:
        rows = rows.filter(F.col("impact_multiplier") <= F.lit(float(max_impact)))
    return rows


def filter_activated(rows: DataFrame, activated_only: bool | None) -> DataFrame:
    """Only activations when the flag is true; false or absent filters nothing (it does
    not select failures)."""
    return rows.filter(F.col("activation_successful")) if activated_only else rows


def filter_id_prefix(rows: DataFrame, event_id_prefix: str | None = None,
                     tile_id_prefix: str | None = None) -> DataFrame:
    """Trimmed, case-insensitive, literal prefixes of the event id and of the tile id."""
    for col, prefix in (("event_id", event_id_prefix), ("tile_id", tile_id_prefix)):
        p = _text(prefix)
        if p is not None:
            rows = rows.filter(F.lower(F.col(col)).startswith(F.lit(p.lower())))
    return rows


def filter_ledger(rows: DataFrame, f: LedgerFilter, as_of: dt.datetime | None = None) -> DataFrame:
    """All given filters of ``f``, combined with AND: time range, place text, energy,
    impact, activations only and id prefixes."""
    return (rows
            .transform(filter_time_range, f.since, f.until, f.preset, as_of)
            .transform(filter_location, f.location)
            .transform(filter_energy, f.min_joules, f.max_joules, f.min_watts, f.max_watts)
            .transform(filter_impact, f.min_impact, f.max_impact)
            .transform(filter_activated, f.activated_only)
            .transform(filter_id_prefix, f.event_id_prefix, f.tile_id_prefix))


# Accepted sort names (lower case) for each ledger column; anything else sorts by time.
SORT_NAMES = {
    "timestamp": "event_timestamp", "time": "event_timestamp", "posted": "event_timestamp",
    "energy": "calculated_energy_joules", "joules": "calculated_energy_joules", "wh": "calculated_energy_joules",
    "impact": "impact_multiplier", "impactmultiplier": "impact_multiplier",
    "mass": "mass_kg",
    "force": "calculated_force_newtons",
    "event": "event_id", "eventid": "event_id",
    "tile": "tile_id", "tileid": "tile_id",
    "city": "city",
    "location": "location", "site": "location", "chokepoint": "location",
    "brand": "manufacturer_name", "manufacturer": "manufacturer_name", "manufacturername": "manufacturer_name",
    "activation": "activation_successful", "activationsuccessful": "activation_successful",
    "id": "id",
}


def sort_column(sort: str | None) -> str:
    """The ledger column a sort name selects (case-insensitive); unknown names mean time."""
    return SORT_NAMES.get((sort or "").strip().lower(), "event_timestamp")


def clamp_size(size: int | None) -> int:
    """Page size clamped to 1..200; absent means 50."""
    if size is None:
        return PAGE_SIZE_DEFAULT
    return max(1, min(PAGE_SIZE_MAX, int(size)))


def ascending(direction: str | None) -> bool:
    return (direction or "").strip().lower() == "asc"


def ledger_order(sort: str | None = None, direction: str | None = None) -> list[Column]:
    """Sort keys: the chosen column (ascending only for ``asc``), then ``id`` ascending."""
    col = F.col(sort_column(sort))
    return [col.asc_nulls_first() if ascending(direction) else col.desc_nulls_last(), F.col("id").asc()]


def ledger_page(rows: DataFrame, page: int = 0, size: int | None = None, sort: str | None = None,
                direction: str | None = None) -> DataFrame:
    """Rows at sorted places ``page*size`` .. ``page*size+size-1`` with their 0-based
    ``position`` in the page. Only the first page is a plain top list; for a later one, that
    would bring all rows before it into one task, so the page is looked up by its place."""
    if page is None:
        page = 0
    if page < 0:
        raise ValueError("page must be >= 0")
    n = clamp_size(size)
    order = ledger_order(sort, direction)
    if page == 0:
        return small_position(rows.orderBy(*order).limit(n), order)
    return rows_at(rows, sort_column(sort), "id", not ascending(direction), page * n, n)


def ledger_page_info(rows: DataFrame, page: int = 0, size: int | None = None) -> DataFrame:
    """One row of paging facts: total rows and pages, the effective page (the last one
    when the request is past the end), the size, and first/last flags."""
    if page is None:
        page = 0
    if page < 0:
        raise ValueError("page must be >= 0")
    n = clamp_size(size)
    total = rows.agg(F.count(F.lit(1)).alias("total_elements"))
    pages = F.ceil(F.col("total_elements") / F.lit(n)).cast("bigint")
    eff = F.when((F.lit(page) > pages - 1) & (pages > 0), pages - 1).otherwise(F.lit(page)).cast("bigint")
    return (total.withColumn("total_pages", pages).withColumn("page", eff)
            .select("total_elements", "total_pages", "page", F.lit(n).cast("int").alias("size"),
                    (F.col("page") == 0).alias("first"),
                    (F.col("page") >= F.col("total_pages") - 1).alias("last")))
