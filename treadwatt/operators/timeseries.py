"""Daily energy trends.

Windows are resolved from typed arguments before any job runs (bad arguments raise
``ValueError``); the series themselves are aggregates over facts filtered on the raw
event time, so the filter reaches the scan. Facts are reduced per (tile, day) before the
catalog join.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import CALENDAR_MAX_MONTHS, DEFAULT_AS_OF, SERIES_MAX_DAYS
from ..functions.ordering import with_position
from ..functions.text import local_date, utc_midnight
from .dimensions import tile_sites
from .metrics import _measures, per_tile_totals

UTC = dt.timezone.utc


def _aware(t: dt.datetime) -> dt.datetime:
    return t if t.tzinfo else t.replace(tzinfo=UTC)


def _ts_lit(t: dt.datetime) -> Column:
    return F.timestamp_micros(F.lit(int(_aware(t).timestamp() * 1_000_000)))


# ---- bounded UTC series -------------------------------------------------------------

@dataclass(frozen=True)
class SeriesWindow:
    """Inclusive instant bounds of a daily series."""

    since: dt.datetime
    until: dt.datetime


def series_window(since: dt.datetime | None = None, until: dt.datetime | None = None,
                  as_of: dt.datetime | None = None, max_days: int = SERIES_MAX_DAYS) -> SeriesWindow:
    """``until`` defaults to ``as_of`` and ``since`` to ``max_days`` 24-hour days before it.
    Refuses an inverted range and one whose whole days number ``max_days + 1`` or more."""
    until = _aware(until or as_of or DEFAULT_AS_OF)
    since = _aware(since) if since else until - dt.timedelta(days=max_days)
    if since > until:
        raise ValueError("since must not be after until")
    if (until - since) // dt.timedelta(days=1) > max_days:
        raise ValueError(f"the window may span at most {max_days} days")
    return SeriesWindow(since, until)


def filter_series_window(facts: DataFrame, window: SeriesWindow) -> DataFrame:
    """Facts with ``since <= event_timestamp <= until``."""
    ts = F.col("event_timestamp")
    return facts.filter((ts >= _ts_lit(window.since)) & (ts <= _ts_lit(window.until)))


def _daily(per: DataFrame, keys: list[str]) -> DataFrame:
    grouped = per.groupBy("bucket_start", *keys).agg(
        F.sum("_joules").alias("_j"), F.sum("_count").alias("_n"), F.sum("_activations").alias("_a"))
    return grouped.select("bucket_start", *keys, *_measures(F.col("_j"), F.col("_n"), F.col("_a")))


def daily_total(facts: DataFrame, window: SeriesWindow) -> DataFrame:
    """The four measures per UTC day with at least one fact in the window."""
    kept = filter_series_window(facts, window).withColumn("bucket_start", utc_midnight(F.col("event_timestamp")))
    per = kept.groupBy("bucket_start").agg(
        F.sum("calculated_energy_joules").alias("_joules"), F.count(F.lit(1)).alias("_count"),
        F.count_if(F.col("activation_successful")).alias("_activations"))
    return _daily(per, [])


def _per_tile_day(facts: DataFrame, window: SeriesWindow) -> DataFrame:
    kept = filter_series_window(facts, window)
    return per_tile_totals(kept, utc_midnight(F.col("event_timestamp")).alias("bucket_start"))


def daily_by_city(facts: DataFrame, window: SeriesWindow, tiles: DataFrame, chokepoints: DataFrame,
                  cities: DataFrame) -> DataFrame:
    """The four measures per UTC day and city name (equal names merge)."""
    per = _per_tile_day(facts, window).join(tile_sites(tiles, chokepoints, cities), "tile_id")
    return _daily(per, ["city"])


def hourly_site_profile(facts: DataFrame, window: SeriesWindow, tiles: DataFrame, chokepoints: DataFrame,
                        cities: DataFrame) -> DataFrame:
    """Per city name, site name and UTC hour of day (0 to 23) over the window: the four
    measures and ``energy_share_pct``, the hour's share of the site's joules in the
    window (null when the site harvested nothing). Shows when each site harvests, for
    planning when devices there can run.

    Facts are reduced per (tile, hour) before the catalog join; the share divides by a
    sum over a site's at most 24 hour rows."""
    kept = filter_series_window(facts, window)
    # The UTC hour from epoch microseconds, whatever the session time zone.
    hour = F.pmod(F.floor(F.unix_micros(F.col("event_timestamp")) / F.lit(3_600_000_000)), 24).cast("int")
    per = per_tile_totals(kept, hour.alias("hour")) \
        .join(tile_sites(tiles, chokepoints, cities), "tile_id")
    grouped = per.groupBy("city", "location", "hour").agg(
        F.sum("_joules").alias("_j"), F.sum("_count").alias("_n"), F.sum("_activations").alias("_a"))
    site_joules = F.sum("_j").over(Window.partitionBy("city", "location"))
    return grouped.select(
        "city", "location", "hour", *_measures(F.col("_j"), F.col("_n"), F.col("_a")),
        F.when(site_joules > 0, F.col("_j") / site_joules * 100.0).alias("energy_share_pct"))


def daily_by_location(facts: DataFrame, window: SeriesWindow, tiles: DataFrame, chokepoints: DataFrame,
                      cities: DataFrame, city: str) -> DataFrame:
    """The four measures per UTC day, city and site for the city whose trimmed,
    lower-cased name equals the argument's."""
    if city is None or city.strip() == "":
        raise ValueError("city is required")
    wanted = city.strip().lower()
    sites = tile_sites(tiles, chokepoints, cities).filter(F.lower(F.trim(F.col("city"))) == F.lit(wanted))
    per = _per_tile_day(facts, window).join(sites, "tile_id")
    return _daily(per, ["city", "location"])


# ---- calendar windows in local days -----------------------------------------------

PRESET_DAYS = {"7d": 7, "30d": 30, "365d": 365}


def add_months_overflow(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic where a day past the month's end rolls into the next
    month (31 August minus six months is 3 March)."""
    total = day.year * 12 + (day.month - 1) + months
    first = dt.date(total // 12, total % 12 + 1, 1)
    return first + dt.timedelta(days=day.day - 1)


@dataclass(frozen=True)
class CalendarWindow:
    """Whole local days ``start``..``end`` in ``tz``; ``begin`` and ``end_exclusive``
    are the instants of local midnight at both ends."""

    start: dt.date
    end: dt.date
    tz: str
    begin: dt.datetime
    end_exclusive: dt.datetime

    def days(self) -> list[dt.date]:
        n = (self.end - self.start).days
        return [self.start + dt.timedelta(days=i) for i in range(n + 1)]


def _local_midnight(day: dt.date, tz: str) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(tz)).astimezone(UTC)


def _parse_day(text) -> dt.date | None:
    if isinstance(text, dt.date):
        return text
    if not isinstance(text, str):
        return None
    try:
        return dt.date.fromisoformat(text.strip())
    except ValueError:
        return None


def calendar_window(as_of: dt.datetime | None = None, tz: str = "UTC", preset: str = "30d",
                    a=None, b=None, max_months: int = CALENDAR_MAX_MONTHS) -> CalendarWindow:
    """Resolve a preset or custom window of whole local days.

    Today is ``as_of``'s local date. ``7d``, ``30d`` and ``365d`` end today and count it
    as one of their days; ``6m`` starts six calendar months back; anything else means
    ``30d``. Custom dates ``a`` and ``b`` are swapped if inverted, and fall back to the
    preset if either is unparsable, in the future or before ``max_months`` months ago. A
    range longer than ``max_months`` months has its start moved up."""
    now = _aware(as_of or DEFAULT_AS_OF).astimezone(ZoneInfo(tz))
    today = now.date()
    if preset == "6m":
        start, end = add_months_overflow(today, -6), today
    else:
        start, end = today - dt.timedelta(days=PRESET_DAYS.get(preset, 30) - 1), today
    if a is not None or b is not None:
        da, db = _parse_day(a), _parse_day(b)
        earliest = add_months_overflow(today, -max_months)
        if da and db and earliest <= da <= today and earliest <= db <= today:
            start, end = min(da, db), max(da, db)
    limit = add_months_overflow(end, -max_months)
    start = max(start, limit)
    return CalendarWindow(start, end, tz, _local_midnight(start, tz),
                          _local_midnight(end + dt.timedelta(days=1), tz))


def calendar_window_facts(facts: DataFrame, window: CalendarWindow) -> DataFrame:
    """Facts whose event time falls inside the window's local days."""
    ts = F.col("event_timestamp")
    return facts.filter((ts >= _ts_lit(window.begin)) & (ts < _ts_lit(window.end_exclusive)))


def _window_as_series(window: CalendarWindow) -> SeriesWindow:
    return SeriesWindow(window.begin, window.end_exclusive - dt.timedelta(microseconds=1))


def local_daily(facts: DataFrame, window: CalendarWindow, tiles: DataFrame, chokepoints: DataFrame,
                cities: DataFrame, by: str = "city", city: str | None = None) -> DataFrame:
    """Daily rounded watt-hours per series in local days of ``tz``: per city name, or per
    site of one city. Columns ``day``, ``series``, ``total_watt_hours``; days are bucketed
    in ``tz`` and each day's rounded watt-hours are kept as reported."""
    if by not in ("city", "site"):
        raise ValueError("by must be city or site")
    kept = calendar_window_facts(facts, window)
    per = per_tile_totals(kept, local_date(F.col("event_timestamp"), window.tz).alias("day"))
    sites = tile_sites(tiles, chokepoints, cities)
    if by == "site":
        if city is None or city.strip() == "":
            raise ValueError("city is required for site series")
        sites = sites.filter(F.lower(F.trim(F.col("city"))) == F.lit(city.strip().lower()))
    key = "city" if by == "city" else "location"
    keys = ["city"] if by == "city" else ["city", "location"]
    daily = (per.join(sites, "tile_id").groupBy("day", *keys)
             .agg(F.sum("_joules").alias("_j"), F.sum("_count").alias("_n"), F.sum("_activations").alias("_a"))
             .select("day", *keys, *_measures(F.col("_j"), F.col("_n"), F.col("_a"))))
    return daily.select("day", F.col(key).alias("series"), "total_watt_hours")


def series_keys(daily: DataFrame) -> DataFrame:
    """Sorted distinct non-blank series names with their 0-based position."""
    names = (daily.select("series").filter(F.col("series").isNotNull() & ~F.col("series").rlike(r"^\s*$"))
             .distinct())
    return with_position(names, [F.col("series").asc()])


def window_days(spark, window: CalendarWindow) -> DataFrame:
    """One row per local day of the window (at most a few hundred: the window is capped)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(window.start), F.lit(window.end), F.expr("interval 1 day"))).alias("day"))


def fill_daily_gaps(daily: DataFrame, window: CalendarWindow) -> DataFrame:
    """One row per (day of the window, series seen in it): the day's watt-hours, or 0.
    Rows outside the window are dropped; with no series there are no rows.

    One pass: the in-window sums are gathered per series into a day map (at most one
    entry per day of the capped window), and each series row is expanded over the
    window's days, so the facts behind ``daily`` are computed once and no series list
    is joined against a day list."""
    inside = daily.filter((F.col("day") >= F.lit(window.start)) & (F.col("day") <= F.lit(window.end))
                          & F.col("series").isNotNull() & ~F.col("series").rlike(r"^\s*$"))
    sums = inside.groupBy("series", "day").agg(F.sum("total_watt_hours").alias("_wh"))
    per_series = sums.groupBy("series").agg(
        F.map_from_entries(F.collect_list(F.struct("day", "_wh"))).alias("_by_day"))
    days = F.sequence(F.lit(window.start), F.lit(window.end), F.expr("interval 1 day"))
    return (per_series.select("series", "_by_day", F.explode(days).alias("day"))
            .select("day", "series", F.coalesce(F.col("_by_day")[F.col("day")], F.lit(0.0)).alias("total_watt_hours")))


def pivot_daily_wh(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Wide table: one row per day, one column per given series key (in sorted order).
    Repeated cells add up, missing cells are 0, empty keys are dropped. The key list is
    needed up front, as for any pivot; take it from ``series_keys``."""
    wanted = sorted(k for k in keys if k is not None and k.strip() != "")
    wide = daily.groupBy("day").pivot("series", wanted).agg(F.sum("total_watt_hours"))
    return wide.select("day", *[F.coalesce(F.col(f"`{k}`"), F.lit(0.0)).alias(k) for k in wanted])


def visible_network_total(by_city: DataFrame, by_site: DataFrame | None, window: CalendarWindow,
                          hidden_cities=(), selected_city: str | None = None, hidden_sites=()) -> DataFrame:
    """Per day of the window: watt-hours of the visible cities, less the hidden sites of
    the selected city when that city is visible, floored at 0. Inputs are dense
    ``fill_daily_gaps`` tables by city and by site."""
    hidden_cities, hidden_sites = list(hidden_cities), list(hidden_sites)
    days = window_days(by_city.sparkSession, window)
    shown = by_city.filter(~F.col("series").isin(hidden_cities)) if hidden_cities else by_city
    a = shown.groupBy("day").agg(F.sum("total_watt_hours").alias("_a"))
    out = days.join(a, "day", "left")
    subtract = (by_site is not None and selected_city is not None and selected_city.strip() != ""
                and selected_city not in hidden_cities and hidden_sites)
    if subtract:
        b = by_site.filter(F.col("series").isin(hidden_sites)).groupBy("day").agg(F.sum("total_watt_hours").alias("_b"))
        out = out.join(b, "day", "left")
    else:
        out = out.withColumn("_b", F.lit(0.0))
    return out.select("day", F.greatest(F.lit(0.0), F.coalesce(F.col("_a"), F.lit(0.0))
                                         - F.coalesce(F.col("_b"), F.lit(0.0))).alias("total_watt_hours"))


def slice_series(dense: DataFrame, window: CalendarWindow, start: int, end: int) -> DataFrame:
    """Rows of a dense daily table whose day position (0 = first day of the window) lies
    in ``[start, end]``; both are clamped to the window and swapped if inverted."""
    n = len(window.days())
    lo, hi = (min(max(start, 0), n - 1), min(max(end, 0), n - 1))
    if lo > hi:
        lo, hi = hi, lo
    pos = F.datediff(F.col("day"), F.lit(window.start))
    return dense.filter(pos.between(lo, hi))
