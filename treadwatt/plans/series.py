"""Named jobs for daily trends, with the dashboard's default window (the last 30 local
days, UTC, up to the reporting clock)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import timeseries as ts
from .common import facts, first_value, tables
from .energy import SITE_FACTS, _WH
from .ingest_sql import FACTS_CTE, with_ctes


def _window():
    return ts.calendar_window()


def daily_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per UTC day over the default 744-day window."""
    return ts.daily_total(facts(spark, data_dir), ts.series_window())


def daily_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per UTC day and city over the default window."""
    t = tables(spark, data_dir)
    return ts.daily_by_city(facts(spark, data_dir), ts.series_window(), t.tiles, t.chokepoints, t.cities)


def default_city(spark: SparkSession, data_dir: str) -> str:
    """The first city name (binary order) among cities that have sites."""
    t = tables(spark, data_dir)
    sited = t.chokepoints.select(F.col("city_id").alias("id"))
    return first_value(t.cities.join(sited, "id", "left_semi"), "name")


def daily_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per UTC day and site of the default city over the default window."""
    t = tables(spark, data_dir)
    return ts.daily_by_location(facts(spark, data_dir), ts.series_window(), t.tiles, t.chokepoints, t.cities,
                                default_city(spark, data_dir))


def hourly_site_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per site and UTC hour of day over the default 744-day window."""
    t = tables(spark, data_dir)
    return ts.hourly_site_profile(facts(spark, data_dir), ts.series_window(), t.tiles, t.chokepoints, t.cities)


def calendar_window_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts in the default calendar window."""
    return ts.calendar_window_facts(facts(spark, data_dir), _window()).select(
        "id", "event_id", "tile_id", "calculated_energy_joules", "activation_successful", "event_timestamp")


def _local_daily(spark, data_dir, by="city", city=None):
    t = tables(spark, data_dir)
    return ts.local_daily(facts(spark, data_dir), _window(), t.tiles, t.chokepoints, t.cities, by, city)


def series_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities with energy in the default window, with positions."""
    return ts.series_keys(_local_daily(spark, data_dir))


def fill_daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense daily watt-hours per city over the default window."""
    return ts.fill_daily_gaps(_local_daily(spark, data_dir), _window())


def pivot_daily_wh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide daily watt-hours, one column per city with energy in the default window."""
    daily = _local_daily(spark, data_dir)
    keys = [r["series"] for r in ts.series_keys(daily).select("series").collect()]
    return ts.pivot_daily_wh(ts.fill_daily_gaps(daily, _window()), keys)


def visible_network_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the default window, watt-hours of all cities (none hidden)."""
    by_city = ts.fill_daily_gaps(_local_daily(spark, data_dir), _window())
    return ts.visible_network_total(by_city, None, _window())


def slice_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense city trend cut to its first seven day positions."""
    return ts.slice_series(fill_daily_gaps(spark, data_dir), _window(), 0, 6)


_DAY = "CAST(date_trunc('day', event_timestamp) AS TIMESTAMP)"
_SERIES_BOUNDS = ("event_instant >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 744 DAY "
                  "AND event_instant <= TIMESTAMPTZ '2026-01-01 00:00:00+00'")
_MEASURES = (f"sum(calculated_energy_joules) AS total_joules, {_WH} AS total_watt_hours, "
             "count(*)::BIGINT AS total_compressions, "
             "count(*) FILTER (WHERE activation_successful)::BIGINT AS successful_activations")

DAILY_TOTAL_SQL = with_ctes(FACTS_CTE, body=f"""
SELECT {_DAY} AS bucket_start, {_MEASURES} FROM facts WHERE {_SERIES_BOUNDS} GROUP BY 1
""")

DAILY_BY_CITY_SQL = with_ctes(FACTS_CTE, body=f"""
SELECT {_DAY} AS bucket_start, ci.name AS city, {_MEASURES} FROM {SITE_FACTS} WHERE {_SERIES_BOUNDS} GROUP BY 1, 2
""")

DAILY_BY_SITE_SQL = with_ctes(FACTS_CTE, body=f"""
SELECT {_DAY} AS bucket_start, ci.name AS city, c.name AS location, {_MEASURES} FROM {SITE_FACTS} WHERE {_SERIES_BOUNDS} GROUP BY 1, 2, 3
""")

# The default window: the 30 UTC days that end on 2026-01-01.
_CAL_BOUNDS = ("event_instant >= TIMESTAMPTZ '2025-12-03 00:00:00+00' "
               "AND event_instant < TIMESTAMPTZ '2026-01-02 00:00:00+00'")

CALENDAR_WINDOW_FACTS_SQL = with_ctes(FACTS_CTE, body=f"""
SELECT id, event_id, tile_id, calculated_energy_joules, activation_successful, event_timestamp
FROM facts WHERE {_CAL_BOUNDS}
""")

_CITY_DAILY_CTE = f"""
cd AS (
  SELECT CAST(event_timestamp AS DATE) AS day, ci.name AS series, {_WH} AS total_watt_hours
  FROM {SITE_FACTS} WHERE {_CAL_BOUNDS} GROUP BY 1, 2
)
"""

SERIES_KEYS_SQL = with_ctes(FACTS_CTE, _CITY_DAILY_CTE, body="""
SELECT series, (row_number() OVER (ORDER BY series) - 1)::INTEGER AS position
FROM (SELECT DISTINCT series FROM cd WHERE NOT regexp_full_match(series, '\\s*'))
""")

FILL_DAILY_GAPS_SQL = with_ctes(FACTS_CTE, _CITY_DAILY_CTE, body="""
SELECT CAST(d.day AS DATE) AS day, k.series, coalesce(sum(cd.total_watt_hours), 0.0) AS total_watt_hours
FROM (SELECT DISTINCT series FROM cd WHERE NOT regexp_full_match(series, '\\s*')) k
CROSS JOIN (SELECT unnest(generate_series(DATE '2025-12-03', DATE '2026-01-01', INTERVAL 1 DAY)) AS day) d
LEFT JOIN cd ON cd.series = k.series AND cd.day = CAST(d.day AS DATE)
GROUP BY 1, 2
""")

# The city whose name comes first among cities with sites, over the default 744-day window.
DAILY_BY_LOCATION_SQL = with_ctes(FACTS_CTE, body=f"""
SELECT {_DAY} AS bucket_start, ci.name AS city, c.name AS location, {_MEASURES}
FROM {SITE_FACTS}
CROSS JOIN (SELECT min(name) AS name FROM cities WHERE id IN (SELECT city_id FROM chokepoints)) dc
WHERE {_SERIES_BOUNDS} AND lower(trim(ci.name)) = lower(trim(dc.name))
GROUP BY 1, 2, 3
""")

_FILLED_CTE = "fg AS (" + FILL_DAILY_GAPS_SQL.split(_CITY_DAILY_CTE.strip())[1].strip() + ")"

VISIBLE_NETWORK_TOTAL_SQL = with_ctes(FACTS_CTE, _CITY_DAILY_CTE, _FILLED_CTE, body="""
SELECT CAST(d.day AS DATE) AS day, greatest(0.0, coalesce(sum(fg.total_watt_hours), 0.0)) AS total_watt_hours
FROM (SELECT unnest(generate_series(DATE '2025-12-03', DATE '2026-01-01', INTERVAL 1 DAY)) AS day) d
LEFT JOIN fg ON fg.day = CAST(d.day AS DATE)
GROUP BY 1
""")

# Day positions 0 to 6 of the dense city trend.
SLICE_SERIES_SQL = with_ctes(FACTS_CTE, _CITY_DAILY_CTE, _FILLED_CTE, body="""
SELECT day, series, total_watt_hours FROM fg WHERE day <= (SELECT min(day) FROM fg) + 6
""")

HOURLY_SITE_PROFILE_SQL = with_ctes(FACTS_CTE, body=f"""
SELECT city, location, hour, total_joules, total_watt_hours, total_compressions, successful_activations,
       CASE WHEN sum(total_joules) OVER (PARTITION BY city, location) > 0
            THEN total_joules / sum(total_joules) OVER (PARTITION BY city, location) * 100.0 END AS energy_share_pct
FROM (
  SELECT ci.name AS city, c.name AS location, hour(event_timestamp)::INTEGER AS hour, {_MEASURES}
  FROM {SITE_FACTS} WHERE {_SERIES_BOUNDS} GROUP BY 1, 2, 3
)
""")

# One column per city with energy in the default calendar window, in sorted order.
PIVOT_DAILY_WH_SQL = "WITH fg AS (" + FILL_DAILY_GAPS_SQL + """)
PIVOT fg ON series USING sum(total_watt_hours) GROUP BY day
"""
