"""Named jobs for the tile inventory (reporting clock 2026-01-01 UTC, idle after 5 days)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import inventory as inv
from .common import facts, first_value, tables
from .energy import TILE_ACTIVITY_SQL
from .ingest_sql import FACTS_CTE, TILE_DIM_CTE, with_ctes


def _details(spark, data_dir):
    t = tables(spark, data_dir)
    activity = inv.tile_activity(facts(spark, data_dir))
    return inv.tile_details(t.tiles, t.chokepoints, t.cities, t.manufacturers, t.place_types, activity)


def tile_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tile with its dimensions and usage."""
    return _details(spark, data_dir).select(*inv.DETAIL_COLUMNS)


def tile_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stale flag, status and idle days of every tile."""
    return inv.tile_status(_details(spark, data_dir)).select(
        "tile_id", "chokepoint_id", "active", "stale", "status", "idle_days", "total_compressions")


def stale_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active tiles idle for more than five days, or never used."""
    return inv.stale_tiles(_details(spark, data_dir)).select(
        "tile_id", "city_name", "chokepoint_name", "last_compression_at", "total_compressions")


def tile_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintenance history: spells of more than five days in which a used tile sent nothing."""
    return inv.tile_outages(facts(spark, data_dir))


def active_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the active tiles; fails when there are none."""
    return inv.active_tiles(tables(spark, data_dir).tiles)


def list_place_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place types ordered by code."""
    return inv.list_place_types(tables(spark, data_dir).place_types).select(
        "position", "id", "code", "label", "traffic_tier")


def manufacturer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active tiles per manufacturer."""
    t = tables(spark, data_dir)
    return inv.manufacturer_counts(t.manufacturers, t.tiles)


def city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites and active tiles per city."""
    t = tables(spark, data_dir)
    return inv.city_counts(t.cities, t.chokepoints, t.tiles)


def chokepoint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site with its place type and active tile count."""
    t = tables(spark, data_dir)
    return inv.chokepoint_counts(t.cities, t.chokepoints, t.place_types, t.tiles)


def tiles_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first page of the first site's tiles."""
    site = first_value(tables(spark, data_dir).chokepoints, "id")
    return inv.tiles_page(_details(spark, data_dir), site if site is not None else -1).select(
        "position", "tile_id", "manufacturer_name", "active", "last_compression_at", "total_compressions")


def tile_lifetime_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tile's days in service and energy per day in service."""
    t = tables(spark, data_dir)
    return inv.tile_lifetime_yield(t.tiles, facts(spark, data_dir))


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile counts, stale tiles and compressions per site."""
    return inv.inventory_summary(inv.tile_status(_details(spark, data_dir))).drop("last_compression_at")


def inventory_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiles per site by manufacturer, size and color."""
    t = tables(spark, data_dir)
    return inv.inventory_breakdown(t.tiles, t.manufacturers)


def sort_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiles with their status, newest use first, never-used tiles last."""
    status = inv.tile_status(_details(spark, data_dir))
    return inv.sort_inventory(status, "last_compression_at", descending=True).select(
        "position", "tile_id", "manufacturer_name", "size", "color", "installation_date", "last_compression_at",
        "idle_days", "total_compressions")


def site_inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site with its city: tile counts, stale tiles, compressions and latest use."""
    t = tables(spark, data_dir)
    summary = inv.inventory_summary(inv.tile_status(_details(spark, data_dir)))
    names = (t.chokepoints.select(F.col("id").alias("chokepoint_id"), "city_id", F.col("name").alias("chokepoint_name"))
             .join(t.cities.select(F.col("id").alias("city_id"), F.col("name").alias("city_name")), "city_id"))
    return summary.join(names, "chokepoint_id").select(
        "chokepoint_id", "city_name", "chokepoint_name", "registered", "active", "stale", "total_compressions",
        "last_compression_at")


_ACT_CTE = "act AS (" + TILE_ACTIVITY_SQL.split(FACTS_CTE.strip())[1].strip() + ")"

_DETAILS_CTE = """
det AS (
  SELECT d.tile_id, d.manufacturer_name, d.size, d.color, d.installation_date, d.removal_date,
         d.last_inspection_date, d.is_active AS active, d.city_name, d.city_code, d.chokepoint_name,
         d.chokepoint_code, d.place_type_code, d.traffic_tier, a.first_compression_at, a.last_compression_at,
         coalesce(a.total_compressions, 0)::BIGINT AS total_compressions, d.chokepoint_id,
         coalesce(d.is_active, false) AND (a.last_compression_at IS NULL
           OR a.last_compression_at < TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 5 DAY) AS stale
  FROM tile_dim d LEFT JOIN act a ON a.tile_id = d.tile_id
)
"""

TILE_DETAILS_SQL = with_ctes(FACTS_CTE, TILE_DIM_CTE, _ACT_CTE, _DETAILS_CTE, body="""
SELECT tile_id, manufacturer_name, size, color, installation_date, removal_date, last_inspection_date, active,
       city_name, city_code, chokepoint_name, chokepoint_code, place_type_code, traffic_tier,
       first_compression_at, last_compression_at, total_compressions
FROM det
""")

STALE_TILES_SQL = with_ctes(FACTS_CTE, TILE_DIM_CTE, _ACT_CTE, _DETAILS_CTE, body="""
SELECT tile_id, city_name, chokepoint_name, last_compression_at, total_compressions FROM det WHERE stale
""")

INVENTORY_SUMMARY_SQL = with_ctes(FACTS_CTE, TILE_DIM_CTE, _ACT_CTE, _DETAILS_CTE, body="""
SELECT chokepoint_id, count(*)::BIGINT AS registered, count(*) FILTER (WHERE active)::BIGINT AS active,
       count(*) FILTER (WHERE NOT active)::BIGINT AS inactive, count(*) FILTER (WHERE stale)::BIGINT AS stale,
       sum(total_compressions)::BIGINT AS total_compressions
FROM det GROUP BY chokepoint_id
""")

ACTIVE_TILES_SQL = "SELECT tile_id FROM tiles WHERE is_active"

LIST_PLACE_TYPES_SQL = """
SELECT (row_number() OVER (ORDER BY code, id) - 1)::INTEGER AS position, id, code, label, traffic_tier FROM place_types
"""

MANUFACTURER_COUNTS_SQL = """
SELECT m.id, m.name, count(t.tile_id)::BIGINT AS active_tile_count
FROM manufacturers m LEFT JOIN tiles t ON t.manufacturer_id = m.id AND t.is_active
GROUP BY m.id, m.name
"""

CITY_COUNTS_SQL = """
SELECT ci.id, ci.code, ci.name,
       (SELECT count(*) FROM chokepoints c WHERE c.city_id = ci.id)::BIGINT AS chokepoint_count,
       (SELECT count(*) FROM tiles t JOIN chokepoints c ON c.id = t.chokepoint_id
        WHERE c.city_id = ci.id AND t.is_active)::BIGINT AS active_tile_count
FROM cities ci
"""

CHOKEPOINT_COUNTS_SQL = """
SELECT c.id, c.city_id, c.code, c.name, p.code AS place_type_code, p.label AS place_type_label, p.traffic_tier,
       (SELECT count(*) FROM tiles t WHERE t.chokepoint_id = c.id AND t.is_active)::BIGINT AS active_tile_count
FROM chokepoints c LEFT JOIN place_types p ON p.id = c.place_type_id
WHERE c.city_id IN (SELECT id FROM cities)
"""

INVENTORY_BREAKDOWN_SQL = """
WITH lab AS (
  SELECT t.chokepoint_id, 'manufacturer' AS dimension, m.name AS raw FROM tiles t LEFT JOIN manufacturers m ON m.id = t.manufacturer_id
  UNION ALL SELECT chokepoint_id, 'size', size FROM tiles
  UNION ALL SELECT chokepoint_id, 'color', color FROM tiles
)
SELECT chokepoint_id, dimension,
       CASE WHEN raw IS NULL OR regexp_replace(raw, '^[\\s\\x{00a0}\\x{feff}]+|[\\s\\x{00a0}\\x{feff}]+$', '', 'g') = '' THEN '—'
            ELSE regexp_replace(raw, '^[\\s\\x{00a0}\\x{feff}]+|[\\s\\x{00a0}\\x{feff}]+$', '', 'g') END AS label,
       count(*)::BIGINT AS tiles
FROM lab GROUP BY 1, 2, 3
"""

_STATUS_CTE = """
st AS (
  SELECT *, CASE WHEN stale THEN 'stale' WHEN last_compression_at IS NULL THEN 'no_activity' END AS status,
         CASE WHEN last_compression_at IS NOT NULL THEN greatest(0,
           (epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(last_compression_at)) // 86400000000)::BIGINT
         END AS idle_days
  FROM det
)
"""

TILE_STATUS_SQL = with_ctes(FACTS_CTE, TILE_DIM_CTE, _ACT_CTE, _DETAILS_CTE, _STATUS_CTE, body="""
SELECT tile_id, chokepoint_id, active, stale, status, idle_days, total_compressions FROM st
""")

SITE_INVENTORY_REPORT_SQL = with_ctes(FACTS_CTE, TILE_DIM_CTE, _ACT_CTE, _DETAILS_CTE, body="""
SELECT d.chokepoint_id, ci.name AS city_name, c.name AS chokepoint_name, count(*)::BIGINT AS registered,
       count(*) FILTER (WHERE d.active)::BIGINT AS active, count(*) FILTER (WHERE d.stale)::BIGINT AS stale,
       sum(d.total_compressions)::BIGINT AS total_compressions, max(d.last_compression_at) AS last_compression_at
FROM det d JOIN chokepoints c ON c.id = d.chokepoint_id JOIN cities ci ON ci.id = c.city_id
GROUP BY d.chokepoint_id, ci.name, c.name
""")

# The first page (50 rows) of the tiles of the site with the smallest id.
TILES_PAGE_SQL = with_ctes(FACTS_CTE, TILE_DIM_CTE, _ACT_CTE, _DETAILS_CTE, body="""
SELECT (row_number() OVER (ORDER BY tile_id) - 1)::INTEGER AS position, tile_id, manufacturer_name, active,
       last_compression_at, total_compressions
FROM det WHERE chokepoint_id = (SELECT min(id) FROM chokepoints)
ORDER BY tile_id LIMIT 50
""")

# Service ends at the removal date or at 2026-01-01, whichever comes first; both ends count.
TILE_LIFETIME_YIELD_SQL = with_ctes(FACTS_CTE, body="""
SELECT t.tile_id, t.chokepoint_id, t.is_active, t.installation_date,
       least(coalesce(t.removal_date, DATE '2026-01-01'), DATE '2026-01-01') AS service_end,
       CASE WHEN days >= 1 THEN days END::INTEGER AS service_days,
       coalesce(p.n, 0)::BIGINT AS total_compressions,
       floor(coalesce(p.j, 0.0) / 3600.0 * 1000.0 + 0.5) / 1000.0 AS total_watt_hours,
       CASE WHEN days >= 1 THEN coalesce(p.j, 0.0) / 3600.0 / days END AS wh_per_day
FROM (SELECT *, date_diff('day', installation_date,
                          least(coalesce(removal_date, DATE '2026-01-01'), DATE '2026-01-01')) + 1 AS days
      FROM tiles) t
LEFT JOIN (SELECT tile_id, sum(calculated_energy_joules) AS j, count(*) AS n FROM facts GROUP BY tile_id) p
  ON p.tile_id = t.tile_id
""")

TILE_OUTAGES_SQL = "WITH " + FACTS_CTE + """
SELECT tile_id, event_timestamp AS silent_from, next_at AS silent_until,
       floor(epoch_us(coalesce(next_at, TIMESTAMP '2026-01-01') - event_timestamp) / 86400000000)::BIGINT AS idle_days
FROM (SELECT tile_id, event_timestamp, lead(event_timestamp) OVER (PARTITION BY tile_id ORDER BY event_timestamp) AS next_at FROM facts)
WHERE coalesce(next_at, TIMESTAMP '2026-01-01') - event_timestamp > INTERVAL 5 DAY
"""
