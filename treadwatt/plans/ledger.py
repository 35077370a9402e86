"""Named jobs for the event ledger with its default page (newest first, 50 rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import ledger as lg
from .common import facts, tables
from .ingest_sql import FACTS_CTE, with_ctes


def _ledger(spark, data_dir):
    t = tables(spark, data_dir)
    return lg.ledger(facts(spark, data_dir), t.tiles, t.chokepoints, t.cities, t.manufacturers)


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact with its city, site and manufacturer names."""
    return _ledger(spark, data_dir)


def ledger_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger with no filter given."""
    return lg.filter_ledger(_ledger(spark, data_dir), lg.LedgerFilter()).select(
        "id", "event_id", "tile_id", "city", "location", "manufacturer_name", "calculated_energy_joules",
        "impact_multiplier", "activation_successful", "event_timestamp")


def ledger_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ledger page, newest first."""
    return lg.ledger_page(lg.filter_ledger(_ledger(spark, data_dir), lg.LedgerFilter())).select(
        "position", "id", "event_id", "tile_id", "city", "location", "calculated_energy_joules", "event_timestamp")


def ledger_page_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paging facts of the unfiltered ledger."""
    return lg.ledger_page_info(lg.filter_ledger(_ledger(spark, data_dir), lg.LedgerFilter()))


LEDGER_CTE = """
led AS (
  SELECT f.id, f.event_id, f.tile_id, ci.name AS city, c.name AS location, m.name AS manufacturer_name,
         f.mass_kg, f.impact_multiplier, f.calculated_force_newtons, f.calculated_energy_joules,
         f.activation_successful, f.event_timestamp
  FROM facts f JOIN tiles t ON t.tile_id = f.tile_id JOIN chokepoints c ON c.id = t.chokepoint_id
  JOIN cities ci ON ci.id = c.city_id JOIN manufacturers m ON m.id = t.manufacturer_id
)
"""

LEDGER_SQL = with_ctes(FACTS_CTE, LEDGER_CTE, body="SELECT * FROM led")

LEDGER_PAGE_SQL = with_ctes(FACTS_CTE, LEDGER_CTE, body="""
SELECT (row_number() OVER (ORDER BY event_timestamp DESC, id) - 1)::INTEGER AS position,
       id, event_id, tile_id, city, location, calculated_energy_joules, event_timestamp
FROM led ORDER BY event_timestamp DESC, id LIMIT 50
""")

LEDGER_PAGE_INFO_SQL = with_ctes(FACTS_CTE, LEDGER_CTE, body="""
SELECT n AS total_elements, pages AS total_pages,
       CASE WHEN 0 > pages - 1 AND pages > 0 THEN pages - 1 ELSE 0 END::BIGINT AS page, 50 AS size,
       (CASE WHEN 0 > pages - 1 AND pages > 0 THEN pages - 1 ELSE 0 END) = 0 AS first,
       (CASE WHEN 0 > pages - 1 AND pages > 0 THEN pages - 1 ELSE 0 END) >= pages - 1 AS last
FROM (SELECT count(*)::BIGINT AS n, ceil(count(*) / 50.0)::BIGINT AS pages FROM led)
""")

LEDGER_FILTERED_SQL = with_ctes(FACTS_CTE, LEDGER_CTE, body="""
SELECT id, event_id, tile_id, city, location, manufacturer_name, calculated_energy_joules, impact_multiplier,
       activation_successful, event_timestamp
FROM led
""")
