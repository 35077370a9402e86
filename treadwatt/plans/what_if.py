"""Named jobs that compare hardware before it is bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import what_if
from .common import facts, tables
from .energy import SITE_FACTS
from .ingest_sql import FACTS_CTE, with_ctes


def hardware_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site's harvest if its steps had fallen on more sensitive or heavier tiles."""
    t = tables(spark, data_dir)
    return what_if.hardware_what_if(facts(spark, data_dir), t.tiles, t.chokepoints, t.cities)


def device_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of 2025 on which each site would have powered each device from a battery."""
    t = tables(spark, data_dir)
    return what_if.device_uptime(facts(spark, data_dir), t.tiles, t.chokepoints, t.cities, t.devices)


_LABELS = ("CASE WHEN regexp_full_match(city, '\\s*') THEN 'Unknown' ELSE city END AS city, "
           "CASE WHEN regexp_full_match(location, '\\s*') THEN 'Unknown' ELSE location END AS location")

HARDWARE_WHAT_IF_SQL = with_ctes(FACTS_CTE, """
options(hardware, t, lo, hi, full_kg) AS (
  VALUES ('current', 100e0, 2e0, 5e0, 90e0), ('sensitive', 50e0, 1e0, 3e0, 60e0), ('heavy', 300e0, 4e0, 10e0, 120e0)
)
""", f"""
scored AS (
  SELECT ci.name AS city, c.name AS location, hardware, calculated_energy_joules AS now,
         (mass_kg * 9.81e0) * impact_multiplier >= o.t AS active,
         CASE WHEN (mass_kg * 9.81e0) * impact_multiplier < o.t THEN 0e0
              WHEN full_kg <= o.t / (9.81e0 * impact_multiplier) THEN lo
              ELSE lo + least(greatest((least(full_kg, mass_kg * impact_multiplier) - o.t / (9.81e0 * impact_multiplier))
                                       / (full_kg - o.t / (9.81e0 * impact_multiplier)), 0e0), 1e0) * (hi - lo) END AS joules
  FROM {SITE_FACTS} CROSS JOIN options o
)
""", body=f"""
SELECT {_LABELS}, hardware, total_joules, successful_activations, ratio
FROM (SELECT city, location, hardware, sum(joules) AS total_joules,
             count(*) FILTER (WHERE active)::BIGINT AS successful_activations, sum(joules) / nullif(sum(now), 0) AS ratio
      FROM scored GROUP BY city, location, hardware)
""")

# Walks the days one after another for every site and device.
DEVICE_UPTIME_SQL = with_ctes(FACTS_CTE, f"""
daily AS MATERIALIZED (
  SELECT ci.name AS city, c.name AS location, (event_timestamp::DATE - DATE '2025-01-01')::INTEGER AS day,
         sum(calculated_energy_joules) / 3600e0 AS wh
  FROM {SITE_FACTS} WHERE event_timestamp::DATE BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  GROUP BY ALL
)
""", """
walk AS (
  SELECT city, location, id AS device_id, daily_required_wh::DOUBLE AS need, -1 AS day, 0e0 AS charge, 0 AS powered,
         0 AS outage, 0 AS longest, NULL::INTEGER AS first_day
  FROM (SELECT DISTINCT city, location FROM daily), devices
  WHERE daily_required_wh > 0 AND isfinite(daily_required_wh::DOUBLE)
  UNION ALL
  SELECT city, location, device_id, need, day, least(CASE WHEN ok THEN greatest(stored - need, 0e0) ELSE stored END, 7 * need),
         powered + ok::INTEGER, CASE WHEN ok THEN 0 ELSE outage + 1 END,
         greatest(longest, CASE WHEN ok THEN 0 ELSE outage + 1 END), coalesce(first_day, CASE WHEN ok THEN day END)
  FROM (SELECT w.* REPLACE (w.day + 1 AS day), charge + coalesce(d.wh, 0e0) AS stored,
               charge + coalesce(d.wh, 0e0) >= need - 0.000000001e0 AS ok
        FROM walk w LEFT JOIN daily d ON d.city = w.city AND d.location = w.location AND d.day = w.day + 1
        WHERE w.day < 364)
)
""", body=f"""
SELECT {_LABELS}, device_id, powered::BIGINT AS powered_days, powered / 365e0 * 100 AS uptime_pct,
       longest::BIGINT AS longest_outage_days, DATE '2025-01-01' + first_day AS first_powered_day
FROM walk WHERE day = 364
""").replace("WITH ", "WITH RECURSIVE ", 1)
