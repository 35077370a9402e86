"""Named jobs over the what-if scenario table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import scenarios as sc
from .common import tables


def normalize_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenarios in kg and km/h with a validity flag."""
    return sc.normalize_scenarios(tables(spark, data_dir).scenarios).select("scenario_id", "mass_kg", "speed_kmh", "valid")


def estimate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impact multiplier suggested by each scenario's walking speed."""
    norm = sc.normalize_scenarios(tables(spark, data_dir).scenarios)
    return sc.estimate_impact(norm).select("scenario_id", "suggested_impact", "capped")


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy and activations of every valid scenario."""
    norm = sc.normalize_scenarios(tables(spark, data_dir).scenarios)
    return sc.score_scenarios(norm).select(
        "scenario_id", "force_newtons", "joules_per_step", "activated", "total_joules", "activations",
        "total_watt_hours", "min_mass_kg", "at_max")


def scenario_device_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of each device's load that each valid scenario would cover."""
    t = tables(spark, data_dir)
    return sc.scenario_device_cards(sc.score_scenarios(sc.normalize_scenarios(t.scenarios)), t.devices)


_NORM = """
norm AS (
  SELECT *,
    CASE lower(trim(mass_unit)) WHEN 'kg' THEN mass WHEN 'lb' THEN mass * 0.45359237 END AS mass_kg,
    CASE lower(trim(speed_unit)) WHEN 'kmh' THEN speed WHEN 'ms' THEN speed * 3.6 WHEN 'mph' THEN speed * 1.609344 END
      AS speed_kmh
  FROM scenarios
),
valid AS (
  SELECT *, coalesce(mass_kg IS NOT NULL AND NOT isnan(mass_kg) AND isfinite(mass_kg) AND mass_kg > 0
                     AND impact_multiplier IS NOT NULL AND NOT isnan(impact_multiplier)
                     AND impact_multiplier >= 1.0 AND impact_multiplier <= 1.5
                     AND compressions IS NOT NULL AND compressions >= 0, false) AS valid
  FROM norm
)
"""

NORMALIZE_SCENARIOS_SQL = "WITH " + _NORM + "SELECT scenario_id, mass_kg, speed_kmh, valid FROM valid"

ESTIMATE_IMPACT_SQL = "WITH " + _NORM + """
SELECT scenario_id,
       CASE WHEN speed_kmh > 0 AND isfinite(speed_kmh)
            THEN floor(least(1.5, greatest(1.0, 1.0 + 0.06 * (speed_kmh - 3.0))) * 100.0 + 0.5) / 100.0 END
         AS suggested_impact,
       CASE WHEN speed_kmh > 0 AND isfinite(speed_kmh) THEN 1.0 + 0.06 * (speed_kmh - 3.0) > 1.5 END AS capped
FROM valid
"""

_SCORED = """,
scored AS (
  SELECT scenario_id, compressions, impact_multiplier,
    (mass_kg * 9.81e0) * impact_multiplier AS force_newtons,
    (mass_kg * 9.81e0) * impact_multiplier >= 100.0 AS activated,
    CASE WHEN (mass_kg * 9.81e0) * impact_multiplier < 100.0 THEN 0.0
         WHEN 90.0 <= 100.0 / (9.81e0 * impact_multiplier) THEN 2.0
         ELSE least(greatest(2.0 + least(greatest((least(90.0, mass_kg * impact_multiplier) - 100.0 / (9.81e0 * impact_multiplier))
                    / (90.0 - 100.0 / (9.81e0 * impact_multiplier)), 0.0), 1.0) * 3.0, 2.0), 5.0) END AS joules_per_step
  FROM valid WHERE valid
)
"""

SCORE_SCENARIOS_SQL = "WITH " + _NORM + _SCORED + """
SELECT scenario_id, force_newtons, joules_per_step, activated, joules_per_step * compressions AS total_joules,
       (CASE WHEN activated THEN compressions ELSE 0 END)::BIGINT AS activations,
       floor(joules_per_step * compressions / 3600.0 * 1000.0 + 0.5) / 1000.0 AS total_watt_hours,
       floor(100.0 / (9.81e0 * impact_multiplier) * 100.0) / 100.0 AS min_mass_kg,
       joules_per_step >= 4.99 AS at_max
FROM scored
"""

SCENARIO_DEVICE_CARDS_SQL = "WITH " + _NORM + _SCORED + """
SELECT s.scenario_id, d.id AS device_id,
       CASE WHEN d.daily_required_wh > 0 THEN s.wh / d.daily_required_wh END AS runtime_days,
       CASE WHEN d.daily_required_wh > 0 THEN s.wh / d.daily_required_wh * 100.0 END AS coverage_pct,
       CASE WHEN NOT (d.daily_required_wh > 0) OR d.daily_required_wh IS NULL THEN 'no_target'
            WHEN s.wh / d.daily_required_wh * 100.0 < 50 THEN 'insufficient'
            WHEN s.wh / d.daily_required_wh * 100.0 <= 100 THEN 'partial' ELSE 'viable' END AS tier
FROM (SELECT scenario_id, floor(joules_per_step * compressions / 3600.0 * 1000.0 + 0.5) / 1000.0 AS wh
      FROM scored) s
CROSS JOIN devices d
"""
