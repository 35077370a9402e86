"""Named jobs for ingest outputs and energy totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import feasibility, ingest, inventory, metrics
from .common import facts, site_metrics, tables
from .ingest_sql import FACTS_CTE, ROUTED_CTE, with_ctes


def site_energy_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: delivered events to harvested energy per (city, site): validate, admit,
    score, de-duplicate, then sum per site."""
    return site_metrics(spark, data_dir)


def location_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy, watt-hours, compressions and activations per city and site name."""
    return site_metrics(spark, data_dir)


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four measures over all facts, one row."""
    return metrics.network_summary(facts(spark, data_dir))


def with_watt_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact's exact watt-hours."""
    return metrics.with_watt_hours(facts(spark, data_dir))


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rows of a batch load of the delivered events."""
    return facts(spark, data_dir)


def ingest_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected payload with its reason and digest."""
    t = tables(spark, data_dir)
    return ingest.dead_letters(ingest.route_events(t.raw_events, t.tiles))


def ingest_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows per ingest outcome."""
    t = tables(spark, data_dir)
    return ingest.outcome_counts(ingest.route_events(t.raw_events, t.tiles))


def event_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken field rules of each decodable event."""
    return ingest.event_violations(tables(spark, data_dir).raw_events)


def scope_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site metrics narrowed by search text, city and site (none given here)."""
    return metrics.scope_locations(site_metrics(spark, data_dir))


def city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site metrics rolled up per city."""
    return metrics.city_rollup(site_metrics(spark, data_dir))


def scoped_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One total over the scoped site metrics with the activation rate."""
    return metrics.scoped_summary(metrics.scope_locations(site_metrics(spark, data_dir)))


def known_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names from the catalog and from sites with energy."""
    return metrics.known_cities(tables(spark, data_dir).cities, site_metrics(spark, data_dir))


def known_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """(city, site) pairs with energy and a display label."""
    return metrics.known_sites(site_metrics(spark, data_dir))


def _first_device(spark: SparkSession, data_dir: str) -> str | None:
    from .common import first_value
    return first_value(tables(spark, data_dir).devices, "id")


def site_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site against the first device of the catalog (by id)."""
    t = tables(spark, data_dir)
    return feasibility.site_feasibility(site_metrics(spark, data_dir), t.devices, _first_device(spark, data_dir)).select(
        "city", "location", "runtime_days", "coverage_pct", "coverage_capped", "tier", "activation_rate_pct")


def device_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network watt-hours against every device."""
    t = tables(spark, data_dir)
    total = metrics.network_summary(facts(spark, data_dir))
    return feasibility.device_coverage(total, t.devices)


def rank_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device coverage rows by coverage, highest first."""
    return feasibility.rank_devices(device_coverage(spark, data_dir)).select("position", "id", "coverage_pct")


def rank_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites by watt-hours, highest first."""
    return feasibility.rank_locations(site_metrics(spark, data_dir)).select(
        "position", "city", "location", "total_watt_hours")


def feasibility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped sites against the first device, ranked by watt-hours."""
    t = tables(spark, data_dir)
    rows = metrics.scope_locations(site_metrics(spark, data_dir))
    feas = feasibility.site_feasibility(rows, t.devices, _first_device(spark, data_dir))
    return feasibility.rank_locations(feas).select(
        "position", "city", "location", "total_watt_hours", "coverage_pct", "tier")


def site_energy_by_place_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy, compressions and activations per place type and traffic tier."""
    t = tables(spark, data_dir)
    return metrics.place_type_metrics(facts(spark, data_dir), t.tiles, t.chokepoints, t.place_types)


def activation_device_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network summary's watt-hours and activations beside each device's coverage."""
    t = tables(spark, data_dir)
    total = metrics.network_summary(facts(spark, data_dir))
    coverage = feasibility.device_coverage(total, t.devices, carry=["total_watt_hours", "successful_activations"])
    return feasibility.rank_devices(coverage).select(
        "position", "id", "coverage_pct", "tier", "total_watt_hours", "successful_activations")


# Reference SQL for the queries above, over the stored tables as views.
_WH = "floor(sum(calculated_energy_joules) / 3600.0 * 1000.0 + 0.5) / 1000.0"
SITE_FACTS = (
    "facts f JOIN tiles t ON t.tile_id = f.tile_id JOIN chokepoints c ON c.id = t.chokepoint_id "
    "JOIN cities ci ON ci.id = c.city_id"
)

SITE_METRICS_CTE = f"""
lm AS (
  SELECT CASE WHEN regexp_full_match(ci.name, '\\s*') THEN 'Unknown' ELSE ci.name END AS city,
         CASE WHEN regexp_full_match(c.name, '\\s*') THEN 'Unknown' ELSE c.name END AS location,
         sum(calculated_energy_joules) AS total_joules, {_WH} AS total_watt_hours,
         count(*)::BIGINT AS total_compressions,
         count(*) FILTER (WHERE activation_successful)::BIGINT AS successful_activations
  FROM {SITE_FACTS}
  GROUP BY ci.name, c.name
)
"""

LOCATION_METRICS_SQL = with_ctes(FACTS_CTE, SITE_METRICS_CTE, body="SELECT * FROM lm")

NETWORK_SUMMARY_SQL = with_ctes(FACTS_CTE, body=f"""
SELECT coalesce(sum(calculated_energy_joules), 0.0) AS total_joules,
       coalesce({_WH}, 0.0) AS total_watt_hours,
       count(*)::BIGINT AS total_compressions,
       count(*) FILTER (WHERE activation_successful)::BIGINT AS successful_activations
FROM facts
""")

WITH_WATT_HOURS_SQL = with_ctes(FACTS_CTE, body="""
SELECT id, calculated_energy_joules, calculated_energy_joules / 3600.0 AS watt_hours FROM facts
""")

INGEST_EVENTS_SQL = with_ctes(FACTS_CTE, body="""
SELECT id, event_id, event_type, tile_id, mass_kg, impact_multiplier, calculated_force_newtons,
       calculated_energy_joules, activation_successful, event_timestamp, created_at
FROM facts
""")

REASON = "CASE WHEN outcome = 'payload_too_large' THEN 'payload_too_large: ' || nbytes ELSE outcome END"

INGEST_DEAD_LETTERS_SQL = with_ctes(ROUTED_CTE, body=f"""
SELECT arrival_seq, coalesce(key, 'unknown') || '|' || {REASON} AS dlq_key, {REASON} AS reason,
       value AS payload, substr(sha256(value), 1, 16) AS digest
FROM routed
WHERE outcome IN ('payload_too_large', 'json_parse_error', 'validation_failed', 'unknown_or_inactive_tile')
""")

RANKED_DELIVERIES_CTE = """
ranked AS (
  SELECT outcome, row_number() OVER (PARTITION BY outcome, CASE WHEN outcome = 'admitted' THEN event_id END
                                     ORDER BY arrival_seq) AS rn
  FROM routed
)
"""

INGEST_OUTCOME_COUNTS_SQL = with_ctes(ROUTED_CTE, RANKED_DELIVERIES_CTE, body="""
SELECT CASE WHEN outcome = 'admitted' AND rn = 1 THEN 'stored' WHEN outcome = 'admitted' THEN 'duplicate'
            ELSE outcome END AS outcome,
       count(*)::BIGINT AS rows
FROM ranked GROUP BY 1
""")

EVENT_VIOLATIONS_SQL = with_ctes(ROUTED_CTE, body="""
SELECT arrival_seq, violations AS fields FROM routed WHERE outcome = 'validation_failed'
""")

TILE_ACTIVITY_SQL = with_ctes(FACTS_CTE, body="""
SELECT tile_id, arg_min(event_timestamp, id) AS first_compression_at, max(event_timestamp) AS last_compression_at,
       count(*)::BIGINT AS total_compressions
FROM facts GROUP BY tile_id
""")

CITY_ROLLUP_SQL = with_ctes(FACTS_CTE, SITE_METRICS_CTE, body="""
SELECT CASE WHEN regexp_full_match(city, '\\s*') THEN '—' ELSE city END AS city, count(*)::BIGINT AS site_count,
       sum(total_joules) AS total_joules, sum(total_watt_hours) AS total_watt_hours,
       sum(total_compressions)::BIGINT AS total_compressions, sum(successful_activations)::BIGINT AS successful_activations
FROM lm GROUP BY 1
""")

KNOWN_CITIES_SQL = with_ctes(FACTS_CTE, SITE_METRICS_CTE, body="""
SELECT name AS city FROM cities UNION SELECT city FROM lm WHERE city IS NOT NULL AND city <> ''
""")

KNOWN_SITES_SQL = with_ctes(FACTS_CTE, SITE_METRICS_CTE, body="""
SELECT DISTINCT city, location, city || ' — ' || location AS label FROM lm
""")

SCOPED_SUMMARY_SQL = with_ctes(FACTS_CTE, SITE_METRICS_CTE, body="""
SELECT coalesce(sum(total_joules), 0.0) AS total_joules, coalesce(sum(total_watt_hours), 0.0) AS total_watt_hours,
       coalesce(sum(total_compressions), 0)::BIGINT AS total_compressions,
       coalesce(sum(successful_activations), 0)::BIGINT AS successful_activations,
       CASE WHEN sum(total_compressions) > 0 THEN sum(successful_activations) * 100.0 / sum(total_compressions) END
         AS activation_rate_pct
FROM lm
""")

_TIER = ("CASE WHEN {c} IS NULL THEN 'no_target' WHEN {c} < 50 THEN 'insufficient' "
         "WHEN {c} <= 100 THEN 'partial' ELSE 'viable' END")

_COVERAGE_CTE = f"""
cov AS (
  SELECT d.id, d.name, d.daily_required_wh,
         CASE WHEN d.daily_required_wh > 0 THEN n.wh / d.daily_required_wh END AS runtime_days,
         CASE WHEN d.daily_required_wh > 0 THEN n.wh / d.daily_required_wh * 100.0 END AS coverage_pct
  FROM devices d CROSS JOIN (SELECT coalesce({_WH}, 0.0) AS wh FROM facts) n
)
"""

DEVICE_COVERAGE_SQL = with_ctes(FACTS_CTE, _COVERAGE_CTE, body=f"""
SELECT id, name, daily_required_wh, runtime_days, coverage_pct, {_TIER.format(c="coverage_pct")} AS tier FROM cov
""")

RANK_DEVICES_SQL = with_ctes(FACTS_CTE, _COVERAGE_CTE, body="""
SELECT (row_number() OVER (ORDER BY coverage_pct DESC NULLS LAST, name, id) - 1)::INTEGER AS position,
       id, coverage_pct
FROM cov
""")

# Every site against the device with the smallest id.
_FEASIBILITY_CTE = f"""
fz AS (
  SELECT city, location, total_watt_hours, runtime_days, coverage_pct,
         least(coverage_pct, 100.0) AS coverage_capped, {_TIER.format(c="coverage_pct")} AS tier, activation_rate_pct
  FROM (
    SELECT lm.city, lm.location, lm.total_watt_hours,
           CASE WHEN dev.load > 0 THEN lm.total_watt_hours / dev.load END AS runtime_days,
           CASE WHEN dev.load > 0 THEN lm.total_watt_hours / dev.load * 100.0 END AS coverage_pct,
           CASE WHEN lm.total_compressions > 0
                THEN lm.successful_activations / lm.total_compressions * 100.0 END AS activation_rate_pct
    FROM lm LEFT JOIN (SELECT daily_required_wh AS load FROM devices
                       WHERE id = (SELECT min(id) FROM devices)) dev ON true
  )
)
"""

SITE_FEASIBILITY_SQL = with_ctes(FACTS_CTE, SITE_METRICS_CTE, _FEASIBILITY_CTE, body="""
SELECT city, location, runtime_days, coverage_pct, coverage_capped, tier, activation_rate_pct FROM fz
""")

FEASIBILITY_REPORT_SQL = with_ctes(FACTS_CTE, SITE_METRICS_CTE, _FEASIBILITY_CTE, body="""
SELECT (row_number() OVER (ORDER BY total_watt_hours DESC, city, location) - 1)::INTEGER AS position,
       city, location, total_watt_hours, coverage_pct, tier
FROM fz
""")

ACTIVATION_DEVICE_CARDS_SQL = with_ctes(FACTS_CTE, _COVERAGE_CTE, body=f"""
SELECT (row_number() OVER (ORDER BY coverage_pct DESC NULLS LAST, name, id) - 1)::INTEGER AS position,
       id, coverage_pct, {_TIER.format(c="coverage_pct")} AS tier, n.total_watt_hours, n.successful_activations
FROM cov CROSS JOIN (SELECT coalesce({_WH}, 0.0) AS total_watt_hours,
                            count(*) FILTER (WHERE activation_successful)::BIGINT AS successful_activations
                     FROM facts) n
""")

RANK_LOCATIONS_SQL = with_ctes(FACTS_CTE, SITE_METRICS_CTE, body="""
SELECT (row_number() OVER (ORDER BY total_watt_hours DESC, city, location) - 1)::INTEGER AS position,
       city, location, total_watt_hours
FROM lm
""")


SITE_ENERGY_BY_PLACE_TYPE_SQL = with_ctes(FACTS_CTE, body=f"""
SELECT p.code AS place_type_code, p.label AS place_type_label, p.traffic_tier,
       count(DISTINCT c.id)::BIGINT AS site_count, sum(calculated_energy_joules) AS total_joules,
       {_WH} AS total_watt_hours, count(*)::BIGINT AS total_compressions,
       count(*) FILTER (WHERE activation_successful)::BIGINT AS successful_activations,
       count(*) FILTER (WHERE activation_successful) / count(*) * 100.0 AS activation_rate_pct
FROM facts f JOIN tiles t ON t.tile_id = f.tile_id JOIN chokepoints c ON c.id = t.chokepoint_id
LEFT JOIN place_types p ON p.id = c.place_type_id
GROUP BY 1, 2, 3
""")
