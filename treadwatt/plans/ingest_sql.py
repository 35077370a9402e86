"""Reference SQL (DuckDB dialect) for ingest, used by the tests as an independent check.

``ROUTED_CTE`` routes every delivered row exactly as the Spark job does; ``FACTS_CTE``
builds on it. Both are CTE bodies to prefix to a query over ``routed`` or ``facts``.
Times are compared as instants and returned as UTC wall-clock timestamps.
"""

AS_OF_SQL = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"

ROUTED_CTE = r"""
gated AS (
  SELECT arrival_seq, key, value, octet_length(encode(value)) AS nbytes,
         CASE WHEN value IS NULL OR regexp_full_match(value, '\s*') THEN 'dropped'
              WHEN octet_length(encode(value)) > 8192 THEN 'payload_too_large' END AS gate
  FROM raw_events
),
shaped AS (
  SELECT * REPLACE (body AS value), value AS payload,
         CASE WHEN gate IS NULL AND json_valid(body) THEN json_type(body) END AS jtype
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value ELSE regexp_extract(value, '^\s*(\{[^{}]*\})', 1) END AS body FROM gated)
),
fields AS (
  SELECT *,
         CASE WHEN jtype = 'OBJECT' THEN json_keys(value) END AS jkeys,
         CASE WHEN jtype = 'OBJECT' THEN json_type(value, '$.event_id') END AS t_eid,
         CASE WHEN jtype = 'OBJECT' THEN json_extract_string(value, '$.event_id') END AS s_eid,
         CASE WHEN jtype = 'OBJECT' THEN json_type(value, '$.event_type') END AS t_type,
         CASE WHEN jtype = 'OBJECT' THEN json_extract_string(value, '$.event_type') END AS s_type,
         CASE WHEN jtype = 'OBJECT' THEN json_type(value, '$.tile_id') END AS t_tile,
         CASE WHEN jtype = 'OBJECT' THEN json_extract_string(value, '$.tile_id') END AS s_tile,
         CASE WHEN jtype = 'OBJECT' THEN json_type(value, '$.mass_kg') END AS t_mass,
         CASE WHEN jtype = 'OBJECT' THEN json_extract_string(value, '$.mass_kg') END AS s_mass,
         CASE WHEN jtype = 'OBJECT' THEN json_type(value, '$.impact_multiplier') END AS t_imp,
         CASE WHEN jtype = 'OBJECT' THEN json_extract_string(value, '$.impact_multiplier') END AS s_imp,
         CASE WHEN jtype = 'OBJECT' THEN json_type(value, '$.timestamp') END AS t_ts,
         CASE WHEN jtype = 'OBJECT' THEN json_extract_string(value, '$.timestamp') END AS s_ts
  FROM shaped
),
typed AS (
  SELECT *,
         CASE WHEN t_eid IS NULL OR t_eid = 'NULL' THEN NULL ELSE s_eid END AS event_id,
         CASE WHEN t_type IS NULL OR t_type = 'NULL' THEN NULL ELSE s_type END AS type_text,
         CASE WHEN t_tile IS NULL OR t_tile = 'NULL' THEN NULL ELSE s_tile END AS tile_text,
         CASE WHEN t_mass IS NULL OR t_mass = 'NULL' THEN 0.0::DOUBLE
              WHEN t_mass IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(s_mass AS DOUBLE) END AS mass_kg,
         CASE WHEN t_imp IS NULL OR t_imp = 'NULL' THEN 0.0::DOUBLE
              WHEN t_imp IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(s_imp AS DOUBLE) END AS impact_multiplier,
         CASE WHEN t_ts IS NULL OR t_ts = 'NULL' THEN NULL
              WHEN regexp_full_match(s_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN TRY_CAST(s_ts AS TIMESTAMPTZ)
              WHEN regexp_full_match(s_ts, '-?[0-9]+') THEN to_timestamp(greatest(least(TRY_CAST(s_ts AS BIGINT), 253402300799), -62135596800))
              WHEN regexp_full_match(s_ts, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN to_timestamp(greatest(least(TRY_CAST(s_ts AS DOUBLE), 253402300799), -62135596800))
         END AS event_ts,
         (t_ts IS NULL OR t_ts = 'NULL' OR trim(s_ts) = '') AS ts_absent
  FROM fields
),
decoded AS (
  SELECT *,
         coalesce(jtype = 'OBJECT'
           AND len(list_filter(jkeys, lambda k: NOT list_contains(['event_id', 'event_type', 'tile_id', 'mass_kg', 'impact_multiplier', 'timestamp'], k))) = 0
           AND (type_text IS NULL OR lower(regexp_replace(type_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = 'tile_compression')
           AND (tile_text IS NULL OR regexp_full_match(tile_text, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
           AND mass_kg IS NOT NULL AND impact_multiplier IS NOT NULL
           AND (ts_absent OR event_ts IS NOT NULL), false) AS decode_ok,
         lower(tile_text) AS tile_id
  FROM typed
),
validated AS (
  SELECT *,
         list_filter([
           CASE WHEN event_id IS NULL OR regexp_full_match(event_id, '[\x00-\x20]*') OR length(event_id) > 128 THEN 'event_id' END,
           CASE WHEN type_text IS NULL THEN 'event_type' END,
           CASE WHEN isnan(impact_multiplier) OR impact_multiplier < 1.0 OR impact_multiplier > 1.5 THEN 'impact_multiplier' END,
           CASE WHEN isnan(mass_kg) OR mass_kg <= 0.0 OR mass_kg > 500.0 THEN 'mass_kg' END,
           CASE WHEN tile_text IS NULL THEN 'tile_id' END,
           CASE WHEN event_ts IS NULL OR event_ts > {as_of} THEN 'timestamp' END
         ], lambda x: x IS NOT NULL) AS violations
  FROM decoded
),
routed AS (
  SELECT v.arrival_seq, v.key, v.payload AS value, v.event_id, v.tile_id, v.mass_kg, v.impact_multiplier,
         v.event_ts, v.violations,
         CASE WHEN v.gate IS NOT NULL THEN v.gate
              WHEN NOT v.decode_ok THEN 'json_parse_error'
              WHEN len(v.violations) > 0 THEN 'validation_failed'
              WHEN t.tile_id IS NOT NULL AND t.is_active
                   AND CAST(v.event_ts AT TIME ZONE 'UTC' AS DATE) >= t.installation_date
                   AND (t.removal_date IS NULL OR CAST(v.event_ts AT TIME ZONE 'UTC' AS DATE) <= t.removal_date)
                THEN 'admitted'
              ELSE 'unknown_or_inactive_tile' END AS outcome,
         v.nbytes
  FROM validated v
  LEFT JOIN tiles t ON v.gate IS NULL AND v.decode_ok AND len(v.violations) = 0 AND t.tile_id = v.tile_id
)
""".replace("{as_of}", AS_OF_SQL)

FACTS_CTE = ROUTED_CTE + r""",
first_delivery AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_seq) AS rn
    FROM routed WHERE outcome = 'admitted'
  ) WHERE rn = 1
),
facts AS (
  SELECT arrival_seq AS id, event_id, 'tile_compression' AS event_type, tile_id, mass_kg, impact_multiplier,
         CASE WHEN mass_kg > 0 AND impact_multiplier BETWEEN 1.0 AND 1.5 THEN (mass_kg * 9.81e0) * impact_multiplier ELSE 0.0 END
           AS calculated_force_newtons,
         CASE WHEN NOT (mass_kg > 0 AND impact_multiplier BETWEEN 1.0 AND 1.5 AND (mass_kg * 9.81e0) * impact_multiplier >= 100.0) THEN 0.0
              WHEN 90.0 <= 100.0 / (9.81e0 * impact_multiplier) THEN 2.0
              ELSE least(greatest(2.0 + least(greatest((least(90.0, mass_kg * impact_multiplier) - 100.0 / (9.81e0 * impact_multiplier))
                                                  / (90.0 - 100.0 / (9.81e0 * impact_multiplier)), 0.0), 1.0) * (5.0 - 2.0), 2.0), 5.0)
         END AS calculated_energy_joules,
         coalesce(mass_kg > 0 AND impact_multiplier BETWEEN 1.0 AND 1.5 AND (mass_kg * 9.81e0) * impact_multiplier >= 100.0, false)
           AS activation_successful,
         event_ts AS event_instant,
         event_ts AT TIME ZONE 'UTC' AS event_timestamp,
         TIMESTAMP '2026-01-01 00:00:00' AS created_at
  FROM first_delivery
)
"""

# Dimension of every tile with its site, city, manufacturer and place type.
TILE_DIM_CTE = r"""
tile_dim AS (
  SELECT t.tile_id, t.id AS tile_pk, t.chokepoint_id, t.manufacturer_id, t.size, t.color,
         t.installation_date, t.removal_date, t.last_inspection_date, t.is_active,
         c.city_id, c.code AS chokepoint_code, c.name AS chokepoint_name, c.place_type_id,
         ci.code AS city_code, ci.name AS city_name, m.name AS manufacturer_name,
         p.code AS place_type_code, p.label AS place_type_label, p.traffic_tier
  FROM tiles t
  JOIN chokepoints c ON c.id = t.chokepoint_id
  JOIN cities ci ON ci.id = c.city_id
  LEFT JOIN manufacturers m ON m.id = t.manufacturer_id
  LEFT JOIN place_types p ON p.id = c.place_type_id
)
"""


def with_ctes(*ctes: str, body: str) -> str:
    """``WITH`` the given CTE bodies, then ``body``."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body
