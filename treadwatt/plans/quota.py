"""Named jobs over the API request log, with the default quota rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quota as qt
from .common import tables


def attribute_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """API requests with the client each is counted against."""
    return qt.attribute_requests(tables(spark, data_dir).requests)


def quota_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowed or denied, for every API request."""
    return qt.quota_decisions(qt.attribute_requests(tables(spark, data_dir).requests))


def quota_client_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, allowed, denied and denial rate per client under the default rules."""
    return qt.client_summary(qt.quota_decisions(qt.attribute_requests(tables(spark, data_dir).requests)))


def expire_idle_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client quota state after the whole log, without clients idle at its last request."""
    requests = qt.attribute_requests(tables(spark, data_dir).requests)
    last = requests.agg(F.unix_micros(F.max("ts"))).first()[0]
    as_of = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=last or 0)
    return qt.expire_idle_clients(qt.quota_state(requests), as_of)


ATTRIBUTE_REQUESTS_SQL = r"""
SELECT request_id, ts AT TIME ZONE 'UTC' AS ts,
       coalesce(
         CASE WHEN forwarded_for IS NOT NULL AND NOT regexp_full_match(forwarded_for, '\s*')
                   AND regexp_replace(split_part(forwarded_for, ',', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
              THEN regexp_replace(split_part(forwarded_for, ',', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END,
         CASE WHEN remote_addr IS NOT NULL AND NOT regexp_full_match(remote_addr, '\s*') THEN remote_addr END,
         'unknown') AS client
FROM requests
WHERE starts_with(path, '/api/v1/')
"""

# The quota rules with the default limits (60 per 60 s; penalties 5, 15, 60, 1440 minutes,
# the last repeating; blocked for good at the fifth violation; violations cleared 24 h
# after the first), one request per client per step of a recursive walk, times in
# microseconds.
_QUOTA_WALK_CTE = """
att AS (""" + ATTRIBUTE_REQUESTS_SQL + """),
seq AS (
  SELECT request_id, client, epoch_us(ts) AS t,
         row_number() OVER (PARTITION BY client ORDER BY {order}) AS rn
  FROM att
),
walk(client, rn, request_id, t, allowed, ws, cnt, vc, fva, pu, blocked) AS (
  SELECT client, rn, request_id, t, true, t, 1, 0, NULL::BIGINT, NULL::BIGINT, false FROM seq WHERE rn = 1
  UNION ALL
  SELECT client, rn, request_id, t,
         NOT held AND c2 <= 60,
         CASE WHEN held THEN ws ELSE ws1 END,
         CASE WHEN held THEN cnt ELSE c2 END,
         CASE WHEN held THEN vc WHEN c2 <= 60 THEN vc1 ELSE vc1 + 1 END,
         CASE WHEN held THEN fva WHEN c2 <= 60 THEN fva1 ELSE coalesce(fva1, t) END,
         CASE WHEN held OR c2 <= 60 THEN pu ELSE t + CAST([5, 15, 60, 1440] AS BIGINT[])[least(vc1 + 1, 4)] * 60000000 END,
         CASE WHEN held THEN blocked WHEN c2 <= 60 THEN false ELSE vc1 + 1 >= 5 END
  FROM (
    SELECT s.client, s.rn, s.request_id, s.t, w.ws, w.cnt, w.vc, w.fva, w.pu, w.blocked,
           w.blocked OR (w.pu IS NOT NULL AND s.t < w.pu) AS held,
           CASE WHEN w.fva IS NOT NULL AND s.t - w.fva >= 86400000000 THEN 0 ELSE w.vc END AS vc1,
           CASE WHEN w.fva IS NOT NULL AND s.t - w.fva >= 86400000000 THEN NULL ELSE w.fva END AS fva1,
           CASE WHEN s.t - w.ws >= 60000000 THEN s.t ELSE w.ws END AS ws1,
           CASE WHEN s.t - w.ws >= 60000000 THEN 0 ELSE w.cnt END + 1 AS c2
    FROM walk w JOIN seq s ON s.client = w.client AND s.rn = w.rn + 1
  )
)
"""

QUOTA_DECISIONS_SQL = "WITH RECURSIVE " + _QUOTA_WALK_CTE.strip().replace("{order}", "ts, request_id") + """
SELECT request_id, client, allowed FROM walk
"""

# The same rules with each client's requests taken in arrival (request id) order, as a
# stream receives them.
QUOTA_DECISIONS_ARRIVAL_SQL = "WITH RECURSIVE " + _QUOTA_WALK_CTE.strip().replace("{order}", "request_id") + """
SELECT request_id, client, allowed FROM walk
"""

# Each client's state after the whole log.
_QUOTA_STATE_SELECT = """
SELECT client AS client_ip, make_timestamp(ws) AS window_start, cnt::INTEGER AS request_count,
       vc::INTEGER AS violation_count, make_timestamp(fva) AS first_violation_at,
       make_timestamp(pu) AS penalty_until, blocked AS permanently_blocked, make_timestamp(t) AS last_seen_at
FROM (SELECT *, row_number() OVER (PARTITION BY client ORDER BY rn DESC) AS last FROM walk)
WHERE last = 1
"""

QUOTA_STATE_SQL = "WITH RECURSIVE " + _QUOTA_WALK_CTE.strip().replace("{order}", "ts, request_id") + _QUOTA_STATE_SELECT

# Idle clients (last seen over 120 minutes before 2026-01-01) are dropped unless blocked
# for good or still under penalty.
EXPIRE_IDLE_CLIENTS_SQL = "WITH RECURSIVE " + _QUOTA_WALK_CTE.strip().replace("{order}", "ts, request_id") + ", state AS (" + _QUOTA_STATE_SELECT + """)
SELECT * FROM state
WHERE permanently_blocked OR penalty_until >= (SELECT max(last_seen_at) FROM state)
   OR last_seen_at >= (SELECT max(last_seen_at) FROM state) - INTERVAL 120 MINUTE
"""

QUOTA_CLIENT_SUMMARY_SQL = "WITH RECURSIVE " + _QUOTA_WALK_CTE.strip().replace("{order}", "ts, request_id") + """
SELECT client, count(*)::BIGINT AS requests, count(*) FILTER (WHERE allowed)::BIGINT AS allowed,
       count(*) FILTER (WHERE NOT allowed)::BIGINT AS denied,
       count(*) FILTER (WHERE NOT allowed) / count(*) * 100.0 AS denied_pct
FROM walk GROUP BY client
"""
