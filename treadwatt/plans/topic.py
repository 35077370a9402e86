"""Named jobs over the dumped event topic, whose records carry the time when they came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.completeness import report_completeness as completeness
from ..operators.ingest import active_at
from ..session import fresh_folder
from ..sources.store import FactStore
from ..sources.tables import table_path
from ..streaming.ingest_stream import ingest_stream, read_topic_stream
from .ingest_sql import AS_OF_SQL, FACTS_CTE, ROUTED_CTE, with_ctes
from .streams import stream_path

TOPIC_FACT_COLUMNS = ("id", "event_id", "tile_id", "mass_kg", "impact_multiplier", "calculated_force_newtons",
                      "calculated_energy_joules", "activation_successful", "event_timestamp")


def _ingest(spark: SparkSession, data_dir: str, active=None) -> FactStore:
    root = fresh_folder(spark, "topic-store")
    records = read_topic_stream(spark, stream_path(data_dir, "topic_records"))
    ingest_stream(records, lambda: table_path(data_dir, "tiles"), root, fresh_folder(spark, "topic-checkpoint"), active=active).awaitTermination()
    return FactStore(spark, root)


def ingest_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic ingested as a stream, each event judged by the time of its record; returns the
    stored facts."""
    return _ingest(spark, data_dir).facts().select(*TOPIC_FACT_COLUMNS)


def ingest_by_catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same, with tiles that have been removed since their records came in; returns the facts."""
    return _ingest(spark, data_dir, active_at(F.col("recorded_at"))).facts().select(*TOPIC_FACT_COLUMNS)


def report_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each day's energy was known when the day ended and 1, 7 and 30 days later."""
    return completeness(_ingest(spark, data_dir).facts())


# Routing as for delivered events, with each record's own time as the clock. Copies of a record are one.
_TOPIC_ROUTED_CTE = ROUTED_CTE
for _old, _new in (("FROM raw_events", "FROM records"), ("SELECT arrival_seq, key, value, octet", "SELECT arrival_seq, recorded_at, key, value, octet"),
                   ("SELECT v.arrival_seq", "SELECT v.recorded_at, v.arrival_seq"), (AS_OF_SQL, "recorded_at")):
    _TOPIC_ROUTED_CTE = _TOPIC_ROUTED_CTE.replace(_old, _new)

_TOPIC_FACTS_CTE = """
records AS (
  SELECT DISTINCT "offset" * 65536 + "partition" AS arrival_seq, "timestamp"::TIMESTAMPTZ AS recorded_at, key, value FROM topic_records
),
""" + (_TOPIC_ROUTED_CTE + FACTS_CTE[len(ROUTED_CTE):]).replace("ORDER BY arrival_seq", "ORDER BY recorded_at, arrival_seq").replace(
    "SELECT arrival_seq AS id", "SELECT recorded_at, arrival_seq AS id")

INGEST_TOPIC_RECORDS_SQL = with_ctes(_TOPIC_FACTS_CTE, body=f"SELECT {', '.join(TOPIC_FACT_COLUMNS)} FROM facts")

INGEST_BY_CATALOG_HISTORY_SQL = INGEST_TOPIC_RECORDS_SQL.replace(
    "AND t.is_active", "AND (t.is_active OR CAST(v.recorded_at AT TIME ZONE 'UTC' AS DATE) <= t.removal_date)")

REPORT_COMPLETENESS_SQL = with_ctes(_TOPIC_FACTS_CTE, """
days AS (
  SELECT date_trunc('day', event_timestamp) AS bucket_start, recorded_at AT TIME ZONE 'UTC' AS known_at, calculated_energy_joules AS joules
  FROM facts WHERE recorded_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
)""", body="""
SELECT bucket_start, lag_days, known_joules, known_compressions, total_joules, total_compressions,
       CASE WHEN total_joules <> 0 THEN known_joules / total_joules * 100 END AS known_pct
FROM (
  SELECT bucket_start, lag_days, coalesce(sum(joules) FILTER (known_at < bucket_start + to_days(lag_days::INTEGER + 1)), 0.0) AS known_joules,
         count(*) FILTER (known_at < bucket_start + to_days(lag_days::INTEGER + 1)) AS known_compressions, sum(joules) AS total_joules, count(*) AS total_compressions
  FROM days CROSS JOIN (SELECT unnest([0, 1, 7, 30])::BIGINT AS lag_days)
  WHERE bucket_start + to_days(lag_days::INTEGER + 1) <= TIMESTAMP '2026-01-01 00:00:00'
  GROUP BY ALL
)""")
