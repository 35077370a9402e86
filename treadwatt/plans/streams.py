"""Named stream jobs: each runs its stream over a table until the input is used up
(``availableNow``), in fresh store and checkpoint folders under the session's checkpoint
root, and returns what the stream wrote."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_AS_OF
from ..session import fresh_folder
from ..operators.timeseries import series_window
from ..sources.reports import refresh_reports
from ..streaming.ingest_stream import FactStore, ingest_batch, ingest_stream, read_raw_stream, retry_dead_letters
from ..streaming.quota_stream import read_requests_stream, run_quota_stream
from . import energy, series
from .common import tables
from .ingest_sql import AS_OF_SQL, FACTS_CTE, ROUTED_CTE, with_ctes

RETRY_AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def stream_path(data_dir: str, name: str) -> str:
    """A table for a file stream. As a pattern it may be one file or a folder of files; given
    plainly, a stream takes folders only."""
    return f"{data_dir}/{{{name}.parquet}}"


def _run_ingest_stream(spark: SparkSession, data_dir: str) -> FactStore:
    store_root = fresh_folder(spark, "ingest-store")
    checkpoint = fresh_folder(spark, "ingest-checkpoint")
    raw = read_raw_stream(spark, stream_path(data_dir, "raw_events"))
    query = ingest_stream(raw, tables(spark, data_dir).tiles, store_root, checkpoint, DEFAULT_AS_OF)
    query.awaitTermination()
    return FactStore(spark, store_root)


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch load of the delivered events into a fresh fact store; returns the facts."""
    t = tables(spark, data_dir)
    return ingest_batch(spark, t.raw_events, t.tiles, fresh_folder(spark, "ingest-store")).facts()


def tile_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch load of the delivered events; returns the tile activity table that it wrote."""
    t = tables(spark, data_dir)
    return ingest_batch(spark, t.raw_events, t.tiles, fresh_folder(spark, "ingest-store")).activity()


def refresh_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the delivered events into a fact store and refreshes the report tables from it;
    returns the rows of all reports."""
    t = tables(spark, data_dir)
    store = ingest_batch(spark, t.raw_events, t.tiles, fresh_folder(spark, "ingest-store"))
    return refresh_reports(store, t.tiles, t.chokepoints, t.cities, series_window())


def retry_all_dead_letters(spark: SparkSession, data_dir: str, retry_as_of: dt.datetime = RETRY_AS_OF) -> DataFrame:
    """Loads the delivered events, then judges the dead letters again a year later; returns what
    became of each."""
    t = tables(spark, data_dir)
    store = ingest_batch(spark, t.raw_events, t.tiles, fresh_folder(spark, "ingest-store"))
    return retry_dead_letters(store, t.tiles, retry_as_of)


def ingest_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered events ingested as a stream; returns the stored facts."""
    return _run_ingest_stream(spark, data_dir).facts()


def tile_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile activity kept current by the ingest stream; returns the final table."""
    return _run_ingest_stream(spark, data_dir).activity()


def quota_decisions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quota decisions of the request log read as a stream; returns the decisions."""
    sink = fresh_folder(spark, "quota-decisions")
    checkpoint = fresh_folder(spark, "quota-checkpoint")
    query = run_quota_stream(read_requests_stream(spark, stream_path(data_dir, "requests")), sink, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(sink)


REFRESH_REPORT_TABLES_SQL = f"""
SELECT 'summary' AS report, NULL::TIMESTAMP AS bucket_start, NULL::VARCHAR AS city, NULL::VARCHAR AS location, * FROM ({energy.NETWORK_SUMMARY_SQL})
UNION ALL SELECT 'locations', NULL, * FROM ({energy.LOCATION_METRICS_SQL})
UNION ALL SELECT 'daily_total', bucket_start, NULL, NULL, * EXCLUDE (bucket_start) FROM ({series.DAILY_TOTAL_SQL})
UNION ALL SELECT 'daily_by_city', bucket_start, city, NULL, * EXCLUDE (bucket_start, city) FROM ({series.DAILY_BY_CITY_SQL})
UNION ALL SELECT 'daily_by_location', * FROM ({series.DAILY_BY_SITE_SQL})
"""

# Every row that ingest rejected, judged again by the clock of the retry.
_JUDGED_AGAIN = with_ctes(ROUTED_CTE.replace(AS_OF_SQL, "TIMESTAMPTZ '2027-01-01 00:00:00+00'"), body="SELECT * FROM routed")

RETRY_DEAD_LETTERS_SQL = with_ctes(FACTS_CTE, f"""
letters AS (
  SELECT a.*, r.outcome AS old_outcome, row_number() OVER (PARTITION BY a.outcome, a.event_id ORDER BY a.arrival_seq) AS turn
  FROM routed r JOIN ({_JUDGED_AGAIN}) a USING (arrival_seq)
  WHERE r.outcome IN ('payload_too_large', 'json_parse_error', 'validation_failed', 'unknown_or_inactive_tile')
)""", body=f"""
SELECT arrival_seq, {energy.REASON.replace("outcome", "old_outcome")} AS old_reason,
       CASE WHEN outcome <> 'admitted' THEN {energy.REASON}
            WHEN turn = 1 AND event_id NOT IN (SELECT event_id FROM facts) THEN 'recovered' ELSE 'duplicate' END AS outcome
FROM letters
""")
