"""Report tables kept current from each load's changes.

Every batch of a fact store changes the totals of some tiles on some UTC days: it adds the facts that
it stores and takes off those that it removes. These changes are written once per batch
(``tile_days/batch_id=N``), and reports add them up, so a refresh reads the facts of new batches only
and never a payload."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import utc_midnight
from ..operators.dimensions import tile_sites
from ..operators.metrics import _measures, per_tile_totals, site_measures
from ..operators.timeseries import SeriesWindow, _aware, _daily, _ts_lit, filter_series_window
from .store import FACT, FactStore

TOTALS = ("_joules", "_count", "_activations")
COLUMNS = ("report", "bucket_start", "city", "location", "total_joules", "total_watt_hours", "total_compressions", "successful_activations")


def _per_day(facts: DataFrame) -> DataFrame:
    return per_tile_totals(facts, utc_midnight(F.col("event_timestamp")).alias("bucket_start"))


def _added_up(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in TOTALS])


def sum_new_batches(store: FactStore) -> None:
    """Write the changes of every finished batch that has none yet."""
    for batch_id in store.batches_without("summed"):
        changes = _per_day(store.facts_written(batch_id))
        gone = store.facts_removed(batch_id)
        if gone is not None:
            less = _per_day(gone).select("tile_id", "bucket_start", *[(-F.col(c)).alias(c) for c in TOTALS])
            changes = _added_up(changes.unionByName(less), "tile_id", "bucket_start")
        store.write_part(changes, "tile_days", batch_id)
        store.write_part(store.spark.range(1).coalesce(1), "summed", batch_id)


def tile_days(store: FactStore) -> DataFrame:
    """Totals per tile and UTC day over all stored facts."""
    return _added_up(store.part("tile_days"), "tile_id", "bucket_start").filter("_count > 0")


def in_window(store: FactStore, days: DataFrame, window: SeriesWindow) -> DataFrame:
    """Totals per tile and day of the facts in ``window``. Days that lie in it whole come from
    ``days``; of the first and last day, the facts themselves are read."""
    since, until = _aware(window.since).astimezone(dt.timezone.utc), _aware(window.until).astimezone(dt.timezone.utc)
    last = until.replace(hour=0, minute=0, second=0, microsecond=0)
    first = since.replace(hour=0, minute=0, second=0, microsecond=0)
    first += dt.timedelta(days=first < since)
    whole = (F.col("bucket_start") >= _ts_lit(first)) & (F.col("bucket_start") < _ts_lit(last))
    edge = (F.col("event_timestamp") < _ts_lit(first)) | (F.col("event_timestamp") >= _ts_lit(last))
    return days.filter(whole).unionByName(_per_day(filter_series_window(store.facts(), window).filter(edge)))


def refresh_reports(store: FactStore, tiles: DataFrame, chokepoints: DataFrame, cities: DataFrame,
                    window: SeriesWindow) -> DataFrame:
    """Write the five energy reports over all stored facts, one table each, and return their rows.

    ``summary`` and ``locations`` cover all facts; ``daily_total``, ``daily_by_city`` and
    ``daily_by_location`` those of ``window``. The tables replace those of earlier refreshes: they are
    written under the number of the latest batch, ``reports/<name>/batch_id=N``. If stored facts cannot
    be read, the refresh stops and the tables stay as they are."""
    sum_new_batches(store)
    days, sites = tile_days(store).persist(), tile_sites(tiles, chokepoints, cities)
    daily = in_window(store, days, window).persist()
    total = days.agg(*[F.sum(c).alias(c) for c in TOTALS])
    reports = {
        "summary": total.select(*_measures(*[F.col(c) for c in TOTALS])),
        "locations": site_measures(_added_up(days, "tile_id"), sites),
        "daily_total": _daily(daily, []),
        "daily_by_city": _daily(daily.join(sites, "tile_id"), ["city"]),
        "daily_by_location": _daily(daily.join(sites, "tile_id"), ["city", "location"]),
    }
    number, rows = max(store.batch_ids(), default=0), None
    for name, report in reports.items():
        filled = report.withColumn("report", F.lit(name))
        for column, kind in (("bucket_start", "timestamp"), ("city", "string"), ("location", "string")):
            if column not in report.columns:
                filled = filled.withColumn(column, F.lit(None).cast(kind))
        store.write_part(filled.select(*COLUMNS).coalesce(1), os.path.join("reports", name), number)
        written = store.one_part(os.path.join("reports", name), number)
        rows = written if rows is None else rows.unionByName(written)
    daily.unpersist()
    days.unpersist()
    return rows
