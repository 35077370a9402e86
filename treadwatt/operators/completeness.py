"""How complete daily reports are, by the time when their facts came in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import utc_midnight
from .ingest import as_of_literal


def report_completeness(facts: DataFrame, as_of: dt.datetime | None = None, lags: tuple[int, ...] = (0, 1, 7, 30)) -> DataFrame:
    """Per UTC day and lag, what a report of that day knew ``lag_days`` after the day ended.

    ``facts`` came in at their ``created_at``; those from ``as_of`` on don't count. ``known_joules`` and
    ``known_compressions`` are the day's facts that had come in by then, the totals all of them, and
    ``known_pct`` their share of the joules (null without any). Lags that end after ``as_of`` have no row.

    Facts are added up once per day and lag that first knew them, so the running sums go over a
    handful of rows a day."""
    now, lags = as_of_literal(as_of), sorted(set(lags))
    day = utc_midnight(F.col("event_timestamp"))
    cut = [day + F.make_dt_interval(F.lit(lag + 1)) for lag in lags]
    first = F.coalesce(*[F.when(F.col("created_at") < end, F.lit(i)) for i, end in enumerate(cut)], F.lit(len(lags)))
    days = (facts.filter(F.col("created_at") < now).groupBy(day.alias("bucket_start"), first.alias("_first"))
            .agg(F.sum("calculated_energy_joules").alias("_joules"), F.count("*").alias("_count"))
            .groupBy("bucket_start").agg(
                *[F.coalesce(F.sum(F.when(F.col("_first") <= i, F.col(c))), F.lit(0)).alias(f"{c}{i}") for i in range(len(lags)) for c in ("_joules", "_count")],
                F.sum("_joules").alias("total_joules"), F.sum("_count").alias("total_compressions")))
    each = F.array(*[F.struct(F.lit(lag).cast("long").alias("lag_days"), F.col(f"_joules{i}").cast("double").alias("known_joules"),
                              F.col(f"_count{i}").cast("long").alias("known_compressions")) for i, lag in enumerate(lags)])
    return (days.select("bucket_start", F.inline(each), "total_joules", "total_compressions")
            .filter(F.col("bucket_start") + F.make_dt_interval(F.col("lag_days").cast("int") + 1) <= now)
            .withColumn("known_pct", F.when(F.col("total_joules") != 0, F.col("known_joules") / F.col("total_joules") * 100)))
