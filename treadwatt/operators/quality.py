"""Quality gates for imported metric tables and device catalogs.

A site metrics table is all or nothing: one bad row fails the job. A daily series table
is lenient: bad rows are dropped. Counts are truncated to whole numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _finite(c: Column) -> Column:
    d = c.try_cast("double")
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def _count_ok(c: Column) -> Column:
    d = c.try_cast("double")
    return _finite(c) & (d >= 0)


def _count(c: Column) -> Column:
    return F.floor(c.try_cast("double")).cast("bigint")


def _fail_on(df: DataFrame, bad: Column, message: str) -> DataFrame:
    """``df`` with a guard that fails the job when any row is ``bad``."""
    guard = (df.agg(F.count_if(bad).alias("_bad"))
             .select(F.when(F.col("_bad") > 0, F.raise_error(F.concat(
                 F.lit(message + ": "), F.col("_bad").cast("string"), F.lit(" bad rows")))).alias("_g")))
    return df.crossJoin(F.broadcast(guard)).filter(F.col("_g").isNull()).drop("_g")


def check_site_rows(rows: DataFrame) -> DataFrame:
    """Site metric rows with typed measures; the job fails if any row lacks a city or
    location string, has non-finite energy, or a negative or non-numeric count."""
    ok = (F.col("city").isNotNull() & F.col("location").isNotNull()
          & _finite(F.col("total_joules")) & _finite(F.col("total_watt_hours"))
          & _count_ok(F.col("total_compressions")) & _count_ok(F.col("successful_activations")))
    typed = rows.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    checked = _fail_on(typed, ~F.col("_ok"), "site metrics rejected")
    return checked.select(
        "city", "location",
        F.col("total_joules").try_cast("double").alias("total_joules"),
        F.col("total_watt_hours").try_cast("double").alias("total_watt_hours"),
        _count(F.col("total_compressions")).alias("total_compressions"),
        _count(F.col("successful_activations")).alias("successful_activations"))


def check_series_rows(rows: DataFrame) -> DataFrame:
    """Daily series rows that have a day, finite energy and non-negative counts; the
    others are dropped. Counts are truncated."""
    ok = (F.col("bucket_start").isNotNull()
          & _finite(F.col("total_joules")) & _finite(F.col("total_watt_hours"))
          & _count_ok(F.col("total_compressions")) & _count_ok(F.col("successful_activations")))
    keep = rows.filter(F.coalesce(ok, F.lit(False)))
    labels = [c for c in ("city", "location") if c in rows.columns]
    return keep.select(
        "bucket_start", *labels,
        F.col("total_joules").try_cast("double").alias("total_joules"),
        F.col("total_watt_hours").try_cast("double").alias("total_watt_hours"),
        _count(F.col("total_compressions")).alias("total_compressions"),
        _count(F.col("successful_activations")).alias("successful_activations"))


def check_devices(devices: DataFrame) -> DataFrame:
    """The device catalog unchanged; the job fails if any id or name is missing or
    blank, or any daily load is missing, negative, NaN or infinite."""
    blank = lambda c: c.isNull() | (F.trim(c) == "")
    load = F.col("daily_required_wh")
    bad = (blank(F.col("id")) | blank(F.col("name")) | load.isNull() | F.isnan(load)
           | (F.abs(load) == F.lit(float("inf"))) | (load < 0))
    return _fail_on(devices, bad, "device catalog rejected")
