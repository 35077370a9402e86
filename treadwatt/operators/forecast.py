"""Site energy for the next weeks, from each site's past year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import DAY_MICROS
from .ingest import as_of_literal
from .metrics import UNKNOWN_LABEL, blank_to

#: Days of history (whole weeks), and days that are forecast.
HISTORY, AHEAD = 364, 28


def _model(days: int) -> tuple[Column, list[Column]]:
    """Slope and weekday levels, by ordinary least squares over day numbers 0 to ``days`` - 1, of the
    values in the array ``_values``. Every weekday has as many days, so the slope comes from
    how far each day is from the mean day of its weekday."""
    weeks = days // 7
    spread = 7 * 49 * weeks * (weeks**2 - 1) / 12
    values = F.slice("_values", 1, days)
    slope = F.aggregate(F.transform(values, lambda y, t: y * (7 * F.floor(t / 7) - 3.5 * (weeks - 1))), F.lit(0.0), lambda a, b: a + b) / spread

    def level(weekday: int) -> Column:
        own = F.filter(values, lambda y, t: t % 7 == weekday)
        return F.aggregate(own, F.lit(0.0), lambda a, b: a + b) / weeks - slope * (weekday + 3.5 * (weeks - 1))

    return slope, [level(weekday) for weekday in range(7)]


def site_energy_forecast(facts: DataFrame, sites: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Per site and each of the ``AHEAD`` days from ``as_of`` (a UTC midnight) on, its expected joules.

    ``sites`` gives each ``tile_id`` its ``city`` and ``location``. A day's value is what the site
    harvested, 0 without facts; the model has a level for each weekday and one slope. ``backtest_error``
    is the mean distance between the last ``AHEAD`` days and their forecast from the days before.
    Sites without facts in the ``HISTORY`` days before ``as_of`` have no row.

    Facts are added up per tile and day before they meet the catalog; a site is then one row with
    its year as an array."""
    start = F.unix_micros(as_of_literal(as_of)) - HISTORY * DAY_MICROS
    number = F.floor((F.unix_micros("event_timestamp") - start) / DAY_MICROS).cast("int")
    daily = (facts.withColumn("_day", number).filter(F.col("_day").between(0, HISTORY - 1)).groupBy("tile_id", "_day").agg(F.sum("calculated_energy_joules").alias("_joules"))
             .join(sites, "tile_id").groupBy("city", "location", "_day").agg(F.sum("_joules").alias("_joules")))
    known = daily.groupBy("city", "location").agg(F.map_from_entries(F.collect_list(F.struct("_day", "_joules"))).alias("_known"))
    filled = known.select("city", "location", F.transform(F.sequence(F.lit(0), F.lit(HISTORY - 1)), lambda t: F.coalesce(F.element_at("_known", t), F.lit(0.0))).alias("_values"))

    def fitted(days: int, name: str) -> Column:
        slope, levels = _model(days)
        return F.struct(slope.alias("slope"), F.array(*levels).alias("levels")).alias(name)

    def at(model: str, day: Column) -> Column:
        return F.greatest(F.col(model)["levels"][(day % 7).cast("int")] + F.col(model)["slope"] * day, F.lit(0.0))

    models = filled.select("city", "location", "_values", F.array_min("_values").alias("_least"), F.array_max("_values").alias("_most"),
                           fitted(HISTORY, "_whole"), fitted(HISTORY - AHEAD, "_past"))
    same = F.col("_least") == F.col("_most")
    misses = F.transform(F.sequence(F.lit(HISTORY - AHEAD), F.lit(HISTORY - 1)), lambda t: F.abs(F.col("_values")[t] - at("_past", t)))
    error = F.when(same, F.lit(0.0)).otherwise(F.aggregate(misses, F.lit(0.0), lambda a, b: a + b) / AHEAD)
    return (models.select("*", error.alias("backtest_error"), F.explode(F.sequence(F.lit(HISTORY), F.lit(HISTORY + AHEAD - 1))).alias("_t"))
            .select(blank_to(F.col("city"), UNKNOWN_LABEL).alias("city"), blank_to(F.col("location"), UNKNOWN_LABEL).alias("location"),
                    F.to_date(F.timestamp_micros(start + F.col("_t") * DAY_MICROS)).alias("forecast_day"),
                    F.when(same, F.col("_least")).otherwise(at("_whole", F.col("_t"))).alias("forecast_joules"), "backtest_error"))
