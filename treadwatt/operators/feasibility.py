"""Harvested energy set against the daily load of small devices.

Runtime days = watt-hours / daily load; coverage = runtime days x 100. Both are null when
the load is missing or not positive. Tiers: ``no_target`` (null coverage), ``insufficient``
(below 50), ``partial`` (50 to 100 inclusive), ``viable`` (above 100). The energy is the
all-time harvest, set against one day of load.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import small_position, with_position
from ..session import materialize
from .metrics import activation_rate

# Most devices that are broadcast, about 1 MB, or ranked in one task; a larger catalog is shuffled.
MAX_BROADCAST_DEVICES = 10_000


def runtime_days(wh: Column, load: Column) -> Column:
    return F.when(load.isNotNull() & (load > 0), wh / load)


def coverage_pct(wh: Column, load: Column) -> Column:
    return runtime_days(wh, load) * F.lit(100.0)


def coverage_tier(pct: Column) -> Column:
    return (F.when(pct.isNull(), F.lit("no_target"))
            .when(pct < 50, F.lit("insufficient"))
            .when(pct <= 100, F.lit("partial"))
            .otherwise(F.lit("viable")))


def device_side(devices: DataFrame, limit: int = MAX_BROADCAST_DEVICES) -> DataFrame:
    """The device catalog for a join, broadcast if a count finds it within ``limit``."""
    return F.broadcast(devices) if devices.count() <= limit else devices


def device_load(devices: DataFrame, device_id: str) -> DataFrame:
    """Exactly one row: the daily load of ``device_id`` (null when unknown)."""
    return (devices.filter(F.col("id") == F.lit(device_id))
            .agg(F.max("daily_required_wh").alias("_load")))


def site_feasibility(rows: DataFrame, devices: DataFrame, device_id: str) -> DataFrame:
    """Each site (or city) row against one device: runtime, coverage, coverage capped at
    100, tier and activation rate. The load is a one-row broadcast."""
    load = F.broadcast(device_load(devices, device_id))
    joined = rows.crossJoin(load)
    pct = coverage_pct(F.col("total_watt_hours"), F.col("_load"))
    return joined.select(
        *rows.columns,
        runtime_days(F.col("total_watt_hours"), F.col("_load")).alias("runtime_days"),
        pct.alias("coverage_pct"),
        F.least(pct, F.lit(100.0)).alias("coverage_capped"),
        coverage_tier(pct).alias("tier"),
        activation_rate(F.col("successful_activations"), F.col("total_compressions")).alias("activation_rate_pct"),
    )


def device_coverage(total: DataFrame, devices: DataFrame, hidden: Iterable[str] = (),
                    carry: Iterable[str] = ()) -> DataFrame:
    """A one-row total (with ``total_watt_hours``) against every device not hidden. The
    total's columns named in ``carry`` are kept on every row, so a caller that also
    shows the total reads it from the same one-row broadcast."""
    hidden, carry = list(hidden), list(carry)
    shown = devices if not hidden else devices.filter(~F.col("id").isin(hidden))
    wh = F.broadcast(total.select(F.col("total_watt_hours").alias("_wh"), *carry))
    pct = coverage_pct(F.col("_wh"), F.col("daily_required_wh"))
    return shown.crossJoin(wh).select(
        "id", "name", "daily_required_wh",
        runtime_days(F.col("_wh"), F.col("daily_required_wh")).alias("runtime_days"),
        pct.alias("coverage_pct"),
        coverage_tier(pct).alias("tier"),
        *carry,
    )


DEVICE_ORDERS = ("coverage", "load", "name")


def rank_devices(coverage: DataFrame, order: str = "coverage") -> DataFrame:
    """Device rows in order: ``coverage`` (descending, null lowest), ``load`` (daily load
    ascending) or ``name``; ties by name, then id. Adds ``position``."""
    if order not in DEVICE_ORDERS:
        raise ValueError(f"order must be one of {DEVICE_ORDERS}")
    tail = [F.col("name").asc_nulls_last(), F.col("id").asc_nulls_last()]
    if order == "coverage":
        keys = [F.col("coverage_pct").desc_nulls_last()] + tail
    elif order == "load":
        keys = [F.col("daily_required_wh").asc_nulls_last()] + tail
    else:
        keys = tail
    coverage = materialize(coverage)
    few = coverage.limit(MAX_BROADCAST_DEVICES + 1).count() <= MAX_BROADCAST_DEVICES
    return small_position(coverage, keys) if few else with_position(coverage, keys)


LOCATION_ORDERS = ("wh_desc", "wh_asc", "joules_desc", "joules_asc", "name")


def rank_locations(rows: DataFrame, order: str = "wh_desc") -> DataFrame:
    """Site or city rows ordered by watt-hours, joules or name, ties by city then
    location (binary). Adds ``position``. City rows get a null location."""
    if order not in LOCATION_ORDERS:
        raise ValueError(f"order must be one of {LOCATION_ORDERS}")
    if "location" not in rows.columns:
        rows = rows.withColumn("location", F.lit(None).cast("string"))
    names = [F.col("city").asc_nulls_first(), F.col("location").asc_nulls_first()]
    by = {
        "wh_desc": [F.col("total_watt_hours").desc()],
        "wh_asc": [F.col("total_watt_hours").asc()],
        "joules_desc": [F.col("total_joules").desc()],
        "joules_asc": [F.col("total_joules").asc()],
        "name": [],
    }[order]
    return with_position(rows, by + names)
