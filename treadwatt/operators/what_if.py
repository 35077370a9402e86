"""What sites would yield with other hardware: other tiles, or devices that run on a battery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_TILE, TileModel
from ..functions import energy
from ..functions.text import utc_date
from .dimensions import tile_sites
from .feasibility import device_side
from .metrics import UNKNOWN_LABEL, blank_to, per_tile_totals

#: Tile ratings compared by default.
HARDWARE = {
    "current": DEFAULT_TILE,
    "sensitive": TileModel(threshold_newtons=50.0, min_joules=1.0, max_joules=3.0, full_scale_kg=60.0),
    "heavy": TileModel(threshold_newtons=300.0, min_joules=4.0, max_joules=10.0, full_scale_kg=120.0),
}

#: Watt-hours by which a day may miss a device's load and still power it.
TOLERANCE_WH = 1e-9


def _labelled(name: str) -> Column:
    return blank_to(F.col(name), UNKNOWN_LABEL).alias(name)


def hardware_what_if(facts: DataFrame, tiles: DataFrame, chokepoints: DataFrame, cities: DataFrame,
                     hardware: dict[str, TileModel] = HARDWARE) -> DataFrame:
    """Each site's energy and activations had its steps fallen on other tiles, and the ratio to
    the energy it harvested (null if that is 0).

    All ratings are summed in one pass over the facts, per tile before the catalog is joined, so
    a further rating adds columns and no rows to the shuffle."""
    mass, impact = F.col("mass_kg"), F.col("impact_multiplier")
    scores = {"_now": F.col("calculated_energy_joules")}
    for n, tile in enumerate(hardware.values()):
        scores[f"_joules_{n}"] = energy.joules_per_step(mass, impact, tile)
        scores[f"_activations_{n}"] = energy.activated(mass, impact, tile).cast("bigint")
    per_tile = facts.groupBy("tile_id").agg(*[F.sum(score).alias(name) for name, score in scores.items()])
    sites = (per_tile.join(tile_sites(tiles, chokepoints, cities), "tile_id")
             .groupBy("city", "location").agg(*[F.sum(name).alias(name) for name in scores]))
    options = F.array(*[F.struct(F.lit(name).alias("hardware"), F.col(f"_joules_{n}").alias("total_joules"),
                                 F.col(f"_activations_{n}").alias("successful_activations")) for n, name in enumerate(hardware)])
    return (sites.select(_labelled("city"), _labelled("location"), "_now", F.inline(options))
            .withColumn("ratio", F.when(F.col("_now") != 0, F.col("total_joules") / F.col("_now"))).drop("_now"))


def device_uptime(facts: DataFrame, tiles: DataFrame, chokepoints: DataFrame, cities: DataFrame, devices: DataFrame,
                  first_day: dt.date = dt.date(2025, 1, 1), last_day: dt.date = dt.date(2025, 12, 31),
                  battery_days: float = 7.0) -> DataFrame:
    """How well each site would power each device off-grid, from ``first_day`` to ``last_day``.

    The battery starts empty and holds ``battery_days`` days of the device's load. Each UTC day
    adds the site's harvest; if charge and harvest cover the load the device runs that day. Sites
    without facts in these days and devices without a finite load above 0 are left out.

    Facts are reduced to one number per site and day first, so the days are replayed on one
    short array per site, whatever the number of facts."""
    days = (last_day - first_day).days + 1
    if days < 1:
        raise ValueError("last_day must not lie before first_day")
    inside = facts.withColumn("_day", F.datediff(utc_date(F.col("event_timestamp")), F.lit(first_day))).filter(
        F.col("_day").between(0, days - 1))
    daily = (per_tile_totals(inside, "_day").join(tile_sites(tiles, chokepoints, cities), "tile_id")
             .groupBy("city", "location", "_day").agg(energy.watt_hours(F.sum("_joules")).alias("_wh")))
    held = daily.groupBy("city", "location").agg(F.map_from_entries(F.collect_list(F.struct("_day", "_wh"))).alias("_held"))
    harvest = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda day: F.struct(
        day.alias("day"), F.coalesce(F.try_element_at("_held", day), F.lit(0.0)).alias("wh")))

    usable = devices.select(F.col("id").alias("device_id"), F.col("daily_required_wh").cast("double").alias("_load")).filter(
        (F.col("_load") > 0) & (F.col("_load") < float("inf")))
    load = F.col("_load")

    def next_day(state: Column, today: Column) -> Column:
        stored = state["charge"] + today["wh"]
        powered = stored >= load - TOLERANCE_WH
        outage = F.when(powered, 0).otherwise(state["outage"] + 1)
        return F.struct(
            F.least(F.when(powered, F.greatest(stored - load, F.lit(0.0))).otherwise(stored), load * battery_days).alias("charge"),
            (state["powered"] + powered.cast("int")).alias("powered"), outage.alias("outage"),
            F.greatest(state["longest"], outage).alias("longest"),
            F.coalesce(state["first"], F.when(powered, today["day"])).alias("first"))

    start = F.struct(F.lit(0.0).alias("charge"), F.lit(0).alias("powered"), F.lit(0).alias("outage"),
                     F.lit(0).alias("longest"), F.lit(None).cast("int").alias("first"))
    replayed = (held.select("city", "location", harvest.alias("_harvest")).crossJoin(device_side(usable))
                .withColumn("_end", F.aggregate("_harvest", start, next_day)))
    return replayed.select(
        _labelled("city"), _labelled("location"), "device_id", F.col("_end.powered").cast("bigint").alias("powered_days"),
        (F.col("_end.powered") / F.lit(days) * 100.0).alias("uptime_pct"), F.col("_end.longest").cast("bigint").alias("longest_outage_days"),
        F.date_add(F.lit(first_day), F.col("_end.first")).alias("first_powered_day"))
