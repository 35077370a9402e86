"""What-if scenarios from the energy calculator, scored as a table.

Each row is a person (mass in kg or lb), a step hardness, a number of steps and a walking
speed (km/h, m/s or mph). Rows are normalised to kg and km/h, checked, scored with the
tile model and set against the device catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_TILE, TileModel
from ..functions import energy
from .feasibility import device_side, coverage_pct, coverage_tier, runtime_days

# Unit conversion factors to kilograms and to km/h.
KG_PER_LB = 0.45359237
KMH_PER_MS = 3.6
KMH_PER_MPH = 1.609344


def _unit(c: Column) -> Column:
    return F.lower(F.trim(c))


def normalize_scenarios(scenarios: DataFrame, tile: TileModel = DEFAULT_TILE) -> DataFrame:
    """Adds ``mass_kg``, ``speed_kmh`` and ``valid`` (finite positive mass, impact in the
    rated range and a non-negative step count; never null)."""
    mu, su = _unit(F.col("mass_unit")), _unit(F.col("speed_unit"))
    mass = (F.when(mu == "kg", F.col("mass"))
            .when(mu == "lb", F.col("mass") * F.lit(KG_PER_LB)))
    speed = (F.when(su == "kmh", F.col("speed"))
             .when(su == "ms", F.col("speed") * F.lit(KMH_PER_MS))
             .when(su == "mph", F.col("speed") * F.lit(KMH_PER_MPH)))
    out = scenarios.withColumns({"mass_kg": mass, "speed_kmh": speed})
    m, i, n = F.col("mass_kg"), F.col("impact_multiplier"), F.col("compressions")
    finite_mass = m.isNotNull() & ~F.isnan(m) & (F.abs(m) != F.lit(float("inf")))
    impact_ok = i.isNotNull() & ~F.isnan(i) & (i >= F.lit(tile.min_impact)) & (i <= F.lit(tile.max_impact))
    valid = finite_mass & (m > 0) & impact_ok & n.isNotNull() & (n >= 0)
    return out.withColumn("valid", F.coalesce(valid, F.lit(False)))


def estimate_impact(normalized: DataFrame, tile: TileModel = DEFAULT_TILE) -> DataFrame:
    """Adds ``suggested_impact`` = 1 + 0.06 (km/h - 3) clamped to the rated range and
    rounded half up to two places, and ``capped`` when the raw value exceeds the range.
    Both are null for a missing or non-positive speed."""
    v = F.col("speed_kmh")
    usable = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))) & (v > 0)
    raw = F.lit(1.0) + F.lit(0.06) * (v - F.lit(3.0))
    clamped = F.least(F.lit(tile.max_impact), F.greatest(F.lit(tile.min_impact), raw))
    return normalized.withColumns({
        "suggested_impact": F.when(usable, energy.round_half_up(clamped, 2)),
        "capped": F.when(usable, raw > F.lit(tile.max_impact)),
    })


def score_scenarios(normalized: DataFrame, tile: TileModel = DEFAULT_TILE) -> DataFrame:
    """Valid rows scored: force, energy per step, activation, totals over the steps,
    rounded watt-hours, the minimum activating mass (floored to 0.01 kg) and whether the
    step earns the top of the output band."""
    m, i, n = F.col("mass_kg"), F.col("impact_multiplier"), F.col("compressions")
    jps = energy.joules_per_step(m, i, tile)
    act = energy.activated(m, i, tile)
    scored = normalized.filter(F.col("valid")).withColumns({
        "force_newtons": energy.force_newtons(m, i, tile),
        "joules_per_step": jps,
        "activated": act,
    }).withColumns({
        "total_joules": F.col("joules_per_step") * n.cast("double"),
        "activations": F.when(F.col("activated"), n).otherwise(F.lit(0)).cast("bigint"),
        "min_mass_kg": F.floor(energy.activating_mass(i, tile) * F.lit(100.0)) / F.lit(100.0),
        "at_max": F.col("joules_per_step") >= F.lit(tile.max_joules - 0.01),
    })
    return scored.withColumn("total_watt_hours", energy.watt_hours_rounded(F.col("total_joules")))


def scenario_device_cards(scored: DataFrame, devices: DataFrame) -> DataFrame:
    """Each scored scenario against every device: runtime days, coverage and tier. The
    device catalog is broadcast if small, so that each scenario row meets it map-side."""
    dev = device_side(devices.select(F.col("id").alias("device_id"), "daily_required_wh"))
    pairs = scored.select("scenario_id", "total_watt_hours").crossJoin(dev)
    pct = coverage_pct(F.col("total_watt_hours"), F.col("daily_required_wh"))
    return pairs.select("scenario_id", "device_id",
                        runtime_days(F.col("total_watt_hours"), F.col("daily_required_wh")).alias("runtime_days"),
                        pct.alias("coverage_pct"), coverage_tier(pct).alias("tier"))
