"""The tile energy model as column expressions.

For mass ``m`` and impact ``i``: force is ``(m * g) * i``; a step activates the tile when
the force reaches the threshold; the output rises linearly from the band's low end at the
activating mass ``m0 = T / (g * i)`` to its high end at the full-scale load, using the
effective load ``min(S, m * i)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_TILE, JOULES_PER_WATT_HOUR, TileModel


def _lit(x: float) -> Column:
    return F.lit(float(x))


def inputs_valid(mass: Column, impact: Column, tile: TileModel = DEFAULT_TILE) -> Column:
    """True when the formula applies: positive mass and impact within the rated range.
    Null or NaN inputs are not valid (Spark orders NaN above every number)."""
    return (
        mass.isNotNull() & impact.isNotNull() & ~F.isnan(mass) & ~F.isnan(impact)
        & (mass > 0) & (impact >= _lit(tile.min_impact)) & (impact <= _lit(tile.max_impact))
    )


def force_newtons(mass: Column, impact: Column, tile: TileModel = DEFAULT_TILE) -> Column:
    """Peak force of a step; 0 for inputs outside the model."""
    return F.when(inputs_valid(mass, impact, tile), (mass * _lit(tile.gravity)) * impact).otherwise(_lit(0.0))


def activated(mass: Column, impact: Column, tile: TileModel = DEFAULT_TILE) -> Column:
    """Whether the step reaches the activation threshold."""
    return F.coalesce(
        inputs_valid(mass, impact, tile) & (((mass * _lit(tile.gravity)) * impact) >= _lit(tile.threshold_newtons)),
        F.lit(False),
    )


def activating_mass(impact: Column, tile: TileModel = DEFAULT_TILE) -> Column:
    """Smallest mass that activates the tile at this impact: ``T / (g * i)``."""
    return _lit(tile.threshold_newtons) / (_lit(tile.gravity) * impact)


def joules_per_step(mass: Column, impact: Column, tile: TileModel = DEFAULT_TILE) -> Column:
    """Harvested energy of one step: 0 unless activated, else inside the output band."""
    lo, hi, full = _lit(tile.min_joules), _lit(tile.max_joules), _lit(tile.full_scale_kg)
    m0 = activating_mass(impact, tile)
    effective = F.least(full, mass * impact)
    t = F.least(F.greatest((effective - m0) / (full - m0), _lit(0.0)), _lit(1.0))
    scaled = F.least(F.greatest(lo + t * (hi - lo), lo), hi)
    return (
        F.when(~activated(mass, impact, tile), _lit(0.0))
        .when(full <= m0, lo)
        .otherwise(scaled)
    )


def round_half_up(x: Column, places: int = 3) -> Column:
    """Round half up on the scaled double, ``floor(x * 10^p + 0.5) / 10^p``. Spark's
    ``round`` works on the decimal value and differs at exact halves (0.5005)."""
    scale = float(10 ** places)
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def watt_hours(joules: Column) -> Column:
    """Exact watt-hours of an energy in joules."""
    return joules / F.lit(JOULES_PER_WATT_HOUR)


def watt_hours_rounded(joules: Column) -> Column:
    """Watt-hours rounded half up to three places, as reported on totals."""
    return round_half_up(watt_hours(joules), 3)
