"""Energy totals over stored facts: network, per site, per city, and scoped sums.

Facts are first reduced per tile (a partial aggregate, so a hot tile costs one row per
task), then the small per-tile table is joined to the catalog and summed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.energy import watt_hours, watt_hours_rounded
from .dimensions import tile_sites

EM_DASH = "—"
UNKNOWN_LABEL = "Unknown"

MEASURES = ("total_joules", "total_watt_hours", "total_compressions", "successful_activations")


def _measures(joules: Column, count: Column, activations: Column) -> list[Column]:
    return [
        F.coalesce(joules, F.lit(0.0)).alias("total_joules"),
        watt_hours_rounded(F.coalesce(joules, F.lit(0.0))).alias("total_watt_hours"),
        F.coalesce(count, F.lit(0)).cast("bigint").alias("total_compressions"),
        F.coalesce(activations, F.lit(0)).cast("bigint").alias("successful_activations"),
    ]


def per_tile_totals(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Joules, count and activations per tile (and any extra keys)."""
    return facts.groupBy("tile_id", *keys).agg(
        F.sum("calculated_energy_joules").alias("_joules"),
        F.count(F.lit(1)).alias("_count"),
        F.count_if(F.col("activation_successful")).alias("_activations"),
    )


def network_summary(facts: DataFrame) -> DataFrame:
    """One row of the four measures over all facts; zeros when there are none."""
    agg = facts.agg(
        F.sum("calculated_energy_joules").alias("_j"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("activation_successful")).alias("_a"),
    )
    return agg.select(*_measures(F.col("_j"), F.col("_n"), F.col("_a")))


def blank_to(c: Column, label: str) -> Column:
    return F.when(c.isNull() | c.rlike(r"^\s*$"), F.lit(label)).otherwise(c)


def location_metrics(facts: DataFrame, tiles: DataFrame, chokepoints: DataFrame,
                     cities: DataFrame) -> DataFrame:
    """The four measures per (city name, site name) as stored, so equal names merge.
    Sites without facts are absent; a blank name is shown as ``Unknown``."""
    return site_measures(per_tile_totals(facts), tile_sites(tiles, chokepoints, cities))


def site_measures(totals: DataFrame, sites: DataFrame) -> DataFrame:
    """The four measures per site from totals per tile (see :func:`per_tile_totals`)."""
    grouped = totals.join(sites, "tile_id").groupBy("city", "location").agg(
        F.sum("_joules").alias("_j"), F.sum("_count").alias("_n"), F.sum("_activations").alias("_a"))
    return grouped.select(
        blank_to(F.col("city"), UNKNOWN_LABEL).alias("city"),
        blank_to(F.col("location"), UNKNOWN_LABEL).alias("location"),
        *_measures(F.col("_j"), F.col("_n"), F.col("_a")),
    )


def with_watt_hours(facts: DataFrame) -> DataFrame:
    """Each fact's id and joules with its exact, unrounded watt-hours."""
    return facts.select("id", "calculated_energy_joules",
                        watt_hours(F.col("calculated_energy_joules")).alias("watt_hours"))


def _js_trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^[\s\u00a0\ufeff\u2028\u2029]+|[\s\u00a0\ufeff\u2028\u2029]+$", "")


def _given(text: str | None) -> bool:
    return text is not None and text.strip() != ""


def scope_locations(metrics: DataFrame, q: str | None = None, city: str | None = None,
                    site: str | None = None) -> DataFrame:
    """Narrows site rows by search text over ``city + " " + location`` (trimmed, lower
    case, literal), an exact city, and an exact (city, site) pair. Absent or blank
    arguments do not filter."""
    out = metrics
    if _given(q):
        needle = q.strip().lower()
        hay = F.lower(_js_trim(F.concat_ws(" ", F.col("city"), F.col("location"))))
        out = out.filter(hay.contains(F.lit(needle)))
    if _given(city):
        out = out.filter(F.col("city") == F.lit(city))
    if _given(site) and _given(city):
        out = out.filter((F.col("city") == F.lit(city)) & (F.col("location") == F.lit(site)))
    return out


def city_rollup(metrics: DataFrame) -> DataFrame:
    """Site rows summed per city with a site count. Watt-hours add the rows' rounded
    values rather than converting the summed joules. A blank city shows as an em dash."""
    return (metrics.groupBy(blank_to(F.col("city"), EM_DASH).alias("city"))
            .agg(F.count(F.lit(1)).alias("site_count"),
                 F.sum("total_joules").alias("total_joules"),
                 F.sum("total_watt_hours").alias("total_watt_hours"),
                 F.sum("total_compressions").alias("total_compressions"),
                 F.sum("successful_activations").alias("successful_activations")))


def _finite_or_zero(c: Column) -> Column:
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(0.0)).otherwise(c)


def _non_negative(c: Column) -> Column:
    return F.when(c.isNull() | (c < 0), F.lit(0)).otherwise(c)


def activation_rate(activations: Column, compressions: Column) -> Column:
    """Activations as a percentage of compressions; null when there are none."""
    return F.when(compressions > 0, activations.cast("double") / compressions.cast("double") * F.lit(100.0))


def scoped_summary(rows: DataFrame) -> DataFrame:
    """One row summing site rows, with the activation rate. Non-finite energy and
    negative counts count as 0; no rows give zeros and a null rate."""
    agg = rows.agg(
        F.sum(_finite_or_zero(F.col("total_joules"))).alias("total_joules"),
        F.sum(_finite_or_zero(F.col("total_watt_hours"))).alias("total_watt_hours"),
        F.sum(_non_negative(F.col("total_compressions"))).alias("total_compressions"),
        F.sum(_non_negative(F.col("successful_activations"))).alias("successful_activations"),
    )
    out = agg.select(
        F.coalesce("total_joules", F.lit(0.0)).alias("total_joules"),
        F.coalesce("total_watt_hours", F.lit(0.0)).alias("total_watt_hours"),
        F.coalesce("total_compressions", F.lit(0)).cast("bigint").alias("total_compressions"),
        F.coalesce("successful_activations", F.lit(0)).cast("bigint").alias("successful_activations"),
    )
    return out.withColumn("activation_rate_pct",
                          activation_rate(F.col("successful_activations"), F.col("total_compressions")))


def known_cities(cities: DataFrame, metrics: DataFrame) -> DataFrame:
    """Distinct city names from the catalog and from non-empty metric rows."""
    from_metrics = metrics.select("city").filter(F.col("city").isNotNull() & (F.col("city") != ""))
    return cities.select(F.col("name").alias("city")).unionByName(from_metrics).distinct()


def known_sites(metrics: DataFrame, city: str | None = None) -> DataFrame:
    """Distinct (city, location) pairs with the label ``city — location``."""
    pairs = metrics.select("city", "location")
    if city is not None:
        pairs = pairs.filter(F.col("city") == F.lit(city))
    return pairs.distinct().withColumn(
        "label", F.concat(F.col("city"), F.lit(" " + EM_DASH + " "), F.col("location")))


def place_type_metrics(facts: DataFrame, tiles: DataFrame, chokepoints: DataFrame,
                       place_types: DataFrame) -> DataFrame:
    """The four measures per place type and traffic tier, with the number of sites that
    have facts and the activation rate, to compare how kinds of site perform.

    Facts are reduced per tile, then per site, before the catalog joins, so the joins
    carry one row per site. A site whose place type is not in ``place_types`` is counted
    under a null type."""
    per_site = (per_tile_totals(facts)
                .join(tiles.select("tile_id", "chokepoint_id"), "tile_id")
                .groupBy("chokepoint_id")
                .agg(F.sum("_joules").alias("_joules"), F.sum("_count").alias("_count"),
                     F.sum("_activations").alias("_activations")))
    kinds = place_types.select(F.col("id").alias("place_type_id"), F.col("code").alias("place_type_code"),
                               F.col("label").alias("place_type_label"), "traffic_tier")
    sites = chokepoints.select(F.col("id").alias("chokepoint_id"), "place_type_id").join(kinds, "place_type_id", "left")
    grouped = (per_site.join(sites, "chokepoint_id")
               .groupBy("place_type_code", "place_type_label", "traffic_tier")
               .agg(F.count(F.lit(1)).alias("site_count"), F.sum("_joules").alias("_j"),
                    F.sum("_count").alias("_n"), F.sum("_activations").alias("_a")))
    return grouped.select(
        "place_type_code", "place_type_label", "traffic_tier", "site_count",
        *_measures(F.col("_j"), F.col("_n"), F.col("_a")),
        F.when(F.col("_n") > 0, F.col("_a") / F.col("_n") * 100.0).alias("activation_rate_pct"),
    )
