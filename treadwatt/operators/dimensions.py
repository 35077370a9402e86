"""The tile catalog flattened: one row per tile with its site, city, manufacturer and place type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tile_sites(tiles: DataFrame, chokepoints: DataFrame, cities: DataFrame) -> DataFrame:
    """tile_id with its site and city: ``chokepoint_id``, ``city_id``, ``location`` (site
    name) and ``city`` (city name). Inner joins, so a tile whose site or city is missing
    has no row."""
    sites = chokepoints.select(F.col("id").alias("chokepoint_id"), "city_id",
                               F.col("name").alias("location"))
    towns = cities.select(F.col("id").alias("city_id"), F.col("name").alias("city"))
    return (tiles.select("tile_id", "chokepoint_id")
            .join(sites, "chokepoint_id")
            .join(towns, "city_id"))


def tile_dimension(tiles: DataFrame, chokepoints: DataFrame, cities: DataFrame,
                   manufacturers: DataFrame, place_types: DataFrame) -> DataFrame:
    """Every tile with all four dimensions. Site and city are inner joins (a tile always
    has both); manufacturer and place type are left joins, so an unknown reference keeps
    the tile with null labels."""
    sites = chokepoints.select(
        F.col("id").alias("chokepoint_id"), "city_id", "place_type_id",
        F.col("code").alias("chokepoint_code"), F.col("name").alias("chokepoint_name"))
    towns = cities.select(F.col("id").alias("city_id"), F.col("code").alias("city_code"),
                          F.col("name").alias("city_name"))
    makers = manufacturers.select(F.col("id").alias("manufacturer_id"), F.col("name").alias("manufacturer_name"))
    kinds = place_types.select(F.col("id").alias("place_type_id"), F.col("code").alias("place_type_code"),
                               F.col("label").alias("place_type_label"), "traffic_tier")
    return (tiles.join(sites, "chokepoint_id")
            .join(towns, "city_id")
            .join(makers, "manufacturer_id", "left")
            .join(kinds, "place_type_id", "left"))
