"""Tile status, site summaries, breakdowns and inventory sorting on hand-built tiles."""

import datetime as dt

from pyspark.sql import functions as F

from treadwatt import schemas
from treadwatt.operators import inventory as inv

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 7, 6, 12, tzinfo=UTC)


def _details(spark):
    tiles = spark.createDataFrame([
        (1, "a", 1, 1, "60×60 cm", "Slate", dt.date(2024, 1, 1), None, dt.date(2024, 2, 1), True),
        (2, "b", 1, 1, "60×60 cm", "Graphite", dt.date(2024, 1, 1), None, dt.date(2024, 2, 1), True),
        (3, "c", 1, 2, "45×45 cm", " Graphite ", dt.date(2024, 1, 1), None, dt.date(2024, 2, 1), False),
        (4, "d", 1, 1, "", "graphite", dt.date(2024, 1, 1), None, dt.date(2024, 2, 1), True),
        (5, "e", 2, 1, "x", "y", dt.date(2024, 1, 1), None, dt.date(2024, 2, 1), True),
    ], schemas.TILES)
    sites = spark.createDataFrame([(1, 1, 1, "S1", "Site 1"), (2, 1, 1, "S2", "Site 2")], schemas.CHOKEPOINTS)
    cities = spark.createDataFrame([(1, "C1", "City"), (2, "C2", "Empty")], schemas.CITIES)
    makers = spark.createDataFrame([(1, "Aslan"), (2, "Æ Inc"), (3, "Unused")], schemas.MANUFACTURERS)
    kinds = spark.createDataFrame([(1, "STREET", "Street", "LOW")], schemas.PLACE_TYPES)
    last = dt.datetime(2026, 7, 5, 12)
    activity = spark.createDataFrame([
        ("a", last, last, 12), ("b", last, last, 8),
        ("e", dt.datetime(2026, 6, 30, 11, 59, 59), dt.datetime(2026, 6, 30, 11, 59, 59), 1),
    ], schemas.ACTIVITY)
    return tiles, sites, cities, makers, kinds, inv.tile_details(tiles, sites, cities, makers, kinds, activity)


def test_status_and_summary(spark):
    *_, details = _details(spark)
    status = {r["tile_id"]: r for r in inv.tile_status(details, AS_OF).collect()}
    assert status["a"]["stale"] is False and status["a"]["idle_days"] == 1
    assert status["c"]["stale"] is False and status["c"]["status"] == "no_activity"
    assert status["d"]["stale"] is True and status["d"]["status"] == "stale"
    assert status["e"]["stale"] is True and status["e"]["idle_days"] == 6
    summary = {r["chokepoint_id"]: r for r in inv.inventory_summary(inv.tile_status(details, AS_OF)).collect()}
    s1 = summary[1]
    assert (s1["registered"], s1["active"], s1["inactive"], s1["stale"], s1["total_compressions"]) == (4, 3, 1, 1, 20)
    hidden = inv.tile_status(details, AS_OF, hide_stale=True)
    assert {r["tile_id"] for r in hidden.collect()} == {"a", "b", "c"}


def test_breakdown_labels(spark):
    tiles, _, _, makers, *_ = _details(spark)
    rows = {(r["chokepoint_id"], r["dimension"], r["label"]): r["tiles"]
            for r in inv.inventory_breakdown(tiles, makers).collect()}
    assert rows[(1, "manufacturer", "Aslan")] == 3 and rows[(1, "manufacturer", "Æ Inc")] == 1
    assert rows[(1, "color", "Graphite")] == 2 and rows[(1, "color", "graphite")] == 1
    assert rows[(1, "size", "—")] == 1


def test_counts_keep_zeros(spark):
    tiles, sites, cities, makers, kinds, _ = _details(spark)
    m = {r["name"]: r["active_tile_count"] for r in inv.manufacturer_counts(makers, tiles).collect()}
    assert m == {"Aslan": 4, "Æ Inc": 0, "Unused": 0}
    c = {r["code"]: (r["chokepoint_count"], r["active_tile_count"]) for r in inv.city_counts(cities, sites, tiles).collect()}
    assert c == {"C1": (2, 4), "C2": (0, 0)}
    assert inv.chokepoint_counts(cities, sites, kinds, tiles, city_id=99).count() == 0


def test_sort_nulls_last_both_ways(spark):
    *_, details = _details(spark)
    status = inv.tile_status(details, AS_OF)
    newest = [r["tile_id"] for r in inv.sort_inventory(status, "last_compression_at", True).orderBy("position").collect()]
    assert newest[:3] == ["a", "b", "e"] and set(newest[3:]) == {"c", "d"}
    oldest = [r["tile_id"] for r in inv.sort_inventory(status, "last_compression_at").orderBy("position").collect()]
    assert oldest[0] == "e" and set(oldest[3:]) == {"c", "d"}


def test_natural_text_order(spark):
    df = spark.createDataFrame([("Tile 10",), ("tile 9",), ("Æther",), ("Aslan",), (None,)], "manufacturer_name string")
    df = df.withColumn("tile_id", F.col("manufacturer_name")).withColumn("idle_days", F.lit(None).cast("long"))
    order = [r["tile_id"] for r in inv.sort_inventory(df, "manufacturer").orderBy("position").collect()]
    assert order == ["Æther", "Aslan", "tile 9", "Tile 10", None]


def test_active_tiles_fails_when_none(spark):
    tiles, *_ = _details(spark)
    assert inv.active_tiles(tiles).count() == 4
    import pytest
    with pytest.raises(Exception):
        inv.active_tiles(tiles.filter("false")).collect()


def test_lifetime_yield_counts_days_in_service(spark):
    tiles = spark.createDataFrame([
        (1, "a", 1, 1, "s", "c", dt.date(2026, 7, 1), None, dt.date(2026, 7, 1), True),
        (2, "b", 1, 1, "s", "c", dt.date(2026, 6, 27), dt.date(2026, 7, 1), dt.date(2026, 7, 1), False),
        (3, "c", 1, 1, "s", "c", dt.date(2026, 7, 1), dt.date(2027, 1, 1), dt.date(2026, 7, 1), True),
        (4, "d", 1, 1, "s", "c", dt.date(2026, 8, 1), None, dt.date(2026, 8, 1), True),
        (5, "e", 1, 1, "s", "c", dt.date(2026, 7, 6), None, dt.date(2026, 7, 6), True),
    ], schemas.TILES)
    t = dt.datetime(2026, 7, 2, 8)
    facts = spark.createDataFrame([
        (1, "e1", "tile_compression", "a", 80.0, 1.2, 941.76, 3600.0, True, t, t),
        (2, "e2", "tile_compression", "a", 80.0, 1.2, 941.76, 3600.0, True, t, t),
        (3, "e3", "tile_compression", "b", 40.0, 1.0, 392.4, 0.0, False, t, t),
    ], schemas.FACTS)
    got = {r["tile_id"]: r for r in inv.tile_lifetime_yield(tiles, facts, AS_OF).collect()}
    # Installed on the 1st, clock on the 6th: six days, both ends counted.
    assert got["a"]["service_days"] == 6 and got["a"]["total_watt_hours"] == 2.0
    assert abs(got["a"]["wh_per_day"] - 2.0 / 6) < 1e-12 and got["a"]["total_compressions"] == 2
    assert got["b"]["service_end"] == dt.date(2026, 7, 1) and got["b"]["service_days"] == 5
    assert got["b"]["wh_per_day"] == 0.0 and got["b"]["total_compressions"] == 1
    assert got["c"]["service_end"] == dt.date(2026, 7, 6) and got["c"]["service_days"] == 6
    assert got["d"]["service_days"] is None and got["d"]["wh_per_day"] is None
    assert got["e"]["service_days"] == 1 and got["e"]["total_compressions"] == 0
