"""Hardware comparisons on a few steps, with results worked out by hand."""

import datetime as dt

import pytest

from treadwatt.config import TileModel
from treadwatt.operators import what_if


@pytest.fixture(scope="module")
def catalog(spark):
    tiles = spark.createDataFrame([("t1", 1), ("t2", 2)], "tile_id string, chokepoint_id long")
    sites = spark.createDataFrame([(1, 1, "Gate"), (2, 1, " ")], "id long, city_id long, name string")
    return tiles, sites, spark.createDataFrame([(1, "Ulm")], "id long, name string")


def steps(spark, rows):
    return spark.createDataFrame(
        [(tile, 80.0, 1.0, joules, dt.datetime.fromisoformat(f"{day}T12:00:00+00:00")) for tile, day, joules in rows],
        "tile_id string, mass_kg double, impact_multiplier double, calculated_energy_joules double, event_timestamp timestamp"
    ).selectExpr("*", "true as activation_successful")


def test_hardware_is_compared_per_site(spark, catalog):
    facts = steps(spark, [("t1", "2025-01-01", 4.0), ("t1", "2025-01-02", 4.0), ("t2", "2025-01-01", 0.0)])
    options = {"full at 80 kg": TileModel(full_scale_kg=80.0, max_joules=6.0), "too stiff": TileModel(threshold_newtons=1000.0)}
    got = {(r["location"], r["hardware"]): (r["total_joules"], r["successful_activations"], r["ratio"])
           for r in what_if.hardware_what_if(facts, *catalog, options).collect()}
    assert got == {("Gate", "full at 80 kg"): (12.0, 2, 1.5), ("Gate", "too stiff"): (0.0, 0, 0.0),
                   ("Unknown", "full at 80 kg"): (6.0, 1, None), ("Unknown", "too stiff"): (0.0, 0, None)}


def test_a_battery_carries_a_device_over_days_without_steps(spark, catalog):
    facts = steps(spark, [("t1", "2025-01-02", 5 * 3600.0), ("t1", "2025-01-06", 3600.0), ("t1", "2024-12-31", 9e9), ("t2", "2025-01-09", 9e9)])
    devices = spark.createDataFrame([("one", 1.0), ("six", 6.0), ("none", 0.0), ("null", None), ("nan", float("nan")), ("inf", float("inf"))],
                                    "id string, daily_required_wh double")
    got = {r["device_id"]: tuple(r)[3:] for r in what_if.device_uptime(
        facts, *catalog, devices, dt.date(2025, 1, 1), dt.date(2025, 1, 8), battery_days=2).collect()}
    # "one": 5 Wh power the 2nd, the battery keeps 2 Wh for the 3rd and 4th, and 1 Wh comes on the 6th.
    assert got == {"one": (4, 50.0, 2, dt.date(2025, 1, 2)), "six": (1, 12.5, 5, dt.date(2025, 1, 6))}
