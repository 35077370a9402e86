"""Site roll-ups, scoped sums, feasibility tiers and rankings on hand-built rows."""

import pytest
from pyspark.sql import functions as F

from treadwatt.functions.ordering import small_position, with_position
from treadwatt.operators import feasibility, metrics

SITES = [
    ("Tel Aviv", "Dizengoff St", 100.0, 0.5, 40, 30),
    ("Tel Aviv", "Rothschild Blvd", 50.0, 0.25, 20, 10),
    ("Haifa", "Carmel Center", 25.0, 0.125, 8, 5),
]
SITE_SCHEMA = ("city string, location string, total_joules double, total_watt_hours double, "
               "total_compressions bigint, successful_activations bigint")


@pytest.fixture()
def sites(spark):
    return spark.createDataFrame(SITES, SITE_SCHEMA)


def test_scoped_summary_adds_rounded_watt_hours(spark, sites):
    row = metrics.scoped_summary(sites).collect()[0]
    assert (row[0], row[1], row[2], row[3]) == (175.0, 0.875, 68, 45)
    assert row["activation_rate_pct"] == pytest.approx(45 / 68 * 100)
    tlv = metrics.scoped_summary(metrics.scope_locations(sites, city="Tel Aviv")).collect()[0]
    assert (tlv[0], tlv[1], tlv[2], tlv[3]) == (150.0, 0.75, 60, 40)
    empty = metrics.scoped_summary(metrics.scope_locations(sites, city="Nowhere")).collect()[0]
    assert (empty[0], empty[1], empty[2], empty[3], empty[4]) == (0.0, 0.0, 0, 0, None)


def test_scoped_summary_ignores_bad_values(spark):
    rows = [("A", "a", float("nan"), float("inf"), -3, -1), ("A", "b", 10.0, 1.0, 5, 2)]
    row = metrics.scoped_summary(spark.createDataFrame(rows, SITE_SCHEMA)).collect()[0]
    assert (row[0], row[1], row[2], row[3]) == (10.0, 1.0, 5, 2)


def test_scope_search_spans_city_and_site(spark, sites):
    got = {r["location"] for r in metrics.scope_locations(sites, q="  AVIV diz ").collect()}
    assert got == {"Dizengoff St"}
    assert metrics.scope_locations(sites, q="%").count() == 0
    both = metrics.scope_locations(sites, city="Tel Aviv", site="Rothschild Blvd").collect()
    assert [r["location"] for r in both] == ["Rothschild Blvd"]
    assert metrics.scope_locations(sites, q="   ").count() == 3


def test_city_rollup(spark, sites):
    blank = spark.createDataFrame([(" ", "x", 1.0, 0.001, 1, 1)], SITE_SCHEMA)
    rows = {r["city"]: r for r in metrics.city_rollup(sites.unionByName(blank)).collect()}
    assert rows["Tel Aviv"]["site_count"] == 2 and rows["Tel Aviv"]["total_watt_hours"] == 0.75
    assert rows["—"]["site_count"] == 1


def test_tier_edges(spark):
    pct = spark.createDataFrame([(None,), (49.99,), (50.0,), (100.0,), (100.01,)], "p double")
    tiers = [r[0] for r in pct.select(feasibility.coverage_tier(F.col("p"))).collect()]
    assert tiers == ["no_target", "insufficient", "partial", "partial", "viable"]


def test_device_coverage(spark, monkeypatch):
    total = spark.createDataFrame([(0.05,)], "total_watt_hours double")
    devices = spark.createDataFrame([("a", "A", 0.01), ("b", "B", 0.0), ("c", "C", None)],
                                    "id string, name string, daily_required_wh double")
    rows = {r["id"]: r for r in feasibility.device_coverage(total, devices, hidden=["c"]).collect()}
    assert set(rows) == {"a", "b"}
    assert rows["a"]["runtime_days"] == pytest.approx(5.0) and rows["a"]["coverage_pct"] == pytest.approx(500.0)
    assert rows["b"]["coverage_pct"] is None and rows["b"]["tier"] == "no_target"
    for most in (feasibility.MAX_BROADCAST_DEVICES, 2):
        monkeypatch.setattr(feasibility, "MAX_BROADCAST_DEVICES", most)
        ranked = feasibility.rank_devices(feasibility.device_coverage(total, devices)).orderBy("position").collect()
        assert [(r["position"], r["id"]) for r in ranked] == [(0, "a"), (1, "b"), (2, "c")]


def test_site_feasibility(spark, sites):
    devices = spark.createDataFrame([("d", "D", 0.5)], "id string, name string, daily_required_wh double")
    rows = {r["location"]: r for r in feasibility.site_feasibility(sites, devices, "d").collect()}
    assert rows["Dizengoff St"]["coverage_pct"] == pytest.approx(100.0)
    assert rows["Dizengoff St"]["tier"] == "partial"
    assert rows["Carmel Center"]["coverage_capped"] == pytest.approx(25.0)
    unknown = feasibility.site_feasibility(sites, devices, "nope").collect()
    assert all(r["tier"] == "no_target" for r in unknown)


def test_rank_locations(spark, sites):
    order = [r["location"] for r in feasibility.rank_locations(sites, "wh_asc").orderBy("position").collect()]
    assert order == ["Carmel Center", "Rothschild Blvd", "Dizengoff St"]
    names = [r["city"] for r in feasibility.rank_locations(sites, "name").orderBy("position").collect()]
    assert names == ["Haifa", "Tel Aviv", "Tel Aviv"]


def test_positions_match_a_single_window(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 1000).alias("k"), F.col("id"))
    order = [F.col("k").desc(), F.col("id").asc()]
    spread = {(r["id"], r["position"]) for r in with_position(df, order).collect()}
    single = {(r["id"], r["position"]) for r in small_position(df, order).collect()}
    assert spread == single
    assert sorted(p for _, p in spread) == list(range(5000))


def test_positions_stay_exact_when_the_range_shuffle_samples(spark):
    n = 200_000
    # Keys are a permutation of the ids (200003 is prime), spread over many input partitions.
    df = spark.range(0, n, numPartitions=16).select((F.col("id") * 7919 % 200003).alias("k"), "id")
    ranked = with_position(df, [F.col("k").asc()])
    got = [r["position"] for r in ranked.orderBy("k").select("position").collect()]
    assert got == list(range(n))
