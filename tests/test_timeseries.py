"""Window resolution, gap fill, pivot, visible totals and slicing."""

import datetime as dt

import pytest

from treadwatt.operators import timeseries as ts

UTC = dt.timezone.utc


def test_series_window_bounds():
    w = ts.series_window(as_of=dt.datetime(2026, 1, 1, tzinfo=UTC))
    assert w.until - w.since == dt.timedelta(days=744)
    with pytest.raises(ValueError):
        ts.series_window(dt.datetime(2024, 2, 1, tzinfo=UTC), dt.datetime(2024, 1, 1, tzinfo=UTC))
    with pytest.raises(ValueError):
        ts.series_window(dt.datetime(2020, 1, 1, tzinfo=UTC), dt.datetime(2024, 6, 1, tzinfo=UTC))
    ts.series_window(dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2026, 1, 14, 23, tzinfo=UTC))


def test_month_overflow():
    assert ts.add_months_overflow(dt.date(2026, 8, 31), -6) == dt.date(2026, 3, 3)
    assert ts.add_months_overflow(dt.date(2024, 3, 31), -1) == dt.date(2024, 3, 2)


def test_calendar_presets_and_custom():
    now = dt.datetime(2026, 6, 15, 9, tzinfo=UTC)
    w = ts.calendar_window(now, preset="7d")
    assert (w.start, w.end) == (dt.date(2026, 6, 9), dt.date(2026, 6, 15))
    assert ts.calendar_window(now, preset="bogus").start == dt.date(2026, 5, 17)
    assert ts.calendar_window(now, preset="6m").start == dt.date(2025, 12, 15)
    swapped = ts.calendar_window(now, a="2026-01-12", b="2026-01-10")
    assert (swapped.start, swapped.end) == (dt.date(2026, 1, 10), dt.date(2026, 1, 12))
    future = ts.calendar_window(now, a="2026-01-10", b="2027-01-10")
    assert future.start == dt.date(2026, 5, 17)
    old = ts.calendar_window(now, a="2020-01-01", b="2026-06-15")
    assert old.start == dt.date(2026, 5, 17)
    assert swapped.begin == dt.datetime(2026, 1, 10, tzinfo=UTC)
    assert swapped.end_exclusive == dt.datetime(2026, 1, 13, tzinfo=UTC)
    berlin = ts.calendar_window(now, tz="Europe/Berlin", a="2026-01-10", b="2026-01-10")
    assert berlin.begin == dt.datetime(2026, 1, 9, 23, tzinfo=UTC)


def _window(start, end):
    return ts.CalendarWindow(start, end, "UTC", dt.datetime.combine(start, dt.time(), UTC),
                             dt.datetime.combine(end + dt.timedelta(days=1), dt.time(), UTC))


def test_fill_daily_gaps(spark):
    w = _window(dt.date(2026, 3, 1), dt.date(2026, 3, 3))
    daily = spark.createDataFrame([(dt.date(2026, 3, 2), "A", 5.0), (dt.date(2026, 4, 1), "B", 1.0)],
                                  "day date, series string, total_watt_hours double")
    rows = sorted((r["day"].day, r["series"], r["total_watt_hours"]) for r in ts.fill_daily_gaps(daily, w).collect())
    assert rows == [(1, "A", 0.0), (2, "A", 5.0), (3, "A", 0.0)]
    empty = daily.filter("series = 'none'")
    assert ts.fill_daily_gaps(empty, w).count() == 0


def test_pivot(spark):
    daily = spark.createDataFrame([(dt.date(2026, 3, 1), "A", 1.0), (dt.date(2026, 3, 1), "B", 2.0),
                                   (dt.date(2026, 3, 2), "A", 4.0), (dt.date(2026, 3, 2), "A", 0.5)],
                                  "day date, series string, total_watt_hours double")
    rows = {r["day"].day: (r["A"], r["B"]) for r in ts.pivot_daily_wh(daily, ["B", "A", " "]).collect()}
    assert rows == {1: (1.0, 2.0), 2: (4.5, 0.0)}


def test_visible_total_and_slice(spark):
    w = _window(dt.date(2026, 3, 1), dt.date(2026, 3, 3))
    by_city = spark.createDataFrame(
        [(dt.date(2026, 3, d), c, v) for d, c, v in [(1, "X", 1.0), (2, "X", 2.0), (3, "X", 0.0),
                                                     (1, "Y", 5.0), (2, "Y", 0.0), (3, "Y", 0.0)]],
        "day date, series string, total_watt_hours double")
    by_site = spark.createDataFrame([(dt.date(2026, 3, 1), "s1", 3.0), (dt.date(2026, 3, 2), "s1", 0.5)],
                                    "day date, series string, total_watt_hours double")
    rows = {r["day"].day: r["total_watt_hours"] for r in ts.visible_network_total(
        by_city, by_site, w, hidden_cities=["Y"], selected_city="X", hidden_sites=["s1"]).collect()}
    assert rows == {1: 0.0, 2: 1.5, 3: 0.0}
    hidden_selected = {r["day"].day: r["total_watt_hours"] for r in ts.visible_network_total(
        by_city, by_site, w, hidden_cities=["X"], selected_city="X", hidden_sites=["s1"]).collect()}
    assert hidden_selected == {1: 5.0, 2: 0.0, 3: 0.0}
    sliced = sorted({r["day"].day for r in ts.slice_series(by_city, w, 5, 1).collect()})
    assert sliced == [2, 3]


def test_pivot_matches_the_dense_table_reshaped(spark):
    from sample_tables import sf_dir
    from treadwatt.plans import series
    data = sf_dir("sf0.01")
    dense = series.fill_daily_gaps(spark, data).collect()
    keys = sorted({r["series"] for r in dense})
    want = {}
    for r in dense:
        want.setdefault(r["day"], {k: 0.0 for k in keys})[r["series"]] += r["total_watt_hours"]
    wide = series.pivot_daily_wh(spark, data)
    assert wide.columns == ["day", *keys]
    got = {r["day"]: {k: r[k] for k in keys} for r in wide.collect()}
    assert got.keys() == want.keys() and len(keys) > 1
    for day, cells in want.items():
        assert all(abs(got[day][k] - v) < 1e-9 for k, v in cells.items())


def test_hourly_profile_uses_utc_hours_and_shares(spark):
    from pyspark.sql import functions as F
    from treadwatt import schemas
    # 2025-03-01 23:30 UTC twice (3 J, 2 J) and 2025-03-02 05:00 UTC (5 J), all on one tile.
    base = 1740871800 * 1_000_000
    facts = spark.createDataFrame(
        [(1, 3.0, True, base), (2, 2.0, False, base), (3, 5.0, True, base + 5 * 3600 * 1_000_000 + 1800 * 1_000_000)],
        "id long, calculated_energy_joules double, activation_successful boolean, micros long",
    ).select("id", F.lit("t1").alias("tile_id"), "calculated_energy_joules", "activation_successful",
             F.timestamp_micros("micros").alias("event_timestamp"))
    tiles = spark.createDataFrame([(1, "t1", 1, 1, "s", "c", dt.date(2024, 1, 1), None, dt.date(2024, 1, 1), True)],
                                  schemas.TILES)
    sites = spark.createDataFrame([(1, 1, 1, "S1", "Pier")], schemas.CHOKEPOINTS)
    cities = spark.createDataFrame([(1, "C1", "Haifa")], schemas.CITIES)
    window = ts.series_window(as_of=dt.datetime(2026, 1, 1, tzinfo=UTC))
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = {r["hour"]: r for r in ts.hourly_site_profile(facts, window, tiles, sites, cities).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert set(rows) == {23, 5}
    assert (rows[23]["total_joules"], rows[23]["total_compressions"], rows[23]["successful_activations"]) == (5.0, 2, 1)
    assert rows[23]["energy_share_pct"] == 50.0 and rows[5]["energy_share_pct"] == 50.0
