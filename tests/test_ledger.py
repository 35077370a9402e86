"""Ledger filters, sort names and paging."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from treadwatt.functions import ordering
from treadwatt.operators import ledger as lg

# Made-up facts: one below the activation threshold, two at the same time, and a name with wildcards.
ROWS = [
    (1, "walk-1", "5a000000-0001", "Södra Hamn", "Arch Way", "Ostrum", 62.5, 1.05, 643.8, 3.9, True, dt.datetime(2025, 2, 10, 8)),
    (2, "walk-2", "5b000000-0002", "Marrowgate", "Pier 2", "Ostrum", 9.5, 1.0, 93.2, 0.0, False, dt.datetime(2025, 2, 11, 8)),
    (3, "walk-3", "5c000000-0003", "Södra Hamn", "Quay_C 100%", "Ostrum", 55.0, 1.3, 701.4, 4.4, True, dt.datetime(2025, 2, 11, 8)),
]
SCHEMA = ("id long, event_id string, tile_id string, city string, location string, manufacturer_name string, "
          "mass_kg double, impact_multiplier double, calculated_force_newtons double, "
          "calculated_energy_joules double, activation_successful boolean, event_timestamp timestamp")


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_filters(rows):
    assert ids(lg.filter_ledger(rows, lg.LedgerFilter(activated_only=True))) == [1, 3]
    assert ids(lg.filter_ledger(rows, lg.LedgerFilter(activated_only=False))) == [1, 2, 3]
    assert ids(lg.filter_ledger(rows, lg.LedgerFilter(location=" HAMN "))) == [1, 3]
    assert ids(lg.filter_ledger(rows, lg.LedgerFilter(location="_c 100%"))) == [3]
    assert ids(lg.filter_ledger(rows, lg.LedgerFilter(location="%"))) == [3]
    assert ids(lg.filter_ledger(rows, lg.LedgerFilter(event_id_prefix=" WALK-2"))) == [2]
    assert ids(lg.filter_ledger(rows, lg.LedgerFilter(min_joules=1, max_joules=100, min_watts=2, max_watts=99))) == [1, 3]
    assert ids(lg.filter_ledger(rows, lg.LedgerFilter(min_impact=1.1))) == [3]
    assert ids(lg.filter_ledger(rows, lg.LedgerFilter(preset="1d"), as_of=dt.datetime(2025, 2, 12))) == [2, 3]
    assert ids(lg.filter_ledger(rows, lg.LedgerFilter(until=dt.datetime(2025, 2, 10, 8)))) == [1]


def test_sort_names_and_pages(rows):
    def page(sort, direction=None, **kw):
        return [r["id"] for r in lg.ledger_page(rows, sort=sort, direction=direction, **kw).orderBy("position").collect()]
    assert page("site", "asc") == [1, 2, 3]
    assert page("EventId", "asc") == [1, 2, 3]
    assert page("activation", "asc") == [2, 1, 3]
    assert page("massKg") == [2, 3, 1]
    assert page(None) == [2, 3, 1]
    assert page("time", "asc", size=1, page=1) == [2]
    assert lg.clamp_size(0) == 1 and lg.clamp_size(500) == 200 and lg.clamp_size(None) == 50
    with pytest.raises(ValueError):
        lg.ledger_page(rows, page=-1)


def test_later_pages_are_cut_by_place_and_not_by_offset(spark, rows):
    many = spark.range(450).select("id", *[F.lit(v).alias(c) for c, v in zip(rows.columns[1:], ROWS[0][1:])])
    page = lg.ledger_page(many, page=2)
    assert "Offset" not in page._jdf.queryExecution().optimizedPlan().toString()
    assert [(r["position"], r["id"]) for r in page.orderBy("position").collect()] == [(i, 100 + i) for i in range(50)]
    assert page.schema == lg.ledger_page(many).schema
    assert lg.ledger_page(many, page=9).count() == 0


@pytest.mark.parametrize("sort, direction", [("time", "desc"), ("time", "asc"), ("energy", "asc"), ("energy", "desc"), ("city", "asc"), ("id", "desc")])
def test_a_deep_page_sorts_few_rows(spark, monkeypatch, sort, direction):
    monkeypatch.setattr(ordering, "SORTED_AT_ONCE", 1000)
    ranked = []
    number = ordering.with_position
    monkeypatch.setattr(ordering, "with_position", lambda df, *rest, **kw: ranked.append(df.count()) or number(df, *rest, **kw))
    # A third of the rows share one value, and some have none.
    value = "case when id % 3 = 0 then 7 when id % 10 = 1 then null else pmod(xxhash64(id), 5000) end"
    many = spark.range(30_000).selectExpr("id", f"timestamp_seconds(1743000000 + {value}) as event_timestamp", f"cast({value} as string) as city",
                                          f"if(id % 100 = 2, double('NaN'), {value} / 8) as calculated_energy_joules")
    want = [r["id"] for r in many.orderBy(*lg.ledger_order(sort, direction)).select("id").collect()]
    for page in (1, 40, 299, 599, 600):
        got = lg.ledger_page(many, page=page, sort=sort, direction=direction).orderBy("position").collect()
        assert [r["id"] for r in got] == want[page * 50:page * 50 + 50]
        assert [r["position"] for r in got] == list(range(len(got)))
    assert max(ranked) <= 1000


def test_page_info_falls_back_to_last_page(rows):
    info = lg.ledger_page_info(rows, page=3, size=1).collect()[0]
    assert (info["total_elements"], info["total_pages"], info["page"], info["first"], info["last"]) == (3, 3, 2, False, True)
    empty = lg.ledger_page_info(rows.filter("false"), page=2).collect()[0]
    assert (empty["total_pages"], empty["page"]) == (0, 2)


def test_single_filters_compose(rows):
    day2 = dt.datetime(2025, 2, 11, 8)
    assert ids(lg.filter_time_range(rows, since=day2)) == [2, 3]
    assert ids(lg.filter_time_range(rows, until=day2 - dt.timedelta(microseconds=1))) == [1]
    assert ids(lg.filter_time_range(rows, since=day2, until=day2)) == [2, 3]
    assert ids(rows.transform(lg.filter_location, "marrowgate").transform(lg.filter_activated, False)) == [2]
    assert ids(rows.transform(lg.filter_energy, 0.5).transform(lg.filter_impact, None, 1.05)) == [1]
    assert ids(lg.filter_id_prefix(rows, tile_id_prefix=" 5c00")) == [3]
    assert ids(lg.filter_id_prefix(rows, event_id_prefix="   ")) == [1, 2, 3]
    with pytest.raises(ValueError):
        lg.filter_time_range(rows, preset="3d")


def test_time_bounds_reach_the_parquet_scan(spark, scratch_dir):
    import os
    path = os.path.join(scratch_dir, "ledger")
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(path)
    plan = lg.filter_time_range(spark.read.parquet(path), since=dt.datetime(2025, 2, 11))._jdf \
        .queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event_timestamp), GreaterThanOrEqual(event_timestamp" in plan
