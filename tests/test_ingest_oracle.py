"""Ingest routing against the independent DuckDB formulation."""

import pytest
from pyspark.sql import functions as F

from sample_tables import duck, duck_rows, rows, sf_dir
from treadwatt.operators import ingest
from treadwatt.plans.ingest_sql import FACTS_CTE, ROUTED_CTE, with_ctes
from treadwatt.sources.tables import Tables


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_route_outcomes_match_sql(spark, sf):
    t = Tables(spark, sf_dir(sf))
    routed = ingest.route_events(t.raw_events, t.tiles).select("arrival_seq", "outcome")
    got = rows(routed)
    want = duck_rows(duck(sf_dir(sf)), with_ctes(ROUTED_CTE, body="SELECT arrival_seq, outcome FROM routed"))
    assert len(got) == len(want)
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:10]


def test_facts_match_sql(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    facts = ingest.ingest_facts(t.raw_events, t.tiles).select(
        "id", "event_id", "tile_id", "calculated_energy_joules", "activation_successful")
    got = rows(facts.withColumn("calculated_energy_joules", F.round("calculated_energy_joules", 9)))
    want = duck_rows(duck(sf_dir("sf0.01")), with_ctes(FACTS_CTE, body=(
        "SELECT id, event_id, tile_id, round(calculated_energy_joules, 9), activation_successful FROM facts")))
    assert got == want
