"""The tile energy model on hand-picked inputs."""

import pytest
from pyspark.sql import functions as F

from treadwatt.functions import energy

CASES = [
    # mass, impact, force, joules, activated
    (80.0, 1.0, 784.8, 4.6241, True),
    (65.0, 1.2, 765.18, 4.5583, True),
    (8.0, 1.0, 78.48, 0.0, False),
    (10.2, 1.0, 100.062, 2.0002, True),
    (95.0, 1.0, 931.95, 5.0, True),
    (80.0, 1.5, 1177.2, 5.0, True),
    (6.8, 1.5, 100.062, 2.1227, True),
    (0.0, 1.0, 0.0, 0.0, False),
    (-1.0, 1.0, 0.0, 0.0, False),
    (70.0, 0.9, 0.0, 0.0, False),
    (70.0, 1.6, 0.0, 0.0, False),
]


def test_formula_cases(spark):
    df = spark.createDataFrame([(m, i) for m, i, *_ in CASES], "m double, i double")
    out = df.select(
        energy.force_newtons(F.col("m"), F.col("i")).alias("f"),
        energy.joules_per_step(F.col("m"), F.col("i")).alias("j"),
        energy.activated(F.col("m"), F.col("i")).alias("a"),
    ).collect()
    for (m, i, force, joules, act), row in zip(CASES, out):
        assert row["f"] == pytest.approx(force, abs=1e-3), (m, i)
        assert row["j"] == pytest.approx(joules, abs=1e-4), (m, i)
        assert row["a"] is act, (m, i)


def test_null_and_nan_inputs_earn_nothing(spark):
    df = spark.createDataFrame([(None, 1.2), (70.0, None), (float("nan"), 1.2), (70.0, float("nan"))],
                               "m double, i double")
    out = df.select(energy.joules_per_step(F.col("m"), F.col("i")).alias("j"),
                    energy.activated(F.col("m"), F.col("i")).alias("a")).collect()
    assert all(r["j"] == 0.0 and r["a"] is False for r in out)


def test_watt_hours_round_half_up(spark):
    df = spark.createDataFrame([(10000.0,), (3600.0,), (0.5005 * 3600,), (0.0,)], "j double")
    out = [r[0] for r in df.select(energy.watt_hours_rounded(F.col("j"))).collect()]
    assert out[0] == pytest.approx(2.778)
    assert out[1] == 1.0
    assert out[3] == 0.0
    # Half-up on the scaled double, as the reports round.
    assert out[2] in (0.5, 0.501)
    assert out[2] == pytest.approx(int(0.5005 * 3600 / 3600 * 1000 + 0.5) / 1000)
