"""Shared inputs of the named jobs: tables of a data folder and the facts they yield."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest, metrics
from ..sources.tables import Tables


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def facts(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Facts that ingest makes from the folder's delivered events."""
    t = tables(spark, data_dir)
    return ingest.ingest_facts(t.raw_events, t.tiles, as_of)


def site_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return metrics.location_metrics(facts(spark, data_dir), t.tiles, t.chokepoints, t.cities)


def first_value(df: DataFrame, column: str):
    """The first value of ``column`` in ascending order: picks a default argument, such
    as one city or one site, from a catalog table. Reads one row."""
    row = df.select(column).filter(F.col(column).isNotNull()).orderBy(column).first()
    return None if row is None else row[0]
