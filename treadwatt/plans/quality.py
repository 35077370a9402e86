"""Named jobs for the quality gates and the event export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics, publish, quality
from ..operators import timeseries as ts
from ..session import materialize
from .common import facts, tables


def check_metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site metrics (strict: any bad row fails) and the daily city series (lenient:
    bad rows dropped) as one table with a ``table`` column."""
    t = tables(spark, data_dir)
    stored = materialize(facts(spark, data_dir))
    sites = quality.check_site_rows(metrics.location_metrics(stored, t.tiles, t.chokepoints, t.cities))
    daily = quality.check_series_rows(ts.daily_by_city(stored, ts.series_window(), t.tiles, t.chokepoints, t.cities))
    return (sites.withColumn("table", F.lit("sites")).withColumn("bucket_start", F.lit(None).cast("timestamp"))
            .unionByName(daily.withColumn("table", F.lit("daily")).withColumn("location", F.lit(None).cast("string"))))


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable delivered events re-exported as keyed JSON messages."""
    return publish.publish_raw_events(tables(spark, data_dir).raw_events)
