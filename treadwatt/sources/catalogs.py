"""Readers for the JSON catalogs: the device list and the registry seed document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas

DEVICE_JSON = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("dailyRequiredWh", T.DoubleType()),
])

REGISTRY_JSON = T.StructType([
    T.StructField("manufacturers", T.ArrayType(T.StringType())),
    T.StructField("cities", T.ArrayType(T.StructType([
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("chokepoints", T.ArrayType(schemas.REGISTRY_SITE)),
    ]))),
])


def read_device_json(spark: SparkSession, path: str) -> DataFrame:
    """A device catalog stored as one JSON array; malformed JSON fails the read."""
    return (spark.read.schema(DEVICE_JSON).option("multiLine", "true").option("mode", "FAILFAST").json(path)
            .select("id", "name", F.col("dailyRequiredWh").alias("daily_required_wh")))


def read_registry_json(spark: SparkSession, path: str) -> DataFrame:
    """A registry seed document as the table of city entries, numbered in order."""
    doc = spark.read.schema(REGISTRY_JSON).option("multiLine", "true").option("mode", "FAILFAST").json(path)
    return (doc.select(F.posexplode("cities").alias("_pos", "c"))
            .select((F.col("_pos") + 1).cast("long").alias("entry_seq"), F.col("c.code").alias("code"),
                    F.col("c.name").alias("name"), F.col("c.chokepoints").alias("chokepoints")))
