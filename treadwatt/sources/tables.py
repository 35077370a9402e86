"""Scans of stored tables under their fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema, so that a column of the wrong
    type fails the scan instead of changing the results. Filters and projections on the
    result reach the Parquet reader."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, dir).tiles``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.BY_NAME:
            return scan_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
