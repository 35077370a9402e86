"""Keep per-row work spread over the cluster's cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_narrow_input(df: DataFrame) -> DataFrame:
    """``df`` redistributed round-robin when it arrives in fewer partitions than the
    cluster has cores (a small table stored as one large row group is read by a single
    task); unchanged otherwise. Only the plan's partition count is read, no job runs.
    On large inputs, which scan as many splits, this never adds a shuffle."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
