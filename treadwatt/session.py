"""Session settings and the shared folder for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "treadwatt", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE with skew-join splitting,
    Arrow for pandas exchange, no web UI, and clean-up of unused checkpoint files."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Checkpoint files of materialized intermediate results are removed once unused.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system. Only a local-mode
    session without the setting gets a fresh folder of its own, which is then
    recorded in the session so later calls reuse it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="treadwatt-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), purpose, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder (an eager
    ``checkpoint``). Use it where several branches of one plan read the same derived
    rows: each branch then reads the written rows instead of recomputing them, and a
    result that depends on one evaluation (a sampled range shuffle, partition ids) stays
    consistent, also after a lost executor."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
