"""The fact store: facts, dead letters and tile activity written per load batch.

Layout under one root folder (on a shared file system):

- ``facts/batch_id=N``: facts first stored by batch N;
- ``dead_letters/batch_id=N``: payloads rejected in batch N;
- ``removed/batch_id=N``: ids of stored facts and dead letters that batch N takes out. Readers
  leave them out from the moment that the batch is finished, so rows move from one table to the
  other in one step;
- ``activity/batch_id=N``: the activity of the tiles that batch N changed. The first batch of
  every ``FOLD`` writes all tiles, so readers need the latest batches only;
- ``started/batch_id=N``: the load clock of batch N and the tile table it uses, written before
  its rows;
- ``finished/batch_id=N``: written after them. Batches without it are not read.

A batch writes only its own partitions, replacing them, so a replayed batch (a retried
micro-batch, or a load run again) writes the same rows again instead of adding rows.
De-duplication looks only at batches before N, so a replay does not find its own facts. A
load that was stopped halfway is run again under the same id and clock.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..config import MAX_BROADCAST_BATCH_KEYS
from ..functions.text import utc_date

#: Batches after which the changes of the tile activity table are folded together.
FOLD = 16
FACT, LETTER = "fact", "letter"


def empty_frame(spark: SparkSession, schema) -> DataFrame:
    """An empty DataFrame of ``schema`` planned on the JVM side (no Python rows)."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def _partition_ids(files: list[str], part: str) -> set[int]:
    """The values of partition column ``part`` named in file paths (``.../part=N/...``)."""
    found = set()
    for path in files:
        for piece in path.split("/"):
            if piece.startswith(part + "="):
                found.add(int(piece.split("=", 1)[1]))
    return found


class FactStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _scan(self, name: str) -> DataFrame | None:
        path = self._path(name)
        try:
            return self.spark.read.option("basePath", path).parquet(path)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None  # nothing was written yet
            raise

    def _typed(self, df: DataFrame, schema, part: str) -> DataFrame:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        return df.select(*cols, F.col(part).cast("long").alias(part))

    def _read(self, name: str, schema, part: str) -> DataFrame | None:
        df = self._scan(name)
        if df is None:
            return None
        # At most the batch that was stopped halfway, or is being written.
        unfinished = self._ids(name, part) - self._ids("finished", "batch_id")
        return self._typed(df.filter(~F.col(part).isin(*unfinished)) if unfinished else df, schema, part)

    def _ids(self, name: str, part: str) -> set[int]:
        """Partition values of a stored table, from the file listing (no job runs)."""
        df = self._scan(name)
        return set() if df is None else _partition_ids(df.inputFiles(), part)

    def facts_with_batch(self) -> DataFrame | None:
        return self._read("facts", schemas.FACTS, "batch_id")

    def removed(self, kind: str, before: int | None = None) -> DataFrame | None:
        """``id`` of the facts or dead letters that batches (before ``before``) have taken out,
        or None if there are none."""
        df = self._read("removed", schemas.REMOVED, "batch_id")
        if df is None:
            return None
        df = df.filter(F.col("kind") == kind) if before is None else df.filter((F.col("kind") == kind) & (F.col("batch_id") < before))
        return df.select("id").distinct()

    def _without(self, df: DataFrame, key: str, kind: str, before: int | None) -> DataFrame:
        removed = self.removed(kind, before)
        if removed is None:
            return df
        count = removed.count()
        removed = removed.withColumnRenamed("id", key)
        return df.join(F.broadcast(removed) if count <= MAX_BROADCAST_BATCH_KEYS else removed, key, "left_anti") if count else df

    def _rows(self, name: str, schema, before: int | None) -> DataFrame:
        df = self._read(name, schema, "batch_id")
        if df is None:
            return empty_frame(self.spark, schema).withColumn("batch_id", F.lit(None).cast("long"))
        return df if before is None else df.filter(F.col("batch_id") < before)

    def facts(self, before: int | None = None) -> DataFrame:
        """Stored facts, optionally as they were before batch ``before``."""
        return self._without(self._rows("facts", schemas.FACTS, before), "id", FACT, before).drop("batch_id")

    def dead_letters(self, before: int | None = None) -> DataFrame:
        """Stored dead letters, optionally as they were before batch ``before``."""
        return self._without(self._rows("dead_letters", schemas.DEAD_LETTERS, before), "arrival_seq", LETTER, before).drop("batch_id")

    def letters_ever(self, before: int) -> DataFrame:
        """``arrival_seq`` of all dead letters of earlier batches, those taken out since included."""
        return self._rows("dead_letters", schemas.DEAD_LETTERS, before).select("arrival_seq")

    def activity_with_first(self, before: int | None = None) -> DataFrame:
        """The tile activity table with ``first_id``, the id of each tile's first fact: the latest
        row of every tile since all tiles were last written."""
        ids = [i for i in self.batch_ids() if before is None or i < before]
        recent = [i for i in ids if i // FOLD == ids[-1] // FOLD]
        if not recent:
            return empty_frame(self.spark, schemas.STORED_ACTIVITY)
        df = self._read("activity", schemas.STORED_ACTIVITY, "batch_id").filter(F.col("batch_id").isin(recent))
        if len(recent) > 1:
            df = df.groupBy("tile_id").agg(F.max_by(F.struct(*schemas.STORED_ACTIVITY.names[1:]), "batch_id").alias("_row")).select("tile_id", "_row.*")
        return df.filter("total_compressions > 0").select(*schemas.STORED_ACTIVITY.names)

    def activity(self, before: int | None = None) -> DataFrame:
        """Tile activity, optionally as it was before batch ``before``."""
        return self.activity_with_first(before).drop("first_id")

    def folds_at(self, batch_id: int) -> bool:
        """Whether batch ``batch_id`` writes the activity of all tiles."""
        return not any(i < batch_id and i // FOLD == batch_id // FOLD for i in self.batch_ids())

    def batch_ids(self) -> list[int]:
        """Finished batches."""
        return sorted(self._ids("finished", "batch_id"))

    def begin(self, batch_id: int, tiles_path: str | None = None) -> tuple[dt.datetime, str | None]:
        """The time by which batch ``batch_id`` is judged and the tile table it uses: now and
        ``tiles_path``, or what was noted when the batch first started."""
        path = os.path.join(self._path("started"), f"batch_id={batch_id}")
        if batch_id not in self._ids("started", "batch_id"):
            (self.spark.range(1).select(F.unix_micros(F.current_timestamp()).alias("micros"), F.lit(tiles_path).cast("string").alias("tiles"))
             .coalesce(1).write.mode("overwrite").parquet(path))
        row = self.spark.read.parquet(path).first()
        return dt.datetime.fromtimestamp(row["micros"] / 1_000_000, dt.timezone.utc), row["tiles"]

    def has_batches_before(self, batch_id: int) -> bool:
        return any(i < batch_id for i in self.batch_ids())

    def next_batch_id(self) -> int:
        ids = self.batch_ids()
        return (max(ids) + 1) if ids else 0

    def _write(self, df: DataFrame, name: str, part: str, value: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self._path(name), f"{part}={value}"))

    def compact_by_date(self, target: str, files_per_date: int | None = None) -> str:
        """Rewrite every stored fact under ``target`` partitioned by UTC ``event_date``,
        files sorted by tile and event time, and return ``target``.

        Reports over a time window then read only the window's dates (partition pruning),
        and Parquet min/max statistics skip row groups by tile. The rows are range
        partitioned on (event_date, tile_id, event_timestamp), so a date holding most of
        the events is spread over many tasks instead of one, and each task writes few
        files. ``target`` must not be the store's own folder."""
        facts = self.facts().withColumn("event_date", utc_date(F.col("event_timestamp")))
        keys = [F.col("event_date"), F.col("tile_id"), F.col("event_timestamp")]
        ranged = facts.repartitionByRange(files_per_date, *keys) if files_per_date else facts.repartitionByRange(*keys)
        (ranged.sortWithinPartitions(*keys)
         .write.mode("overwrite").partitionBy("event_date").parquet(target))
        return target

    def write_batch(self, batch_id: int, facts: DataFrame, dead_letters: DataFrame, activity: DataFrame,
                    removed: DataFrame | None = None) -> None:
        """Replace what batch ``batch_id`` stores. ``activity`` has ``first_id`` and holds the tiles
        that changed, or all (see :meth:`folds_at`); ``removed`` has ``kind`` and ``id``."""
        self._write(facts.select(*schemas.FACTS.fieldNames()), "facts", "batch_id", batch_id)
        self._write(dead_letters.select(*schemas.DEAD_LETTERS.fieldNames()), "dead_letters", "batch_id", batch_id)
        self._write(activity.select(*schemas.STORED_ACTIVITY.fieldNames()), "activity", "batch_id", batch_id)
        if removed is None and batch_id in self._ids("removed", "batch_id"):
            removed = empty_frame(self.spark, schemas.REMOVED)  # what a stopped load left behind
        if removed is not None:
            self._write(removed.select(*schemas.REMOVED.fieldNames()), "removed", "batch_id", batch_id)
        self._write(self.spark.range(1).coalesce(1), "finished", "batch_id", batch_id)


    # ---- tables derived from batches

    def write_part(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Replace what the derived table ``name`` holds of batch ``batch_id``."""
        self._write(df, name, "batch_id", batch_id)

    def one_part(self, name: str, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self._path(name), f"batch_id={batch_id}"))

    def part(self, name: str) -> DataFrame:
        """The derived table ``name`` over all batches. Fails where there is none."""
        return self.spark.read.option("basePath", self._path(name)).parquet(self._path(name))

    def batches_without(self, name: str) -> list[int]:
        """Finished batches that the derived table ``name`` does not cover yet."""
        done = self._ids(name, "batch_id")
        return [i for i in self.batch_ids() if i not in done]

    def facts_written(self, batch_id: int) -> DataFrame:
        """The facts that batch ``batch_id`` stored."""
        return self._rows("facts", schemas.FACTS, None).filter(F.col("batch_id") == batch_id).drop("batch_id")

    def facts_removed(self, batch_id: int) -> DataFrame | None:
        """The facts that batch ``batch_id`` took out, or None if it took out none."""
        if batch_id not in self._ids("removed", "batch_id"):
            return None
        gone = self.one_part("removed", batch_id).filter(F.col("kind") == FACT).select("id")
        return self._rows("facts", schemas.FACTS, batch_id).drop("batch_id").join(gone, "id", "left_semi")


def read_facts_by_date(spark: SparkSession, path: str, since: dt.date | None = None,
                       until: dt.date | None = None) -> DataFrame:
    """Facts compacted by ``FactStore.compact_by_date``, optionally only UTC dates in
    [since, until]; the date bounds prune partitions before any file is opened."""
    df = spark.read.parquet(path)
    if since is not None:
        df = df.filter(F.col("event_date") >= F.lit(since))
    if until is not None:
        df = df.filter(F.col("event_date") <= F.lit(until))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.FACTS.fields])
