"""Positions in a total order without moving all rows into one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

#: A range of up to this many rows is sorted as it is.
SORTED_AT_ONCE = 100_000
#: Rows whose places estimate where a range begins and ends.
SAMPLE = 4096


def with_position(df: DataFrame, order: list[Column], name: str = "position", kind: str = "int") -> DataFrame:
    """Adds the 0-based place of each row in ``order`` (which must be total), as a ``kind``.

    The rows are range-partitioned and sorted by ``order``; each partition's rows are
    numbered locally, and a table of partition sizes (one row per partition) gives each
    partition its starting offset. No step holds more than one partition of rows. The
    numbered rows are materialized once, so the sizes and the local numbers come from
    the same range shuffle (two evaluations could sample different bounds or coalesce
    partitions differently)."""
    ranked = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()))
    local = F.col("_local") - F.shiftleft(F.col("_part").cast("long"), 33)
    ranked = materialize(ranked.withColumn("_local", local))
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (ranked.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast(kind))
            .drop("_part", "_local", "_offset"))


def small_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """0-based place in ``order`` for a result already bounded to a page (at most a few
    hundred rows), where a single ordered window is the cheapest plan."""
    return df.withColumn(name, (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


def _before(value: str, tie: str, descending: bool, bound: tuple) -> Column:
    """Whether a row comes before ``bound``, a pair of value and tie."""
    at, last = bound
    column, null = F.col(value), F.col(value).isNull()
    if at is None:
        earlier = ~null if descending else F.lit(False)
    else:
        earlier = F.coalesce(column > at, F.lit(False)) if descending else null | (column < at)
    return earlier | ((null if at is None else column.eqNullSafe(at)) & (F.col(tie) < last))


def rows_at(df: DataFrame, value: str, tie: str, descending: bool, start: int, count: int) -> DataFrame:
    """The rows at places ``start`` to ``start + count - 1`` by column ``value``, with their
    ``position`` among them. Nulls come first, or last if ``descending``; ``tie``, a unique column
    without nulls, decides between equal values and always ascends.

    Only a small range around the wanted places is sorted. A sample shows about where it begins and
    ends, and exact counts of the rows before either end say which places it holds. An end that the
    counts refute is given up, so the sample decides how much is sorted but never which rows return.
    ``df`` is read a few times, mostly these two columns of it, and must hold the same rows each time."""
    order = [F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first(), F.col(tie).asc()]
    timed = df.schema[value].dataType.typeName() == "timestamp"
    skipped, held = 0, df.count()
    if start >= held:
        df = df.filter(F.lit(False))
    while start < skipped + held and held > SORTED_AT_ONCE:
        # As microseconds, times pass through Python without a time zone.
        drawn = (df.orderBy(F.xxhash64(tie), tie).limit(SAMPLE).orderBy(*order)
                 .select((F.unix_micros(value) if timed else F.col(value)).alias("value"), F.col(tie).alias("tie")).collect())
        spare = 2 * math.sqrt(len(drawn))  # four standard deviations of a place in the sample
        low = math.floor((start - skipped) / held * len(drawn) - spare)
        high = math.ceil((start + count - skipped) / held * len(drawn) + spare)
        ends = [_before(value, tie, descending, (F.timestamp_micros(F.lit(at)) if timed and at is not None else at, last))
                for at, last in (drawn[max(low, 0)], drawn[min(high, len(drawn) - 1)])]
        before_low, before_high = df.agg(*[F.count_if(end) for end in ends]).first()
        if low < 0 or skipped + before_low > start:
            ends[0], before_low = F.lit(False), 0
        if high >= len(drawn) or skipped + before_high < start + count:
            ends[1], before_high = F.lit(True), held
        if before_high - before_low > held / 2:
            break
        df, skipped, held = df.filter(~ends[0] & ends[1]), skipped + before_low, before_high - before_low
    place = F.col("position") - (start - skipped)
    return with_position(df, order, kind="long").filter(place.between(0, count - 1)).withColumn("position", place.cast("int"))
