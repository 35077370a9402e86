"""Compare the members of groups of any size in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: Narrow id tables up to this many rows are broadcast, about 60 MB in a task's memory.
BROADCAST_ROWS = 1_000_000


def small_side(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` with a broadcast hint if a count finds it within ``rows``, else unchanged, so
    that the join shuffles. ``table`` is read twice and should be materialized."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def in_blocks(rows: DataFrame, key: str, member: str, weight: Column, limit: int) -> DataFrame:
    """Deal every group of ``rows`` into units of work of bounded weight.

    A group (rows with equal ``key``) whose weights add up to at most ``limit`` is one unit,
    ``(key, 0, 0)``. A heavier one is cut into blocks by a hash of ``member``, and each pair
    of blocks ``(low, high)`` becomes a unit, so that any two members meet in exactly one
    unit. Adds ``low``, ``high`` and ``block``; groups of one row are left out."""
    weighed = rows.withColumn("_weight", weight.cast("double"))
    totals = (weighed.groupBy(key).agg(F.sum("_weight").alias("_total"), F.count("*").alias("_rows"))
              .filter("_rows > 1").select(key, F.ceil(F.col("_total") / limit).alias("_blocks")))
    dealt = (weighed.drop("_weight").join(totals, key)
             .withColumn("block", F.pmod(F.xxhash64(member), F.greatest("_blocks", F.lit(1)))))
    return (dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest("_blocks", F.lit(1)) - 1)))
            .withColumn("low", F.least("block", "_other")).withColumn("high", F.greatest("block", "_other"))
            .drop("_blocks", "_other"))


def each_group(rows: DataFrame, keys: list[str], function: Callable, schema: str) -> DataFrame:
    """Apply ``function`` to every group of rows with equal ``keys``.

    ``function`` gets the group's columns as a dict of arrays and returns the result's
    columns as a list of arrays. Groups are read from sorted partitions one after another,
    so a task holds one batch and one group; use :func:`in_blocks` to bound the groups."""
    names = [part.split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def work(frame: pd.DataFrame, ends: np.ndarray) -> pd.DataFrame:
            columns = {c: frame[c].to_numpy() for c in frame.columns}
            done, start = [], 0
            for end in ends:
                done.append(function({c: v[start:end] for c, v in columns.items()}))
                start = end
            return pd.DataFrame({n: np.concatenate([d[i] for d in done]) for i, n in enumerate(names)})

        for batch in batches:
            if not len(batch):
                continue
            if held and any(held[-1][k].iat[-1] != batch[k].iat[0] for k in keys):
                whole = pd.concat(held, ignore_index=True)
                held = []
                yield work(whole, np.array([len(whole)]))
            change = np.zeros(len(batch), bool)
            for k in keys:
                values = batch[k].to_numpy()
                change[1:] |= values[1:] != values[:-1]
            starts = np.flatnonzero(change)
            if not len(starts):
                held.append(batch)
                continue
            if held:
                whole = pd.concat([*held, batch.iloc[:starts[0]]], ignore_index=True)
                yield work(whole, np.array([len(whole)]))
                batch, starts = batch.iloc[starts[0]:], starts[1:] - starts[0]
            if len(starts):
                yield work(batch.iloc[:starts[-1]], starts)
                batch = batch.iloc[starts[-1]:]
            held = [batch]
        if held:
            whole = pd.concat(held, ignore_index=True)
            yield work(whole, np.array([len(whole)]))

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def spanning_links(linked: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
    """The links of a group reduced to one per member that has any: each member with the
    smallest id that it reaches. ``linked`` is a symmetric boolean matrix, ``ids`` ascend."""
    root = np.full(len(ids), -1)
    for first in range(len(ids)):
        if root[first] < 0:
            root[first], front = first, np.array([first])
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
                root[front] = first
    far = root != np.arange(len(ids))
    return [ids[far], ids[root[far]]]


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``links`` has two id columns. Returns ``id`` and ``component``, the smallest id that it
    reaches, for every id that is not itself the smallest of its component. Alternates two
    steps until nothing changes: each node passes its smallest neighbour to its larger
    neighbours, then to its smaller ones. A node with any number of neighbours is reduced to
    a minimum before the shuffle, and each step's links are written to the shared checkpoint
    folder. The number of steps grows with the logarithm of the graph's size."""
    a, b = links.columns
    pairs = materialize(links.filter(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("id"), F.least(a, b).alias("component")).distinct())
    before = None
    while True:
        both = pairs.union(pairs.select("component", "id"))
        lowest = both.groupBy("id").agg(F.least(F.min("component"), F.col("id")).alias("lowest"))
        larger = (both.filter("component > id").join(lowest, "id")
                  .select(F.col("component").alias("id"), F.col("lowest").alias("component")).distinct())
        lowest = larger.groupBy("id").agg(F.min("component").alias("lowest"))
        smaller = (larger.join(lowest, "id")
                   .select(F.explode(F.array(F.struct("id", "lowest"), F.struct(F.col("component").alias("id"), "lowest"))).alias("link"))
                   .select(F.col("link.id").alias("id"), F.col("link.lowest").alias("component"))
                   .filter("id != component").distinct())
        pairs = materialize(smaller)
        after = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "component"))).first()
        if after == before:
            return pairs
        before = after
