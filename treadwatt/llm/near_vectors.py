"""Near-duplicate vectors with the same label.

Each vector is described by its nearest pivots, in order. Pivots are vectors of a sample, no two
of them near-copies.
Vectors are looked up in the inverted lists of those pivots; two that share enough of them are
candidates, and their cosine decides. One shared pivot is enough unless the caller asks for more."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from . import groups

#: Bounds of the number of pivots, which otherwise is the square root of the number of vectors.
LEAST_PIVOTS, MOST_PIVOTS = 64, 8192
#: Nearest pivots that describe a vector.
NEAREST = 8
#: Vectors compared in one task at a time.
BLOCK = 2048


def _unit(vectors: pd.Series) -> np.ndarray:
    held = np.array(vectors.tolist(), np.float64)
    return held / np.linalg.norm(held, axis=1, keepdims=True)


def _apart(pivots: np.ndarray, below: float) -> np.ndarray:
    """``pivots`` without those whose cosine with an earlier one that stays isn't ``below``."""
    kept, n = np.empty_like(pivots), 0
    for pivot in pivots:
        if not n or (kept[:n] @ pivot).max() < below:
            kept[n] = pivot
            n += 1
    return kept[:n]


def _describe(pivots: dict[int, np.ndarray]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, same in batch.groupby(batch["embedding"].map(len)):
                for at in range(0, len(same), 1024):
                    part = same.iloc[at:at + 1024]
                    near = _unit(part["embedding"]) @ pivots[length].T
                    order = np.argsort(-near, axis=1, kind="stable")[:, :NEAREST].astype(np.int32)
                    yield part.assign(pivots=list(order))

    return run


def _linked(least: float, shared: int):
    """Counts and joins the links of one unit of an inverted list. A pair is judged in the list
    of the smallest pivot that it shares, so it counts once."""

    def run(group: dict[str, np.ndarray]) -> list[np.ndarray]:
        order = np.argsort(group["node"])
        ids, block, weight = group["node"][order], group["block"][order], group["weight"][order]
        vectors, near = _unit(pd.Series(group["embedding"][order])), np.stack(group["pivots"][order])
        linked = vectors @ vectors.T >= least
        np.fill_diagonal(linked, False)
        if group["low"][0] != group["high"][0]:
            linked &= block[:, None] != block[None, :]
        for at in range(0, len(ids), 32):
            a, b = np.nonzero(linked[at:at + 32])
            a += at
            both = (near[a][:, :, None] == near[b][:, None, :]).any(axis=2)
            smallest = np.where(both, near[a], np.iinfo(np.int32).max).min(axis=1)
            wrong = (both.sum(axis=1) < min(shared, near.shape[1])) | (smallest != group["pivot"][0])
            linked[a[wrong], b[wrong]] = False
        others = linked @ weight
        a, b = groups.spanning_links(linked, ids)
        root = ids.copy()
        root[np.searchsorted(ids, a)] = b
        held = others > 0
        return [ids[held], root[held], others[held]]

    return run


def near_vectors(vectors: DataFrame, least: float = 0.93, shared: int = 1) -> DataFrame:
    """Near-duplicates among ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors with equal labels and a cosine of ``least`` or more are linked if they have at least
    ``shared`` of their nearest pivots in common; each one more loses links of lonely pairs. Returns per row
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    ``vec_id`` reached through links, itself included) and ``kept`` (it is that one). Vectors
    that are null or zero, hold a null or a non-finite number, or have a null label or id link
    with nothing. Vectors link with others of their length only, and each length has pivots of
    its own. Rows that repeat a ``vec_id`` share their links.

    Equal vectors are one node with a weight, so a group of copies of any size costs one row.
    Lists are compared in blocks; from each, only counts and one link per vector are passed on."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~broken & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    nodes = materialize(rows.filter("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("weight")))

    pivots = {}
    for length, count in nodes.groupBy(F.size("embedding")).count().collect():
        wanted = int(min(max(LEAST_PIVOTS, count ** 0.5), MOST_PIVOTS))
        # At most MOST_PIVOTS vectors, chosen by a hash, come to the driver and go to every task.
        chosen = (nodes.filter(F.size("embedding") == length).select("embedding")
                  .orderBy(F.xxhash64("embedding"), "embedding").limit(wanted).toPandas()["embedding"])
        # Near-copies of one vector have a cosine of about the square of ``least`` with each other.
        # One pivot stands for them all: which of many is nearest would be chance, and few be shared.
        pivots[length] = _apart(_unit(chosen), least ** 2)
    described = nodes.mapInPandas(_describe(pivots), T.StructType([*nodes.schema.fields, T.StructField("pivots", T.ArrayType(T.IntegerType()))]))
    listed = materialize(described).select("*", F.explode("pivots").alias("pivot")).withColumn("list", F.concat_ws(":", "label", F.size("embedding"), "pivot"))
    found = materialize(groups.each_group(groups.in_blocks(listed, "list", "node", F.lit(1), BLOCK), ["list", "low", "high"],
                                          _linked(least, shared), "node long, root long, links long"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = groups.components(found.select("node", "root"))
    known = (nodes.join(links, "node", "left").join(joined.withColumnRenamed("id", "node"), "node", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id"), F.lit(True).alias("usable")))
    return (rows.join(known, ["label", "embedding", "usable"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
