"""Near-duplicate documents by word shingles.

Signatures only propose: documents that share a band of MinHash values are compared batch by
batch, a pair is dropped once the posterior chance that it is similar enough falls below the
chosen miss probability, and every group that is left is verified on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from . import groups


@dataclass(frozen=True)
class Similarity:
    """When two documents are near-duplicates, and how candidates are searched.

    ``percent`` of the shingles of both (Jaccard) link two documents. With 32 bands of 4
    hashes a pair at 75% shares no band with probability 5e-6. ``miss`` is the posterior
    probability at which a candidate is given up."""

    words: int = 5
    percent: int = 75
    bands: int = 32
    band_hashes: int = 4
    batch: int = 32
    miss: float = 1e-5

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    def least_matches(self) -> np.ndarray:
        """For each batch end, the fewest equal hashes at which a pair stays a candidate: with
        a uniform prior, P(similarity >= percent | matches) is at least ``miss``."""
        s = (np.arange(20_000) + 0.5) / 20_000
        bounds = []
        for n in range(self.batch, self.hashes + 1, self.batch):
            m = np.arange(n + 1)[:, None]
            log = m * np.log(s) + (n - m) * np.log1p(-s)
            weight = np.exp(log - log.max(axis=1, keepdims=True))
            above = weight[:, s >= self.percent / 100].sum(axis=1) / weight.sum(axis=1)
            bounds.append(int(np.argmax(above >= self.miss)))
        return np.array(bounds)


DEFAULT = Similarity()

#: Most members of a band compared in one task, and most shingles verified in one; see ``in_blocks``.
BAND_BLOCK, SET_BLOCK = 1024, 1_000_000


def shingles(text: str | None, words: int = DEFAULT.words) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles. A-Z are lower-cased and words
    end at ASCII white space. A text with fewer words is one shingle; without words, none."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(tokens))
    mixed = np.full(len(tokens) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashed[k:k + len(mixed)]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * np.uint64(0xBF58476D1CE4E5B9))


def _sketch(how: Similarity):
    rng = np.random.default_rng(7)
    odd = rng.integers(0, 2**63, how.hashes, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
    shift = rng.integers(0, 2**63, how.hashes, np.uint64)[:, None]
    band = np.arange(how.bands, dtype=np.uint64)

    def one(text):
        found = shingles(text, how.words)
        if not len(found):
            return 0, None, None, None
        low = np.full(how.hashes, 2**64 - 1, np.uint64)
        for at in range(0, len(found), 4096):
            low = np.minimum(low, (found[None, at:at + 4096] * odd + shift).min(axis=1))
        keys = band.copy()
        for column in low.reshape(how.bands, how.band_hashes).T:
            keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(32)
        return (len(found), xxhash.xxh3_128_digest(found.tobytes()), (low >> np.uint64(40)).astype(np.uint8).tobytes(),
                keys.view(np.int64))

    types = {"n_shingles": pa.int64(), "set_key": pa.binary(), "signature": pa.binary(), "bands": pa.list_(pa.int64())}

    # Arrow batches, since pandas turns ids next to a null into floats.
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = zip(*[one(t) for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, found, types.values())], names=["doc_id", *types])

    return run


def _likely(how: Similarity):
    """Links, within a unit of band members, the pairs that survive every batch of hashes."""
    bounds, step = how.least_matches(), how.batch

    def run(group: dict[str, np.ndarray]) -> list[np.ndarray]:
        order = np.argsort(group["doc_id"])
        ids, block = group["doc_id"][order], group["block"][order]
        signs = np.frombuffer(b"".join(group["signature"][order]), np.uint8).reshape(len(ids), -1)
        across = group["low"][0] != group["high"][0]
        linked = np.zeros((len(ids), len(ids)), bool)
        for at in range(0, len(ids), 64):
            same = (signs[at:at + 64, None, :step] == signs[None, :, :step]).sum(axis=2)
            i, j = np.nonzero(same >= bounds[0])
            i, same = i + at, same[i, j]
            for k in range(1, len(bounds)):
                part = slice(k * step, (k + 1) * step)
                same = same + (signs[i, part] == signs[j, part]).sum(axis=1)
                keep = same >= bounds[k]
                i, j, same = i[keep], j[keep], same[keep]
            linked[i, j] = True
        if across:
            linked &= block[:, None] != block[None, :]
        return groups.spanning_links(linked, ids)

    return run


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs, as products of 0/1 matrices over the shared shingles."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], np.cumsum(times > 1)[column[shared]] - 1
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    for at in range(0, column[-1] + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, (at, at + width)))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[part], column[part] - at] = 1
        total += held @ held.T
    return total.astype(np.int64)


def _verified(how: Similarity):
    """Links the pairs of a unit whose full shingle sets are similar enough."""

    def run(group: dict[str, np.ndarray]) -> list[np.ndarray]:
        order = np.argsort(group["doc_id"])
        ids, block = group["doc_id"][order], group["block"][order]
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"][order]]
        size = np.array([len(s) for s in sets])
        both = _overlaps(sets)
        linked = 100 * both >= how.percent * (size[:, None] + size[None, :] - both)
        if group["low"][0] != group["high"][0]:
            linked &= block[:, None] != block[None, :]
        return groups.spanning_links(linked, ids)

    return run


def _sets(how: Similarity):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                yield part.drop(columns="text").assign(shingles=[shingles(t, how.words).tobytes() for t in part["text"]])

    return run


def near_duplicates(documents: DataFrame, how: Similarity = DEFAULT) -> DataFrame:
    """Near-duplicate groups of ``documents`` (``doc_id``, ``text``).

    Returns per row ``doc_id``, ``n_shingles`` (distinct shingles), ``component_id`` (the
    smallest ``doc_id`` that it reaches through links, itself included) and ``kept`` (it is
    that smallest one). Texts that are null, empty or white space have no shingles and link
    with nothing. Rows with a null ``doc_id`` link with nothing and are kept, with a null
    ``component_id``. Rows that repeat a ``doc_id`` are judged by their own text.

    Texts with equal shingle sets are one node from the start, so a group of any number of
    copies costs one row. Groups of different texts are compared in blocks."""
    sketch = materialize(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _sketch(how), "doc_id long, n_shingles long, set_key binary, signature binary, bands array<long>"))
    named = sketch.filter("doc_id is not null and n_shingles > 0")
    first = materialize(named.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")))
    node = named.join(first, ["set_key", "doc_id"], "left_semi").dropDuplicates(["set_key"])

    # Where the same documents share several bands, one of the bands is compared.
    banded = node.select("doc_id", F.explode("bands").alias("band"))
    compared = (banded.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
                .filter("n > 1").groupBy("n", "members").agg(F.min("band").alias("band")).select("band"))
    units = groups.in_blocks(materialize(banded.join(compared, "band")), "band", "doc_id", F.lit(1), BAND_BLOCK)
    likely = groups.each_group(units.join(node.select("doc_id", "signature"), "doc_id"),
                               ["band", "low", "high"], _likely(how), "a long, b long")

    clusters = groups.components(likely)
    clusters = clusters.union(clusters.select("component", "component").distinct()).toDF("doc_id", "cluster")
    sized = materialize(clusters.join(node.select("doc_id", "n_shingles"), "doc_id"))
    units = materialize(groups.in_blocks(sized, "cluster", "doc_id", F.col("n_shingles") + 512, SET_BLOCK)
                        .drop("n_shingles"))
    full = documents.select("doc_id", "text").join(groups.small_side(units), "doc_id").mapInPandas(
        _sets(how), "doc_id long, cluster long, block long, low long, high long, shingles binary")
    joined = groups.components(groups.each_group(full, ["cluster", "low", "high"], _verified(how), "a long, b long"))

    of_set = (first.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .select("set_key", F.coalesce("component", "doc_id").alias("of_set")))
    return (sketch.join(of_set, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("of_set", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(documents: DataFrame, how: Similarity = DEFAULT) -> DataFrame:
    """``documents`` with one row of each near-duplicate group, the one with the smallest id.
    Where several rows have one ``doc_id``, all of them stay if any does, so that no text is lost."""
    dropped = materialize(near_duplicates(documents, how).groupBy("doc_id").agg(F.max("kept").alias("kept")).filter("not kept").select("doc_id"))
    return documents.join(groups.small_side(dropped), "doc_id", "left_anti").select(documents.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
