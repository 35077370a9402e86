"""Draws documents that read like a target: each is weighed by how much commoner its words are in
the target's texts than in the corpus, and a random draw without replacement follows the weights.

Words are taken on UTF-8 bytes: one table lower-cases A-Z and blanks every other ASCII character
that is neither letter nor digit, and the rest is split at blanks. A run of words is known by its
CRC-32, which goes on from that of the run without its last word, and falls into one of a fixed
number of buckets. Counters hold a task's runs, so only bucket totals leave it."""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import with_position
from ..session import materialize

#: Buckets that runs of words fall into.
BUCKETS = 10_000
#: Most words in a run.
LONGEST = 1
#: Documents with fewer words are weighed but never drawn.
LEAST_WORDS = 20
#: Share of the other documents that is drawn, in percent.
PERCENT = 10
#: What the random part of a score starts from.
SEED = 2024

KEPT = (string.ascii_lowercase + string.digits).encode()
TABLE = bytes(c if c in KEPT or c > 127 else c + 32 if chr(c) in string.ascii_uppercase else 32 for c in range(256))


def runs(text: bytes | None, longest: int = LONGEST) -> tuple[int, list[int]]:
    """The number of words of a text, and the CRC-32 of every run of 1 to ``longest`` of them,
    joined by single spaces."""
    words = (text or b"").translate(TABLE).split()
    found = level = list(map(zlib.crc32, words))
    for more in range(1, longest):
        level = list(map(zlib.crc32, (b" " + w for w in words[more:]), level))
        found = found + level
    return len(words), found


def bucket_totals(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> Counter:
    """How many runs of all texts fall into each bucket. ``texts`` has one column of texts; the
    driver gets one row a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Counter()
        for batch in batches:
            found = Counter()
            for text in batch.column(0):
                found.update(runs(text.as_py(), longest)[1])
            for run, n in found.items():
                totals[run % buckets] += n
        yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.int32()), pa.array(totals.values(), pa.int64())], names=["bucket", "n"])

    counted = texts.select(F.col(texts.columns[0]).cast("binary")).mapInArrow(count, "bucket int, n long")
    return Counter(dict(counted.groupBy("bucket").agg(F.sum("n")).collect()))


def gains(corpus: Counter, target: Counter, buckets: int = BUCKETS) -> list[int]:
    """A thousand times the log of how much commoner each bucket is in the target, rounded down.
    Every bucket counts one run more than it has."""
    whole, wanted = corpus.total() + buckets, target.total() + buckets
    return [math.floor(1000 * math.log((target[b] + 1) * whole / ((corpus[b] + 1) * wanted))) for b in range(buckets)]


def weigh(documents: DataFrame, gain: list[int], longest: int = LONGEST) -> DataFrame:
    """``doc_id`` of ``documents`` with ``n_words``, ``n_features`` (runs) and ``weight``, the sum
    of their buckets' gains."""
    shared = documents.sparkSession.sparkContext.broadcast(np.array(gain))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words, found = runs(text.as_py(), longest)
                at = np.fromiter(found, np.uint32, len(found)) % len(shared.value)
                rows.append((words, len(found), int(shared.value[at].sum())))
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in columns]],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", F.col("text").cast("binary"))
            .mapInArrow(score, f"doc_id {kind}, n_words long, n_features long, weight long"))


def draw_like(documents: DataFrame, target: DataFrame, percent: int = PERCENT, longest: int = LONGEST,
              buckets: int = BUCKETS, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Scores of all ``documents`` (``doc_id``, ``text``), with the places of those drawn.

    ``target`` has a column ``text``. Returns one row per document with ``doc_id``, ``n_words``,
    ``n_features``, ``weight``, ``score`` and ``rank``. The score adds to the weight a Gumbel
    variable that the id and ``seed`` determine, so the highest scores are a random draw without
    replacement and reruns agree. ``rank`` counts from 1 in descending score, equal scores by
    ascending id, and is null for documents that are not drawn.

    A text that is null, empty or without words has no runs and the weight 0. Rows that share an
    id are scored one by one; a null id counts as an empty one. Other columns are left out.

    Texts are read twice, for the totals and for the weights. Only ids and numbers are sorted."""
    gain = gains(bucket_totals(documents.select("text"), longest, buckets), bucket_totals(target.select("text"), longest, buckets), buckets)
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.left(F.sha2(named, 256), F.lit(8)), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = materialize(weigh(documents, gain, longest)
                         .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))))
    drawn = scored.filter(F.col("n_words") >= least_words).count() * percent // 100
    order = [F.col("n_words") < least_words, F.col("score").desc(), F.col("doc_id"), F.col("weight"), F.col("n_features")]
    return (with_position(scored, order, "rank", "long")
            .withColumn("rank", F.when(F.col("rank") < drawn, F.col("rank") + 1)))


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the ``documents`` table, drawn to read like the texts of ``benchmark``."""
    return (draw_like(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
            .select("doc_id", "n_features", "weight", "score", "rank"))
