"""Rules for whole documents: length, repetition, and how likely the words are in trusted texts
rather than in the corpus.

Words and pairs of words are hashed into buckets and counted over all documents and over trusted
ones. A bucket that trusted texts use oftener or more rarely than chance explains has the log of
that ratio as its weight, and a document's sum, divided by the square root of its length, is its
score. The limit is where nearly all trusted documents that the counts haven't seen stay above."""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize

#: Most trusted documents that the target's counts are taken from, chosen by a hash of their ids.
TRUSTED_ROWS = 20_000
BUCKETS = 1 << 20
#: Standard deviations by which a bucket's count must differ from its share: words, pairs.
CHANCE = (3.0, 7.0)
#: Share of the trusted documents that the limit may give up.
GIVEN_UP = 0.01
LEAST_WORDS = 20
#: Words of a window that counts as repeated where it comes again, and the percentage of a
#: text's words in such windows that is too much.
WINDOW, MOST_REPEATED = 8, 30

#: An odd number whose multiples spread over 64 bits.
MIXING = 0x5851F42D4C957F2D
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
PUNCTUATION = b".,;:!?\"'()"
SYMBOLS = b"#*$%&|<>"
#: ASCII white space, and the bytes of UTF-8 that continue a character.
NOT_COUNTED = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` (a power of two) that the text has more than once.

    Runs are numbered by their two halves. A first pass mixes the halves' numbers, so that equal
    runs have equal numbers and most texts, which repeat none, end there. The second pass gives
    different runs different numbers."""
    if len(words) < window:
        return 0
    known: dict[bytes, int] = {}
    places = np.fromiter(map(known.setdefault, words, itertools.count()), np.int64, len(words))  # each word's first place
    for exact in (False, True):
        runs, width = places, 1
        while width < window:
            runs = runs[:-width] * (len(words) if exact else MIXING) + runs[width:]
            if exact:
                runs = np.unique(runs, return_inverse=True)[1]
            width *= 2
        ordered = np.sort(runs)
        if not (ordered[1:] == ordered[:-1]).any():
            return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.bincount(runs)[runs] > 1)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, lines that repeat an earlier one, and repeated words."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, NOT_COUNTED)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def hashed(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's words, in lower case and without punctuation, and of its pairs."""
    words = text.translate(LOWER, PUNCTUATION).split()
    one = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    pairs = (one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(40)
    return (one % BUCKETS).astype(np.int64), (pairs % BUCKETS).astype(np.int64)


def bucket_counts(texts: DataFrame) -> DataFrame:
    """``kind`` (0 words, 1 pairs), ``bucket`` and ``n``, its occurrences in all ``texts``. Every
    task adds up its own texts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text in batch.column(0):
                for kind, found in enumerate(hashed(text.as_py() or b"")):
                    np.add.at(totals[kind], found, 1)
        for kind, total in enumerate(totals):
            at = np.flatnonzero(total)
            for part in np.array_split(at, len(at) // 100_000 + 1):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), kind, np.int32)), pa.array(part.astype(np.int32)), pa.array(total[part])],
                                                 names=["kind", "bucket", "n"])

    return (texts.select(F.col("text").cast("binary")).mapInArrow(count, "kind int, bucket int, n long")
            .groupBy("kind", "bucket").agg(F.sum("n").alias("n")))


def fit_ratios(documents: DataFrame, trusted: DataFrame) -> pd.DataFrame:
    """``kind``, ``bucket`` and ``weight`` of the buckets that ``trusted`` texts use unlike all
    ``documents``; at most ``BUCKETS`` of each kind."""
    target = F.broadcast(bucket_counts(trusted).withColumnRenamed("n", "own"))  # at most BUCKETS of each kind
    counts = materialize(bucket_counts(documents).join(target, ["kind", "bucket"], "left").na.fill(0, ["own"]))
    totals = counts.groupBy(F.col("kind").alias("of")).agg((F.sum("own") / F.sum("n")).alias("share"))
    expected = F.col("n") * F.col("share")
    surplus = F.abs(F.col("own") - expected) / F.sqrt(expected + 0.5)
    return (counts.join(F.broadcast(totals), F.col("kind") == F.col("of"))
            .filter(surplus >= F.array(*map(F.lit, CHANCE))[F.col("kind")])
            .select("kind", "bucket", F.log((F.col("own") + 1) / (expected + 1)).alias("weight")).toPandas())


def score_documents(documents: DataFrame, ratios: pd.DataFrame) -> DataFrame:
    """``doc_id`` with the numbers of :func:`measure` and ``score``, which is negative for texts
    that are unlike trusted ones."""
    shared = documents.sparkSession.sparkContext.broadcast([(r["bucket"].to_numpy(), r["weight"].to_numpy()) for r in (ratios[ratios["kind"] == k] for k in (0, 1))])
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((2, BUCKETS))
        for kind, (at, weight) in enumerate(shared.value):
            weights[kind, at] = weight
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or b""
                found = hashed(text)
                length = max(sum(map(len, found)), 1)
                rows.append((*measure(text), round(float(sum(w[f].sum() for w, f in zip(weights, found)) / length ** 0.5), 3)))
            columns = list(zip(*rows)) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:5]], pa.array(columns[5], pa.float64())],
                                             names=["doc_id", *names, "score"])

    schema = T.StructType([documents.schema["doc_id"]])
    for name in names:
        schema = schema.add(name, "long")
    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, schema.add("score", "double"))


def apply_rules(documents: DataFrame, labels: DataFrame, trusted_rows: int = TRUSTED_ROWS) -> DataFrame:
    """One row per document with its measures, ``score``, ``base_failed`` and ``kept``.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``. Trusted documents have quality 1 and are not toxic. Half of them, but at most about
    ``trusted_rows``, are the target; all others set the limit, which a score must reach.
    ``base_failed`` marks documents that are short or repeat themselves: they are not kept,
    whatever their score.

    A null text is empty and fails. Rows with the same id or a null id are judged one by one.
    Without trusted documents, or with too few for a limit, the base rules decide alone. Other
    columns are left out. Only ids and numbers are shuffled, and texts are read twice."""
    trusted = labels.filter("doc_id is not null and quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    share = min(0.5, trusted_rows / max(trusted.count(), 1))
    chosen = F.broadcast(trusted.filter(draw < int(share * 1_000_000)))  # at most about ``trusted_rows`` ids
    ratios = fit_ratios(documents, documents.join(chosen, "doc_id", "left_semi"))
    scored = materialize(score_documents(documents, ratios))
    # Scores have three decimals, so the exact percentile counts few different values.
    limit = scored.join(trusted.filter(draw >= int(share * 1_000_000)), "doc_id").agg(F.percentile("score", F.lit(GIVEN_UP))).first()[0]
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (scored.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.lit(True) if limit is None else F.col("score") >= limit)))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules applied to the ``documents`` table, with its ``labels``."""
    return apply_rules(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
