"""Mix documents of several sources so that each source makes up its share of the words.

Taking more of one source than of another would also change how much of each language the mix holds.
Entropy balancing avoids that: among all ways to repeat documents that meet every source's word total
and keep every language's share, the one closest to the corpus as it is gives a document the rate
exp(a + b), with a number a for its source and b for its language. Newton's method finds the b's;
Spark takes each step's sums over the sources, which find their own a's."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import with_position
from ..session import materialize
from .groups import small_side

#: No document is taken more often than this.
MOST_COPIES = 3
#: Documents of one size class of a source are dealt into so many bins by a hash of their id.
BINS = 512
#: Precision of the languages' totals, as a share of all words, at which Newton's method stops, and
#: its most steps where sources and languages contradict each other.
PRECISION, STEPS = 1e-6, 20
#: Languages that are balanced; all smaller ones count as one.
LANGUAGES = 50


def words(text: Column) -> Column:
    """Number of words, which ASCII white space separates. Null texts have none."""
    plain = F.trim(F.translate(text, "\t\n\x0b\x0c\r", "     "))
    return F.when(F.length(plain) > 0, F.size(F.split(plain, " +"))).otherwise(0).cast("long")


def share_targets(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Adds ``target`` to ``sources`` (``source``, ``source_size``): the words that each source
    gives to a mix as large as the corpus.

    The sources take ``weights`` in turn, in code point order with null last, and share all
    words by them. No target exceeds ``MOST_COPIES`` times its source; what is left over is
    shared again among the others until none is above."""
    turn = with_position(sources, [F.col("source").asc_nulls_last()], "turn")
    turn = materialize(turn.withColumn("weight", F.array(*map(F.lit, weights))[F.col("turn") % len(weights)].cast("double")).drop("turn"))
    most = F.col("source_size") * MOST_COPIES
    total = turn.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None  # words for each unit of weight
    while level != before:
        full = most <= F.lit(level) * F.col("weight")
        held, free = turn.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, max(level, (total - (held or 0)) / free) if free else level
    return turn.withColumn("target", F.least(most.cast("double"), F.lit(level) * F.col("weight"))).drop("weight")


def level_of(size: np.ndarray, tilt: np.ndarray, target: float) -> float:
    """The number a with which a source of parts with these sizes, taken at the rates
    ``exp(a + tilt)`` up to ``MOST_COPIES``, gives ``target`` words.

    Parts reach the limit in the order of their tilts. So a follows from how many do."""
    order = np.argsort(-tilt)
    size, tilt = size[order], tilt[order]
    free = np.cumsum((size * np.exp(tilt))[::-1])[::-1]
    held = MOST_COPIES * (np.cumsum(size) - size)
    levels = np.log(np.maximum(target - held, 1e-300) / free)
    fits = np.flatnonzero(levels + tilt <= np.log(MOST_COPIES) + 1e-12)
    return float(levels[fits[0]]) if len(fits) else float(np.log(MOST_COPIES) - tilt[-1])


def _rates(group: pd.DataFrame, tilts: dict[int, float]) -> np.ndarray:
    size, tilt = group["words"].to_numpy(float), group["part"].map(tilts).to_numpy(float)
    return np.minimum(np.exp(np.minimum(level_of(size, tilt, group["target"].iat[0]) + tilt, 50)), MOST_COPIES)


def balance(parts: DataFrame, goals: dict[int, float]) -> dict[int, float]:
    """The number b of each language, so that the mix takes ``goals`` words of it.

    ``parts`` has a row per ``source`` and ``part`` (the language's number) with its ``words`` and the
    source's ``target``. Each step brings the driver the words taken of every language, and how
    they would change, both added up over all sources; a step that makes things worse is halved.
    Where no rates meet all totals, those of the sources hold and the languages come close."""
    names = sorted(goals)
    wanted, whole = np.array([goals[n] for n in names]), max(sum(goals.values()), 1.0)

    def at(tilt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tilts = dict(zip(names, tilt.tolist()))

        def sums(group: pd.DataFrame) -> pd.DataFrame:
            rate = _rates(group, tilts)
            taken, part = rate * group["words"].to_numpy(float), group["part"].to_numpy()
            bends = np.where(rate < MOST_COPIES, taken, 0.0)
            bend = np.diag(bends) - np.outer(bends, bends) / max(bends.sum(), 1e-300)
            return pd.DataFrame({"one": np.append(part, np.repeat(part, len(part))), "two": np.append(np.full(len(part), -1), np.tile(part, len(part))),
                                 "value": np.append(taken, bend.ravel())})

        taken, bend = np.zeros(len(names)), np.zeros((len(names), len(names)))
        places = {n: i for i, n in enumerate(names)}
        for one, two, value in parts.groupBy("source").applyInPandas(sums, "one int, two int, value double").groupBy("one", "two").agg(F.sum("value")).collect():
            if two < 0:
                taken[places[one]] = value
            else:
                bend[places[one], places[two]] = value
        return taken - wanted, bend

    tilt = np.zeros(len(names))
    miss, bend = at(tilt)
    for _ in range(STEPS):
        if np.abs(miss).sum() <= PRECISION * whole:
            break
        step = np.linalg.lstsq(bend + 1e-9 * whole * np.eye(len(names)), miss, rcond=None)[0]
        step *= min(1.0, 2.0 / max(np.abs(step).max(), 1e-300))
        while np.abs(step).max() > 1e-4:
            new_miss, new_bend = at(tilt - step)
            if np.abs(new_miss).sum() < np.abs(miss).sum():
                tilt, miss, bend = tilt - step, new_miss, new_bend
                break
            step = step / 4
        else:
            break
    return dict(zip(names, tilt.tolist()))


def _rounding(tilts: dict[int, float]):
    """Turns a source's rates into copies. Language by language, from the largest documents to the
    smallest, all of a size class get the whole part of their rate, and the bins below ``upto`` one copy
    more. The words by which a class misses its share are made up by the next one."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        parts = group.groupby("part", as_index=False).agg({"words": "sum", "target": "first"})
        rates = dict(zip(parts["part"], _rates(parts, tilts)))
        rows, owed = [], 0.0
        for (size_class, part), own in sorted(group.groupby(["size_class", "part"]), key=lambda x: (x[0][1], -x[0][0])):
            rate = rates[part]
            base = min(int(rate + 1e-9), MOST_COPIES - 1)
            bins = np.zeros(BINS + 1)
            bins[own["bin"] + 1] = own["words"]
            sums = np.cumsum(bins)
            owed += (rate - base) * sums[-1]
            upto = int(np.argmin(np.abs(sums - owed)))
            owed -= sums[upto]
            rows.append((group["source"].iat[0], size_class, part, base, upto))
        return pd.DataFrame(rows, columns=["_source", "_class", "_of", "_base", "_upto"])

    return run


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), language: str = "lang") -> DataFrame:
    """``documents`` (``doc_id``, ``text``, ``source`` and the column ``language``) with the number of
    ``copies`` that a mix by source takes of each.

    Also adds ``size`` (words), ``source_size`` and ``target`` (see :func:`share_targets`). Every
    source gives its target and every language keeps its share of the words, as far as the limit
    on copies and the languages of the sources allow. Documents without words are not taken. A null
    source or language is one of its own. The choice depends on ids, languages and sizes only, so
    reruns agree. Input columns with the names of added ones are replaced."""
    added = ("size", "source_size", "target", "copies")
    names = [c for c in documents.columns if c not in added]
    sized = (documents.select(*names, words(F.col("text")).alias("size"))
             .withColumn("_size_class", F.length(F.bin("size"))).withColumn("_bin", F.pmod(F.xxhash64("doc_id"), F.lit(BINS)).cast("int")))
    counted = materialize(sized.groupBy("source", F.col(language).alias("language"), F.col("_size_class").alias("size_class"), F.col("_bin").alias("bin"))
                          .agg(F.sum("size").alias("words")))
    largest = counted.groupBy("language").agg(F.sum("words").alias("n")).filter("n > 0").orderBy(F.desc("n"), "language").limit(LANGUAGES).collect()
    number = F.coalesce(*[F.when(F.col("_language").eqNullSafe(F.lit(row["language"])), F.lit(i)) for i, row in enumerate(largest)], F.lit(len(largest)))

    def numbered(rows: DataFrame, column: str) -> DataFrame:
        return rows.withColumn("_language", F.col(column)).withColumn("part", number).drop("_language")

    targets = materialize(share_targets(counted.groupBy("source").agg(F.sum("words").alias("source_size")), weights))
    named = targets.select(F.col("source").alias("_source"), "source_size", "target")
    bins = materialize(numbered(counted.filter("words > 0"), "language").groupBy("source", "part", "size_class", "bin").agg(F.sum("words").alias("words"))
                       .join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "source_size"))
    parts = materialize(bins.groupBy("source", "part", "target").agg(F.sum("words").alias("words")))
    tilts = balance(parts, {row["part"]: float(row["n"]) for row in parts.groupBy("part").agg(F.sum("words").alias("n")).collect()})

    copies = materialize(bins.groupBy("source").applyInPandas(_rounding(tilts), "_source string, _class int, _of int, _base int, _upto int"))
    of_source = F.col("source").eqNullSafe(F.col("_source"))
    known = numbered(sized, language).join(small_side(named), of_source).drop("_source")
    return (known.join(small_side(copies), of_source & (F.col("_size_class") == F.col("_class")) & (F.col("part") == F.col("_of")), "left")
            .withColumn("copies", F.when(F.col("size") > 0, F.col("_base") + (F.col("_bin") < F.col("_upto")).cast("int")).otherwise(0))
            .select(*names, *added))


def take_mix(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The mix itself: every document as often as :func:`mix_sources` takes it."""
    return (mix_sources(documents, weights).filter("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(documents.columns))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of the ``documents`` table takes, with sources weighing 1, 2 and 3 in turn."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    return mix_sources(documents).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
