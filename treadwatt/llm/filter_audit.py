"""How filters interact: what each removes, misses and takes needlessly in every order of applying
them.

A document either fails a filter or not, so five filters sort all documents into 32 cells. The
cells of a part of the corpus say how many documents survive any set of filters, and a step of an
order removes the difference between two such sets. The sets are walked in Gray code order: each
differs from the one before by one filter, which changes the cells that fail it and no others."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The filters, each one bit of a cell's number: short, repetitive, shouting, marked, copied.
FILTERS = "ABCDE"
COPIED = 1 << FILTERS.index("E")
LEAST_WORDS = 200
CAPITALS, MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
#: The bytes of UTF-8 that continue a character.
CONTINUING = bytes(range(0x80, 0xC0))


def failed_filters(text: bytes) -> int:
    """The filters that a text fails by itself, as bits: A under 200 words, B fewer than half of
    them distinct, C more than 2 % of the characters are A-Z, D has any of ``#$%&*|``."""
    words = text.split()
    short = len(words) < LEAST_WORDS
    repetitive = 100 * len(set(words)) < 50 * len(words)
    shouting = 100 * (len(text) - len(text.translate(None, CAPITALS))) > 2 * len(text.translate(None, CONTINUING))
    marked = len(text.translate(None, MARKS)) < len(text)
    return short | repetitive << 1 | shouting << 2 | marked << 3


@F.arrow_udf(T.StructType().add("failed", "integer").add("digest", "binary"))
def _judge(texts: pa.Array) -> pa.Array:
    plain = [t.as_py() or b"" for t in texts]
    return pa.StructArray.from_arrays([pa.array(map(failed_filters, plain), pa.int32()),
                                       pa.array([hashlib.sha256(t).digest() for t in plain], pa.binary())], ["failed", "digest"])


def count_cells(documents: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """``part``, ``cell``, and how many documents it holds: ``n``, of them ``good`` and ``toxic``.

    A document fails filter E if a row with a smaller id has the same text, anywhere in the table.
    Equal texts are counted per part before they meet, so a text that a third of all rows share
    brings a few rows to one task."""
    known = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.expr("cast(quality <=> 1 as int)")).alias("good"), F.max(F.expr("cast(toxic <=> 1 as int)")).alias("toxic"))
    judged = (documents.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), _judge(F.col("text").cast("binary")).alias("own"))
              .join(known, "doc_id", "left").na.fill(0, ["good", "toxic"]))
    kinds = ["part", "own.failed", "good", "toxic"]
    copies = judged.groupBy("own.digest", *kinds).agg(F.count("*").alias("n"), F.min(F.struct(F.isnull("doc_id"), "doc_id")).alias("first"))
    first = F.row_number().over(Window.partitionBy("digest").orderBy("first", "part", "good", "toxic")) == 1
    split = copies.withColumn("one", first.cast("long")).select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("failed").alias("cell"), F.col("one").alias("n")),
        F.struct(F.col("failed").bitwiseOR(COPIED).alias("cell"), (F.col("n") - F.col("one")).alias("n")))))
    return (split.filter("n > 0").groupBy("part", "cell")
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


def survivors(cells: dict[int, np.ndarray], filters: int = len(FILTERS)) -> dict[int, np.ndarray]:
    """What is left of ``cells`` after each set of filters (a set is a sum of bits)."""
    active = dict.fromkeys(cells, 0)
    left = sum(cells.values(), np.zeros(3, np.int64))
    state, chosen = {0: left}, 0
    for step in range(1, 1 << filters):
        toggled = step & -step
        chosen ^= toggled
        for cell in cells:
            if cell & toggled:
                if chosen & toggled:
                    left = left - cells[cell] * (active[cell] == 0)
                    active[cell] += 1
                else:
                    active[cell] -= 1
                    left = left + cells[cell] * (active[cell] == 0)
        state[chosen] = left
    return state


COLUMNS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
           "good_lost long, toxic_lost long, shapley long")


def walk_orders(part: str, cells: dict[int, np.ndarray]) -> pd.DataFrame:
    """All steps of all orders for one part of the corpus."""
    state, none = survivors(cells), np.zeros(3, np.int64)
    rows, shares = [], dict.fromkeys(FILTERS, 0)
    for order in itertools.permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            removed, good, toxic = (state[before] - state[before | bit]).tolist()
            failing = int((state[0] - state[bit])[0])
            rows.append(("".join(order), step, int(state[before | bit][0]), removed, failing - removed, int(cells.get(bit, none)[0]), good, toxic))
            shares[name] += removed
            before |= bit
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in COLUMNS.split(", ")][1:-1])
    frame.insert(0, "part", part)
    return frame.assign(shapley=[shares[order[step - 1]] for order, step, *_ in rows])


def audit_filters(documents: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """One row per part, order of the five filters and step, zeros included.

    ``documents`` has ``doc_id``, ``text`` and the column ``part``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``. Within the part, ``kept`` documents are left after the step,
    which ``removed`` some and found others that fail its filter gone already (``redundant``);
    ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost`` are the removed ones
    labelled with quality 1 and as toxic; ``shapley`` is what the filter removes, summed over all
    orders.

    A null text is empty; a null part is the empty string. Of rows that share both id and text,
    all but one are copies; a null id comes after all others. A document with several labels is
    good or toxic if any says so. An empty table has no parts and no rows."""
    cells = count_cells(documents, labels, part).groupBy("part").agg(F.collect_list(F.struct("cell", "n", "good", "toxic")).alias("cells"))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, found in zip(batch["part"], batch["cells"]):
                yield walk_orders(name, {c["cell"]: np.array([c["n"], c["good"], c["toxic"]]) for c in found})

    return cells.mapInPandas(walk, COLUMNS)


def audit_document_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the ``documents`` table, by source."""
    return audit_filters(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
