"""Document quality from a text classifier and the record of the site a document comes from.

A classifier gives each document a probability of being good. Sites and their sections then
get their own rates, shrunk towards the rate above them the more, the fewer documents they
have, and a document's probability is moved by how its section differs from the corpus."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .groups import small_side

#: Most labelled documents that the classifier is fitted on, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
#: Words that have a weight: those whose labelled documents differ most from the others.
WORDS = 1000
#: Kinds of characters whose share of a text is a feature.
MARKS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?", b"#$%&*|<>{}[]=+~^\\@")
#: Bytes of a word's beginning, which inflected forms of a word share.
BEGINNING = 5
LOWER = bytes.maketrans(MARKS[0], MARKS[0].lower())
#: The strength, in documents, with which sites that do not differ are held to the rate above them.
SAME = 1e6


def describe(text: str | None) -> tuple[set[bytes], list[float]]:
    """The distinct words of a text, in lower case and without marks, with the beginnings of long
    ones (as in ``begin*``), and numbers that say how it is written: shares of kinds of
    characters, of distinct words, and lengths."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.translate(LOWER, b"".join(MARKS[1:])).split()
    distinct, length, count = set(words), len(text or ""), max(len(words), 1)
    shares = [(len(raw) - len(raw.translate(None, marks))) / max(length, 1) for marks in MARKS]
    return distinct | {w[:BEGINNING] + b"*" for w in distinct if len(w) > BEGINNING}, [*shares, len(distinct) / count, math.log1p(length), length / count]


@dataclass(frozen=True)
class TextModel:
    """A logistic model of good texts: the weights of words and of the numbers that
    :func:`describe` gives, and a constant."""

    words: dict[bytes, float]
    numbers: list[float]
    constant: float

    def score(self, text: str | None) -> float:
        """The probability that a text is good. The sum is exact, so the order of words is free."""
        words, numbers = describe(text)
        odds = math.fsum([self.constant, *map(operator.mul, self.numbers, numbers), *map(self.words.get, self.words.keys() & words)])
        return 1 / (1 + math.exp(-max(-13.0, min(odds, 13.0))))


def _described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words, numbers = zip(*map(describe, batch["text"])) if len(batch) else ((), ())
        yield pd.DataFrame({"label": batch["label"], "words": [[w.decode("latin-1") for w in found] for found in words], "numbers": numbers})


def fit_classifier(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> TextModel:
    """A classifier of good documents, fitted on at most about ``rows`` labelled ones.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; good means quality 1 and not toxic.
    Rows with a null in ``doc_id`` or ``quality`` are ignored; a null ``toxic`` counts as 0. Two
    empty documents, one with each label, are added, so that any labels give a classifier."""
    known = labels.filter("doc_id is not null and quality is not null").select(
        "doc_id", F.expr("cast(quality = 1 and coalesce(toxic, 0) = 0 as double)").alias("label"))
    share = rows / max(known.count(), 1)
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).dropDuplicates(["doc_id"])
    # At most about ``rows`` narrow rows are broadcast, so the texts are not shuffled.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    schema = "label double, words array<string>, numbers array<double>"
    blank = documents.sparkSession.createDataFrame([(label, [""], describe("")[1]) for label in (0.0, 1.0)], schema)
    training = materialize(texts.mapInPandas(_described, schema).union(blank)).coalesce(4)
    good = training.agg(F.avg("label")).first()[0]
    surplus = F.sum(F.col("label") - good) / F.sqrt(F.count("*"))
    words = [row[0] for row in training.select(F.explode("words").alias("word"), "label").groupBy("word")
             .agg(F.abs(surplus).alias("surplus")).orderBy(F.desc("surplus"), "word").limit(WORDS).collect()]
    counter = CountVectorizerModel.from_vocabulary(words, "words", "known").setBinary(True)
    joined = VectorAssembler(inputCols=["known", "vector"], outputCol="features").transform(
        counter.transform(training.withColumn("vector", array_to_vector("numbers"))))
    fitted = LogisticRegression(regParam=0.0003, maxIter=50).fit(joined.select("features", "label"))
    weights = fitted.coefficients.toArray().tolist()
    return TextModel({w.encode("latin-1"): x for w, x in zip(words, weights) if x}, weights[len(words):], fitted.intercept)


def _shrunk(good: Column, rows: Column, prior: Column, strength: float) -> Column:
    return (good + strength * prior) / (rows + strength)


def _odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def shrinking_strengths(sections: DataFrame) -> tuple[float, float]:
    """How many documents a host's and a section's prior weigh, estimated from all ``sections``.

    ``sections`` has ``_host``, ``_rows``, and the sums ``_good`` and ``_squares`` of the scores and
    their squares. The strength is the variance of scores within sections, divided by the variance
    of the true rates of hosts, and of sections within their hosts: what chance alone would
    make them differ is taken off. Where nothing is left, rates are as good as equal and the
    strength is ``SAME``. It is one document at least."""
    hosts = sections.groupBy("_host").agg(
        F.count("*").alias("parts"), F.sum("_rows").alias("n"), F.sum("_good").alias("good"), F.sum("_squares").alias("squares"),
        F.sum(F.col("_good") ** 2 / F.col("_rows")).alias("explained"), F.sum(F.col("_rows") ** 2).alias("even"))
    known = hosts.agg(
        F.count("*"), F.sum("parts"), F.sum("n"), F.sum("good"), F.sum("squares"), F.sum("explained"),
        F.sum(F.col("good") ** 2 / F.col("n")), F.sum(F.col("n") ** 2), F.sum(F.col("even") / F.col("n"))).first()
    count, parts, n, good, squares, by_section, by_host, even, even_parts = (float(x or 0) for x in known)
    if n <= parts:
        return SAME, SAME
    noise = max(squares - by_section, 0.0) / (n - parts)

    def strength(explained: float, free: float, size: float) -> float:
        true = (explained - free * noise) / size if free > 0 and size > 0 else 0.0
        return min(max(noise / true, 1.0), SAME) if true > 0 else SAME

    return strength(by_host - good ** 2 / n, count - 1, n - even / n), strength(by_section - by_host, parts - count, n - even_parts)


def score_texts(documents: DataFrame, model: TextModel) -> DataFrame:
    """``documents`` with ``text_score``, the model's probability that the ``text`` is good. A
    null text counts as empty. An input column ``text_score`` is replaced."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(map(model.score, texts), dtype=float)

    return documents.withColumn("text_score", score("text"))


def score_sites(scored: DataFrame, host: str, path: str, strengths: tuple[float, float] | None = None) -> DataFrame:
    """``scored`` documents, which have a ``text_score``, with ``site_score`` and ``quality_score``.

    ``site_score`` is the rate of good documents in the document's section (``host`` and
    ``path``). A host's rate is shrunk towards the corpus's and a section's towards its host's,
    each by so many documents' weight as ``strengths`` say; by default they are estimated from how
    hosts and sections differ. The document itself is left out of its section's rate, so it cannot
    vouch for itself. Null hosts and paths form groups of their own. Input columns with the names
    of the scores are replaced.

    All documents count towards the rates; only sums per section are shuffled. ``scored`` is read
    twice and should be materialized."""
    names = [c for c in scored.columns if c not in ("text_score", "site_score", "quality_score")]
    sections = materialize(scored.groupBy(F.col(host).alias("_host"), F.col(path).alias("_path"))
                           .agg(F.sum("text_score").alias("_good"), F.sum(F.col("text_score") ** 2).alias("_squares"), F.count("*").alias("_rows")))
    of_host, of_section = strengths or shrinking_strengths(sections)
    total = sections.agg(F.sum("_good"), F.sum("_rows")).first()
    overall = F.lit((total[0] or 0.0) + 1.0) / F.lit((total[1] or 0) + 2)
    hosts = sections.groupBy(F.col("_host").alias("_of")).agg(F.sum("_good").alias("_host_good"), F.sum("_rows").alias("_host_rows"))
    rates = materialize(sections.join(hosts, F.col("_host").eqNullSafe(F.col("_of"))).withColumn(
        "_host_rate", _shrunk(F.col("_host_good"), F.col("_host_rows"), overall, of_host)).drop("_of", "_host_good", "_host_rows", "_squares"))
    own = F.col("text_score")
    site = _shrunk(F.col("_good") - own, F.col("_rows") - 1, F.col("_host_rate"), of_section)
    together = scored.join(small_side(rates), F.col(host).eqNullSafe(F.col("_host")) & F.col(path).eqNullSafe(F.col("_path")))
    return (together.withColumn("site_score", site)
            .withColumn("quality_score", 1 / (1 + F.exp(-(_odds(own) + _odds(F.col("site_score")) - _odds(overall)))))
            .select(*names, "text_score", "site_score", "quality_score"))


def score_quality(documents: DataFrame, model: TextModel, host: str, path: str) -> DataFrame:
    """``documents`` with all three scores, each from 0 to 1. Every text is scored once: the scored
    rows are written to the shared checkpoint folder."""
    return score_sites(materialize(score_texts(documents, model)), host, path)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents. Sources are the hosts and their languages the sections."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_classifier(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = materialize(score_texts(documents.select("doc_id", "source", "lang", "text"), model).drop("text"))
    return (score_sites(scored, "source", "lang")
            .select("doc_id", "source", "lang", "text_score", "site_score", "quality_score", (F.col("quality_score") >= 0.5).alias("kept")))
