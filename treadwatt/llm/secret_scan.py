"""Find credentials in texts: a pattern proposes findings, and a random forest, trained on
labelled ones, removes the false positives."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .arrays import matches

#: What follows a credential word and = or :, up to white space or the closing quote, without
#: marks that end a clause. The first look back is cheap and rules out most places.
ASSIGNED = (r"(?<=[=:][\s\"']{0,4})(?<=(?i:password|passwd|pwd|secret|token|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?)"
            r"(?:(?<=\")[^\s\"]+|(?<=')[^\s']+|(?<![\"'])[^\s\"'](?:\S*[^\s\"'.,;:)\]}>])?)")
#: Or a run of at least 8 letters, digits and the marks of common encodings, with a digit in it.
FINDING = ASSIGNED + r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,256}[0-9])[A-Za-z0-9+/_-]{8,}+={0,2}"
#: Characters before and after a finding whose words are looked at.
WINDOW = 24
#: Most labelled findings that the forest is trained on, chosen by a hash.
TRAINING_ROWS = 50_000
#: Letters that keys and tokens hold by chance only, and names and versions often.
DICTIONARY = ("name", "user", "test", "example", "data", "file", "image", "version", "page", "index", "http", "html",
              "com", "net", "org", "mail", "the", "and", "for", "new", "list", "type", "time", "date", "part", "item")


def propose(texts: DataFrame, text: str = "text") -> DataFrame:
    """One row per possible secret in ``texts``: its other columns and ``value``, ``start`` and
    ``end`` (code points from 0, the end excluded), and the text ``before`` and ``after`` it.
    Null texts have none. Input columns with the names of added ones are replaced."""
    added = ("value", "start", "end", "before", "after")
    found = matches(F.coalesce(F.col(text), F.lit("")), FINDING, WINDOW)
    return (texts.select(*[c for c in texts.columns if c not in (text, *added)], F.explode(found).alias("_found"))
            .select("*", *[F.col(f"_found.{name}") for name in added]).drop("_found"))


def _features(findings: DataFrame, path: str) -> DataFrame:
    """Adds ``features``: length, kinds of characters and changes between them, letters that
    dictionary words cover, and hashed words of the path and beside the finding."""
    value = F.col("value")
    length = F.greatest(F.length(value), F.lit(1))

    def share(pattern: str) -> Column:
        return (F.length(value) - F.length(F.regexp_replace(value, pattern, ""))) / length

    changes = F.size(F.regexp_extract_all(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"), F.lit(0))) - 1
    numbers = F.array(length.cast("double"), changes / length, share("[0-9]"), share("[A-Z]"), share("[^0-9A-Fa-f]"),
                      F.size(F.array_distinct(F.split(value, ""))) / length, share("(?i)" + "|".join(DICTIONARY)))

    def words(text: Column, mark: str) -> Column:
        return F.transform(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit("[a-z]+|[=:\"@]"), F.lit(0)), lambda w: F.concat(F.lit(mark), w))

    near = F.concat(F.slice(F.reverse(words(F.col("before"), "<")), 1, 3), F.slice(words(F.col("after"), ">"), 1, 1), words(F.col(path), "/"))
    hashed = HashingTF(inputCol="_near", outputCol="_hashed", numFeatures=256, binary=True).transform(
        findings.withColumn("_near", near).withColumn("_numbers", array_to_vector(numbers)))
    sized = VectorSizeHint(inputCol="_numbers", size=7, handleInvalid="optimistic").transform(hashed)
    return VectorAssembler(inputCols=["_numbers", "_hashed"], outputCol="features").transform(sized).drop("_near", "_numbers", "_hashed")


def fit_forest(labelled: DataFrame, path: str, rows: int = TRAINING_ROWS) -> RandomForestClassificationModel:
    """A forest trained on at most about ``rows`` labelled findings: rows as :func:`propose`
    gives them, with a ``label`` of 1 for secrets and 0 for others. Null labels are ignored.
    Two blank findings, one with each label, are added, so that a table without one of the
    labels still gives a forest."""
    known = materialize(labelled.filter("label is not null"))
    share = rows / max(known.count(), 1)
    chosen = known.filter(F.pmod(F.xxhash64("value", "before"), F.lit(1_000_000)) < int(share * 1_000_000))
    blank = chosen.sparkSession.createDataFrame([("", 0.0), ("", 1.0)], "value string, label double")
    training = chosen.withColumn("label", F.col("label").cast("double")).unionByName(blank, allowMissingColumns=True)
    return (RandomForestClassifier(numTrees=30, maxDepth=8, featureSubsetStrategy="onethird", seed=11)
            .fit(_features(training, path).select("features", "label").coalesce(8)))


def find_secrets(texts: DataFrame, forest: RandomForestClassificationModel, path: str, least: float = 0.5) -> DataFrame:
    """The findings in ``texts`` that the forest takes for secrets with a ``probability`` of
    ``least`` or more, as :func:`propose` gives them. ``path`` names the column that says where
    a text is from; it may be null."""
    scored = forest.transform(_features(propose(texts), path))
    return (scored.withColumn("probability", vector_to_array("probability")[1]).filter(F.col("probability") >= least)
            .drop("features", "rawPrediction", "prediction"))
