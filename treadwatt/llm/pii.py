"""Personal data in texts: patterns propose spans, checksums and ranges confirm them, and
context words nearby adjust their scores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrays import matches


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``pattern`` is a regular expression without capturing groups.
    A confirmed match scores ``score``, plus ``boost`` when ``context`` (a regular expression,
    any case) occurs in the ``WINDOW`` characters before it (since the last match); it counts from 0.5.
    ``sign`` is a text that every match holds; texts without it are not searched."""

    name: str
    pattern: str
    score: float
    context: str = ""
    boost: float = 0.0
    sign: str = ""


#: Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """IBANs, whole or in groups of four, that end where their country's do, so that words in
    capitals after them stay outside. Those of other countries may have any length."""
    def ending(length: int) -> str:
        fours, rest = divmod(length - 4, 4)
        return f"[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{fours}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else "")

    known = [f"(?:{names.replace(' ', '|')}){ending(length)}" for length, names in IBAN_COUNTRIES.items()]
    other = f"(?!{'|'.join(IBAN_COUNTRIES.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


# A match may start where a run of its first characters starts, or where the last match
# ended. Possessive quantifiers keep long runs linear.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, sign="@"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, r"\b(ip|address|host|server)\b", 0.3, "."),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", 0.8, r"\b(card|visa|credit|payment)\b", 0.1),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, r"\b(phone|call|tel|mobile|fax)\b", 0.2, "+"),
    Kind("iban", _iban_pattern(), 0.9),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, r"\b(ssn|social security|national id|tax id)\b", 0.5, "-"),
)

SPANS = "array<struct<kind:string,start:int,end:int,value:string,score:double>>"

#: Characters before a match in which context words count.
WINDOW = 40


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod_97(iban: Column) -> Column:
    """Remainder of an IBAN's number, taken digit by digit: A to Z count as 10 to 35."""
    plain = F.replace(iban, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))

    def step(rest, sign):
        return F.when(sign >= "A", (rest * 100 + F.ascii(sign) - 55) % 97).otherwise((rest * 10 + F.ascii(sign) - 48) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, sign: F.when(sign == "", rest).otherwise(step(rest, sign)))


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":  # four parts up to 255, leading zeros allowed
        return F.rlike(value, F.lit(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"))
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "iban":
        return _mod_97(value) == 1
    return F.lit(True)


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed matches of one kind."""

    def scored(m: Column) -> Column:
        near = F.rlike(F.lower(m["before"]), F.lit(kind.context)) if kind.context else F.lit(False)
        return F.struct(F.lit(kind.name).alias("kind"), m["start"], m["end"], m["value"],
                        (F.lit(kind.score) + F.when(near, kind.boost).otherwise(0.0)).alias("score"))

    found = F.filter(F.transform(matches(text, kind.pattern, WINDOW), scored),
                     lambda s: (s["score"] >= 0.5) & _confirmed(kind.name, s["value"]))
    return F.when(text.contains(kind.sign), found).otherwise(F.array().cast(SPANS))


def find_personal_data(texts: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``texts`` with ``spans``: all personal data found, by kind in the order of ``kinds`` and
    then by place. ``start`` and ``end`` count code points from 0, the end excluded. Matches of
    one kind never overlap; those of different kinds may. A null text has no spans. An input
    column named ``spans`` is replaced."""
    plain = F.coalesce(F.col(text), F.lit(""))
    return texts.withColumn("spans", F.concat(*[_spans(plain, kind) for kind in kinds]))


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """Replace the data in ``spans`` by the name of its kind, as in ``<email>``, and drop the
    spans. Overlapping spans are replaced together, under the name of the first. A null text
    stays null."""
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(done: Column, s: Column) -> Column:
        gap = F.concat(done["text"], F.substring(F.col(text), done["at"] + 1, s["start"] - done["at"]), F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], gap).otherwise(done["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    cleaned = F.aggregate(ordered, start, step, lambda done: F.concat(done["text"], F.substring(F.col(text), done["at"] + 1, F.length(text))))
    return found.withColumn(text, F.when(F.size("spans") > 0, cleaned).otherwise(F.col(text))).drop("spans")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of e-mail addresses, IP addresses, card and phone numbers, a
    digest of their places, and the places of everything found as ``kind:start:end``."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    common = ("email", "ip", "card", "phone")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(k).eqNullSafe)).cast("long").alias(f"n_{k}") for k in common]
    return found.select("doc_id", *counts, F.sha2(_listed(F.filter("spans", lambda s: s["kind"].isin(*common))).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
