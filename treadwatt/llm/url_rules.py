"""Allow and block pages by rules on hosts and paths.

A host is written backwards, label by label, so everything below a rule's host lies in one
interval of the sorted hosts. One sweep over pages and rules in that order keeps a stack of
the rules whose intervals are open; each page looks only at those."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages looked at to choose where the sorted order is cut into tasks. Affects balance only.
SAMPLE = 2_000
#: Most cuts of the sorted order.
CUTS = 400
#: Pages between two cuts, on average, beyond which they are dealt to several tasks.
PAGES_AT_ONCE = 1_000_000


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str = "/"


RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def _backwards(host: Column) -> Column:
    """``www.example.net`` as ``net.example.www.``; an empty host stays empty."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _sweep(default: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, stack = None, []
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                if row.part != part:
                    part, stack = row.part, []
                while stack and not row.key.startswith(stack[-1][0]):
                    stack.pop()
                if row.verdict is not None:  # a rule opens its interval, or joins the one open for its host
                    if not stack or stack[-1][0] != row.key:
                        stack.append((row.key, row.host, {}))
                    paths = stack[-1][2]
                    paths[row.path] = max(row.verdict, paths.get(row.path, ""))
                    continue
                best = max(((len(host) + n, len(host), host + row.path[:n], paths[row.path[:n]])
                            for _, host, paths in stack for n in {len(p) for p in paths}
                            if n <= len(row.path) and row.path[:n] in paths), default=(0, 0, None, default))
                found.append((row.page_id, row.host, row.path, *best[2:]))
            yield pd.DataFrame(found, columns=["page_id", "host", "path", "rule", "verdict"])

    return run


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict on every page of ``pages`` (``page_id``, ``url``) by ``rules`` (``verdict``,
    ``host``, ``path``).

    A rule fits its host and all hosts below it, where the page's path starts with the rule's.
    Of several the longest (host and path together) decides, then the one with the longer host;
    between equal rules ``block`` wins over ``allow``. Returns ``page_id``, ``host``, ``path``,
    ``rule`` and ``verdict``; without a rule, null and ``default``. A url that is null or has no
    ``://`` has an empty host and path. Rules with a null in any column are ignored.

    The sorted order is cut between pages of one host too, so a host with most of the pages is
    spread over many tasks; each rule goes to every part that its interval touches. In a large table
    the pages of a part are dealt out again, and each share gets the part's rules."""
    url, pattern = F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)"
    small = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # Ids travel as text, since pandas turns numbers next to a null into floats.
    placed = (pages.select(F.col("page_id").cast("string"), small.alias("host"), F.regexp_extract(url, pattern, 2).alias("path"))
              .withColumn("key", _backwards(F.col("host"))).withColumn("_salt", F.xxhash64("page_id", "path")))
    order = F.concat("key", F.lit("\x00"), F.hex("_salt"))
    total = pages.count()
    every, shares = max(1, total // SAMPLE), total // (CUTS * PAGES_AT_ONCE) + 1
    # About SAMPLE short strings; a page_id that repeats very often still gives one.
    seen = placed.filter(F.pmod("_salt", F.lit(every)) == 0).select(order.alias("at")).distinct().sort("at").limit(4 * SAMPLE).toPandas()["at"]
    cuts = F.array(*map(F.lit, seen[::max(1, len(seen) // CUTS)])).cast("array<string>")

    def part(at: Column) -> Column:
        return F.size(F.filter(cuts, lambda cut: cut <= at))

    by_host = rules.dropna(subset=["verdict", "host", "path"]).withColumn("key", _backwards(F.lower("host")))
    first, last = part(F.col("key")), part(F.concat("key", F.lit("\U0010ffff")))
    spread = by_host.select(F.explode(F.sequence(first * F.lit(shares), last * F.lit(shares) + F.lit(shares - 1))).alias("part"),
                            "key", F.lit(None).cast("string").alias("page_id"), F.lower("host").alias("host"), "path", "verdict")
    share = F.pmod("_salt", F.lit(shares)).cast("int")
    rows = placed.select((part(order) * F.lit(shares) + share).alias("part"), "key", "page_id", "host", "path", F.lit(None).cast("string").alias("verdict"))
    return (spread.unionByName(rows).repartition("part").sortWithinPartitions("part", "key", F.col("verdict").isNull())
            .mapInPandas(_sweep(default), "page_id string, host string, path string, rule string, verdict string")
            .withColumn("page_id", F.col("page_id").cast("long")))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the ``pages`` table by :data:`RULES`."""
    rules = spark.createDataFrame([(r.verdict, r.host, r.path) for r in RULES], "verdict string, host string, path string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)
