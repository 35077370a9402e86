"""Column expressions over arrays that Spark has no function for."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` reads it.
    Inside a lambda Spark would otherwise compute it again for every element."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array under an associative ``combine``, such as a sum or maximum.
    Each pass combines what lies twice as far apart, so n elements take about log2(n) passes
    instead of the n copies that appending to an array would take."""

    def one_pass(totals: Column, step: Column) -> Column:
        return F.transform(totals, lambda x, i: F.when(i < step, x).otherwise(combine(F.get(totals, i - step), x)))

    steps = F.array(*[F.lit(1 << k) for k in range(31)])
    return let(values, lambda v: F.aggregate(F.filter(steps, lambda step: step < F.size(v)), v, one_pass))


def matches(text: Column, pattern: str, window: int) -> Column:
    """All matches of a regular expression without capturing groups, as structs of ``value``,
    ``start`` and ``end`` (code points from 0, the end excluded), and up to ``window``
    characters ``before`` and ``after`` that belong to no other match.

    A match starts where the texts between the matches and the matches before it end, so the
    text is searched twice and never cut character by character."""

    def located(found: Column, between: Column) -> Column:
        length = F.transform(found, lambda m, i: F.length(between[i]) + F.when(i > 0, F.length(F.get(found, i - 1))).otherwise(0))
        return let(running(length, lambda a, b: a + b), lambda starts: F.transform(found, lambda value, i: F.struct(
            value.alias("value"), starts[i].alias("start"), (starts[i] + F.length(value)).alias("end"),
            F.right(between[i], F.lit(window)).alias("before"), F.left(between[i + 1], F.lit(window)).alias("after"))))

    none = F.array().cast("array<struct<value:string,start:int,end:int,before:string,after:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, let(F.split(text, pattern, -1), lambda between: located(found, between))).otherwise(none))
