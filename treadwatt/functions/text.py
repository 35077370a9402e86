"""Text and time helpers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A UUID in 8-4-4-4-12 hexadecimal form, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"

# An ISO-8601 instant with a zone (Z, +hh:mm or +hhmm); seconds and fraction are optional.
ZONED_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})$"
)

# Epoch seconds: an integer, or a decimal or exponent number.
EPOCH_INT_PATTERN = r"^-?[0-9]+$"
EPOCH_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Control characters and space, which is what a JVM trim() strips from both ends.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def jvm_trim(c: Column) -> Column:
    """Strip every character up to U+0020 from both ends; Spark's ``trim`` strips only spaces."""
    return F.regexp_replace(c, _EDGE_CONTROL, "")


def is_blank(c: Column) -> Column:
    """True when the text is empty or holds only control characters and spaces."""
    return c.rlike(r"^[\x00-\x20]*$")


def is_whitespace_only(c: Column) -> Column:
    """True for text of Unicode white space only, no-break spaces excepted; also if empty."""
    return c.rlike(r"^[\s\x1c-\x1f\p{Z}&&[^\u00a0\u2007\u202f]]*\z")


DAY_MICROS = 86_400_000_000


def _utc_day_start_micros(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(DAY_MICROS))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone (integer
    arithmetic on epoch microseconds)."""
    return F.date_from_unix_date((_utc_day_start_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def utc_midnight(ts: Column) -> Column:
    """UTC midnight of the day of an instant."""
    return F.timestamp_micros(_utc_day_start_micros(ts))


def local_date(ts: Column, tz: str) -> Column:
    """Calendar date of an instant in time zone ``tz`` (the session runs in UTC)."""
    if tz.upper() == "UTC":
        return utc_date(ts)
    return F.to_date(F.from_utc_timestamp(ts, tz))
