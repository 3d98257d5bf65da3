"""Post-time parsing and UTC calendar parts.

Post records carry their time as text. Only ISO-8601 instants with a `Z` or a
`±hh:mm` offset are accepted; anything else (local formats such as
`05.03.2024 07:00`, empty text) becomes NULL instead of failing the job.

Calendar parts are derived from the epoch value, so they are UTC whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant with fractional seconds optional and a Z or ±hh:mm offset.
ISO_INSTANT_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_post_time(text: Column | str) -> Column:
    """ISO-8601 text with an offset -> TIMESTAMP; other text -> NULL."""
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_REGEX), t.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """Hour 0-23 of an instant in UTC."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name ('Wednesday') of an instant in UTC."""
    return F.date_format(utc_date(ts), "EEEE")


def weekday_number(ts: Column | str) -> Column:
    """Weekday of an instant in UTC, Monday = 0 ... Sunday = 6."""
    return F.weekday(utc_date(ts))


def month_name(ts: Column | str) -> Column:
    """Full English month name ('March') of an instant in UTC."""
    return F.date_format(utc_date(ts), "MMMM")
