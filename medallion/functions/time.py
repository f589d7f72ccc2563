"""Time helpers that give the same answer whatever the session time zone is.

All lakehouse dates are UTC dates. They are computed from epoch microseconds
rather than through the session time zone, and literals are built from epoch
microseconds too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# ISO-8601 date and time, with T or a space between them, optional seconds and
# fraction, and an optional Z or numeric offset.
ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)?$"
)
ZONE_SUFFIX_PATTERN = r"([Zz]|[+-]\d{2}(:?\d{2})?)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: dt.date | str) -> dt.date:
    """A run date given as a date or as ISO text (YYYY-MM-DD); anything else is an error."""
    if isinstance(value, dt.datetime):
        raise TypeError(f"a run date is a calendar date, not a time: {value!r}")
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_midnight(day: Column | str | dt.date) -> Column:
    """Timestamp of 00:00:00 UTC on a date: a date, ISO date text, a date column or its name."""
    if isinstance(day, Column):
        d = day
    elif isinstance(day, str) and not _is_iso_date(day):
        d = F.col(day)
    else:
        d = F.lit(as_date(day))
    return F.timestamp_micros(F.unix_date(d).cast("bigint") * F.lit(MICROS_PER_DAY))


def _is_iso_date(text: str) -> bool:
    try:
        dt.date.fromisoformat(text)
    except ValueError:
        return False
    return True


def to_utc(moment: dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime; a naive one is read as UTC."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


def epoch_micros(moment: dt.datetime) -> int:
    delta = to_utc(moment) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def timestamp_literal(moment: dt.datetime) -> Column:
    """A timestamp literal for an instant; a naive datetime is read as UTC."""
    return F.timestamp_micros(F.lit(epoch_micros(moment)))


def date_minus_days(day: dt.date | str, days: int) -> Column:
    """Timestamp of ``day`` 00:00:00 UTC minus ``days`` days."""
    day = as_date(day)
    return F.timestamp_micros(
        F.lit((day - dt.date(1970, 1, 1)).days * MICROS_PER_DAY - days * MICROS_PER_DAY)
    )


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parses ISO-8601 text to a timestamp; text without a zone is UTC.

    Offsets are converted to UTC and fractions are kept to the microsecond.
    Anything that is not a date with a time of day gives null.
    """
    t = _col(text)
    zoned = F.when(t.rlike(ZONE_SUFFIX_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))
