"""Date-time text to UTC, independent of the session time zone.

Arrival and delivery times arrive as text in several ISO-like forms::

    2013-04-05 07:12:00 +02:00   local wall time with offset
    2013-04-05T05:12:00Z         UTC
    2013-04-05T07:12:00+02:00    local wall time with offset
    2013-04-05 05:12:00          no offset: already UTC

One regular expression checks the shape; the fields sit at fixed positions
and are cut out with ``substring``; ``try_make_timestamp_ntz`` rejects
impossible calendar values (2014-02-30, hour 25) whatever the ANSI setting;
the wall time is shifted by the offset with NTZ arithmetic. No step consults
the session time zone, so daylight-saving gaps and repeated hours cannot
move a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or space, time with optional fraction, optional offset ('Z' or
# +HH:MM / -HH:MM, optionally after one blank). Checked after trimming blanks.
DATETIME_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{1,6})?"
                    r" ?(Z|[+-][0-9]{2}:[0-9]{2})?$")
_FRACTION = r"^.{19}(\.[0-9]{1,6})"
_OFFSET = r"[+-][0-9]{2}:[0-9]{2}$"


def _wall_and_offset(text: Column) -> tuple[Column, Column, Column]:
    """(shape ok, wall time or null, offset minutes) of a date-time text."""
    t = F.trim(text)
    shaped = t.rlike(DATETIME_PATTERN)

    def num(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).try_cast("int")

    fraction = F.when(F.substring(t, 20, 1) == ".", F.regexp_extract(t, _FRACTION, 1)).otherwise(F.lit(""))
    seconds = F.concat(F.substring(t, 18, 2), fraction).try_cast("decimal(8,6)")
    wall = F.try_make_timestamp_ntz(num(1, 4), num(6, 2), num(9, 2), num(12, 2), num(15, 2), seconds)
    tail = F.substring(t, -6, 6)
    has_offset = tail.rlike(_OFFSET)
    off_h = F.substring(tail, 2, 2).try_cast("int")
    off_m = F.substring(tail, 5, 2).try_cast("int")
    sign = F.when(F.substring(tail, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = F.when(has_offset, sign * (off_h * 60 + off_m)).otherwise(F.lit(0))
    offset_ok = ~has_offset | ((off_h < 24) & (off_m < 60))
    return shaped & offset_ok, wall, minutes


def datetime_text_valid(text: Column) -> Column:
    """True when non-null ``text`` is a valid date-time in a supported form; null for null text."""
    ok, wall, _ = _wall_and_offset(text)
    return F.when(text.isNotNull(), F.coalesce(ok & wall.isNotNull(), F.lit(False)))


def parse_utc(text: Column) -> Column:
    """UTC wall time of ``text`` as ``TIMESTAMP_NTZ``; null for malformed or null text."""
    ok, wall, minutes = _wall_and_offset(text)
    return F.when(ok, F.timestamp_add("MINUTE", -minutes, wall))


def utc_wall_time(text: Column, what: str = "date-time") -> Column:
    """UTC wall time of ``text`` as ``TIMESTAMP_NTZ``; malformed non-null text fails the job.

    The error is raised inside the expression, so it fires for every row the
    column is computed for, independent of ANSI mode.
    """
    failure = F.raise_error(F.concat(F.lit(f"malformed {what} text: '"), text, F.lit("'")))
    return F.coalesce(parse_utc(text), F.when(text.isNotNull(), failure).cast("timestamp_ntz"))


def ntz(value: str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal such as ``ntz('2014-01-01 00:00:00')``."""
    return F.lit(value).cast("timestamp_ntz")


def in_period(ts: Column, start: str, end: str) -> Column:
    """Half-open range test ``start <= ts < end`` on a ``TIMESTAMP_NTZ`` column; null drops out."""
    return (ts >= ntz(start)) & (ts < ntz(end))


def epoch_micros_ntz(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to an NTZ wall time (read as UTC)."""
    return F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"), ts)


def hours_between(instant: Column, utc_wall: Column) -> Column:
    """Hours from a UTC wall time (NTZ) to an instant (``TIMESTAMP``), as a double."""
    return (F.unix_micros(instant) - epoch_micros_ntz(utc_wall)) / F.lit(3.6e9)


def shift_years(date: Column, years: int | Column) -> Column:
    """Move a date by whole calendar years; 29 February becomes 28 February."""
    if isinstance(years, int):
        years = F.lit(years)
    return F.add_months(date, years * 12)


# DuckDB SQL for the UTC wall time of ``date_arrival`` text, used by the
# reference queries that test the jobs (offset applied; no offset means UTC).
ARRIVAL_UTC_SQL = (
    "(CASE WHEN regexp_matches(date_arrival, '(Z|[+-][0-9][0-9]:[0-9][0-9])$') "
    "THEN CAST(CAST(regexp_replace(date_arrival, ' ([+-][0-9][0-9]:[0-9][0-9])$', '\\1') AS TIMESTAMPTZ) "
    "AT TIME ZONE 'UTC' AS TIMESTAMP) ELSE CAST(date_arrival AS TIMESTAMP) END)")
