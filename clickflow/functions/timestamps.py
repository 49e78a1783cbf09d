"""Timestamp parsing and calendar columns.

Raw events carry ISO 8601 text such as ``2026-01-30T23:30:00.123Z`` or
``2026-01-30T23:30:00-05:00``. Parsing checks the exact shape first (a
regular expression), then lets Spark's strict resolver read it with an
optional 1-6 digit fraction and reject impossible dates, so nothing ever
fails on bad input.

Calendar parts are computed from epoch microseconds, not with the session time
zone, so results are in UTC whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd'T'HH:mm:ss, optional 1-6 digit fraction, then Z or +hh:mm / -hh:mm.
ISO_SHAPE = (
    r"^(?!0000)\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    r"(Z|[+-]\d{2}:\d{2})$"
)
_ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000


def parse_iso_timestamp(text: Column) -> Column:
    """ISO 8601 text → TIMESTAMP (an instant, offset applied); NULL when invalid."""
    return F.when(text.rlike(ISO_SHAPE), F.try_to_timestamp(text, F.lit(_ISO_PATTERN)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_US_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(_US_PER_DAY)) / F.lit(_US_PER_HOUR)).cast("int")


def date_text(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def weekday_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")


def utc_calendar_strings(ts: Column) -> dict[str, Column]:
    """Zero-padded year, month, day, hour, English weekday and ISO date in UTC."""
    d = utc_date(ts)
    iso = date_text(d)
    return {
        "year": F.substring(iso, 1, 4),
        "month": F.substring(iso, 6, 2),
        "day": F.substring(iso, 9, 2),
        "hour": F.lpad(utc_hour(ts).cast("string"), 2, "0"),
        "day_of_week": weekday_name(d),
        "date": iso,
    }


def utc_calendar_ints(ts: Column) -> dict[str, Column]:
    """Integer year, month, day, hour and the English weekday in UTC."""
    d = utc_date(ts)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "hour": utc_hour(ts),
        "day_of_week": weekday_name(d),
    }


def wall_clock_calendar_strings(text: Column, ts: Column) -> dict[str, Column]:
    """Calendar columns from the date and time as written, ignoring the offset.

    NULL wherever the parsed instant ``ts`` is NULL.
    """
    ok = ts.isNotNull()
    iso = F.substring(text, 1, 10)
    d = F.to_date(iso, "yyyy-MM-dd")
    return {
        "year": F.when(ok, F.substring(text, 1, 4)),
        "month": F.when(ok, F.substring(text, 6, 2)),
        "day": F.when(ok, F.substring(text, 9, 2)),
        "hour": F.when(ok, F.substring(text, 12, 2)),
        "day_of_week": F.when(ok, weekday_name(d)),
        "date": F.when(ok, iso),
    }


def iso_utc_text(ts: Column) -> Column:
    """Instant → ``yyyy-MM-ddTHH:mm:ss.SSSSSSZ`` in UTC, independent of the session zone."""
    d = date_text(utc_date(ts))
    us_of_day = F.pmod(F.unix_micros(ts), F.lit(_US_PER_DAY))
    h = F.floor(us_of_day / F.lit(_US_PER_HOUR))
    m = F.floor(F.pmod(us_of_day, F.lit(_US_PER_HOUR)) / F.lit(60_000_000))
    s = F.floor(F.pmod(us_of_day, F.lit(60_000_000)) / F.lit(1_000_000))
    frac = F.pmod(us_of_day, F.lit(1_000_000))
    return F.format_string("%sT%02d:%02d:%02d.%06dZ", d, h.cast("int"), m.cast("int"),
                           s.cast("int"), frac.cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond fraction, as double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
