"""Time expressions that give the same answer whatever the session time zone is.

Event times in the log are ISO-8601 text. A text with ``Z`` or a numeric offset names its
own instant; a text without a zone is read as UTC. Calendar fields (day, hour, week,
month) are always UTC and are computed from epoch arithmetic, so a job started in a
session with another time zone still reports UTC days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full date and a clock time, and the zone after it: Z, or +hh, +hhmm, +hh:mm.
_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?"
_ZONE = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"

_MICROS_PER_DAY = 86_400_000_000


def parse_instant(text: Column) -> Column:
    """ISO-8601 date-time -> timestamp; zone honoured, no zone means UTC, anything else NULL."""
    zoned = F.try_to_timestamp(text)
    wall_clock = text.try_cast("timestamp_ntz")
    as_utc = F.try_to_timestamp(
        F.concat(F.date_format(wall_clock, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z"))
    )
    return F.when(text.rlike(_DATE_TIME + _ZONE + r"\z"), zoned).when(text.rlike(_DATE_TIME + r"\z"), as_utc)


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds, floored (a time before 1970 floors towards the past)."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def quarter_hour_start(ts: Column) -> Column:
    """The instant floored to a UTC quarter hour."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(900_000_000)) * 900)


def utc_iso_week_monday(ts: Column) -> Column:
    """The Monday that starts the UTC ISO week of an instant."""
    day = utc_date(ts)
    # dayofweek: Sunday=1 ... Saturday=7; days since Monday = (dayofweek + 5) % 7
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)).cast("int"))


def utc_month_start(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")
