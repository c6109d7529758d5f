"""Time helpers that do not depend on the session time zone.

All days and hours in this warehouse are UTC calendar days and hours.  Spark's
``to_date`` and ``hour`` follow ``spark.sql.session.timeZone``, so these helpers
work from epoch arithmetic instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of the UTC day, 0-23."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


#: Seconds of the years 1 to 9999, which timestamps can hold.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799


def from_millis(ms: Column) -> Column:
    """Timestamp of epoch milliseconds; null outside the years 1 to 9999, as for a time in finer units."""
    return F.when(ms.between(_FIRST_SECOND * 1000, _LAST_SECOND * 1000 + 999), F.timestamp_millis(ms))


def from_seconds(s: Column) -> Column:
    """Timestamp of epoch seconds; null outside the years 1 to 9999, as for a time in finer units."""
    return F.when(s.between(_FIRST_SECOND, _LAST_SECOND), F.timestamp_seconds(s))


def parse_utc_datetime(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text as a UTC instant; null when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX"))


def yyyymmdd_to_date(day) -> Column:
    """A report date given as 20250610, '20250610' or '2025-06-10'."""
    text = str(day).replace("-", "")
    return F.to_date(F.lit(text), "yyyyMMdd")


def seconds_of(duration) -> int:
    """Window and timeout lengths given as seconds or as '5 seconds', '2 hours', '1 day'."""
    if isinstance(duration, (int, float)):
        return int(duration)
    amount, unit = str(duration).split()
    unit = unit.lower().rstrip("s")
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(float(amount) * factor)


def duration_text(duration) -> str:
    return f"{seconds_of(duration)} seconds"


def tumbling(ts: Column, size) -> Column:
    """Epoch-aligned, half-open tumbling window [start, end) holding ts."""
    return F.window(ts, duration_text(size))
