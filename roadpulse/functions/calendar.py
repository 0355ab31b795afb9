"""Reading-time parsing and calendar features, all in UTC.

Every function returns a Column built from Spark's own expressions, so the
work stays inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of a reading time, after outer blanks are removed:
# 'YYYY-MM-DD HH:MM:SS' (UTC), or ISO-8601 with a 'T', an optional fraction
# and an optional 'Z' or +HH:MM / -HH:MM offset.
_PLAIN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_reading_time(text: Column | str) -> Column:
    """Text to a UTC timestamp; anything else, impossible dates included, to null.

    Text without a zone is read as UTC by appending 'Z', so the result does not
    depend on the session time zone. ``try_cast`` rejects impossible dates
    such as month 13 or 30 February instead of failing the job. Most texts have
    the plain shape as they are, so that is tried before anything else.
    """
    plain = F.concat(_col(text), F.lit("Z")).try_cast("timestamp")
    t = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    zoned = F.when(t.rlike(_HAS_ZONE), t).otherwise(F.concat(t, F.lit("Z")))
    shaped = t.rlike(_PLAIN) | t.rlike(_ISO)
    return F.when(_col(text).rlike(_PLAIN), plain).when(shaped, zoned.try_cast("timestamp"))


def weekend_flag(ts: Column | str) -> Column:
    """1 on Saturday or Sunday, else 0; a null time also gives 0."""
    return F.when(F.dayofweek(_col(ts)).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """Partition keys and model features derived from one timestamp (session zone UTC)."""
    c = _col(ts)
    return {
        "year": F.year(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "hour": F.hour(c),
        "is_weekend": weekend_flag(c),
    }


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The calendar date of three integer parts; null if any is null or the date is impossible."""
    return F.try_make_timestamp(_col(year), _col(month), _col(day), F.lit(0), F.lit(0), F.lit(0)).cast("date")


def hour_timestamp(year: Column | str, month: Column | str, day: Column | str, hour: Column | str) -> Column:
    """The UTC time year-month-day hour:00:00; null when a part is null or out of range."""
    return F.try_make_timestamp(_col(year), _col(month), _col(day), _col(hour), F.lit(0), F.lit(0), F.lit("UTC"))
