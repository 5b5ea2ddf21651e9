"""Time arithmetic and formatting on ``timestamp_ntz`` columns.

``date_format``, ``date_trunc`` and ``timestamp_diff`` first convert their argument to the session time zone, which
shifts any value inside that zone's daylight-saving gap. These helpers avoid calling them on timestamps.
"""

from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# IANA names that Spark resolves although the JVM does not list them.
UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def interval_literal(value: timedelta) -> Column:
    """Build a day-time interval literal."""
    return F.expr(f"INTERVAL {value // timedelta(microseconds=1)} MICROSECONDS")


def shift_days(time: Column | str, days: Column | int) -> Column:
    """Add ``days`` to ``time``, preserving the time of day. Return null on overflow."""
    return F.try_add(
        time, F.try_multiply(interval_literal(timedelta(days=1)), F.lit(days))
    )


def to_date(time: Column | str) -> Column:
    return _to_column(time).cast("date")


def day_start(time: Column | str) -> Column:
    """Truncate ``time`` to the start of the day."""
    return to_date(time).cast("timestamp_ntz")


def hour_start(time: Column | str) -> Column:
    return F.timestamp_add("HOUR", F.hour(time), day_start(time))


def week_start(time: Column | str) -> Column:
    """Return the date of the Monday in the week containing ``time``."""
    return F.trunc(to_date(time), "week")


def month_start(time: Column | str) -> Column:
    return F.trunc(to_date(time), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return F.floor((_to_column(end) - _to_column(start)).cast("decimal(18,6)")).cast(
        "long"
    )


def time_slot(time: Column | str, width: timedelta) -> Column:
    """Return the index of the time bucket of size ``width`` that contains ``time``, or 0 for null.

    The result is never null, so using it as a join key adds no null filter for Spark to push down and evaluate per row.
    """
    return F.zeroifnull(
        F.call_function(
            "div",
            _to_column(time) - timestamp_literal(datetime.min),
            interval_literal(width),
        )
    )


@cache
def _zone_literals() -> str:
    java = SparkSession.active()._jvm.java
    jvm_zones = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    names = {name for name in jvm_zones if not name.startswith("SystemV/")}.union(
        UNLISTED_ZONES
    )
    return ", ".join(f"'{name}'" for name in sorted(names))


def valid_zone_or_null(column: str) -> Column:
    """Return the column's value if it is an IANA zone name, else null. An unknown zone would fail the Spark job."""
    return F.expr(f"CASE WHEN `{column}` IN ({_zone_literals()}) THEN `{column}` END")


def to_local(utc_time: Column | str, zone: Column | str) -> Column:
    """Convert ``utc_time`` to local time in ``zone``, which must be validated with ``valid_zone_or_null``."""
    return F.convert_timezone(F.lit("UTC"), _to_column(zone), utc_time)


def is_before_in_any_zone(utc_time: Column | str, local_time: Column | str) -> Column:
    """Check whether ``utc_time`` precedes ``local_time`` by more than a day, which exceeds any UTC offset."""
    return _to_column(utc_time) < _to_column(local_time) - interval_literal(
        timedelta(days=1)
    )


def is_locally_before(
    utc_time: Column | str, zone: Column | str, local_time: Column | str
) -> Column:
    """Check whether ``utc_time`` precedes ``local_time`` in ``zone``, which must be valid and non-null.

    Time zone conversion is expensive, so it runs only when the timestamps are within a day of each other.
    """
    exact_comparison = to_local(utc_time, zone) < _to_column(local_time)
    return is_before_in_any_zone(utc_time, local_time) | (
        ~is_before_in_any_zone(local_time, utc_time) & exact_comparison
    )


def year_first_time(time: Column | str) -> Column:
    """Format ``time`` as ``2024-03-05 15:07:09``, truncating fractional seconds."""
    return F.substring_index(_to_column(time).cast("string"), ".", 1)


def day_first_date(time: Column | str) -> Column:
    """Format ``time`` as ``dd/MM/yyyy``, e.g. ``05/03/2024``."""
    return F.date_format(to_date(time), "dd/MM/yyyy")


def day_first_time(time: Column | str) -> Column:
    """Format ``time`` as ``05/03/2024 03:07``, using a 12-hour clock without AM or PM."""
    hours, minutes = (
        F.lpad(part.cast("string"), 2, "0")
        for part in ((F.hour(time) + 11) % 12 + 1, F.minute(time))
    )
    return F.concat(day_first_date(time), F.lit(" "), hours, F.lit(":"), minutes)
