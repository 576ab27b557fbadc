"""UTC timestamp expressions. All are epoch-based and independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    left,
    length,
    lit,
    pmod,
    right,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)
_OFFSET_LENGTH = len("+00:00")


def parse_time(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Returns null if invalid."""
    offset = right(text, lit(_OFFSET_LENGTH))
    sign = when(offset.startswith("+"), 1).when(offset.startswith("-"), -1)
    hours = offset.substr(2, 2).try_cast("int")
    minutes = offset.substr(5, 2).try_cast("int")
    offset_seconds = coalesce(
        sign * (hours * SECONDS_PER_HOUR + minutes * SECONDS_PER_MINUTE), lit(0)
    ).cast("long")

    zone_length = (
        when(text.endswith("Z"), 1).when(sign.isNotNull(), _OFFSET_LENGTH).otherwise(0)
    )
    local_as_utc = concat(left(text, length(text) - zone_length), lit("Z"))
    micros = (
        unix_micros(local_as_utc.try_cast("timestamp_ltz"))
        - offset_seconds * MICROS_PER_SECOND
    )
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), timestamp_micros(micros))


def period_index(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, from the epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        period_index(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def hour_of_day(timestamp: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_index(timestamp, SECONDS_PER_HOUR), lit(24)).cast("int")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    day = utc_date(timestamp)
    return date_sub(day, weekday(day))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
