"""UTC date and time arithmetic, independent of the session time zone and the system clock."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

TimestampLike = datetime | Column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# ISO-8601 formats accepted from feeds, in order of increasing precision.
_DATE = r"^\d{4}-\d\d-\d\d"
_MINUTE = _DATE + r"[T ]\d\d:\d\d"
_SECOND = _MINUTE + r":\d\d(\.\d+)?"
_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"
_END = r"\z"


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        moment.replace(tzinfo=timezone.utc)
        if moment.tzinfo is None
        else moment.astimezone(timezone.utc)
    )


def as_timestamp_column(moment: TimestampLike) -> Column:
    """Convert a datetime to a UTC timestamp literal, or return a column unchanged."""
    return F.lit(as_utc(moment)) if isinstance(moment, datetime) else moment


def parse_time(text: Column) -> Column:
    """Parse ISO-8601 text as a timestamp, assuming UTC if it has no offset. Return null for any other text.

    A plain cast would also accept ``2024`` or ``10:30``, and would use the current date for the latter.
    """
    normalized = (
        F.when(text.rlike(_SECOND + _ZONE + _END), text)
        .when(text.rlike(_SECOND + _END), F.concat(text, F.lit("Z")))
        .when(
            text.rlike(_MINUTE + _ZONE + _END), F.regexp_replace(text, _MINUTE, "$0:00")
        )
        .when(text.rlike(_MINUTE + _END), F.concat(text, F.lit(":00Z")))
        .when(text.rlike(_DATE + _END), F.concat(text, F.lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")


def _epoch_day(moment: TimestampLike) -> Column:
    return F.floor(F.unix_seconds(as_timestamp_column(moment)) / SECONDS_PER_DAY).cast(
        "int"
    )


def utc_date(moment: TimestampLike) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(_epoch_day(moment))


def utc_hour(moment: TimestampLike) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(as_timestamp_column(moment)) / SECONDS_PER_HOUR)
        * SECONDS_PER_HOUR
    )


def days_between(start: TimestampLike, end: TimestampLike) -> Column:
    """Count UTC calendar days from ``start`` to ``end``. The result is negative if ``start`` is on a later date."""
    return _epoch_day(end) - _epoch_day(start)
