"""Strict date and timestamp parsing, and calendar arithmetic.

Results are independent of the session time zone: UTC dates and hours derive from epoch seconds.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

SETTLEMENT_TIMEZONE = "Europe/London"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DATETIME_PATTERN = _DATE_PATTERN + r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    # The cast rejects invalid dates, but the regex is needed to reject padded or incomplete input.
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a date in the exact format ``2025-01-28``, or return null."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_feed_time(text: Column) -> Column:
    """Parse a timestamp in the exact format ``2025-01-28T09:05:00Z``, or return null."""
    return _cast_if_matches(text, _DATETIME_PATTERN + "Z", "timestamp_ltz")


def is_feed_time(text: Column) -> Column:
    """Check whether ``parse_feed_time`` would succeed, at half the cost. Never returns null."""
    return _cast_if_matches(text, _DATETIME_PATTERN + "Z", "date").isNotNull()


def parse_weather_time(text: Column) -> Column:
    """The instant written exactly like ``2025-01-28T09:00:00+00:00``, or null."""
    return _cast_if_matches(text, _DATETIME_PATTERN + r"\+00:00", "timestamp_ltz")


def parse_zoned_timestamp(text: Column) -> Column:
    """Parse a whole-second timestamp ending in ``Z``, ``+hh:mm`` or ``-hh:mm``, or return null."""
    return _cast_if_matches(
        text, _DATETIME_PATTERN + r"(Z|[+-]\d\d:\d\d)", "timestamp_ltz"
    )


def format_feed_time(instant: Column) -> Column:
    """Format a timestamp as in the generation feed: UTC, second precision, ``Z`` suffix."""
    seconds = F.pmod(F.unix_seconds(instant), DAY)
    hms = [F.floor(seconds / HOUR), F.floor(seconds % HOUR / MINUTE), seconds % MINUTE]
    return F.concat(
        utc_date(instant).cast("string"), F.format_string("T%02d:%02d:%02dZ", *hms)
    )


def epoch_period_index(instant: Column | str, period_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-length period, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / period_seconds)


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(epoch_period_index(instant, HOUR) * HOUR)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_period_index(instant, DAY).cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return F.trunc(utc_date(instant), "month")


def midnight_epoch(day: Column | str) -> Column:
    """Return the start of a UTC day in epoch seconds."""
    return F.unix_date(day).cast("long") * DAY


def utc_midnight(day: Column | str) -> Column:
    """Return the start of a UTC day as a timestamp."""
    return F.timestamp_seconds(midnight_epoch(day))


def add_seconds(instant: Column | str, seconds: Column | int) -> Column:
    """Truncate a timestamp to the second and add elapsed seconds, ignoring local clock changes."""
    return F.timestamp_seconds(F.unix_seconds(instant) + seconds)


def settlement_day(instant: Column | str) -> Column:
    """Return the UK local date of a timestamp. During BST, the day starts at 23:00 UTC."""
    return utc_date(F.from_utc_timestamp(instant, SETTLEMENT_TIMEZONE))


def settlement_period(instant: Column | str) -> Column:
    """Return the half-hour settlement period: 1 to 48, or up to 46 or 50 on DST transition days."""
    day_start = F.to_utc_timestamp(
        utc_midnight(settlement_day(instant)), SETTLEMENT_TIMEZONE
    )
    elapsed = F.unix_seconds(instant) - F.unix_seconds(day_start)
    return (F.floor(elapsed / (30 * MINUTE)) + 1).cast("int")


def require_aware_datetime(value: object, param_name: str) -> datetime:
    """Convert a timezone-aware ``datetime`` to UTC. Raise ``ValueError`` for any other value."""
    if not isinstance(value, datetime) or value.utcoffset() is None:
        raise ValueError(
            f"{param_name} must be a datetime with a time zone, not {value!r}"
        )
    return value.astimezone(UTC)


def datetime_or_now(value: datetime | None, param_name: str) -> datetime:
    """Return the given datetime in UTC, defaulting to the current time."""
    return (
        datetime.now(UTC)
        if value is None
        else require_aware_datetime(value, param_name)
    )


def date_or_today(value: date | None) -> date:
    """Return the given date, defaulting to the current UTC date."""
    return datetime.now(UTC).date() if value is None else value
