"""UTC timestamp conversion, bucketing and formatting."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# Timestamps outside [EPOCH, VALID_TIME_END) indicate a faulty clock or a unit other than seconds.
VALID_TIME_END = datetime(2100, 1, 1, tzinfo=UTC)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def to_epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. The datetime must be timezone-aware."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone")
    return to_micros(dt - EPOCH)


def from_epoch_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal from a timezone-aware datetime."""
    return F.timestamp_micros(F.lit(to_epoch_micros(dt)))


def is_valid_timestamp(seconds: Column) -> Column:
    """Check whether epoch seconds fall in the years 1970-2099. False for NaN, null for null."""
    return (seconds >= 0.0) & (seconds < VALID_TIME_END.timestamp())


def to_event_time(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp truncated to microseconds, or null if invalid."""
    micros = (seconds * to_micros(SECOND)).cast("long")
    return F.when(is_valid_timestamp(seconds), F.timestamp_micros(micros))


def to_epoch(timestamp: Column, unit: str = "s") -> Column:
    """Convert a timestamp to epoch time: fractional "s", or integer "ms" or "us" rounded down."""
    if unit == "s":
        return F.unix_micros(timestamp) / to_micros(SECOND)
    if unit == "ms":
        return F.unix_millis(timestamp)
    if unit == "us":
        return F.unix_micros(timestamp)
    raise ValueError(f"unit must be 's', 'ms' or 'us', not {unit!r}")


def iso_to_epoch_ms(text: Column) -> Column:
    """Parse ISO-8601 text to epoch milliseconds, or 0 if invalid. The time zone defaults to UTC."""
    zoned_ts = F.try_to_timestamp(text)
    wall_clock = text.try_cast("timestamp_ntz").cast("string")
    utc_ts = F.try_to_timestamp(F.concat(wall_clock, F.lit("Z")))
    has_zone = text.rlike(r":[\d.]+\s*(Z|[+-][\d:]+)\s*$")
    return F.coalesce(
        F.unix_millis(F.when(has_zone, zoned_ts).otherwise(utc_ts)), F.lit(0)
    )


def bucket_start(timestamp: Column, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned, half-open bucket."""
    if interval < MICROSECOND:
        raise ValueError(f"a bucket must have a positive width, not {interval}")
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(to_micros(interval))))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def format_iso_timestamp(timestamp: Column, suffix: str = "") -> Column:
    """Format a timestamp as ISO-8601 with six fractional digits, omitted if all are zero."""
    fraction = F.pmod(F.unix_micros(timestamp), F.lit(to_micros(SECOND)))
    digits = F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))
    return F.concat(
        F.replace(_format_utc_seconds(timestamp), F.lit(" "), F.lit("T")),
        F.when(fraction > 0, digits).otherwise(""),
        F.lit(suffix),
    )


def format_time_of_day(timestamp: Column) -> Column:
    """Format the UTC time of day as zero-padded HH:mm:ss."""
    return F.substring_index(_format_utc_seconds(timestamp), " ", -1)


def _format_utc_seconds(timestamp: Column) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss` in UTC; `date_format` would use the session time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")
