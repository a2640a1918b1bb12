"""Timestamp arithmetic, parsing and formatting, independent of the session and system time zones."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    try_add,
    unix_micros,
    when,
)

from wardwave.functions.columns import ColumnOrName, column, floor_div

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOSPITAL_ZONE = "America/New_York"

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
ZONED_TIME_PATTERN = _TIMESTAMP_PATTERN + r"[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{micros(duration)} microseconds"


def to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    return micros(dt.replace(tzinfo=dt.tzinfo or UTC) - EPOCH)


def from_micros(count: int | None) -> datetime | None:
    """Convert epoch microseconds to a UTC datetime, passing None through."""
    return None if count is None else EPOCH + count * MICROSECOND


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    return timestamp_micros(lit(to_micros(dt)))


def add_duration(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add ``duration`` to a timestamp as elapsed time, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + micros(duration))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def time_bucket_index(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the bucket of size ``width`` containing ``timestamp``, counting from the Unix epoch."""
    return floor_div(unix_micros(timestamp), micros(width))


def time_bucket_start(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the start of the bucket of size ``width`` containing ``timestamp``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros(width))))


def sample_time(sample_index: Column, fs: ColumnOrName, start: datetime) -> Column:
    """Return ``start + sample_index / fs``, rounded half up to microseconds only once to avoid cumulative drift."""
    elapsed_micros = (sample_index * 1e6 / column(fs) + 0.5).try_cast("long")
    return timestamp_micros(try_add(elapsed_micros, lit(to_micros(start))))


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return expr(_EPOCH_NTZ) + lit(MICROSECOND) * unix_micros(timestamp)


def with_ntz_timestamps(df: DataFrame) -> DataFrame:
    """Convert every ``timestamp`` column to ``timestamp_ntz`` in UTC."""
    return df.withColumns(
        {
            name: to_utc_ntz(name)
            for name, data_type in df.dtypes
            if data_type == "timestamp"
        }
    )


def with_ltz_timestamps(df: DataFrame) -> DataFrame:
    """Convert every ``timestamp_ntz`` column, interpreted as UTC, to the ``timestamp`` type the operators expect."""
    return df.withColumns(
        {
            name: timestamp_seconds(
                (col(name) - expr(_EPOCH_NTZ)).cast("decimal(18, 6)")
            )
            for name, data_type in df.dtypes
            if data_type == "timestamp_ntz"
        }
    )


def to_local_time(timestamp: ColumnOrName, zone: str = HOSPITAL_ZONE) -> Column:
    """Convert a timestamp to wall-clock time in ``zone``, as a ``timestamp_ntz``."""
    return to_utc_ntz(from_utc_timestamp(timestamp, zone))


def utc_offset_minutes(timestamp: ColumnOrName, zone: str = HOSPITAL_ZONE) -> Column:
    """Return the UTC offset of ``zone`` at ``timestamp``, in minutes."""
    return (
        micros_between(timestamp, from_utc_timestamp(timestamp, zone)) / micros(MINUTE)
    ).cast("int")


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.ffffff`` in UTC."""
    return concat(
        _format_whole_seconds(timestamp), _format_fractional_seconds(timestamp)
    )


def format_zoned_timestamp(
    timestamp: ColumnOrName, zone: str = HOSPITAL_ZONE
) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss[.ffffff]+hh:mm`` in ``zone``, omitting a zero fraction."""
    offset = utc_offset_minutes(timestamp, zone)
    local_time = timestamp_micros(
        unix_micros(timestamp) + offset.cast("long") * micros(MINUTE)
    )
    return concat(
        _format_whole_seconds(local_time),
        when(_microsecond_of_second(timestamp) == 0, "").otherwise(
            _format_fractional_seconds(timestamp)
        ),
        when(offset < 0, "-").otherwise("+"),
        _zero_pad(floor_div(F.abs(offset), 60), 2),
        lit(":"),
        _zero_pad(F.abs(offset) % 60, 2),
    )


def is_zoned_time(text: Column) -> Column:
    """Check whether ``text`` matches the :func:`format_zoned_timestamp` format. Cast it to validate the date."""
    return text.rlike(rf"\A{ZONED_TIME_PATTERN}\z")


def parse_utc(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff]`` as UTC, returning null for other formats or invalid dates."""
    return when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"),
        concat(text, lit("Z")).try_cast("timestamp"),
    )


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")


def _microsecond_of_second(timestamp: ColumnOrName) -> Column:
    return pmod(unix_micros(timestamp), lit(micros(SECOND)))


def _format_fractional_seconds(timestamp: ColumnOrName) -> Column:
    return concat(lit("."), _zero_pad(_microsecond_of_second(timestamp), 6))


def _format_whole_seconds(timestamp: ColumnOrName) -> Column:
    return to_utc_ntz(time_bucket_start(timestamp, SECOND)).cast("string")
