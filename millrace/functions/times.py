"""Timestamp parsing and bucketing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)
_TWELVE_HOUR_PATTERN = (
    r"^\d\d/\d\d/(?!0000)\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
)

# Epoch values below the first limit are seconds; values between the two limits are milliseconds.
_SECONDS_LIMIT = 10**11
_MILLISECONDS_LIMIT = 10**14


def parse_iso_timestamp(text: Column) -> Column:
    """Read `2025-03-01T12:00:00.5+01:00`; texts without a zone or in another form give null."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_epoch_timestamp(epoch: Column) -> Column:
    """Parse epoch seconds or milliseconds, inferring the unit from magnitude. Pass a decimal to preserve precision."""
    micros_per_unit = (
        F.when(epoch < 0, None)
        .when(epoch < _SECONDS_LIMIT, MICROS_PER_SECOND)
        .when(epoch < _MILLISECONDS_LIMIT, 1000)
    )
    return F.timestamp_micros(F.round(epoch * micros_per_unit).cast("bigint"))


def parse_twelve_hour_timestamp(text: Column) -> Column:
    """Read `03/27/2024 05:45:00 PM` as a local time; other forms and unreal dates give null."""

    def extract_int(start: int, length: int = 2) -> Column:
        return F.substring(text, start, length).try_cast("int")

    hour = extract_int(12) % 12 + F.when(text.endswith("PM"), 12).otherwise(0)
    local_time = F.try_make_timestamp_ntz(
        extract_int(7, 4),
        extract_int(1),
        extract_int(4),
        hour,
        extract_int(15),
        extract_int(18),
    )
    return F.when(text.rlike(_TWELVE_HOUR_PATTERN), local_time)


def floor_timestamp(timestamp: Column, interval_seconds: int) -> Column:
    """Round `timestamp` down to the start of its UTC-aligned window of `interval_seconds`."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(interval_seconds * MICROS_PER_SECOND))
    )


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND
