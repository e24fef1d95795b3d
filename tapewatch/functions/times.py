"""UTC time windows, dates and formatting, computed from epoch values to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewatch.functions.columns import ColumnOrName, as_column

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MS_PER_SECOND = 1_000
US_PER_SECOND = 1_000_000

# Maximum supported epoch milliseconds, just below the point where a timestamp's 64-bit microseconds overflow.
_TIMESTAMP_LIMIT_MS = 9 * 10**15

_ISO_WITH_OFFSET_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def floor_to_multiple(value: ColumnOrName, step: int | Column) -> Column:
    """Round an integer down to the nearest multiple of `step`."""
    value = as_column(value)
    return value - F.pmod(value, F.lit(step))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding down."""
    value = as_column(value)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def from_epoch_ms(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    epoch_ms = as_column(epoch_ms)
    return F.when(
        epoch_ms.between(-_TIMESTAMP_LIMIT_MS, _TIMESTAMP_LIMIT_MS),
        F.timestamp_millis(epoch_ms),
    )


def window_start_from_ms(
    epoch_ms: ColumnOrName, window_seconds: int | Column
) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains `epoch_ms`."""
    epoch_ms = as_column(epoch_ms)
    window_start = F.timestamp_millis(
        floor_to_multiple(epoch_ms, window_seconds * MS_PER_SECOND)
    )
    return F.when(
        epoch_ms.between(-_TIMESTAMP_LIMIT_MS, _TIMESTAMP_LIMIT_MS), window_start
    )


def window_start_from_timestamp(
    timestamp: ColumnOrName, window_seconds: int | Column
) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains `timestamp`."""
    return F.timestamp_seconds(
        floor_to_multiple(F.unix_seconds(timestamp), window_seconds)
    )


def add_seconds(timestamp: ColumnOrName, seconds: int | Column) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("bigint") * US_PER_SECOND
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        floor_div(F.unix_seconds(timestamp), SECONDS_PER_DAY).cast("int")
    )


def utc_date_from_ms(epoch_ms: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        floor_div(epoch_ms, SECONDS_PER_DAY * MS_PER_SECOND).try_cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the UTC month as `yyyy-MM`."""
    return F.substring_index(utc_date(timestamp).cast("string"), "-", 2)


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC, dropping fractional seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def format_iso_timestamp(timestamp: ColumnOrName, separator: str = "T") -> Column:
    """Format a timestamp like `2025-01-02T03:04:05.678000+00:00`, omitting the fraction for whole seconds."""
    micros = F.pmod(F.unix_micros(timestamp), F.lit(US_PER_SECOND))
    fraction = F.when(micros == 0, "").otherwise(
        F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    )
    return F.concat(
        F.replace(format_utc_timestamp(timestamp), F.lit(" "), F.lit(separator)),
        fraction,
        F.lit("+00:00"),
    )


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with an offset, or return null. A plain cast also accepts dates and local times."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_WITH_OFFSET_PATTERN), text.try_cast("timestamp"))
