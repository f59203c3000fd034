"""UTC calendar arithmetic on epoch milliseconds, independent of the session's time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
    when,
)

from tickloom.functions import ColumnOrName
from tickloom.functions.amounts import integer_divide

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MINUTES_PER_DAY = DAY // MINUTE

# The last millisecond of the year 9999.
MAX_EPOCH_MILLIS = 253402300799999


def millis_to_timestamp(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; return null outside the years 1970 to 9999."""
    return when(millis.between(0, MAX_EPOCH_MILLIS), timestamp_millis(millis))


def millis_into_period(timestamp: ColumnOrName, period_ms: Column | int) -> Column:
    """Return a timestamp's offset in milliseconds within its epoch-aligned period."""
    return pmod(unix_millis(timestamp), lit(period_ms))


def add_millis(timestamp: ColumnOrName, millis: Column | int) -> Column:
    """Truncate a timestamp to millisecond precision and add `millis`."""
    return timestamp_millis(unix_millis(timestamp) + millis)


def floor_time(timestamp: ColumnOrName, period_ms: Column | int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned period."""
    return timestamp_millis(
        unix_millis(timestamp) - millis_into_period(timestamp, period_ms)
    )


def periods_since_epoch(timestamp: ColumnOrName, period_ms: int) -> Column:
    """Count the complete periods between the Unix epoch and a later timestamp."""
    return integer_divide(unix_millis(timestamp), period_ms)


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds from `start` to `end`, truncating both to millisecond precision."""
    return unix_millis(end) - unix_millis(start)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_millis(timestamp) / DAY))


def date_literal(day: date) -> Column:
    """Convert a Python date to a SQL literal, avoiding any dependence on the JVM's time zone."""
    return expr(f"DATE'{day.isoformat()}'")


def day_partition_filter(days: Iterable[date]) -> Column:
    """Build a predicate matching the `day` column against `days` that allows partition pruning."""
    return col("day").isin([date_literal(day) for day in sorted(days)])
