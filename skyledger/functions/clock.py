"""Clock and timestamp helpers. All use UTC regardless of the session time zone."""

from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

Clock = Callable[[], datetime]

# Default as-of time for named queries, fixed so that their results are reproducible.
DEFAULT_NOW = datetime(2025, 1, 1, tzinfo=UTC)
DEFAULT_LAST_BUILD = datetime(2024, 12, 1, tzinfo=UTC)

SECONDS_PER_DAY = 86_400


def wall_clock() -> datetime:
    """Return the current time truncated to seconds, like all load and landing timestamps."""
    return datetime.now(UTC).replace(microsecond=0)


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. Naive datetimes are assumed to be UTC."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def run_date(now: datetime) -> date:
    """Return the UTC date of a run."""
    return as_utc(now).date()


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a UTC timestamp literal."""
    return F.lit(as_utc(timestamp))


def within_last(column: str, lookback: timedelta, now: datetime) -> Column:
    """Check whether a timestamp is strictly after ``now - lookback``, with no upper bound."""
    return F.col(column) > timestamp_literal(now - lookback)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def floor_time(column: str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval``, which must be in whole seconds."""
    seconds = F.unix_seconds(column)
    return F.timestamp_seconds(
        seconds - F.pmod(seconds, F.lit(int(interval.total_seconds())))
    )


def utc_day(column: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(column) / SECONDS_PER_DAY).cast("int")
    )
