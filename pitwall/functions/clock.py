"""The game's clock and UTC calendar periods, independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TICKS_PER_SECOND = 10_000
MICROS_PER_TICK = 100
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def to_column(value: Column | str) -> Column:
    """Accept a column or its name."""
    return F.col(value) if isinstance(value, str) else value


def ticks_to_seconds(ticks: Column | str) -> Column:
    """Ticks as seconds. Subtract and compare in ticks first: floating point would split exact ties."""
    return to_column(ticks) / TICKS_PER_SECOND


def ticks_to_timestamp(session_start: Column | str, ticks: Column | str) -> Column:
    """The timestamp at which a session's clock showed ``ticks``."""
    return F.timestamp_micros(
        F.unix_micros(session_start) + to_column(ticks) * MICROS_PER_TICK
    )


def exceeds_time_gap(
    later: Column | str, earlier: Column | str, limit_seconds: int
) -> Column:
    """Whether one timestamp is more than ``limit_seconds`` after another, exact to the microsecond."""
    return F.unix_micros(later) - F.unix_micros(earlier) > limit_seconds * 1_000_000


def epoch_hour(timestamp: Column | str) -> Column:
    """Whole hours since 1970."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """The UTC calendar day."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """The Monday that starts the UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """The first day of the UTC month."""
    return F.trunc(utc_date(timestamp), "month")
