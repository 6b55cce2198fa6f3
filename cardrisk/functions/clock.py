"""Expressions for clock times encoded as HHMMSS integers, and sort keys for ordering a card's transactions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

HOUR_SECONDS = 3600
DAY_SECONDS = 86400

# Sorts after every 32-bit day index.
MISSING_DAY_SENTINEL = 2**31


def is_valid_clock(clock_col: str = "loctm") -> Column:
    """Return whether the value is a valid HHMMSS time. Never null."""
    return expr(f"{_if_valid_clock_sql(clock_col, 'true')} IS NOT NULL")


def require_valid_clock(clock_col: str = "loctm") -> Column:
    """Return the value unchanged, failing the job at evaluation if the time is missing or invalid."""
    error_sql = f"raise_error('missing or impossible clock time: ' || coalesce(string({clock_col}), 'null'))"
    return expr(f"coalesce({_if_valid_clock_sql(clock_col, clock_col)}, {error_sql})")


def format_clock(clock_col: str = "loctm") -> Column:
    """Return the time as a zero-padded HHMMSS string, or null if it is missing or invalid."""
    return expr(_if_valid_clock_sql(clock_col, f"lpad(string({clock_col}), 6, '0')"))


def hour_of_day(clock_col: str = "loctm") -> Column:
    """Return the hour from 0 to 23, or null if the time is missing or invalid."""
    return expr(_if_valid_clock_sql(clock_col, f"int({clock_col} div 10000)"))


def seconds_of_day(clock_col: str = "loctm") -> Column:
    """Return the seconds since midnight, or null if the time is missing or invalid."""
    return expr(_seconds_of_day_sql(clock_col))


def event_second(day_col: str = "locdt", clock_col: str = "loctm") -> Column:
    """Return the event time in seconds since the start of day 0, or null without a day or a valid clock time."""
    return expr(f"bigint({day_col}) * {DAY_SECONDS} + {_seconds_of_day_sql(clock_col)}")


def sortable_day() -> Column:
    """Return the day index, replacing null with a sentinel that sorts last."""
    return expr(f"coalesce(bigint(locdt), {MISSING_DAY_SENTINEL})")


def input_order() -> list[Column]:
    """Return the sort keys for the order in which transactions were received."""
    return [col("batch"), col("seq"), col("txkey")]


def day_order() -> list[Column]:
    """Return the sort keys for ordering by day, then input order. Clock time is ignored."""
    return [sortable_day(), *input_order()]


def time_order() -> list[Column]:
    """Return the sort keys for ordering by event time, then input order. Null event times sort first."""
    return [event_second(), *input_order()]


def _if_valid_clock_sql(clock_col: str, value_sql: str) -> str:
    return f"if({clock_col} >= 0 AND {clock_col} < 240000 AND {clock_col} % 10000 < 6000 AND {clock_col} % 100 < 60, {value_sql}, NULL)"


def _seconds_of_day_sql(clock_col: str) -> str:
    return _if_valid_clock_sql(
        clock_col,
        f"int({clock_col} div 10000 * 3600 + {clock_col} div 100 % 100 * 60 + {clock_col} % 100)",
    )
