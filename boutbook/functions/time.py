"""UTC time expressions that don't depend on the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_add,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_to_units(micros: Column, unit_micros: int) -> Column:
    """Floor-divide microseconds by ``unit_micros``, rounding toward negative infinity."""
    return call_function("div", micros - pmod(micros, unit_micros), lit(unit_micros))


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(
        floor_to_units(unix_micros(timestamp), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor_to_units(unix_micros(timestamp), MICROS_PER_DAY)
    return date_add(lit(date(1970, 1, 1)), epoch_days.cast("int"))


def format_iso_duration(seconds_col: str) -> Column:
    """Format integer seconds as an ISO 8601 duration (e.g. ``PT2M5S``) loadable as an INTERVAL."""
    return expr(
        f"'PT' || ({seconds_col} DIV 60) || 'M' || mod({seconds_col}, 60) || 'S'"
    )
