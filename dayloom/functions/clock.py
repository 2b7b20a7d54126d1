"""Column expressions for local timestamps, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    greatest,
    hour,
    length,
    lit,
    minute,
    rpad,
    substring_index,
    trunc,
    when,
)

# Number of months in years 1 to 9999.
MAX_MONTHS = 119_988

# Exceeds the number of seconds in years 1 to 9999 but still fits in an interval.
_MAX_SPAN_SECONDS = 4e11


def local_time_literal(text: str) -> Column:
    """Return a ``timestamp_ntz`` literal. ``lit`` would treat a ``datetime`` as an instant in the system time zone."""
    return lit(text).cast("timestamp_ntz")


def time_of_day(time: Column) -> Column:
    """Format the time as ``HH:mm:ss.SSSSSS``. ``date_format`` would shift times that fall in a DST gap."""
    time_str = substring_index(time.cast("string"), " ", -1)
    return rpad(rpad(time_str, greatest(length(time_str), lit(9)), "."), 15, "0")


def to_hhmm(time: Column) -> Column:
    """Encode the time as hour * 100 + minute, so 23:59 becomes 2359."""
    return hour(time) * 100 + minute(time)


def add_seconds(time: Column, seconds: Column) -> Column:
    """Add seconds to a timestamp, rounding to microseconds. Return null if the result is outside years 1 to 9999."""
    shifted = time + expr("INTERVAL '1' SECOND") * when(
        F.abs(seconds) < _MAX_SPAN_SECONDS, seconds
    )
    return when(
        shifted.between(
            local_time_literal("0001-01-01"),
            local_time_literal("9999-12-31 23:59:59.999999"),
        ),
        shifted,
    )


def trunc_to_month(time: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(time.cast("date"), "month")


def trunc_to_week(time: Column) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(time.cast("date"), "week")
