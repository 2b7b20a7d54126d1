"""Column expressions for nullable numeric values."""

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit, log, nanvl, when


def constant(value: object, data_type: str) -> Column:
    """Build an array or map literal of ``data_type`` from one JSON string. ``lit`` makes a JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark sorts NaN above all numbers and propagates it through sums, but skips nulls."""
    return nanvl(value, lit(None).cast("double"))


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def clip_above(value: Column, cap: Column | float) -> Column:
    """Clip values to at most ``cap``. Unlike ``least``, this preserves null values. A null cap has no effect."""
    return when(value > cap, cap).otherwise(value)


def sum_columns(terms: Iterable[Column], zero: float = 0.0) -> Column:
    """Sum expressions from left to right, returning ``zero`` if there are none."""
    return reduce(operator.add, terms, lit(zero))


def digamma(value: Column) -> Column:
    """Approximate the digamma function for values >= 1 using six recurrence steps and the asymptotic series."""
    shifted = value + 6.0
    inverse_square = 1 / (shifted * shifted)
    tail = inverse_square * (1 / 12 - inverse_square * (1 / 120 - inverse_square / 252))
    return (
        log(shifted)
        - 0.5 / shifted
        - tail
        - sum_columns(1 / (value + step) for step in range(6))
    )
