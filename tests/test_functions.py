"""Edge-case tests for column expressions."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import array, col, expr, lit

from dayloom.functions.classes import (
    bucketize,
    cross_entropy,
    softmax,
    step_label,
    top_class,
)
from dayloom.functions.clock import add_seconds, to_hhmm, time_of_day
from dayloom.functions.values import clip_above, digamma, is_finite, nan_to_null
from dayloom.study import CLASS_EDGES
from dayloom.workspace import create_small_dataframe
from tests.tables import NAN


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, dtype="double"):
        df = create_small_dataframe(spark, [(value,) for value in values], f"x {dtype}")
        return [row[0] for row in df.select(column_fn(col("x"))).collect()]

    return evaluate


def test_clip_above_preserves_nulls_and_lower_values(apply):
    assert apply(lambda x: clip_above(x, 130.0), [-1.0, 130.0, 131.0, None]) == [
        -1.0,
        130.0,
        130.0,
        None,
    ]


def test_nan_becomes_null_and_is_not_finite(apply):
    assert apply(nan_to_null, [NAN, None, 1.0]) == [None, None, 1.0]
    assert apply(is_finite, [NAN, math.inf, -math.inf, 1e308, None]) == [
        False,
        False,
        False,
        True,
        None,
    ]


def test_bucketize_assigns_inner_edges_to_lower_class(apply):
    moods = [2.9, 3.0, 6.45, 6.46, 6.9, 7.1, 7.59, CLASS_EDGES[-1], 9.4, None]
    assert apply(lambda x: bucketize(x, CLASS_EDGES), moods) == [
        None,
        1,
        1,
        2,
        2,
        3,
        4,
        5,
        None,
        None,
    ]


def test_step_label_rounds_half_to_even(apply):
    assert apply(step_label, [6.25, 6.3, 6.75, 7.25, 9.9, None]) == [
        "6.0",
        "6.5",
        "7.0",
        "7.0",
        "10.0",
        None,
    ]
    assert apply(lambda x: step_label(x, 0.25), [6.125, 6.3]) == ["6.00", "6.25"]
    assert apply(lambda x: step_label(x, 0.1), [6.25, 6.33]) == ["6.2", "6.3"]


def test_top_class_returns_first_class_on_tie(apply):
    assert apply(top_class, [[0.1, 0.4, 0.4], [0.0, 0.0], None], "array<double>") == [
        2,
        1,
        None,
    ]


def test_softmax_and_cross_entropy_are_numerically_stable(apply):
    assert apply(
        lambda x: array(*softmax(x, 2)), [[1000.0, -1000.0]], "array<double>"
    ) == [[1.0, 0.0]]
    losses = apply(
        lambda x: cross_entropy(x, lit(2)), [[1.0, 0.0], [0.5, 0.5]], "array<double>"
    )
    assert losses == pytest.approx([15 * math.log(10), math.log(2)])


def test_digamma_matches_harmonic_number_identity(apply):
    counts = [1, 2, 7, 1000]
    expected = [
        sum(1 / term for term in range(1, count)) - 0.5772156649015329
        for count in counts
    ]
    assert apply(digamma, counts, "int") == pytest.approx(expected, abs=1e-8)


def test_time_of_day_preserves_times_in_dst_gap(apply):
    times = [
        datetime(2024, 3, 31, 2, 30),
        datetime(2024, 1, 1, 0, 0, 0, 120),
        datetime(2024, 1, 1, 1, 1, 10, 500000),
    ]
    assert apply(time_of_day, times, "timestamp_ntz") == [
        "02:30:00.000000",
        "00:00:00.000120",
        "01:01:10.500000",
    ]


def test_add_seconds_crosses_midnight_and_returns_null_for_invalid_offsets(apply):
    start = expr("TIMESTAMP_NTZ '2024-01-01 23:59:30'")
    seconds = [90.0, -31.0, 29.9999996, 3e11, -1e300, NAN, None]
    assert apply(lambda x: to_hhmm(add_seconds(start, x)), seconds) == [
        1,
        2358,
        0,
        None,
        None,
        None,
        None,
    ]
