"""Exact quantiles of groups of any size, in two scans and without sorting the data.

Spark's ``percentile`` collects all distinct values of a group in one task. Here the first scan builds a fine-grained
histogram to locate the bucket containing each target rank. The second scan filters to those buckets and ranks only
their distinct values.

All functions take a long-format table with the grouping ``keys`` and a ``value`` that is finite or null.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    floor,
    get,
    lit,
    log2,
    percentile_approx,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from dayloom.operators.ordering import running_totals
from dayloom.operators.skew import ROWS_PER_KEY, attach
from dayloom.workspace import checkpoint

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

_MOMENTS = ("n_values", "min_value", "max_value", "mean_value", "std_value")

# Doubles span fewer than 2,200 powers of two on each side of 0, so a group has at most 281,601 buckets.
_BUCKETS_PER_DOUBLING = 64
_EXPONENT_OFFSET = 1100


def _log_bucket(value: Column) -> Column:
    """Return a log-scale bucket index that is non-decreasing in ``value``. Each bucket is about 1% wide."""
    magnitude = floor((log2(F.abs(value)) + _EXPONENT_OFFSET) * _BUCKETS_PER_DOUBLING)
    return when(value == 0, 0).otherwise(signum(value) * magnitude).cast("int")


def order_statistics(
    df: DataFrame, keys: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    """Return each group's values at the given zero-based ``ranks``, which may reference the column ``n_values``.

    The first scan also yields ``n_values``, ``min_value``, ``max_value``, ``mean_value`` and the sample standard
    deviation ``std_value``. An all-null group has a count of 0 and null statistics.
    """
    bucketed = df.select(*keys, "value", _log_bucket(col("value")).alias("bucket"))
    contains_rank = exists(
        array(*ranks.values()),
        lambda rank: (rank - col("before")).between(0, col("n") - 1),
    )
    target_buckets = checkpoint(
        _count_buckets(bucketed, keys).filter(contains_rank | (col("n_values") == 0))
    )

    # Buckets with a single distinct value skip the second scan, regardless of size.
    multi_valued = target_buckets.filter(col("low") < col("high"))
    single_valued = target_buckets.filter(
        col("low").eqNullSafe(col("high"))
    ).selectExpr("*", "low AS value", "n AS count")
    candidates = attach(bucketed, multi_valued, [*keys, "bucket"], counted_in="n")
    value_counts = (
        candidates.groupBy(*multi_valued.columns, "value")
        .count()
        .unionByName(single_valued)
    )
    are_small = multi_valued.filter(col("n") > ROWS_PER_KEY).isEmpty()
    ranked = running_totals(
        value_counts, [*keys, "bucket"], ["value"], {"so_far": col("count")}, are_small
    )

    rank_ranges = ranked.withColumn("last", col("before") + col("so_far") - 1)
    first = col("last") - col("count") + 1
    last = col("last")
    return rank_ranges.groupBy(*keys, *_MOMENTS).agg(
        *(
            F.max(when(rank.between(first, last), col("value"))).alias(name)
            for name, rank in ranks.items()
        )
    )


def _count_buckets(bucketed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each bucket's count ``n``, its range, the number of values ``before`` it, and its group's moments."""
    buckets = bucketed.groupBy(*keys, "bucket").agg(
        count("value").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("value").alias("total"),
        var_pop("value").alias("variance"),
    )
    running_window = Window.partitionBy(*keys).orderBy("bucket")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = buckets.withColumns(
        {
            "before": F.sum("n").over(running_window) - col("n"),
            "n_values": F.sum("n").over(group_window),
            "min_value": F.min("low").over(group_window),
            "max_value": F.max("high").over(group_window),
            "mean_value": try_divide(
                F.sum("total").over(group_window), F.sum("n").over(group_window)
            ),
        }
    )
    mean_diff = try_divide("total", "n") - col("mean_value")
    sum_squares = F.sum(col("n") * (col("variance") + mean_diff * mean_diff)).over(
        group_window
    )
    sum_squares = when(col("min_value") == col("max_value"), 0.0).otherwise(sum_squares)
    stddev = sqrt(try_divide(sum_squares, col("n_values") - 1))
    return buckets.withColumn("std_value", stddev).drop("total", "variance")


def describe(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Return each group's summary statistics from ``order_statistics`` and its linearly interpolated ``quantiles``."""
    ranks, interpolated = {}, {}
    for name, probability in quantiles.items():
        # Use Decimal: in doubles 0.7 * 90 is just under 63, which would put a bin edge below a value it should equal.
        position = (col("n_values") - 1) * lit(Decimal(str(probability)))
        ranks[f"{name}_below"] = floor(position).cast("bigint")
        ranks[f"{name}_above"] = ceil(position).cast("bigint")
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        interpolated[name] = lower + (position % 1).cast("double") * (upper - lower)
    return order_statistics(df, keys, ranks).withColumns(interpolated).drop(*ranks)


def approx_describe(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    rank_error: float = 1e-4,
) -> DataFrame:
    """Compute the exact count and range, and approximate quantiles within ``rank_error``, in a single scan."""
    summary = df.groupBy(*keys).agg(
        count("value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        percentile_approx(
            "value", list(quantiles.values()), round(1 / rank_error)
        ).alias("sketch"),
    )
    return summary.withColumns(
        {name: get("sketch", i) for i, name in enumerate(quantiles)}
    ).drop("sketch")
