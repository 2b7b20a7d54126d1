"""Histogram and box plot statistics for long-format DataFrames with grouping ``keys`` and a ``value`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from dayloom.operators.skew import attach
from dayloom.workspace import checkpoint

IQR_MULTIPLIER = 1.5


def to_long(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Unpivot ``columns`` to long format, with the column name in ``key`` and its value in ``value``."""
    return df.unpivot([], list(columns), key, "value")


def histogram(df: DataFrame, keys: Sequence[str], n_bins: int) -> DataFrame:
    """Count each group's values in ``n_bins`` equal-width bins over its range, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. A constant group's range is widened by
    0.5 on each side. Returns the keys, ``bin_no`` (zero-based), ``bin_low``, ``bin_high`` and ``n_values``.
    """
    non_null = df.select(*keys, "value").filter(col("value").isNotNull())
    margin = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = checkpoint(
        non_null.groupBy(*keys).agg(
            (F.min("value") - margin).alias("low"),
            (F.max("value") + margin).alias("high"),
        )
    )

    low = col("low")
    width = col("high") - col("low")
    bin_no = least(
        floor(try_divide((col("value") - low) * n_bins, width)), lit(n_bins - 1)
    ).cast("int")
    counts = (
        attach(non_null, ranges, keys).groupBy(*keys, bin_no.alias("bin_no")).count()
    )
    bins = ranges.withColumn("bin_no", explode(sequence(lit(0), lit(n_bins - 1))))
    return bins.join(counts, [*keys, "bin_no"], "left").select(
        *keys,
        "bin_no",
        (low + col("bin_no") * width / n_bins).alias("bin_low"),
        (low + (col("bin_no") + 1) * width / n_bins).alias("bin_high"),
        coalesce("count", lit(0)).alias("n_values"),
    )


def with_fences(df: DataFrame, quartiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each group's Tukey fences, ``low_fence`` and ``high_fence``, from checkpointed ``q1`` and ``q3``."""
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    low = col("q1") - margin
    high = col("q3") + margin
    return attach(
        df,
        quartiles.select(*keys, low.alias("low_fence"), high.alias("high_fence")),
        keys,
    )


def compute_boxplot_stats(
    df: DataFrame, quartiles: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Add whiskers and outlier counts to each group's exact or approximate ``quartiles``.

    Whiskers are the minimum and maximum values within the fences, inclusive. ``extra_aggs`` run in the same scan.
    """
    quartiles = checkpoint(quartiles)
    value = col("value")
    low = col("low_fence")
    high = col("high_fence")
    inlier_value = when(value.between(low, high), value)
    stats = (
        with_fences(df, quartiles, keys)
        .groupBy(*keys)
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            count_if(value < low).alias("n_below"),
            count_if(value > high).alias("n_above"),
            *extra_aggs,
        )
    )
    return quartiles.join(stats, list(keys)).withColumn(
        "n_outliers", col("n_below") + col("n_above")
    )
