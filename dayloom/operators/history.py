"""Per-person date window operators: runs of consecutive days, trailing means, sequences and shifted labels.

All operators take a DataFrame with one row per person and date. Window partition size is therefore bounded by the date
range, regardless of how many records a person has, and any chain of these operators shuffles only once, by person.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    lag,
    unix_date,
    when,
)

from dayloom.spec import DATE, PERSON


def date_ordered_window() -> WindowSpec:
    """Return a window partitioned by person and ordered by date."""
    return Window.partitionBy(PERSON).orderBy(unix_date(DATE))


def calendar_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-person window from ``start`` to ``end`` calendar days ahead. Negative offsets look back."""
    return date_ordered_window().rangeBetween(start, end)


def lead_by_days(column: str, offset: int) -> Column:
    """Return the column's value exactly ``offset`` calendar days later, or null if the person has no row that day."""
    return F.max(column).over(calendar_range_window(offset, offset))


def with_runs(days: DataFrame) -> DataFrame:
    """Add ``run_start``, the first date in the row's run of consecutive dates, and the 1-based ``day_no``."""
    is_consecutive = datediff(DATE, lag(DATE).over(date_ordered_window())).eqNullSafe(1)
    run_start = F.max(when(~is_consecutive, col(DATE))).over(
        date_ordered_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    return days.withColumn("run_start", run_start).withColumn(
        "day_no", datediff(DATE, "run_start") + 1
    )


def keep_long_runs(days: DataFrame, min_days: int) -> DataFrame:
    """Filter to rows in runs of at least ``min_days`` days, adding the ``with_runs`` columns."""
    is_long = F.max("day_no").over(Window.partitionBy(PERSON, "run_start")) >= min_days
    return (
        with_runs(days).withColumn("is_long", is_long).filter("is_long").drop("is_long")
    )


def merge_date_ranges(
    date_ranges: DataFrame, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Merge each person's overlapping or adjacent ranges (``first_date`` to ``last_date``), summing ``sum_columns``."""
    window = Window.partitionBy(PERSON).orderBy("first_date", "last_date")
    previous_max_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_after_gap = datediff("first_date", previous_max_end) > 1
    numbered = date_ranges.withColumn("run", count_if(is_after_gap).over(window))
    return (
        numbered.groupBy(PERSON, "run")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            *(F.sum(column).alias(column) for column in sum_columns),
        )
        .drop("run")
    )


def trailing_mean_name(column: str, length: int) -> str:
    """Return the column name for a trailing mean over ``length`` days."""
    return f"last_{length}day_{column}"


def mean_summaries(columns: Sequence[str], length: int) -> dict[str, Column]:
    """Return a window aggregate for the mean of each column, keyed by output column name."""
    return {trailing_mean_name(column, length): avg(column) for column in columns}


def sequence_summary(columns: Sequence[str]) -> dict[str, Column]:
    """Return the ``history`` window aggregate: one array of column values per day, oldest first."""
    return {"history": collect_list(array(*columns))}


def with_trailing_means(
    days: DataFrame, columns: Sequence[str], length: int
) -> DataFrame:
    """Add each column's mean over the preceding ``length`` days, or null if any of those days has no value."""
    window = calendar_range_window(-length, -1)
    means = {
        trailing_mean_name(column, length): when(
            count(column).over(window) == length, avg(column).over(window)
        )
        for column in columns
    }
    return days.withColumns(means)


def filter_days_with_history(
    days: DataFrame, aggregates: Mapping[str, Column], length: int
) -> DataFrame:
    """Filter to days preceded by ``length`` consecutive days, adding ``aggregates`` over those preceding days."""
    return _summarize_full_windows(
        days, aggregates, calendar_range_window(-length, -1), length
    )


def build_forecast_windows(
    days: DataFrame, aggregates: Mapping[str, Column], length: int
) -> DataFrame:
    """Return the last day of each complete ``length``-day window, with its ``aggregates`` and ``forecast_date``."""
    windows = _summarize_full_windows(
        days, aggregates, calendar_range_window(1 - length, 0), length
    )
    return windows.withColumn("forecast_date", date_add(DATE, 1))


def _summarize_full_windows(
    days: DataFrame, aggregates: Mapping[str, Column], window: WindowSpec, length: int
) -> DataFrame:
    aggregates = {**aggregates, "days_seen": count("*")}
    aggregated = days.withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )
    return aggregated.filter(col("days_seen") == length).drop("days_seen")
