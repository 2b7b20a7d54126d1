"""Transformations shared by the study's jobs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit

from dayloom.operators.cleaning import (
    cap_columns,
    combine_columns,
    drop_invalid_durations,
)
from dayloom.operators.daily import filter_by_measures, aggregate_daily
from dayloom.spec import DAY_KEY, READING, SPLIT, VARIABLE, Measure, get_caps
from dayloom.study import (
    APP_PREFIX,
    COMPOSITES,
    FEATURES,
    MEASURE_NAMES,
    MOOD,
    MOOD_VARIABLE,
)


def is_app_use() -> Column:
    """Return a predicate that matches records of any app category, declared or not."""
    return col(VARIABLE).startswith(APP_PREFIX)


def clean_log(log_df: DataFrame) -> DataFrame:
    """Drop app usage records with a missing, zero or negative duration."""
    return drop_invalid_durations(log_df, is_app_use())


def filter_mood_readings(log_df: DataFrame) -> DataFrame:
    """Return the mood records with a non-null reading."""
    return log_df.filter((col(VARIABLE) == MOOD_VARIABLE) & col(READING).isNotNull())


def aggregate_daily_moods(log_df: DataFrame) -> DataFrame:
    """Compute the mean mood per person and day, for days with a mood reading."""
    return filter_mood_readings(log_df).groupBy(*DAY_KEY).agg(avg(READING).alias(MOOD))


def filter_mood_days(daily_df: DataFrame) -> DataFrame:
    """Return the daily rows with a non-null mood."""
    return daily_df.filter(col(MOOD).isNotNull())


def build_uncapped_mood_days(
    log_df: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Clean the raw log and aggregate it into daily measures, keeping only days with a mood."""
    return filter_mood_days(
        aggregate_daily(filter_by_measures(clean_log(log_df), measures), measures)
    )


def build_capped_mood_days(log_df: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Build the daily measures for days with a mood, clipping each measure at its cap."""
    return cap_columns(build_uncapped_mood_days(log_df, measures), get_caps(measures))


def build_features(daily_df: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Reduce the daily measures to mood and the ten features, passing other columns through unchanged."""
    composites = {
        name: [measure.name for measure in measures if measure.composite == name]
        for name in COMPOSITES
    }
    passthrough_columns = [
        column for column in daily_df.columns if column not in MEASURE_NAMES
    ]
    return combine_columns(daily_df, composites).select(
        *passthrough_columns, MOOD, *FEATURES
    )


def filter_split(examples_df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given train or test split."""
    return examples_df.filter(col(SPLIT) == split)


def union_with_label(
    dfs_by_label: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames with the same schema, prepending each one's label as ``label_column``."""
    labelled_dfs = (
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
