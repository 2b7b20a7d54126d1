"""Aggregate log records to one row per person and day.

Each rollup is a single aggregation of conditional sums, which Spark combines map-side before the shuffle. Even a person
with a third of all records therefore shuffles only one row per day and task, and downstream steps see at most one row
per person and day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    lag,
    lead,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from dayloom.operators.skew import attach
from dayloom.spec import DATE, DAY_KEY, PERSON, READING, VARIABLE, Measure
from dayloom.workspace import checkpoint

_VARIABLES_PER_BATCH = 64


def get_measure_reading(measure: Measure) -> Column:
    """Return the reading if the record's variable belongs to ``measure``, otherwise null."""
    return when(col(VARIABLE).isin(*measure.variables), col(READING))


def daily_value(measure: Measure) -> Column:
    """Return the aggregate expression for a measure. With no readings, a sum is 0 and a mean is null."""
    if measure.rule == "mean":
        return avg(get_measure_reading(measure)).alias(measure.name)
    return coalesce(F.sum(get_measure_reading(measure)), lit(0.0)).alias(measure.name)


def aggregate_daily(log: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Aggregate to one row per person and day present in the log, with one column per measure."""
    return log.groupBy(*DAY_KEY).agg(*map(daily_value, measures))


def filter_by_measures(log: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Keep records with a non-null reading for any of ``measures``. The variable filter is pushed down to the scan."""
    variables = sorted(
        {variable for measure in measures for variable in measure.variables}
    )
    return log.filter(col(VARIABLE).isin(variables) & col(READING).isNotNull())


def fill_observed_dates(daily_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add zero-filled rows so that every person has a row for every date in the input.

    To avoid cross joining people and dates, each existing row is exploded into the missing dates up to that person's
    next row. The added rows are not shuffled, and the result stays partitioned by person. Only the distinct dates are
    broadcast, and their number is bounded by the date range.
    """
    daily_df = checkpoint(daily_df)
    calendar = checkpoint(daily_df.agg(sort_array(collect_set(DATE)).alias("dates")))
    indexed = daily_df.join(
        broadcast(calendar.select(posexplode("dates").alias("own", DATE))), DATE
    )

    dates = calendar.scalar()
    window = Window.partitionBy(PERSON).orderBy("own")
    spans = indexed.withColumns(
        {"previous": lag("own").over(window), "next": lead("own").over(window)}
    )
    start_index = when(col("previous").isNull(), 0).otherwise(col("own"))
    end_index = coalesce("next", size(dates)) - 1
    return spans.withColumn("slot", explode(sequence(start_index, end_index))).select(
        PERSON,
        get(dates, "slot").alias(DATE),
        *(
            when(col("slot") == col("own"), col(column)).otherwise(0).alias(column)
            for column in columns
        ),
    )


def fill_variables(values: DataFrame, daily_df: DataFrame, column: str) -> DataFrame:
    """Return a row for each day key in ``daily_df`` and each variable in ``values``, filling missing values with 0.

    ``values`` should already be checkpointed. The number of variables is unbounded, so they are hashed into small
    buckets. Each day's values are collected per bucket, and zeros are filled in only after the last shuffle.
    """
    variables = checkpoint(values.select(VARIABLE).distinct())
    n_buckets = variables.count() // _VARIABLES_PER_BATCH + 1
    bucket = pmod(F.hash(VARIABLE), lit(n_buckets)).alias("bundle")
    buckets = checkpoint(
        variables.groupBy(bucket).agg(collect_list(VARIABLE).alias("names"))
    )
    observed = values.groupBy(*DAY_KEY, bucket).agg(
        map_from_entries(collect_list(struct(VARIABLE, column))).alias("known")
    )
    day_buckets = daily_df.select(
        *DAY_KEY, explode(sequence(lit(0), lit(n_buckets - 1))).alias("bundle")
    )
    joined = attach(
        day_buckets.join(observed, [*DAY_KEY, "bundle"], "left"), buckets, ["bundle"]
    )
    value = coalesce(try_element_at("known", col(VARIABLE)), lit(0.0))
    return joined.withColumn(VARIABLE, explode("names")).select(
        *DAY_KEY, VARIABLE, value.alias(column)
    )
