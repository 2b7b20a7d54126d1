"""Row-level cleaning of logs and daily tables. All transformations are shuffle-free and support streaming."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnan, lit

from dayloom.functions.values import sum_columns, clip_above, nan_to_null
from dayloom.spec import DATE, PERSON, READING, TIME, VARIABLE, LogColumnMapping


def normalize_log(
    log: DataFrame, mapping: LogColumnMapping = LogColumnMapping()
) -> DataFrame:
    """Rename an entity log's columns to the standard names, add a date column and replace NaN readings with null."""
    renames = {
        mapping.entity: PERSON,
        mapping.time: TIME,
        mapping.variable: VARIABLE,
        mapping.value: READING,
    }
    renamed = log.toDF(*(renames.get(column, column) for column in log.columns))
    return renamed.withColumns(
        {
            DATE: col(TIME).cast("date"),
            READING: nan_to_null(col(READING).cast("double")),
        }
    )


def is_invalid_duration(is_duration: Column) -> Column:
    """Return a predicate matching duration records whose reading is null, zero or negative."""
    return is_duration & (col(READING).isNull() | (col(READING) <= 0))


def drop_invalid_durations(log: DataFrame, is_duration: Column) -> DataFrame:
    """Drop duration records with a null or non-positive reading. Other records are kept regardless of their reading."""
    return log.filter(~is_invalid_duration(is_duration))


def duration_fault_counts(min_duration: float, max_duration: float) -> list[Column]:
    """Return aggregate expressions counting non-null, null, negative, too short and too long durations."""
    reading = col(READING)
    return [
        count(reading).alias("n_values"),
        count_if(reading.isNull()).alias("n_missing"),
        count_if(reading < 0).alias("n_negative"),
        count_if(reading < min_duration).alias("n_small"),
        count_if(reading > max_duration).alias("n_large"),
    ]


def select_records(
    log: DataFrame,
    names: Sequence[str] = (),
    prefix: str | None = None,
    below: float | None = None,
    above: float | None = None,
    people: Sequence[str] | None = None,
) -> DataFrame:
    """Filter records by variable, reading and person.

    A record is kept if its variable is in ``names`` or starts with ``prefix``, its reading is less than ``below`` or
    greater than ``above``, and its person is in ``people``. Omitted filters are not applied. All predicates are pushed
    down to the Parquet scan if ``log`` is read directly from storage.
    """
    variable = col(VARIABLE)
    reading = col(READING)
    false_lit = lit(False)
    if names or prefix is not None:
        log = log.filter(
            variable.isin(*names)
            | (false_lit if prefix is None else variable.startswith(prefix))
        )
    if below is not None or above is not None:
        out_of_range = (false_lit if below is None else reading < below) | (
            false_lit if above is None else reading > above
        )
        log = log.filter(out_of_range & ~isnan(reading))
    if people is not None:
        log = log.filter(col(PERSON).isin(*people))
    return log


def cap_columns(df: DataFrame, caps: Mapping[str, float]) -> DataFrame:
    """Clip columns to their upper bounds. Nulls are preserved and no rows are dropped."""
    return df.withColumns(
        {column: clip_above(col(column), cap) for column, cap in caps.items()}
    )


def combine_columns(
    df: DataFrame, column_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace each group of columns with its sum, treating nulls as 0."""
    sums = {
        name: sum_columns(coalesce(column, lit(0.0)) for column in group)
        for name, group in column_groups.items()
    }
    source_columns = {column for group in column_groups.values() for column in group}
    return df.select(
        *(column for column in df.columns if column not in source_columns),
        *(total.alias(name) for name, total in sums.items()),
    )
