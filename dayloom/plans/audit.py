"""Data quality jobs that find invalid records in the raw log and report the effects of cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
)

from dayloom.operators.cleaning import (
    duration_fault_counts,
    is_invalid_duration,
    select_records,
)
from dayloom.operators.skew import attach
from dayloom.plans.shared import clean_log, is_app_use
from dayloom.sources.tables import read_log, read_table
from dayloom.spec import DATE, PERSON, READING, RECORD_COLUMNS, RECORD_KEY, VARIABLE
from dayloom.study import APP_PREFIX, MAX_USAGE_SECONDS, MIN_USAGE_SECONDS
from dayloom.workspace import checkpoint


def audit_app_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative, sub-second and over-three-hour durations in each app category that has any."""
    anomalies = ("negative", "small", "large")
    app_usage = read_log(spark, data_dir).filter(is_app_use())
    counts = (
        app_usage.groupBy(VARIABLE)
        .agg(*duration_fault_counts(MIN_USAGE_SECONDS, MAX_USAGE_SECONDS))
        .drop("n_missing")
    )
    percentages = {
        f"pct_{anomaly}": 100 * col(f"n_{anomaly}") / col("n_values")
        for anomaly in anomalies
    }
    return counts.filter(col("n_small") + col("n_large") > 0).withColumns(percentages)


def suspect_duration_records(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("screen",),
    prefix: str | None = APP_PREFIX,
    below: float | None = MIN_USAGE_SECONDS,
    above: float | None = MAX_USAGE_SECONDS,
    people: Sequence[str] | None = None,
) -> DataFrame:
    """Return out-of-range records: by default, screen and app durations under a second or over three hours."""
    log = read_table(spark, data_dir, "sensor_log")
    return select_records(log, names, prefix, below, above, people).select(
        *RECORD_COLUMNS
    )


def find_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a duplicate (person, time, variable) key, its row count and the number of duplicate keys."""
    log = read_log(spark, data_dir).select(*RECORD_COLUMNS)
    duplicates = checkpoint(
        log.groupBy(*RECORD_KEY)
        .agg(count("*").alias("n_in_key"))
        .filter(col("n_in_key") > 1)
    )
    n_keys = lit(duplicates.count()).cast("bigint").alias("n_duplicate_keys")
    return attach(log, duplicates, RECORD_KEY, counted_in="n_in_key").select(
        *RECORD_COLUMNS, "n_in_key", n_keys
    )


def clean_and_cap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply record-level cleaning: drop non-positive app durations and cap the rest at three hours."""
    exceeds_cap = is_app_use() & (col(READING) > MAX_USAGE_SECONDS)
    capped_cols = {
        "was_capped": exceeds_cap,
        READING: when(exceeds_cap, MAX_USAGE_SECONDS).otherwise(col(READING)),
    }
    return (
        clean_log(read_log(spark, data_dir))
        .select(*RECORD_COLUMNS)
        .withColumns(capped_cols)
    )


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of records dropped by cleaning, overall and by person, date and variable, in one scan."""
    scopes = {"person": PERSON, "date": DATE, "variable": VARIABLE}
    log = read_log(spark, data_dir).withColumn(
        "dropped", is_invalid_duration(is_app_use())
    )
    counts = log.groupingSets(
        [*([column] for column in scopes.values()), []], *scopes.values()
    ).agg(count("*").alias("n_records"), count_if("dropped").alias("n_dropped"))
    names = (when(isnotnull(column), name) for name, column in scopes.items())
    values = (col(column).cast("string") for column in scopes.values())
    return counts.select(
        coalesce(*names, lit("total")).alias("scope_name"),
        coalesce(*values, lit("all")).alias("scope_value"),
        "n_records",
        "n_dropped",
        try_divide(100 * col("n_dropped"), "n_records").alias("pct_dropped"),
    )
