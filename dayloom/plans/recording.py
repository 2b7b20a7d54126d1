"""Jobs that report record counts and phone usage times per person."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    sort_array,
    struct,
    when,
)

from dayloom.functions.clock import add_seconds, to_hhmm
from dayloom.operators.daily import fill_observed_dates
from dayloom.operators.ordering import number_rows
from dayloom.plans.profile import coverage_matrix
from dayloom.plans.shared import is_app_use
from dayloom.sources.tables import read_log
from dayloom.spec import DATE, DAY_KEY, PERSON, READING, TIME, VARIABLE
from dayloom.study import HISTORY_DAYS, MOOD_VARIABLE

SECONDS_PER_HOUR = 3600


def _build_record_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    counts_df = (
        read_log(spark, data_dir).groupBy(*DAY_KEY).agg(count("*").alias("n_records"))
    )
    return fill_observed_dates(counts_df, ["n_records"])


def mood_report_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each person's mood reports for every date in the log, zero-filling days without reports."""
    report_count = count_if(col(VARIABLE) == MOOD_VARIABLE).alias("n_reports")
    return fill_observed_dates(
        read_log(spark, data_dir).groupBy(*DAY_KEY).agg(report_count), ["n_reports"]
    )


def variable_report_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per person, variable and observed date, to show when a sensor stopped reporting."""
    counts_df = coverage_matrix(spark, data_dir)
    return fill_observed_dates(counts_df, counts_df.drop(*DAY_KEY).columns)


def rolling_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's daily record count and its rolling mean over the current and four prior observed dates."""
    window = Window.partitionBy(PERSON).orderBy(DATE).rowsBetween(1 - HISTORY_DAYS, 0)
    rolling_mean = when(
        count("*").over(window) == HISTORY_DAYS, avg("n_records").over(window)
    )
    return _build_record_grid(spark, data_dir).withColumn("rolling_mean", rolling_mean)


def record_counts_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person with an array of record counts for all observed dates, in date order."""
    sorted_counts = sort_array(collect_list(struct(DATE, "n_records")))
    return (
        _build_record_grid(spark, data_dir)
        .groupBy(PERSON)
        .agg(
            sorted_counts["n_records"].alias("daily_counts"),
            F.sum("n_records").alias("n_records"),
        )
    )


def daily_usage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app user's usage hours for every date with any usage, attributing sessions to their start date."""
    usage_df = read_log(spark, data_dir).filter(is_app_use() & (col(READING) > 0))
    hours_df = usage_df.groupBy(*DAY_KEY).agg(
        (F.sum(READING) / SECONDS_PER_HOUR).alias("usage_hours")
    )
    return fill_observed_dates(hours_df, ["usage_hours"])


def usage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end time of each app usage record, with a sequence number per person and day."""
    usage_df = read_log(spark, data_dir).filter(is_app_use()).drop("received_at")
    numbered_df = number_rows(usage_df, DAY_KEY, [TIME, "record_id"], "seq_no")
    return numbered_df.withColumn(
        "end_time", add_seconds(col(TIME), col(READING))
    ).select(
        "record_id",
        *DAY_KEY,
        "seq_no",
        VARIABLE,
        TIME,
        "end_time",
        to_hhmm(col(TIME)).alias("start_clock"),
        to_hhmm(col("end_time")).alias("end_clock"),
    )
