"""Streaming jobs on the live sensor log."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, datediff, lit, when, window

from dayloom.functions.clock import trunc_to_month
from dayloom.functions.values import clip_above, constant
from dayloom.operators.cleaning import duration_fault_counts
from dayloom.operators.daily import filter_by_measures
from dayloom.operators.history import merge_date_ranges
from dayloom.plans.shared import clean_log, is_app_use, filter_mood_readings
from dayloom.sources.tables import read_measures
from dayloom.sources.upserts import UpsertTable
from dayloom.spec import DATE, DAY_KEY, PERSON, READING, RECORD_KEY, TIME, VARIABLE
from dayloom.streaming.runner import run_available_now, upsert_stream, stream_log
from dayloom.study import HISTORY_DAYS, MAX_USAGE_SECONDS, MIN_USAGE_SECONDS
from dayloom.workspace import checkpoint, resolve_output_dir

_RUN_KEY = (PERSON, "last_date")


def stream_daily_measures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each person's cleaned daily measures. Caps apply to the running daily aggregate, not per batch."""
    output_dir = resolve_output_dir(spark, out_dir, "daily-measures")
    measures = read_measures(spark, data_dir)
    readings = filter_by_measures(
        clean_log(stream_log(spark, data_dir, output_dir)), measures
    )
    totals = readings.groupBy(*DAY_KEY, VARIABLE).agg(
        count("*").alias("n_readings"), F.sum(READING).alias("total")
    )

    measure_by_variable = {
        variable: asdict(spec) for spec in measures for variable in spec.variables
    }
    measure = constant(
        measure_by_variable,
        "map<string, struct<name: string, rule: string, cap: double>>",
    )[col(VARIABLE)]
    value = when(measure["rule"] == "mean", col("total") / col("n_readings")).otherwise(
        col("total")
    )
    capped = clip_above(value, measure["cap"])
    updates = totals.select(
        *DAY_KEY,
        measure["name"].alias("measure_name"),
        "n_readings",
        capped.alias("daily_value"),
    )
    return upsert_stream(updates, output_dir, [*DAY_KEY, "measure_name"], DATE)


def stream_duration_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count missing, negative, too-short and too-long app usage durations by category and received date."""
    output_dir = resolve_output_dir(spark, out_dir, "duration-audit")
    app_usage = stream_log(spark, data_dir, output_dir).filter(is_app_use())
    counts = app_usage.groupBy(
        col("received_at").cast("date").alias("received_date"), VARIABLE
    ).agg(*duration_fault_counts(MIN_USAGE_SECONDS, MAX_USAGE_SECONDS))
    return upsert_stream(
        counts, output_dir, ["received_date", VARIABLE], "received_date"
    )


def stream_duplicate_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect duplicate (person, time, variable) keys, even when the records arrive weeks apart."""
    output_dir = resolve_output_dir(spark, out_dir, "duplicate-keys")
    key_counts = (
        stream_log(spark, data_dir, output_dir)
        .groupBy(*RECORD_KEY)
        .agg(
            count("*").alias("n_records"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    return upsert_stream(
        key_counts.filter(col("n_records") > 1), output_dir, RECORD_KEY, TIME
    )


def stream_sliding_record_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain per-person record counts over sliding windows of five calendar days."""
    output_dir = resolve_output_dir(spark, out_dir, "sliding-counts")
    windows = window(TIME, f"{HISTORY_DAYS} days", "1 day")
    counts = (
        stream_log(spark, data_dir, output_dir)
        .groupBy(PERSON, windows)
        .count()
        .select(
            PERSON,
            col("window.start").cast("date").alias("first_date"),
            date_sub(col("window.end").cast("date"), 1).alias("last_date"),
            col("count").alias("n_records"),
            (col("count") / HISTORY_DAYS).alias("records_per_day"),
        )
    )
    return upsert_stream(counts, output_dir, [PERSON, "first_date"], "first_date")


def _to_daily_intervals(readings: DataFrame) -> DataFrame:
    return readings.groupBy(PERSON, col(DATE).alias("first_date")).agg(
        F.max(DATE).alias("last_date"), count("*").alias("n_readings")
    )


def _add_month_partition(runs: DataFrame) -> DataFrame:
    return runs.withColumn("month", trunc_to_month(col("last_date")))


def stream_mood_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each person's runs of consecutive days with mood readings, merging runs when late data fills a gap.

    The stored runs are the only state. They are partitioned by end month, so each batch prunes partitions too old
    to overlap or adjoin its dates. Batches are pre-aggregated by person and day to avoid skew from people with many
    records. Only changed runs are upserted, and runs superseded by a merge are deleted.
    """
    output_dir = resolve_output_dir(spark, out_dir, "mood-runs")
    readings = filter_mood_readings(stream_log(spark, data_dir, output_dir)).select(
        *DAY_KEY
    )
    table = UpsertTable(
        spark,
        f"{output_dir}/table",
        _add_month_partition(_to_daily_intervals(readings)).schema,
        _RUN_KEY,
        "month",
    )

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        if not table.needs(batch_id):
            return
        intervals = _to_daily_intervals(batch_df)
        (first_month,) = batch_df.agg(trunc_to_month(date_sub(F.min(DATE), 1))).first()
        candidate_runs = table.read().filter(col("month") >= lit(first_month))
        existing_runs = checkpoint(
            candidate_runs.join(intervals, PERSON, "left_semi").select(
                *intervals.columns
            )
        )
        merged_runs = checkpoint(
            merge_date_ranges(existing_runs.unionByName(intervals), ["n_readings"])
        )
        updates = merged_runs.join(existing_runs, intervals.columns, "left_anti")
        removals = existing_runs.join(merged_runs, list(_RUN_KEY), "left_anti")
        table.upsert(
            batch_id,
            checkpoint(_add_month_partition(updates)),
            checkpoint(_add_month_partition(removals)),
        )

    run_available_now(readings, output_dir, merge_batch, mode="append")
    n_days = datediff("last_date", "first_date") + 1
    meets_min_length = (n_days > HISTORY_DAYS).alias("long_enough")
    return table.read().select(
        PERSON,
        "first_date",
        "last_date",
        n_days.alias("n_days"),
        "n_readings",
        meets_min_length,
    )
