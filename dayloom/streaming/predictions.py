"""Streaming jobs that generate forecasts and monitor forecast errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_list,
    count,
    current_timestamp,
    date_add,
    datediff,
    explode,
    get,
    sort_array,
    struct,
    transform,
    trunc,
)

from dayloom.functions.sampling import TEST
from dayloom.operators.evaluation import error_scores
from dayloom.plans.scoring import REGRESSOR, predict_with_stored_network
from dayloom.plans.shared import filter_split
from dayloom.sources.stages import read_or_empty, store
from dayloom.spec import DATE, DAY_KEY, PERSON
from dayloom.streaming.runner import run_available_now, upsert_stream, stream_table
from dayloom.study import FEATURES, HISTORY_DAYS, ERROR_TOLERANCE
from dayloom.workspace import resolve_output_dir


def _emit_completed_windows(days: DataFrame) -> DataFrame:
    """Emit each ``forecast_date`` and its ``history`` in the micro-batch that completes the window.

    ``days`` must be a deduplicated stream. State is keyed by person and forecast month, so only the last few days
    of each month are stored twice.
    """
    # In a streaming query this is the batch start time, which distinguishes new rows from those already in state.
    batch_time = current_timestamp()
    forecast_months = array_distinct(
        array(*(trunc(date_add(DATE, offset), "month") for offset in (1, HISTORY_DAYS)))
    )
    day = struct(
        DATE, array(*FEATURES).alias("features"), batch_time.alias("batch_time")
    )
    by_month = (
        days.withColumn("day", day)
        .withColumn("month", explode(forecast_months))
        .groupBy(PERSON, "month")
    )
    by_month = by_month.agg(sort_array(collect_list("day")).alias("days"))

    window_slices = transform(
        "days", lambda _, start: F.slice("days", start + 1, HISTORY_DAYS)
    )
    windows = by_month.select(PERSON, "month", explode(window_slices).alias("stretch"))
    first_date, last_date = (
        get("stretch", index)[DATE] for index in (0, HISTORY_DAYS - 1)
    )
    is_complete = (
        datediff(last_date, first_date) == HISTORY_DAYS - 1
    ) & array_contains("stretch.batch_time", batch_time)
    windows = windows.withColumn("forecast_date", date_add(last_date, 1))
    completed_windows = windows.filter(
        is_complete & (trunc("forecast_date", "month") == col("month"))
    )
    return completed_windows.select(
        PERSON, "forecast_date", col("stretch.features").alias("history")
    )


def stream_sequence_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast a person's next-day mood with the stored regressor as soon as five consecutive days have arrived.

    Each window is scored and appended to ``forecasts`` by the batch that completes it. Duplicate days are ignored.
    """
    output_dir = resolve_output_dir(spark, out_dir, "sequence-scoring")
    days = stream_table(spark, data_dir, "feature_days", output_dir).dropDuplicates(
        list(DAY_KEY)
    )
    prediction_col = predict_with_stored_network(spark, data_dir, REGRESSOR)[0].alias(
        "predicted_mood"
    )
    forecasts = _emit_completed_windows(days).select(
        PERSON, "forecast_date", prediction_col
    )
    run_available_now(
        forecasts,
        output_dir,
        lambda batch_df, batch_id: store(
            batch_df, f"{output_dir}/forecasts/batch={batch_id}"
        ),
    )
    return read_or_empty(spark, f"{output_dir}/forecasts", forecasts.schema).drop(
        "batch"
    )


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each model's daily test error as predictions arrive, and count the rows that can't be scored."""
    output_dir = resolve_output_dir(spark, out_dir, "forecast-errors")
    keys = ("model_name", DATE)
    test_df = filter_split(
        stream_table(spark, data_dir, "value_forecasts", output_dir), TEST
    )
    error_metrics = (
        test_df.groupBy(*keys)
        .agg(count("*").alias("n_arrived"), *error_scores(ERROR_TOLERANCE))
        .select(
            *keys,
            col("n_rows").alias("n_scored"),
            (col("n_arrived") - col("n_rows")).alias("n_skipped"),
            *("mae", "rmse", "share_within"),
        )
    )
    return upsert_stream(error_metrics, output_dir, keys, DATE)
