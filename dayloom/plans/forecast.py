"""End-to-end pipeline that trains a model on the raw log and writes a next-day mood forecast for each person."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lead

from dayloom.models.examples import shard
from dayloom.models.forest import Forest
from dayloom.operators.history import (
    date_ordered_window,
    filter_days_with_history,
    mean_summaries,
    trailing_mean_name,
    build_forecast_windows,
)
from dayloom.operators.regression_imputer import RegressionImputer
from dayloom.plans.forests import INPUTS, REGRESSORS
from dayloom.plans.shared import build_capped_mood_days
from dayloom.plans.training_tables import completed_features
from dayloom.sources import files
from dayloom.sources.stages import store
from dayloom.sources.tables import read_log, read_measures
from dayloom.spec import DATE, DAY_KEY, PERSON, Measure
from dayloom.study import FEATURES, HISTORY_DAYS, IMPUTED, MOOD, TOTALS
from dayloom.workspace import checkpoint, resolve_output_dir

# Written after the forest is saved and cleared when the imputer is overwritten, so it exists only if the two match.
_MODEL_SAVED_MARKER = "imputer/_SAVED_WITH_FOREST"


def forecast_next_day_mood(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a random forest on the full log and write a ``forecast`` for everyone whose last five days have a mood.

    The ``imputer`` and ``forest`` are saved alongside it, so ``forecast_with_saved_model`` can skip training.
    """
    model_dir = resolve_output_dir(spark, out_dir, "forecast")
    measures = read_measures(spark, data_dir)
    days = checkpoint(build_capped_mood_days(read_log(spark, data_dir), measures))
    imputer = RegressionImputer.fit(days, IMPUTED, TOTALS)
    features = completed_features(days, imputer, measures)

    examples = filter_days_with_history(
        features, mean_summaries([MOOD, *FEATURES], HISTORY_DAYS), HISTORY_DAYS
    )
    examples = examples.select(
        *DAY_KEY, array(*INPUTS).alias("inputs"), col(MOOD).alias("label")
    )
    forest = Forest.fit(shard(examples), REGRESSORS["tuned"])

    store(imputer.to_table(spark), f"{model_dir}/imputer")
    forest.save(spark, f"{model_dir}/forest")
    files.touch(spark, f"{model_dir}/{_MODEL_SAVED_MARKER}")
    return store(_forecast(features, forest), f"{model_dir}/forecast")


def forecast_from_folder(
    log: DataFrame, measures: Sequence[Measure], model_dir: str
) -> DataFrame:
    """Forecast from ``log`` with the imputer and forest saved in ``model_dir``, overwriting its ``forecast`` table."""
    spark = log.sparkSession
    imputer = RegressionImputer.from_table(spark.read.parquet(f"{model_dir}/imputer"))
    features = completed_features(
        build_capped_mood_days(log, measures), imputer, measures
    )
    return store(
        _forecast(features, Forest.load(spark, f"{model_dir}/forest")),
        f"{model_dir}/forecast",
    )


def forecast_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_name: str = "newer_log",
) -> DataFrame:
    """Forecast from the newer log with the model that ``forecast_next_day_mood`` saved in ``out_dir``.

    If the saved model is missing or incomplete, that job runs first; otherwise the training log isn't read.
    """
    model_dir = resolve_output_dir(spark, out_dir, "forecast")
    log = read_log(spark, data_dir, log_name)
    if not files.exists(spark, f"{model_dir}/{_MODEL_SAVED_MARKER}"):
        forecast_next_day_mood(spark, data_dir, model_dir)
    return forecast_from_folder(log, read_measures(spark, data_dir), model_dir)


def _forecast(features: DataFrame, forest: Forest) -> DataFrame:
    flagged = features.withColumn(
        "is_latest", lead(DATE).over(date_ordered_window()).isNull()
    )
    latest = build_forecast_windows(
        flagged, mean_summaries([MOOD, *FEATURES], HISTORY_DAYS), HISTORY_DAYS
    ).filter("is_latest")
    model_inputs = latest.select(
        PERSON,
        "forecast_date",
        trailing_mean_name(MOOD, HISTORY_DAYS),
        array(*INPUTS).alias("inputs"),
    )
    forecast = forest.predict(model_inputs, "predicted_mood").drop("inputs")
    return forecast.limit(0) if forest.model is None else forecast
