"""Deterministic batch inference jobs for the stored recurrent networks. No training is performed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, flatten, last

from dayloom.functions.classes import softmax, top_class
from dayloom.models.network import Network
from dayloom.operators.evaluation import error_scores
from dayloom.operators.history import (
    filter_days_with_history,
    sequence_summary,
    build_forecast_windows,
)
from dayloom.plans.shared import build_capped_mood_days, build_features
from dayloom.sources.tables import read_log, read_measures, read_table
from dayloom.spec import DAY_KEY, PERSON
from dayloom.study import (
    FEATURES,
    HISTORY_DAYS,
    MOOD,
    MOOD_CLASS,
    N_CLASSES,
    ERROR_TOLERANCE,
)

CLASSIFIER = "class_net"
REGRESSOR = "value_net"


def predict_with_stored_network(
    spark: SparkSession, data_dir: str, network_name: str
) -> Column:
    """Load a stored network and return its outputs for the windows in the ``history`` column."""
    weights_df = read_table(spark, data_dir, "network_weights").filter(
        col("network_name") == network_name
    )
    return Network.from_table(weights_df).outputs(flatten("history"))


def score_sequence_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each five-day window with the stored classifier, returning five probabilities and the predicted class."""
    windows_df = filter_days_with_history(
        read_table(spark, data_dir, "feature_days"),
        sequence_summary(FEATURES),
        HISTORY_DAYS,
    )
    scored_df = windows_df.withColumn(
        "outputs", predict_with_stored_network(spark, data_dir, CLASSIFIER)
    )
    return scored_df.select(
        *DAY_KEY,
        col(MOOD_CLASS).alias("actual_class"),
        *(
            prob.alias(f"p{label}")
            for label, prob in enumerate(softmax(col("outputs"), N_CLASSES), start=1)
        ),
        top_class(col("outputs")).alias("predicted_class"),
    )


def score_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast mood from the raw log with the stored regressor, for each day following five consecutive mood days."""
    measures = read_measures(spark, data_dir)
    features_df = build_features(
        build_capped_mood_days(read_log(spark, data_dir), measures).fillna(0.0),
        measures,
    )
    prediction = predict_with_stored_network(spark, data_dir, REGRESSOR)[0].alias(
        "predicted_mood"
    )
    return build_forecast_windows(
        features_df, sequence_summary(FEATURES), HISTORY_DAYS
    ).select(PERSON, "forecast_date", prediction)


def evaluate_stored_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored regressor against the five-day mean and previous-day baselines on the same windows."""
    baselines = {"trailing_mean": avg(MOOD), "previous_day": last(MOOD)}
    features_df = read_table(spark, data_dir, "feature_days")
    windows_df = filter_days_with_history(
        features_df, {**sequence_summary(FEATURES), **baselines}, HISTORY_DAYS
    )
    scored_df = windows_df.withColumns(
        {
            REGRESSOR: predict_with_stored_network(spark, data_dir, REGRESSOR)[0],
            "actual": col(MOOD),
        }
    )
    predictions_df = scored_df.unpivot(
        "actual", [REGRESSOR, *baselines], "model_name", "predicted"
    )
    metrics_df = predictions_df.groupBy("model_name").agg(
        *error_scores(ERROR_TOLERANCE, fewest_for_r2=1)
    )
    return metrics_df.select(
        "model_name", col("n_rows").alias("n_examples"), "mse", "rmse", "mae", "r2"
    )
