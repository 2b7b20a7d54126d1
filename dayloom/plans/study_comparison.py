"""End-to-end study pipeline: compare how well each model type predicts mood for unseen participants."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, flatten

from dayloom.functions.sampling import TEST, TRAIN, holdout
from dayloom.models.examples import shard
from dayloom.models.forest import Forest
from dayloom.models.training import NetworkSettings, train_networks
from dayloom.operators.evaluation import error_scores
from dayloom.operators.history import (
    filter_days_with_history,
    mean_summaries,
    sequence_summary,
)
from dayloom.operators.regression_imputer import RegressionImputer
from dayloom.operators.scaling import RangeScaler
from dayloom.plans.forests import INPUTS, REGRESSORS
from dayloom.plans.sequences import REGRESSOR, record_run
from dayloom.plans.shared import build_capped_mood_days, filter_split
from dayloom.plans.training_tables import completed_features, days_of_long_runs
from dayloom.sources.stages import store, write_csv
from dayloom.sources.tables import read_log, read_measures
from dayloom.spec import DAY_KEY, PERSON, SPLIT
from dayloom.study import (
    FEATURES,
    HISTORY_DAYS,
    IMPUTED,
    MOOD,
    ERROR_TOLERANCE,
    TEST_FRACTION,
    TOTALS,
)
from dayloom.workspace import checkpoint, run_concurrently, resolve_output_dir

FORECASTS = ("trailing", "forest", "network")


def compare_forest_and_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: NetworkSettings = REGRESSOR,
) -> DataFrame:
    """Forecast mood from the raw log with a trailing five-day mean, a random forest and a recurrent network.

    The holdout split is by person: the imputer, scaler and models are fitted on three quarters of the participants.
    Writes ``test_scores`` and ``predictions`` (CSV) for the test split, saves the ``network`` and appends its
    training losses to ``run_log``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "study-comparison")
    measures = read_measures(spark, data_dir)
    days = days_of_long_runs(
        build_capped_mood_days(read_log(spark, data_dir), measures)
    )
    days = days.withColumn(SPLIT, holdout([PERSON], TEST_FRACTION))
    features = completed_features(
        days,
        RegressionImputer.fit(filter_split(days, TRAIN), IMPUTED, TOTALS),
        measures,
    )

    summaries = mean_summaries([MOOD, *FEATURES], HISTORY_DAYS) | sequence_summary(
        FEATURES
    )
    columns = (
        col(MOOD).alias("label"),
        array(*INPUTS).alias("inputs"),
        flatten("history").alias("days"),
    )
    examples = shard(
        filter_days_with_history(features, summaries, HISTORY_DAYS).select(
            *DAY_KEY, SPLIT, *columns
        )
    )
    train_df = filter_split(examples, TRAIN)
    scaler = RangeScaler.fit(filter_split(features, TRAIN), FEATURES)
    # Fit concurrently so the forest can use the cores left idle by the last shards of each network training round.
    fit_network = partial(
        train_networks, train_df.withColumn("inputs", col("days")), scaler, [settings]
    )
    fit_forest = partial(Forest.fit, train_df, REGRESSORS["tuned"])
    (training_result,), forest = run_concurrently(
        lambda fit: fit(), (fit_network, fit_forest), spark
    )
    predictions = forest.predict(examples, "forest").select(
        *DAY_KEY,
        col("label").alias("actual"),
        SPLIT,
        col("inputs")[0].alias("trailing"),
        "forest",
        training_result.network.outputs("days")[0].alias("network"),
    )
    predictions = checkpoint(predictions)

    test_df = filter_split(predictions, TEST).drop(SPLIT)
    by_model = test_df.unpivot(
        "actual", list(FORECASTS), "model_name", "predicted"
    ).groupBy("model_name")
    store(by_model.agg(*error_scores(ERROR_TOLERANCE)), f"{output_dir}/test_scores")
    write_csv(test_df, f"{output_dir}/predictions")
    record_run(spark, output_dir, "comparison", training_result)
    return predictions.withColumnsRenamed(
        {name: f"predicted_{name}" for name in FORECASTS}
    )
