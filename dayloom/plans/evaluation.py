"""Jobs that evaluate, compare, export and log saved predictions. Metrics skip rows with a null label or prediction."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from dayloom.functions.classes import cross_entropy, top_class
from dayloom.functions.sampling import TEST
from dayloom.operators.evaluation import (
    accuracy_scores,
    class_report,
    confusion_matrix,
    error_scores,
    compare_models_pairwise,
)
from dayloom.operators.history import filter_days_with_history
from dayloom.plans.shared import aggregate_daily_moods, filter_split
from dayloom.sources.run_log import append_entries, as_entries, read_run_log
from dayloom.sources.stages import read_written_csv, write_csv
from dayloom.sources.tables import read_log, read_table
from dayloom.spec import DAY_KEY, PERSON, SPLIT
from dayloom.study import HISTORY_DAYS, MOOD, ERROR_TOLERANCE
from dayloom.workspace import checkpoint, collect_at_most, resolve_output_dir

MAX_SPLITS = 1000
LOGGED_METRICS = ("mse", "rmse", "mae", "share_within", "r2")

_MODEL_AND_SPLIT = ("model_name", SPLIT)
_EXAMPLE_KEY = (*DAY_KEY, "actual")


def _read_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "value_forecasts").filter(
        isnotnull("actual") & isnotnull("predicted")
    )


def _read_class_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = read_table(spark, data_dir, "class_forecasts").filter(
        isnotnull("actual_class") & isnotnull("scores")
    )
    return scored.withColumns(
        {"actual": col("actual_class"), "predicted": top_class(col("scores"))}
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE, MAPE, R2 and the share of mood predictions within tolerance, per model and split."""
    return (
        _read_regression_predictions(spark, data_dir)
        .groupBy(*_MODEL_AND_SPLIT)
        .agg(*error_scores(ERROR_TOLERANCE))
    )


def class_accuracy_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and mean cross-entropy per model and split, without normalising the saved class scores."""
    loss = avg(cross_entropy(col("scores"), col("actual"))).alias("mean_loss")
    return (
        _read_class_predictions(spark, data_dir)
        .groupBy(*_MODEL_AND_SPLIT)
        .agg(*accuracy_scores(), loss)
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model and split."""
    matrices = confusion_matrix(
        _read_class_predictions(spark, data_dir), _MODEL_AND_SPLIT
    )
    return matrices.withColumnsRenamed(
        {"actual": "actual_class", "predicted": "predicted_class"}
    )


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with macro and weighted averages, per model and split."""
    return class_report(_read_class_predictions(spark, data_dir), _MODEL_AND_SPLIT)


def _regression_comparison_aggs(a: Column, b: Column) -> list[Column]:
    abs_error_a = F.abs(a - col("actual"))
    abs_error_b = F.abs(b - col("actual"))
    return [
        avg(abs_error_a * abs_error_a).alias("mse_a"),
        avg(abs_error_b * abs_error_b).alias("mse_b"),
        avg(abs_error_a).alias("mae_a"),
        avg(abs_error_b).alias("mae_b"),
        count_if(abs_error_a < abs_error_b).alias("n_a_closer"),
        count_if(abs_error_b < abs_error_a).alias("n_b_closer"),
    ]


def compare_value_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regression models pairwise on shared test examples, matched by person, date and actual value."""
    return compare_models_pairwise(
        filter_split(_read_regression_predictions(spark, data_dir), TEST),
        _EXAMPLE_KEY,
        _regression_comparison_aggs,
    )


def _class_comparison_aggs(a: Column, b: Column) -> list[Column]:
    is_correct_a = a == col("actual")
    is_correct_b = b == col("actual")
    return [
        avg(is_correct_a.cast("double")).alias("accuracy_a"),
        avg(is_correct_b.cast("double")).alias("accuracy_b"),
        count_if(is_correct_a & ~is_correct_b).alias("n_only_a"),
        count_if(is_correct_b & ~is_correct_a).alias("n_only_b"),
        avg((a == b).cast("double")).alias("agreement"),
    ]


def compare_class_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classifiers pairwise on shared test examples, matched by person, date and actual class."""
    return compare_models_pairwise(
        filter_split(_read_class_predictions(spark, data_dir), TEST),
        _EXAMPLE_KEY,
        _class_comparison_aggs,
    )


def export_class_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the test split's true and predicted classes as CSV, partitioned by model, and read them back."""
    scored = filter_split(read_table(spark, data_dir, "class_forecasts"), TEST).filter(
        isnotnull("scores")
    )
    predictions = scored.select(
        "model_name",
        *DAY_KEY,
        col("actual_class").alias("true_class"),
        top_class(col("scores")).alias("predicted_class"),
    )
    path = f"{resolve_output_dir(spark, out_dir, 'class-predictions')}/predictions"
    write_csv(predictions, path, folder_per="model_name")
    return read_written_csv(spark, path, predictions.schema)


def append_run_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    near_miss: float = ERROR_TOLERANCE,
) -> DataFrame:
    """Append one evaluation run per split to ``run_log`` and return the log without timestamps or settings."""
    path = f"{resolve_output_dir(spark, out_dir, 'evaluation')}/run_log"
    metrics = checkpoint(
        _read_regression_predictions(spark, data_dir)
        .groupBy(*_MODEL_AND_SPLIT)
        .agg(*error_scores(near_miss))
    )
    for (split,) in sorted(
        collect_at_most(metrics.select(SPLIT).distinct(), MAX_SPLITS, "splits")
    ):
        append_entries(
            as_entries(filter_split(metrics, split), LOGGED_METRICS),
            path,
            split,
            {"near_miss": near_miss},
        )
    return read_run_log(spark, path).select(
        "run_name", "model_name", "metric_name", "metric_value", "n_rows"
    )


def trailing_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the five-day trailing mean as a baseline forecast of next-day mood, per person and overall."""
    examples = filter_days_with_history(
        aggregate_daily_moods(read_log(spark, data_dir)),
        {"predicted": avg(MOOD)},
        HISTORY_DAYS,
    )
    metrics = (
        examples.withColumnRenamed(MOOD, "actual")
        .rollup(PERSON)
        .agg(*error_scores(ERROR_TOLERANCE, noise=1e-9))
    )
    return metrics.filter(col("n_rows") > 0).select(
        when(isnull(PERSON), "total").otherwise("person").alias("scope_name"),
        coalesce(PERSON, lit("all")).alias("scope_value"),
        *("n_rows", "mse", "rmse", "mae", "r2"),
    )
