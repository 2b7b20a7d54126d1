"""Prediction metrics. Every function takes a DataFrame with non-null ``actual`` and ``predicted`` columns."""

import sys
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from dayloom.functions.values import constant
from dayloom.workspace import collect_at_most

CLASS_SCORES = ("precision_score", "recall_score", "f1_score")
MAX_MODELS = 10_000

_MODELS_PER_BATCH = 5


def _prediction_error(noise: float) -> Column:
    error = F.abs(col("predicted") - col("actual"))
    return when(error < noise, 0.0).otherwise(error) if noise else error


def r2(noise: float = 0.0, min_rows: int = 2) -> Column:
    """Return the R-squared aggregate, 1 - MSE / variance of ``actual``, or null with fewer than ``min_rows`` rows.

    If ``actual`` is constant, the score is 1 for a perfect forecast and 0 otherwise. Errors and differences below
    ``noise`` are treated as 0, so that floating-point error in a mean cannot change that result.
    """
    error = _prediction_error(noise)
    actual_range = F.max("actual") - F.min("actual")
    mse = avg(error * error)
    score = when(
        (actual_range == 0) | (actual_range < noise), (mse == 0).cast("double")
    )
    return when(
        count(error) >= min_rows,
        score.otherwise(1 - try_divide(mse, var_pop("actual"))),
    )


def error_scores(
    near_miss: float, noise: float = 0.0, fewest_for_r2: int = 2
) -> list[Column]:
    """Return the ``n_rows``, ``mse``, ``rmse``, ``mae``, ``mape``, ``r2`` and ``share_within`` aggregates.

    ``mape`` is a fraction, and ``share_within`` is the fraction of absolute errors strictly below ``near_miss``.
    """
    error = _prediction_error(noise)
    mse = avg(error * error)
    return [
        count(error).alias("n_rows"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        avg(error).alias("mae"),
        avg(error / greatest(F.abs("actual"), lit(sys.float_info.epsilon))).alias(
            "mape"
        ),
        r2(noise, fewest_for_r2).alias("r2"),
        avg((error < near_miss).cast("double")).alias("share_within"),
    ]


def accuracy() -> Column:
    """Return an aggregate for the fraction of correct predictions."""
    return avg((col("actual") == col("predicted")).cast("double"))


def accuracy_scores() -> list[Column]:
    """Return the ``n_rows``, ``n_correct`` and ``accuracy`` aggregates."""
    n_correct = count_if(col("actual") == col("predicted"))
    return [
        count("*").alias("n_rows"),
        n_correct.alias("n_correct"),
        accuracy().alias("accuracy"),
    ]


def confusion_matrix(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each group's rows by ``actual`` and ``predicted`` class, as a square matrix over the group's classes.

    Rows are aggregated first, so only one count per matrix cell is collected to fill in the missing cells with zeros.
    """
    counts = predictions.groupBy(*keys, "actual", "predicted").count()
    cell = struct("actual", "predicted")
    matrices = counts.groupBy(*keys).agg(
        array_union(collect_set("actual"), collect_set("predicted")).alias("labels"),
        map_from_entries(collect_list(struct(cell, "count"))).alias("cells"),
    )
    label_pairs = matrices.withColumn("actual", explode("labels")).withColumn(
        "predicted", explode("labels")
    )
    n_rows = coalesce(try_element_at("cells", cell), lit(0))
    return label_pairs.select(*keys, "actual", "predicted", n_rows.alias("n_rows"))


def class_report(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and ``support`` per group and ``label_name``. Division by zero yields 0.

    Two extra labels per group, ``macro`` and ``weighted``, hold the unweighted and support-weighted averages.
    """
    counts = predictions.groupBy(*keys, "actual", "predicted").count()
    label_counts = counts.select(
        "*", explode(array_distinct(array("actual", "predicted"))).alias("label")
    )
    is_actual = col("actual") == col("label")
    is_predicted = col("predicted") == col("label")
    support, n_pred, n_correct = (
        F.sum(when(condition, col("count")).otherwise(0))
        for condition in (is_actual, is_predicted, is_actual & is_predicted)
    )
    ratios = (
        try_divide(n_correct, n_pred),
        try_divide(n_correct, support),
        2 * n_correct / (support + n_pred),
    )
    per_class = label_counts.groupBy(*keys, "label").agg(
        *(
            coalesce(ratio, lit(0.0)).alias(name)
            for name, ratio in zip(CLASS_SCORES, ratios)
        ),
        support.alias("support"),
    )

    # Each class contributes to three report rows: its own and the two averages.
    report_labels = array(col("label").cast("string"), lit("macro"), lit("weighted"))
    weight = when(col("label_name") == "weighted", col("support")).otherwise(1)
    return (
        per_class.withColumn("label_name", explode(report_labels))
        .groupBy(*keys, "label_name")
        .agg(
            *(
                (F.sum(weight * col(name)) / F.sum(weight)).alias(name)
                for name in CLASS_SCORES
            ),
            F.sum("support").alias("support"),
        )
    )


def compare_models_pairwise(
    predictions: DataFrame,
    example_keys: Sequence[str],
    score_fn: Callable[[Column, Column], Sequence[Column]],
) -> DataFrame:
    """Compute ``n_shared`` and the ``score_fn`` metrics for each pair of models over the examples both predicted.

    ``predictions`` has ``model_name`` and ``predicted``, with at most one row per model and ``example_keys``.
    ``score_fn`` builds aggregates from two prediction columns, which are both null for examples that aren't shared.
    To avoid a self-join, one shuffle pivots each example's predictions into a row, and one aggregation scores each
    model against the others.
    """
    models = sorted(
        name
        for (name,) in collect_at_most(
            predictions.select("model_name").distinct(), MAX_MODELS, "models"
        )
    )
    names = constant(models, "array<string>")
    by_name = map_from_entries(collect_list(struct("model_name", "predicted")))
    pivoted = (
        predictions.groupBy(*example_keys)
        .agg(by_name.alias("by_name"))
        .select(
            *example_keys,
            transform(names, lambda name: try_element_at("by_name", name)).alias(
                "answers"
            ),
        )
    )

    def score_pair(offset: int) -> Column:
        idx = col("first_rival") + offset
        pred_b = get("answers", idx)
        pred_a = when(pred_b.isNotNull(), col("own"))
        return struct(
            get(names, idx).alias("model_b"),
            count(pred_a).alias("n_shared"),
            *score_fn(pred_a, pred_b),
        )

    # Compare each model with the later ones in batches, so the aggregation stays narrow for any number of models.
    exploded = pivoted.select("*", posexplode("answers").alias("place", "own"))
    batch_starts = sequence(
        col("place") + 1, lit(len(models) - 1), lit(_MODELS_PER_BATCH)
    )
    candidates = exploded.filter(isnotnull("own") & (col("place") < len(models) - 1))
    totals = (
        candidates.withColumn("first_rival", explode(batch_starts))
        .groupBy("place", "first_rival")
        .agg(array(*map(score_pair, range(_MODELS_PER_BATCH))).alias("results"))
    )
    return totals.select(
        get(names, "place").alias("model_a"), inline("results")
    ).filter(col("n_shared") > 0)
