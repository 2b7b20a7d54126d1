"""Jobs that compute feature correlations and rank features by mutual information with mood."""

from pyspark.sql import DataFrame, SparkSession

from dayloom.operators.correlation import approx_rank_correlations, rank_correlations
from dayloom.operators.information import (
    select_top_features,
    binned_mutual_information,
    knn_mutual_information,
)
from dayloom.sources.tables import read_table
from dayloom.spec import DAY_KEY
from dayloom.study import FEATURES, MEASURE_NAMES, MOOD, MOOD_CLASS

FEATURES_TO_KEEP = 20


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Spearman correlation matrix of all features, mood and mood class."""
    return rank_correlations(
        read_table(spark, data_dir, "feature_days"),
        [MOOD_CLASS, MOOD, *FEATURES],
        DAY_KEY,
    )


def approx_measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rank correlations between all daily measures, using pairwise-complete observations."""
    return approx_rank_correlations(
        read_table(spark, data_dir, "day_panel"), MEASURE_NAMES
    )


def mutual_information_ranking(
    spark: SparkSession, data_dir: str, top_k: int = FEATURES_TO_KEEP
) -> DataFrame:
    """Select the ``top_k`` features by mutual information with same-day mood, using ten quantile bins."""
    return select_top_features(
        binned_mutual_information(
            read_table(spark, data_dir, "feature_days"), FEATURES, MOOD
        ),
        top_k,
    )


def mutual_information_unbinned(
    spark: SparkSession, data_dir: str, top_k: int = FEATURES_TO_KEEP
) -> DataFrame:
    """Select the ``top_k`` features by a KNN estimate of their mutual information with continuous mood."""
    features_df = read_table(spark, data_dir, "feature_days")
    return select_top_features(
        knn_mutual_information(features_df, FEATURES, MOOD, DAY_KEY), top_k
    )
