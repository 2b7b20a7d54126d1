"""Jobs that impute missing daily means of arousal, valence and activity from the other measures, excluding mood."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, posexplode

from dayloom.functions.values import sum_columns
from dayloom.operators.correlation import rank_correlations
from dayloom.operators.distributions import histogram, to_long
from dayloom.operators.nearest_imputer import (
    N_DONORS,
    distance_with_gaps,
    fill_from_nearest,
    fill_from_own_days,
    find_donors,
)
from dayloom.operators.neighbours import NeighbourSearch
from dayloom.operators.regression_imputer import RegressionImputer
from dayloom.plans.distributions import MEASURE_BINS
from dayloom.plans.shared import filter_mood_days
from dayloom.sources.stages import store
from dayloom.sources.tables import read_table
from dayloom.spec import DATE, DAY_KEY, PERSON
from dayloom.study import IMPUTED, MOOD, TOTALS
from dayloom.workspace import checkpoint, resolve_output_dir

DISTANCE_COLUMNS = (*IMPUTED, *TOTALS)

# Maximum fraction by which an approximate donor's distance may exceed that of the exact fifth-nearest neighbour.
# Recall against the exact top five is about 99% at this value; at 0.75 it drops to 91% on large tables.
DONOR_DISTANCE_TOLERANCE = 0.3


def impute_iterative(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute nulls with chained regressions and save the model as ``imputer`` for ``RegressionImputer.from_table``."""
    daily_df = read_table(spark, data_dir, "day_panel")
    imputer = RegressionImputer.fit(daily_df, IMPUTED, TOTALS)
    store(
        imputer.to_table(spark),
        f"{resolve_output_dir(spark, out_dir, 'imputation')}/imputer",
    )
    null_count = sum_columns((isnull(column).cast("int") for column in IMPUTED), zero=0)
    imputed_df = imputer.transform(daily_df.withColumn("n_gaps_before", null_count))
    return imputed_df.select(
        *DAY_KEY, *IMPUTED, (col("n_gaps_before") - null_count).alias("n_filled")
    )


def impute_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each null with the mean of the five nearest days that have the measure, across all people."""
    daily_df = read_table(spark, data_dir, "day_panel")
    return fill_from_nearest(daily_df, IMPUTED, DISTANCE_COLUMNS).select(
        *DAY_KEY, *IMPUTED
    )


def impute_knn_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each null from the same person's five nearest neighbours, using the global mean if there are none."""
    daily_df = read_table(spark, data_dir, "day_panel")
    return fill_from_own_days(daily_df, IMPUTED, DISTANCE_COLUMNS).select(
        *DAY_KEY, *IMPUTED
    )


def impute_approx_knn(
    spark: SparkSession, data_dir: str, tolerance: float = DONOR_DISTANCE_TOLERANCE
) -> DataFrame:
    """Impute each null from five approximate nearest neighbours, halving the comparisons; return one row per donor."""
    search = NeighbourSearch(N_DONORS, distance_with_gaps, tolerance)
    donors_df = find_donors(
        read_table(spark, data_dir, "day_panel"), IMPUTED, DISTANCE_COLUMNS, search
    )
    return donors_df.select(
        "*", posexplode("neighbours").alias("place", "neighbour")
    ).select(
        *DAY_KEY,
        "measure_name",
        (col("place") + 1).alias("donor_no"),
        col("neighbour.donor")[PERSON].alias("donor_person_id"),
        col("neighbour.donor")[DATE].alias("donor_date"),
        "neighbour.distance",
        "filled_value",
    )


def compare_imputers(
    spark: SparkSession, data_dir: str, measure: str = "average_activity"
) -> DataFrame:
    """Compare iterative and KNN imputation of ``measure`` on mood days by histogram and rank correlation with mood."""
    daily_df = filter_mood_days(read_table(spark, data_dir, "day_panel"))
    methods = ["iterative", "nearest"]
    iterative_col = RegressionImputer.fit(daily_df, IMPUTED, TOTALS).filled(measure)
    imputed_df = fill_from_nearest(
        daily_df.withColumn("iterative", iterative_col), [measure], DISTANCE_COLUMNS
    )
    comparison_df = checkpoint(
        imputed_df.select(*DAY_KEY, MOOD, "iterative", col(measure).alias("nearest"))
    )

    correlations_df = rank_correlations(
        comparison_df, [MOOD, *methods], DAY_KEY
    ).filter(col("column_a") == MOOD)
    histogram_df = histogram(
        to_long(comparison_df, methods, "method_name"), ["method_name"], MEASURE_BINS
    )
    return histogram_df.join(
        correlations_df, col("method_name") == col("column_b")
    ).select(
        "method_name",
        "bin_no",
        col("n_pairs").alias("n_days"),
        "bin_low",
        col("n_values").alias("n_in_bin"),
        col("correlation").alias("mood_correlation"),
    )
