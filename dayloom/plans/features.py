"""Single-step jobs that derive features, labels and train/test splits from daily tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, get, inline, lit, struct

from dayloom.functions.classes import bucketize
from dayloom.functions.sampling import holdout
from dayloom.operators.cleaning import combine_columns
from dayloom.operators.history import with_runs
from dayloom.operators.quantiles import approx_describe, describe
from dayloom.operators.scaling import RangeScaler, z_score
from dayloom.plans.shared import build_features, filter_mood_days
from dayloom.sources.stages import store
from dayloom.sources.tables import read_table
from dayloom.spec import DAY_KEY, PERSON, SPLIT
from dayloom.study import (
    CLASS_EDGES,
    CLASS_QUANTILES,
    MEASURE_NAMES,
    MEASURES,
    MOOD,
    MOOD_CLASS,
    N_CLASSES,
    TEST_FRACTION,
    THEMES,
)
from dayloom.workspace import resolve_output_dir


def _read_moods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "day_panel").select(*DAY_KEY, MOOD)


def composite_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum related usage totals into four composite features, dropping the source columns and built-in app usage."""
    return build_features(read_table(spark, data_dir, "day_panel"), MEASURES)


def themed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum app usage totals by category: professional, recreation, convenience and other."""
    return combine_columns(read_table(spark, data_dir, "day_panel"), THEMES)


def minmax_scale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Min-max scale each daily measure to [0, 1] and write the bounds to ``scaler`` for ``RangeScaler.from_table``."""
    days = read_table(spark, data_dir, "day_panel")
    scaler = RangeScaler.fit(days, MEASURE_NAMES)
    store(
        scaler.to_table(spark),
        f"{resolve_output_dir(spark, out_dir, 'scaling')}/scaler",
    )
    return scaler.transform(days)


def mood_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the daily mood to mean 0 and sample standard deviation 1 over all people."""
    moods = _read_moods(spark, data_dir)
    return moods.withColumn("mood_z", z_score(moods, MOOD))


def mood_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketize daily mood into five classes using the study's fixed bin edges; out-of-range moods get a null class."""
    return _read_moods(spark, data_dir).withColumn(
        MOOD_CLASS, bucketize(col(MOOD), CLASS_EDGES)
    )


def quantile_mood_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketize daily mood using its deduplicated exact quantiles as bin edges."""
    moods = filter_mood_days(_read_moods(spark, data_dir))
    quantiles = {
        f"edge{i}": probability for i, probability in enumerate(CLASS_QUANTILES)
    }
    values = moods.select(lit(MOOD).alias("measure"), col(MOOD).alias("value"))
    edges = sorted(
        set(
            describe(values, ["measure"], quantiles).select(*quantiles).first() or [0.0]
        )
    )
    if len(edges) == 1:
        edges *= 2
    return moods.withColumn(MOOD_CLASS, bucketize(col(MOOD), edges)).withColumns(
        {
            "class_low": get(lit(edges), col(MOOD_CLASS) - 1),
            "class_high": get(lit(edges), MOOD_CLASS),
        }
    )


def approx_mood_class_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate upper edges for five equal-frequency mood classes from a quantile sketch, with exact class counts."""
    values = filter_mood_days(_read_moods(spark, data_dir)).select(
        col(MOOD).alias("value")
    )
    quantiles = {
        f"edge{class_id}": class_id / N_CLASSES for class_id in range(1, N_CLASSES)
    }
    edges = (
        approx_describe(values, [], quantiles).select(*quantiles, "max_value").first()
    )
    cumulative_counts = [
        lit(0),
        *(count_if(col("value") <= lit(edge)) for edge in edges),
    ]
    class_structs = (
        struct(
            lit(class_id).alias(MOOD_CLASS),
            count("*").alias("n_moods"),
            lit(edge).cast("double").alias("upper_edge"),
            (cumulative_counts[class_id] - cumulative_counts[class_id - 1]).alias(
                "n_days"
            ),
        )
        for class_id, edge in enumerate(edges, start=1)
    )
    return (
        values.agg(array(*class_structs).alias("classes"))
        .select(inline("classes"))
        .filter(col("n_moods") > 0)
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign days to a reproducible random split of 75% training and 25% test data."""
    return read_table(spark, data_dir, "feature_days").select(
        *DAY_KEY, holdout(DAY_KEY, TEST_FRACTION).alias(SPLIT)
    )


def holdout_split_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign whole runs of consecutive days to training or test, so overlapping windows can't leak across splits."""
    days = with_runs(read_table(spark, data_dir, "feature_days"))
    return days.select(
        *DAY_KEY,
        "run_start",
        holdout([PERSON, "run_start"], TEST_FRACTION).alias(SPLIT),
    )


def preview_feature_days(
    spark: SparkSession, data_dir: str, n_rows: int = 5
) -> DataFrame:
    """Return the first ``n_rows`` rows of the training table, ordered by person and date."""
    return read_table(spark, data_dir, "feature_days").orderBy(*DAY_KEY).limit(n_rows)
