"""Jobs that compute summary statistics, histograms and box-plot data for raw readings and daily measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, get, lit, posexplode, when

from dayloom.functions.values import clip_above
from dayloom.operators.cleaning import cap_columns
from dayloom.operators.distributions import (
    compute_boxplot_stats,
    histogram,
    to_long,
    with_fences,
)
from dayloom.operators.quantiles import QUARTILES, approx_describe, describe
from dayloom.operators.scaling import RangeScaler
from dayloom.sources.tables import read_log, read_measures, read_table
from dayloom.spec import READING, RECORD_COLUMNS, VARIABLE, get_caps
from dayloom.study import FEATURES, MEASURE_NAMES, MOOD
from dayloom.workspace import checkpoint

READING_BINS = 30
MEASURE_BINS = 50

_BOX_PLOT_COLUMNS = (*QUARTILES, "whisker_low", "whisker_high")


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir).select(VARIABLE, col(READING).alias("value"))


def describe_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variable's count, mean, sample standard deviation, min, max and exact quartiles."""
    stats = describe(_load_readings(spark, data_dir), [VARIABLE])
    return stats.select(
        VARIABLE,
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def variable_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each variable's readings with 30 equal-width bins."""
    return histogram(_load_readings(spark, data_dir), [VARIABLE], READING_BINS)


def variable_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variable's exact quartiles, whiskers, and low and high outlier counts."""
    readings = _load_readings(spark, data_dir).dropna()
    box_stats = compute_boxplot_stats(
        readings, describe(readings, [VARIABLE]), [VARIABLE]
    )
    return box_stats.select(
        VARIABLE, "n_values", *_BOX_PLOT_COLUMNS, "n_below", "n_above"
    )


def approx_variable_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics using approximate quartiles to save a scan; nothing else is approximated."""
    readings = _load_readings(spark, data_dir).dropna()
    box_stats = compute_boxplot_stats(
        readings, approx_describe(readings, [VARIABLE]), [VARIABLE]
    )
    return box_stats.select(
        VARIABLE, "n_values", "min_value", "max_value", *_BOX_PLOT_COLUMNS, "n_outliers"
    )


def outlier_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records strictly outside their variable's IQR fences, along with the fence each one crosses."""
    quartiles = checkpoint(
        describe(_load_readings(spark, data_dir), [VARIABLE], {"q1": 0.25, "q3": 0.75})
    )
    records = with_fences(
        read_log(spark, data_dir).select(*RECORD_COLUMNS), quartiles, [VARIABLE]
    )
    too_low = col(READING) < col("low_fence")
    too_high = col(READING) > col("high_fence")
    return records.filter(too_low | too_high).select(
        *RECORD_COLUMNS,
        when(too_low, "low").otherwise("high").alias("side"),
        when(too_low, col("low_fence")).otherwise(col("high_fence")).alias("fence"),
    )


def cap_box_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily measure's cap and its box-plot statistics before and after capping."""
    caps = get_caps(read_measures(spark, data_dir))
    cap = get(
        lit([caps.get(name) for name in MEASURE_NAMES]).cast("array<double>"), "measure"
    )
    raw = read_table(spark, data_dir, "day_panel").select(
        posexplode(array(*MEASURE_NAMES)).alias("measure", "raw")
    )
    values = raw.select(
        "measure",
        posexplode(array("raw", clip_above(col("raw"), cap))).alias("stage", "value"),
    )
    keys = ["measure", "stage"]
    n_above_cap = count_if(col("value") > cap).alias("n_above_cap")
    return compute_boxplot_stats(
        values, describe(values, keys), keys, n_above_cap
    ).select(
        get(lit(list(MEASURE_NAMES)), "measure").alias("measure_name"),
        get(lit(["raw", "capped"]), "stage").alias("stage_name"),
        cap.alias("daily_cap"),
        "n_values",
        *_BOX_PLOT_COLUMNS,
        "n_outliers",
        "n_above_cap",
    )


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each capped daily measure with 50 equal-width bins."""
    capped = cap_columns(
        read_table(spark, data_dir, "day_panel"),
        get_caps(read_measures(spark, data_dir)),
    )
    return histogram(
        to_long(capped, MEASURE_NAMES, "measure_name"), ["measure_name"], MEASURE_BINS
    )


def scaled_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of mood and each feature, min-max scaled to [0, 1] to match the model inputs."""
    days = read_table(spark, data_dir, "feature_days")
    columns = (MOOD, *FEATURES)
    scaled = RangeScaler.fit(days, columns).transform(days)
    return histogram(
        to_long(scaled, columns, "feature_name"), ["feature_name"], MEASURE_BINS
    )
