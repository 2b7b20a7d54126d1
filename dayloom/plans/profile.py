"""Jobs that profile the raw log. No cleaning is applied, so duplicates and records with null readings are included."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from dayloom.operators.quantiles import describe
from dayloom.sources.tables import read_log, read_table
from dayloom.spec import DATE, DAY_KEY, PERSON, READING, VARIABLE
from dayloom.study import MEASURES, MOOD_VARIABLE
from dayloom.workspace import checkpoint

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variable's count, range, mean and exact median, plus the log's overall counts and date range."""
    log_df = read_log(spark, data_dir)
    stats_df = checkpoint(
        describe(
            log_df.withColumnRenamed(READING, "value"),
            [VARIABLE],
            {"median_value": 0.5},
        )
    )
    summary_df = (
        log_df.groupBy(*DAY_KEY)
        .count()
        .agg(
            F.sum("count").alias("log_records"),
            count_distinct(PERSON).alias("log_people"),
            lit(stats_df.count()).cast("bigint").alias("log_variables"),
            count_distinct(DATE).alias("log_dates"),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
        )
    )
    stat_columns = (
        VARIABLE,
        "n_values",
        "min_value",
        "max_value",
        "mean_value",
        "median_value",
    )
    return stats_df.withColumn("log", summary_df.select(struct("*")).scalar()).select(
        *stat_columns, "log.*"
    )


def observed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the observed dates and count their records and people, to reveal gaps and sparse start or end periods."""
    dates_df = (
        read_log(spark, data_dir)
        .groupBy(DATE)
        .agg(count("*").alias("n_records"), count_distinct(PERSON).alias("n_people"))
    )
    # The unpartitioned window runs in a single task, which is acceptable with one row per date.
    return dates_df.select(
        DATE,
        row_number().over(Window.orderBy(DATE)).alias("date_no"),
        "n_records",
        "n_people",
    )


def variable_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the log's variables with ``variable_spec`` and label each as covered, undeclared or unobserved."""
    observed_df = read_log(spark, data_dir).groupBy(VARIABLE).count()
    declared_df = read_table(spark, data_dir, "variable_spec").select(
        VARIABLE, "daily_rule"
    )
    status = (
        when(isnull("daily_rule"), "undeclared")
        .when(isnull("count"), "unobserved")
        .otherwise("covered")
    )
    return observed_df.join(declared_df, VARIABLE, "full").select(
        VARIABLE,
        status.alias("status"),
        "daily_rule",
        coalesce("count", lit(0)).alias("n_records"),
    )


def coverage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per person and day, with one column per variable, to reveal missing data."""
    variable = col(VARIABLE)
    declared_variables = [name for measure in MEASURES for name in measure.variables]
    counts = [
        count_if(variable.isin(*measure.variables)).alias(
            "n_" + measure.name.partition("_")[2]
        )
        for measure in MEASURES
    ]
    undeclared_count = count_if(~variable.isin(declared_variables)).alias(
        "n_undeclared"
    )
    return read_log(spark, data_dir).groupBy(*DAY_KEY).agg(*counts, undeclared_count)


def cooccurrence_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a day with a mood record also has arousal and valence, activity, or screen records."""
    required = {
        "mood": [MOOD_VARIABLE],
        "arousal_valence": ["circumplex.arousal", "circumplex.valence"],
        "activity": ["activity"],
        "screen": ["screen"],
    }
    log_df = read_log(spark, data_dir).filter(
        col(VARIABLE).isin([name for names in required.values() for name in names])
    )

    def has_all_variables(names: list[str]) -> Column:
        return array_min(array(*(bool_or(col(VARIABLE) == name) for name in names)))

    flags_df = log_df.groupBy(*DAY_KEY).agg(
        *(has_all_variables(names).alias(flag) for flag, names in required.items())
    )
    return flags_df.filter("mood").agg(
        count("*").alias("n_mood_days"),
        *(
            avg(col(flag).cast("double")).alias(f"share_{flag}")
            for flag in required
            if flag != "mood"
        ),
    )


def approx_variable_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct people and person-days per variable, shuffling only fixed-size HyperLogLog sketches."""

    def estimate_distinct(*columns: str) -> Column:
        sketch = hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS)
        # An unmerged sketch's estimate depends on update order; a self-union makes it order-independent.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    return (
        read_log(spark, data_dir)
        .groupBy(VARIABLE)
        .agg(
            count("*").alias("n_records"),
            estimate_distinct(PERSON).alias("approx_people"),
            estimate_distinct(*DAY_KEY).alias("approx_person_days"),
        )
    )
