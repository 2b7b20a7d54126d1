"""Jobs that find runs of consecutive days and aggregate over the five days preceding each day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    inline,
    isnotnull,
    lag,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from dayloom.functions.values import is_finite
from dayloom.operators.cleaning import (
    cap_columns,
    drop_invalid_durations,
    normalize_log,
)
from dayloom.operators.daily import filter_by_measures, aggregate_daily
from dayloom.operators.history import (
    filter_days_with_history,
    keep_long_runs,
    mean_summaries,
    sequence_summary,
    with_runs,
    with_trailing_means,
)
from dayloom.plans.shared import clean_log, filter_mood_days
from dayloom.sources.tables import read_log, read_measures, read_table, get_table_path
from dayloom.spec import (
    DATE,
    DAY_KEY,
    PERSON,
    READING,
    TIME,
    VARIABLE,
    LogColumnMapping,
    Measure,
    get_caps,
)
from dayloom.study import (
    FEATURES,
    HISTORY_DAYS,
    MEASURE_NAMES,
    MOOD,
    MOOD_CLASS,
    MOOD_VARIABLE,
)

# Defaults for an e-commerce event log: column mapping, target, totals, and event types whose values must be positive.
EVENT_COLUMN_MAPPING = LogColumnMapping(
    entity="user_id", time="ts", variable="event_type", value="value"
)
EVENT_TARGET = Measure("target", ("view", "click", "purchase"), "mean")
EVENT_TOTALS = tuple(
    Measure(f"total_{event_type}", (event_type,), "sum", cap=200)
    for event_type in ("view", "click", "purchase", "signup", "error")
)
EVENT_DURATIONS = ("signup", "error")

# Possible outcomes for a logged day, in order of precedence: exclusion reasons first, training example last.
ATTRITION_OUTCOMES = (
    "never_rated",
    "leading",
    "trailing",
    "gap",
    "short_run",
    "history",
    "example",
)


def build_daily_history(
    log: DataFrame, target: Measure, feature_measures: Sequence[Measure], length: int
) -> DataFrame:
    """Compute each day's target and the trailing means of all capped measures from a cleaned log.

    A day is kept if it and the preceding ``length`` dates have a non-null target. Requires one scan and two shuffles.
    """
    measures = [target, *feature_measures]
    days = aggregate_daily(filter_by_measures(log, measures), measures).filter(
        col(target.name).isNotNull()
    )
    means = mean_summaries([measure.name for measure in measures], length)
    return filter_days_with_history(
        cap_columns(days, get_caps(measures)), means, length
    ).select(*DAY_KEY, target.name, *means)


def log_to_five_day_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mood and the means of mood and capped usage over the preceding five days from the raw log."""
    measures = read_measures(spark, data_dir)
    mood = next(measure for measure in measures if measure.name == MOOD)
    totals = [measure for measure in measures if measure.rule == "sum"]
    return build_daily_history(
        clean_log(read_log(spark, data_dir)), mood, totals, HISTORY_DAYS
    )


def events_five_day_history(
    spark: SparkSession,
    data_dir: str,
    table: str = "events",
    column_mapping: LogColumnMapping = EVENT_COLUMN_MAPPING,
    target: Measure = EVENT_TARGET,
    totals: Sequence[Measure] = EVENT_TOTALS,
    durations: Sequence[str] = EVENT_DURATIONS,
    length: int = HISTORY_DAYS,
) -> DataFrame:
    """Build the daily history for any event log, given its column mapping, measures and window length."""
    log = normalize_log(
        spark.read.parquet(get_table_path(data_dir, table)), column_mapping
    )
    valid_records = log.filter(
        isnotnull(PERSON) & isnotnull(TIME) & is_finite(col(READING))
    )
    history = build_daily_history(
        drop_invalid_durations(valid_records, col(VARIABLE).isin(*durations)),
        target,
        totals,
        length,
    )
    return history.withColumnsRenamed(
        {PERSON: column_mapping.entity, target.name: f"daily_{target.name}"}
    )


def mood_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each person's runs of consecutive mood days, the gap before each, and whether it is long enough to use."""
    days = with_runs(filter_mood_days(read_table(spark, data_dir, "day_panel")))
    runs = days.groupBy(PERSON, col("run_start").alias("first_date")).agg(
        F.max(DATE).alias("last_date"), F.max("day_no").alias("n_days")
    )
    person_window = Window.partitionBy(PERSON).orderBy("first_date")
    return runs.select(
        PERSON,
        row_number().over(person_window).alias("run_no"),
        "first_date",
        "last_date",
        "n_days",
        coalesce(
            datediff("first_date", lag("last_date").over(person_window)), lit(1)
        ).alias("gap_days"),
        (col("n_days") > HISTORY_DAYS).alias("long_enough"),
    )


def trim_short_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the days in runs that are long enough for five days of history and one target day."""
    long_run_days = keep_long_runs(
        filter_mood_days(read_table(spark, data_dir, "day_panel")), HISTORY_DAYS + 1
    )
    return long_run_days.select(*DAY_KEY, "run_start", "day_no", *MEASURE_NAMES)


def trailing_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's mean over the preceding five days of a run, or null if any of the five is missing."""
    days = filter_mood_days(read_table(spark, data_dir, "day_panel"))
    return with_trailing_means(days, MEASURE_NAMES, HISTORY_DAYS).drop(*MEASURE_NAMES)


def sliding_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-day sliding windows of features, with the next day's mood and zero-based class as targets."""
    windows = filter_days_with_history(
        read_table(spark, data_dir, "feature_days"),
        sequence_summary(FEATURES),
        HISTORY_DAYS,
    )
    return windows.select(
        *DAY_KEY,
        "history",
        col(MOOD).alias("target_mood"),
        (col(MOOD_CLASS) - 1).alias("target_index"),
    )


def training_day_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many logged days and records reach the training tables, and why the rest are excluded.

    A day without a mood is ``never_rated`` if the person has no moods, otherwise ``leading``, ``trailing`` or ``gap``
    relative to their mood days. A mood day is ``short_run`` or, in a long run, initial ``history`` or an ``example``.
    """
    has_mood = col("has_mood")
    date = col(DATE)
    person_window = Window.partitionBy(PERSON)
    days = (
        read_log(spark, data_dir)
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("n_records"),
            F.max((col(VARIABLE) == MOOD_VARIABLE) & isnotnull(READING)).alias(
                "has_mood"
            ),
        )
    )
    # Gaps and islands: the date minus the running count of mood days is constant within a run, so it is the run ID.
    days = days.withColumn(
        "run",
        when(
            has_mood,
            unix_date(date) - count_if(has_mood).over(person_window.orderBy(DATE)),
        ),
    )
    first_mood_date, last_mood_date = (
        agg_fn(when(has_mood, date)).over(person_window) for agg_fn in (F.min, F.max)
    )
    run_window = Window.partitionBy(PERSON, "run")
    conditions = (
        first_mood_date.isNull(),
        date < first_mood_date,
        date > last_mood_date,
        ~has_mood,
        F.count("*").over(run_window) <= HISTORY_DAYS,
        datediff(date, F.min(date).over(run_window)) < HISTORY_DAYS,
        lit(True),
    )
    outcomes = days.withColumn(
        "fate",
        coalesce(
            *(
                when(condition, outcome)
                for condition, outcome in zip(conditions, ATTRITION_OUTCOMES)
            )
        ),
    )
    per_person = outcomes.groupBy(PERSON, "fate").agg(
        F.count("*").alias("n_days"), F.sum("n_records").alias("n_records")
    )

    def build_outcome_summary(outcome: str) -> Column:
        matches_outcome = col("fate") == outcome
        units = ("days", "records")
        counts = {
            unit: coalesce(F.sum(when(matches_outcome, col(f"n_{unit}"))), lit(0))
            for unit in units
        }
        return struct(
            lit(outcome).alias("fate"),
            count_if(matches_outcome).alias("n_people"),
            *(count.alias(f"n_{unit}") for unit, count in counts.items()),
            *(
                (100 * count / F.sum(f"n_{unit}")).alias(f"pct_{unit}")
                for unit, count in counts.items()
            ),
        )

    return per_person.agg(
        array(*map(build_outcome_summary, ATTRITION_OUTCOMES)).alias("lines")
    ).select(inline("lines"))
