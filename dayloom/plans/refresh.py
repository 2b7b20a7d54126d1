"""Jobs that incrementally refresh stored tables, with one batch per calendar month of arrival.

A single log scan computes *partial aggregates* per arrival month, person and date, each with a fingerprint of its
records. Each stored daily row retains its partials, and a batch replaces those for its month. The batch ID combines
the month and its fingerprint, so a rerun with the same ``out_dir`` processes only months that are incomplete or have
new records, regardless of those records' arrival timestamps. Deletions from the log are not tracked.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_format,
    explode,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from dayloom.functions.clock import MAX_MONTHS, trunc_to_month, trunc_to_week
from dayloom.operators.daily import get_measure_reading
from dayloom.operators.history import (
    calendar_range_window,
    trailing_mean_name,
    with_trailing_means,
)
from dayloom.plans.shared import clean_log, filter_mood_readings
from dayloom.sources.tables import read_log, read_measures
from dayloom.sources.upserts import UpsertTable
from dayloom.spec import DATE, DAY_KEY, PERSON, READING, Measure
from dayloom.study import HISTORY_DAYS, MEASURE_NAMES, MOOD
from dayloom.workspace import checkpoint, collect_at_most, resolve_output_dir


def _write_monthly_partials(
    log_df: DataFrame, partial_aggs: Sequence[Column]
) -> DataFrame:
    """Write and reload the partial aggregates, partitioned by ``month`` so each batch reads only its partition."""
    spark = log_df.sparkSession
    month = trunc_to_month(col("received_at")).alias("month")
    fingerprint = F.sum(xxhash64(*log_df.columns).cast("decimal(38, 0)")).alias(
        "fingerprint"
    )
    partials_df = log_df.groupBy(*DAY_KEY, month).agg(fingerprint, *partial_aggs)
    path = resolve_output_dir(spark, None, "monthly-parts")
    partials_df.write.partitionBy("month").parquet(path)
    return (
        spark.read.schema(partials_df.schema).parquet(path).select(*partials_df.columns)
    )


def _iter_pending_months(
    partials_df: DataFrame, table: UpsertTable
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the batch ID and partials of each month whose current batch is not applied to ``table``, oldest first."""
    months = collect_at_most(
        partials_df.groupBy("month").sum("fingerprint"), MAX_MONTHS, "months"
    )
    for month, fingerprint in sorted(months):
        if table.needs(
            batch_id := f"{month.isoformat()[:7]}-{int(fingerprint) % 2**64:016x}"
        ):
            yield batch_id, partials_df.filter(col("month") == month)


def _merge_daily_partials(
    batch_df: DataFrame, existing_df: DataFrame | None, final_aggs: Sequence[Column]
) -> DataFrame:
    """Upsert the batch's partials into the existing ones; return daily aggregates, ``parts`` and ``is_changed``."""
    partials_df = batch_df.withColumn("is_new", lit(True))
    fields = batch_df.drop(*DAY_KEY).columns
    if existing_df is not None:
        partials_df = partials_df.unionByName(
            existing_df.select(*DAY_KEY, inline("parts"), lit(False).alias("is_new"))
        )
    new_hash, old_hash = (
        F.max(when(col("is_new") == is_new, col("fingerprint")))
        for is_new in (True, False)
    )
    latest_df = (
        partials_df.repartition(PERSON)
        .groupBy(*DAY_KEY, "month")
        .agg(
            max_by(struct(*fields), "is_new").alias("part"),
            (new_hash.isNotNull() & ~new_hash.eqNullSafe(old_hash)).alias("is_changed"),
        )
    )
    grouped = latest_df.select(*DAY_KEY, "part", "part.*", "is_changed").groupBy(
        *DAY_KEY
    )
    return grouped.agg(
        *final_aggs,
        collect_list("part").alias("parts"),
        F.max("is_changed").alias("is_changed"),
    )


def _build_daily_aggs(measures: Sequence[Measure]) -> tuple[list[Column], list[Column]]:
    """Build the partial aggregations over raw records and the final aggregations that combine them per day."""
    partial_aggs, final_aggs = {"last_received": F.max("received_at")}, {}
    for measure in measures:
        partial_aggs[measure.name], final_aggs[measure.name] = coalesce(
            F.sum(get_measure_reading(measure)), lit(0.0)
        ), F.sum(measure.name)
        if measure.rule == "mean":
            partial_aggs[f"{measure.name}_count"] = count(get_measure_reading(measure))
            final_aggs[measure.name] = try_divide(
                final_aggs[measure.name], F.sum(f"{measure.name}_count")
            )
    final_aggs |= {
        "n_batches": count("*").cast("int"),
        "last_received": F.max("last_received"),
    }
    return tuple(
        [expr.alias(name) for name, expr in aggs.items()]
        for aggs in (partial_aggs, final_aggs)
    )


def refresh_daily_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the ``daily`` table, merging late-arriving records into the affected dates only."""
    partial_aggs, final_aggs = _build_daily_aggs(read_measures(spark, data_dir))
    partials_df = _write_monthly_partials(
        clean_log(read_log(spark, data_dir)), partial_aggs
    )
    schema = (
        _merge_daily_partials(partials_df, None, final_aggs).drop("is_changed").schema
    )
    daily_table = UpsertTable(
        spark,
        f"{resolve_output_dir(spark, out_dir, 'daily-refresh')}/daily",
        schema,
        DAY_KEY,
        DATE,
    )
    for batch_id, batch_df in _iter_pending_months(partials_df, daily_table):
        merged_df = _merge_daily_partials(
            batch_df, daily_table.read_partitions_of(batch_df), final_aggs
        )
        daily_table.upsert(
            batch_id, checkpoint(merged_df.filter("is_changed").drop("is_changed"))
        )
    return daily_table.read().select(
        *DAY_KEY, *MEASURE_NAMES, "n_batches", "last_received"
    )


def _recompute_affected_days(
    batch_df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Recompute each changed day and the next five. The trailing mean is null if any of its five days is missing."""
    final_aggs = [
        (F.sum("mood_sum") / F.sum("mood_count")).alias(MOOD),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    ]
    daily_df = with_trailing_means(
        _merge_daily_partials(batch_df, existing_df, final_aggs), [MOOD], HISTORY_DAYS
    )
    window_maxima = {
        name: F.max(name).over(calendar_range_window(-HISTORY_DAYS, 0))
        for name in ("first_month", "last_month", "is_changed")
    }
    return (
        daily_df.withColumns(window_maxima | {"week": trunc_to_week(col(DATE))})
        .filter("is_changed")
        .drop("is_changed")
    )


def refresh_mood_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the five-day mood ``history`` table, recomputing rows affected by late-arriving ratings.

    Mood days with incomplete windows are also stored, but only complete ones are returned, along with the months
    in which each window was completed and last updated. Each batch reads only the week partitions around its dates,
    filtered to the people in that batch.
    """
    partial_aggs = [F.sum(READING).alias("mood_sum"), count("*").alias("mood_count")]
    partials_df = _write_monthly_partials(
        filter_mood_readings(read_log(spark, data_dir)), partial_aggs
    )
    path = f"{resolve_output_dir(spark, out_dir, 'history-refresh')}/history"
    history_table = UpsertTable(
        spark, path, _recompute_affected_days(partials_df, None).schema, DAY_KEY, "week"
    )
    first_week, last_week = (
        trunc_to_week(date_add(DATE, offset))
        for offset in (-HISTORY_DAYS, HISTORY_DAYS)
    )
    weeks_to_read = array_distinct(
        array(first_week, trunc_to_week(col(DATE)), last_week)
    )
    for batch_id, batch_df in _iter_pending_months(partials_df, history_table):
        weeks_df = batch_df.select(PERSON, explode(weeks_to_read).alias("week"))
        existing_df = history_table.read_partitions_of(weeks_df).join(
            weeks_df.distinct(), [PERSON, "week"], "left_semi"
        )
        history_table.upsert(
            batch_id, checkpoint(_recompute_affected_days(batch_df, existing_df))
        )

    mean_column = trailing_mean_name(MOOD, HISTORY_DAYS)
    first_batch, last_batch = (
        date_format(column, "yyyy-MM") for column in ("first_month", "last_month")
    )
    complete_df = history_table.read().filter(isnotnull(mean_column))
    return complete_df.select(
        *DAY_KEY,
        MOOD,
        mean_column,
        first_batch.alias("first_batch"),
        last_batch.alias("last_batch"),
    )
