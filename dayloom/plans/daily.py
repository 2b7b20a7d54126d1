"""Jobs that build and write the daily measures table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from dayloom.operators.cleaning import cap_columns
from dayloom.operators.daily import aggregate_daily
from dayloom.plans.shared import clean_log
from dayloom.sources.stages import read_written_csv, store_all, write_csv
from dayloom.sources.tables import read_log, read_table
from dayloom.spec import VARIABLE, Measure, get_caps
from dayloom.study import MAX_DAILY_USAGE_SECONDS, MEASURES, TOTALS
from dayloom.workspace import resolve_output_dir


def unused_variables(log: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Return the record count of each log variable that is not mapped to any of the ``measures``."""
    mapped_variables = [name for measure in measures for name in measure.variables]
    return (
        log.filter(~col(VARIABLE).isin(mapped_variables))
        .groupBy(VARIABLE)
        .agg(count("*").alias("n_records"))
    )


def build_daily_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the log, aggregate its 19 measures per person and day, and overwrite the ``daily`` table.

    Unmapped variables are written to ``unused_variables`` so that new or misspelt names can be detected.
    """
    log = read_log(spark, data_dir)
    tables = {
        "daily": aggregate_daily(clean_log(log), MEASURES),
        "unused_variables": unused_variables(log, MEASURES),
    }
    return store_all(tables, resolve_output_dir(spark, out_dir, "daily"))["daily"]


def cap_daily_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clip daily totals at the study's caps, write the result as CSV to ``capped`` and read it back."""
    capped = cap_columns(read_table(spark, data_dir, "day_panel"), get_caps(MEASURES))
    path = f"{resolve_output_dir(spark, out_dir, 'capped')}/capped"
    write_csv(capped, path)
    return read_written_csv(spark, path, capped.schema)


def cap_totals_uniformly(
    spark: SparkSession, data_dir: str, cap: float = MAX_DAILY_USAGE_SECONDS
) -> DataFrame:
    """Clip all daily totals at the same cap (eight hours by default), for sites without tuned caps."""
    return cap_columns(
        read_table(spark, data_dir, "day_panel"), dict.fromkeys(TOTALS, float(cap))
    )
