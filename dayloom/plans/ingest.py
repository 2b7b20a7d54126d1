"""Jobs that ingest CSV exports into the typed event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from dayloom.sources.exports import (
    HEADER_LINE,
    REJECTION_REASONS,
    parse_lines,
    read_export_files,
    select_rejected_lines,
    select_valid_records,
)
from dayloom.sources.stages import store_all
from dayloom.sources.tables import read_table
from dayloom.workspace import checkpoint, resolve_output_dir


def _ingest(lines_df: DataFrame, out_dir: str, *extra_columns: str) -> DataFrame:
    """Write events and quarantine from one checkpoint, as parsing is expensive. Only rejected lines keep their text."""
    parsed_df = checkpoint(
        parse_lines(lines_df).withColumn(
            "line_text", when(isnotnull("reason"), col("line_text"))
        )
    )
    return store_all(
        {
            "events": select_valid_records(parsed_df, *extra_columns),
            "quarantine": select_rejected_lines(parsed_df),
        },
        out_dir,
    )["events"]


def ingest_log_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load export lines into the typed ``events`` table; invalid lines go to ``quarantine`` without failing the job.

    A rerun overwrites both tables. Redelivered lines are deduplicated; identical records on different lines are kept.
    """
    return _ingest(
        read_table(spark, data_dir, "export_lines").distinct(),
        resolve_output_dir(spark, out_dir, "ingest"),
    )


def ingest_export_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the ``*.csv`` files in ``data_dir`` into ``events`` and ``quarantine``, keeping ``file_name`` on events."""
    return _ingest(
        read_export_files(spark, data_dir),
        resolve_output_dir(spark, out_dir, "ingest"),
        "file_name",
    )


def validate_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, duplicate and rejected lines per export file, grouping rejections by the first failed check."""
    lines_df = read_table(spark, data_dir, "export_lines")
    parsed_df = parse_lines(
        lines_df.groupBy(*lines_df.columns).agg(count("*").alias("n_copies"))
    )
    is_data = col("line_no") != HEADER_LINE
    reason_col = col("reason")
    return parsed_df.groupBy("file_name").agg(
        F.sum(col("n_copies") - 1).alias("n_repeats"),
        count_if(is_data).alias("n_lines"),
        *(
            count_if(is_data & (reason_col == reason)).alias(f"n_{reason}")
            for reason in REJECTION_REASONS
        ),
        count_if(is_data & reason_col.isNull()).alias("n_valid"),
    )
