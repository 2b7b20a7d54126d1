"""Streaming ingestion of CSV export lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from dayloom.sources.exports import (
    LINE_KEY,
    parse_lines,
    select_rejected_lines,
    select_valid_records,
)
from dayloom.sources.stages import read_or_empty, store_all
from dayloom.spec import DATE, READING, VARIABLE
from dayloom.streaming.runner import run_available_now, stream_table
from dayloom.workspace import resolve_output_dir


def stream_ingest_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each incoming export line exactly once to ``events`` or ``quarantine``, and return an event summary."""
    output_dir = resolve_output_dir(spark, out_dir, "stream-ingest")
    parsed_df = parse_lines(
        stream_table(spark, data_dir, "export_lines", output_dir).dropDuplicates(
            list(LINE_KEY)
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        # Each batch writes to its own partition, so a replay overwrites only its own rows.
        outputs = {
            f"events/batch={batch_id}": select_valid_records(batch_df),
            f"quarantine/batch={batch_id}": select_rejected_lines(batch_df),
        }
        store_all(outputs, output_dir)

    run_available_now(parsed_df, output_dir, write_batch, mode="append")
    return (
        read_or_empty(
            spark, f"{output_dir}/events", select_valid_records(parsed_df).schema
        )
        .groupBy(DATE, VARIABLE)
        .agg(
            count("*").alias("n_records"),
            count(READING).alias("n_values"),
            F.min(READING).alias("min_value"),
            F.max(READING).alias("max_value"),
        )
    )
