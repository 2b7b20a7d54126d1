"""Helpers for reading input tables as streams and writing streaming results exactly once."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dayloom.functions.clock import trunc_to_week
from dayloom.operators.cleaning import normalize_log
from dayloom.sources import files
from dayloom.sources.tables import TABLE_SCHEMAS, enforce_schema, get_table_path
from dayloom.sources.upserts import UpsertTable
from dayloom.workspace import checkpoint

# Minimum number of micro-batches for processing a backlog, and maximum number of files per micro-batch.
MIN_BATCHES = 3
MAX_BATCH_FILES = 2000

_CHUNKS_PER_BATCH = 4
_CHECKPOINT_SUBDIR = "position"

# State never expires, so use RocksDB to keep it on executor disks rather than on the JVM heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, output_dir: str
) -> DataFrame:
    """Read an input table as a file stream. A directory is read in place, including files that arrive later.

    Spark only streams from directories, so a single-file table is first split into chunks under ``output_dir``,
    with its rows unchanged.
    """
    source_path = get_table_path(data_dir, name)
    static_df = spark.read.parquet(source_path)
    enforce_schema(static_df, TABLE_SCHEMAS[name], name)
    if files.is_file(spark, source_path):
        source_path = _split_file_once(static_df, f"{output_dir}/landing")
    files_per_batch = min(
        max(files.count(spark, source_path) // MIN_BATCHES, 1), MAX_BATCH_FILES
    )
    stream = (
        spark.readStream.schema(static_df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_path)
    )
    return enforce_schema(stream, TABLE_SCHEMAS[name], name)


def _split_file_once(df: DataFrame, landing_dir: str) -> str:
    """Split a file into enough chunks for each batch to use several tasks, and return the landing directory."""
    if not files.exists(df.sparkSession, f"{landing_dir}/_CUT"):
        rows_per_chunk = math.ceil(df.count() / (MIN_BATCHES * _CHUNKS_PER_BATCH))
        df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_chunk).parquet(
            landing_dir
        )
        files.touch(df.sparkSession, f"{landing_dir}/_CUT")
    return landing_dir


def stream_log(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Stream the sensor log, adding a date column and replacing NaN readings with null."""
    return normalize_log(stream_table(spark, data_dir, "sensor_log", output_dir))


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them when it starts."""
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(
    stream: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, str], None],
    mode: str = "update",
) -> None:
    """Process all available data, saving the streaming checkpoint under ``output_dir``.

    ``write_batch`` receives each micro-batch's checkpointed DataFrame and batch ID. It must be idempotent, because
    the last batch may be replayed after a restart.
    """
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output_dir}/{_CHECKPOINT_SUBDIR}"
    )
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: write_batch(checkpoint(batch_df), str(batch_id))
    )
    with _state_store_defaults(stream.sparkSession):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    updates: DataFrame, output_dir: str, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Upsert each micro-batch's changed rows into ``<output_dir>/table`` and return that table.

    The table is partitioned by the week of ``date_col``, one of ``keys``, so a batch rewrites only the affected weeks.
    """
    updates = updates.withColumn("week", trunc_to_week(col(date_col)))
    table = UpsertTable(
        updates.sparkSession, f"{output_dir}/table", updates.schema, keys, "week"
    )
    run_available_now(
        updates, output_dir, lambda batch_df, batch_id: table.upsert(batch_id, batch_df)
    )
    return table.read().drop("week")
