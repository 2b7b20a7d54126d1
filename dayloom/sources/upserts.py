"""Exactly-once batch upserts into a date-partitioned Parquet table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dayloom.sources import files
from dayloom.sources.stages import read_or_empty
from dayloom.workspace import collect_at_most, create_small_dataframe

# The number of dates in the years 1 to 9999.
MAX_PARTITIONS = 3_652_059

_SMALL_BATCH_BYTES = 8 * 2**20


class UpsertTable:
    """A plain partitioned Parquet table in which each batch rewrites only the affected partitions.

    Partition overwrites aren't atomic, so the new data is fully staged before it is published to the table.
    A failure during staging leaves the table unchanged; an interrupted publish is retried when the job resumes.
    Spark ignores the ``_staged`` and ``_applied`` directories, so any reader can load ``path`` between batches.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition_col: str,
    ) -> None:
        """``partition_col`` must be a date column whose value is determined by ``keys``."""
        self._spark = spark
        self._path = path
        self._staged = f"{path}/_staged"
        self._schema = schema
        self._keys = list(keys)
        self._partition = partition_col

    def read(self) -> DataFrame:
        """Return the current table contents, or an empty DataFrame before the first batch."""
        return read_or_empty(self._spark, self._path, self._schema).select(
            *self._schema.names
        )

    def needs(self, batch_id: str) -> bool:
        """Complete any interrupted publish, then return whether ``batch_id`` still needs to be applied."""
        self._publish()
        return not files.exists(self._spark, f"{self._path}/_applied/{batch_id}")

    def upsert(
        self, batch_id: str, updates: DataFrame, removals: DataFrame | None = None
    ) -> None:
        """Upsert ``updates`` and delete the keys in ``removals``, unless ``batch_id`` has already been applied.

        Each updated row replaces the existing row with the same keys. Both DataFrames are read more than once, so they
        should be checkpointed.
        """
        if not self.needs(batch_id):
            return
        affected_df = (
            updates
            if removals is None
            else updates.unionByName(removals, allowMissingColumns=True)
        )
        merged_df = (
            self.read_partitions_of(affected_df)
            .join(affected_df, self._keys, "left_anti")
            .unionByName(updates)
        )
        merged_df.hint("rebalance", self._partition).write.mode("overwrite").parquet(
            self._staged
        )
        if removals is not None:
            staged_df = self._spark.read.schema(self._schema).parquet(self._staged)
            for name in self._partitions_of(removals) - self._partitions_of(staged_df):
                files.touch(self._spark, f"{self._staged}/_emptied/{name}")
        files.touch(self._spark, f"{self._staged}/_batch/{batch_id}")
        self._publish()

    def _partitions_of(self, df: DataFrame) -> set[str]:
        dates = collect_at_most(
            df.select(self._partition).distinct(), MAX_PARTITIONS, "partitions"
        )
        return {f"{self._partition}={date}" for (date,) in dates}

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions referenced by ``df``, avoiding a full file listing of the table."""
        partitions = self._partitions_of(df)
        paths = [
            f"{self._path}/{name}"
            for name in files.list_directory(self._spark, self._path)
            if name in partitions
        ]
        if not paths:
            return create_small_dataframe(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths).select(*self._schema.names)

    def _publish(self) -> None:
        for batch_id in files.list_directory(self._spark, f"{self._staged}/_batch"):
            applied_marker = f"{self._path}/_applied/{batch_id}"
            if files.exists(self._spark, applied_marker):
                continue
            staged_df = self._spark.read.schema(self._schema).parquet(self._staged)
            if files.size(self._spark, self._staged) < _SMALL_BATCH_BYTES:
                # Repartition so that a single task doesn't write every partition's files sequentially.
                staged_df = staged_df.repartition(
                    self._spark.sparkContext.defaultParallelism, self._partition
                )
            writer = staged_df.write.partitionBy(self._partition).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.mode("overwrite").parquet(self._path)
            # Dynamic overwrite only replaces partitions that have staged rows, so clear the emptied ones explicitly.
            for name in files.list_directory(self._spark, f"{self._staged}/_emptied"):
                staged_df.drop(self._partition).limit(0).write.mode(
                    "overwrite"
                ).parquet(f"{self._path}/{name}")
            files.touch(self._spark, applied_marker)
