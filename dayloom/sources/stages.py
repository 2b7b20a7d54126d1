"""Output storage: Parquet and CSV tables that are overwritten on rerun, and stages for resuming interrupted jobs."""

import hashlib
import logging
from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, md5, regexp_replace, substring, when
from pyspark.sql.types import StringType, StructField, StructType

from dayloom.sources import files
from dayloom.sources.tables import SchemaError
from dayloom.workspace import run_concurrently, create_small_dataframe

logger = logging.getLogger(__name__)

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the value.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def store(table: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    table.write.mode("overwrite").parquet(path)
    logger.info("wrote %s", path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def store_all(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently, each to ``<folder>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            run_concurrently(
                lambda name: store(tables[name], f"{folder}/{name}"), tables, spark
            ),
        )
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if ``path`` doesn't exist."""
    if not files.exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def write_csv(table: DataFrame, path: str, folder_per: str | None = None) -> None:
    """Write CSV with a header and no index column, overwriting existing files.

    If ``folder_per`` is set, the output is partitioned by that column. The column is also kept in the files,
    because not every string is a valid directory name.
    """
    writer = table.write
    if folder_per:
        writer = table.withColumn(
            "folder", _safe_directory_name(col(folder_per))
        ).write.partitionBy("folder")
    writer.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    logger.info("wrote %s", path)


def _safe_directory_name(text: Column) -> Column:
    sanitized = substring(regexp_replace(text, r"[^\w.-]", "_"), 1, 80)
    return when((sanitized == text) & (text != ""), text).otherwise(
        concat_ws("-", sanitized, md5(text))
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    line_breaks_in_values: bool = False,
) -> DataFrame:
    """Read the ``schema`` columns from CSV by header name, dropping any others, such as a leading unnamed index.

    An empty directory yields an empty DataFrame. Enabling ``line_breaks_in_values`` prevents Spark from splitting
    large files across tasks.
    """
    # A null sentinel that matches no real value keeps quoted empty strings distinct from empty (null) fields.
    options = {
        **_CSV_OPTIONS,
        "multiLine": line_breaks_in_values,
        "nullValue": "\0",
        "recursiveFileLookup": True,
    }
    try:
        header = spark.read.options(**options).csv(path).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return create_small_dataframe(spark, [], schema)
    if missing := [name for name in schema.names if name not in header]:
        raise SchemaError(f"{path} lacks the columns {', '.join(missing)}")
    csv_schema = StructType(
        [
            schema[name] if name in schema.names else StructField(name, StringType())
            for name in header
        ]
    )
    return (
        spark.read.options(**options, mode="FAILFAST")
        .schema(csv_schema)
        .csv(path)
        .select(*schema.names)
    )


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output, allowing multiline values. Each file comes from one task, so needs no splitting."""
    return read_csv(spark, path, schema, line_breaks_in_values=True)


class StageStore:
    """Materializes a job's stages so that reruns can reuse them.

    A stage is finished once its directory contains a completion marker. The marker is written last and its name
    includes a hash of the job's settings and input fingerprints, so partial or stale output is never reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        input_paths: Iterable[str],
        settings: str = "",
    ) -> None:
        fingerprint = "\n".join(
            [
                settings,
                *(files.get_path_fingerprint(spark, path) for path in input_paths),
            ]
        )
        self._spark = spark
        self._folder = folder
        self._marker = (
            f"_FINISHED-{hashlib.sha256(fingerprint.encode()).hexdigest()[:16]}"
        )
        self.tables: dict[str, DataFrame] = {}

    def _is_finished(self, path: str) -> bool:
        if marker_exists := files.exists(self._spark, f"{path}/{self._marker}"):
            logger.info("reusing %s", path)
        return marker_exists

    def run(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stage's stored Parquet output, calling ``build`` only if the stage isn't finished yet."""
        path = f"{self._folder}/{name}"
        if self._is_finished(path):
            self.tables[name] = self._spark.read.parquet(path)
        else:
            self.tables[name] = store(build(), path)
            files.touch(self._spark, f"{path}/{self._marker}")
        return self.tables[name]

    def run_as_csv(self, name: str, table: DataFrame) -> DataFrame:
        """Write ``table`` as CSV with a header unless the stage is already finished, and return the stored output."""
        path = f"{self._folder}/{name}"
        if not self._is_finished(path):
            write_csv(table, path)
            files.touch(self._spark, f"{path}/{self._marker}")
        self.tables[name] = read_written_csv(self._spark, path, table.schema)
        return self.tables[name]
