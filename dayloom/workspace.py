"""Helpers for the cluster's shared directory, checkpoints, bounded collects, broadcasts and concurrent actions."""

import gc
import pickle
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 10

Item = TypeVar("Item")
Result = TypeVar("Result")

# Spark's default size estimate, in bytes, for a table with no statistics.
_UNKNOWN_SIZE = 2**63 - 1

_shared_dir_lock = threading.Lock()


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors and ensure it is used for checkpoints.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    with _shared_dir_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if (
                current_dir is None
                or urlparse(configured_dir).path.rstrip("/") not in current_dir
            ):
                sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="dayloom-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique path for this job run under the shared directory."""
    if out_dir is not None:
        return str(out_dir).rstrip("/")
    return f"{ensure_shared_dir(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss.

    Spark estimates a join's size as the product of its input sizes, and a checkpoint inherits that estimate. In
    iterative joins the estimate's digit count would multiply each iteration until it exhausted the heap, so
    unrealistically large estimates are reset. Rows, partitions and their order are preserved.
    """
    spark = df.sparkSession
    ensure_shared_dir(spark)
    checkpointed_df = df.checkpoint()
    plan = checkpointed_df._jdf.queryExecution().analyzed()
    if plan.stats().sizeInBytes() <= _UNKNOWN_SIZE:
        return checkpointed_df
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Force garbage collection so Spark deletes unreferenced shuffle files; its own GC runs every 30 minutes."""
    gc.collect()
    # Py4J releases JVM references in a background thread that polls once a second.
    time.sleep(1.2)
    spark._jvm.System.gc()


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame of settings or fitted values. Uses Arrow so scans need no Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def broadcast(spark: SparkSession, value: Item) -> Callable[[], Item]:
    """Broadcast a bounded-size object along with its class, and return a function that tasks call to load it."""
    payload = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(payload.value)


def run_concurrently(
    action: Callable[[Item], Result],
    items: Iterable[Item],
    spark: SparkSession,
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
