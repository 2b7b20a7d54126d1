"""Joins and groupings that keep partitions balanced when keys are skewed."""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from dayloom.operators.sieve import split_by_bloom_filter
from dayloom.workspace import checkpoint

BROADCAST_BYTES_CONF = "spark.dayloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
ROWS_PER_KEY = 50_000
MAX_SKEWED_KEYS = 100_000
MAX_SALTS = 20_000
VALUES_PER_TASK = 1_000_000

_ROW_OVERHEAD = 64
# A broadcast is collected, hashed and serialised in one heap, and a plan can build several at a time.
_HEAP_TO_BROADCAST_RATIO = 24


def find_skewed_keys(
    rows: DataFrame,
    keys: Sequence[str | Column],
    rows_per_key: int = ROWS_PER_KEY,
    counted_in: str | None = None,
) -> DataFrame:
    """Return the ``key_hash`` and row count ``key_rows`` of keys with more than ``rows_per_key`` rows.

    Only the largest ``MAX_SKEWED_KEYS`` keys are returned, so the result is always small enough to broadcast. Any
    omitted key holds less than ``1 / MAX_SKEWED_KEYS`` of the rows, and callers treat it as unskewed without
    affecting their results. For input already aggregated by key, ``counted_in`` names the row count column.
    """
    key_hash = xxhash64(*keys).alias("key_hash")
    key_counts = (
        rows.select(key_hash, counted_in)
        if counted_in
        else rows.groupBy(key_hash).count()
    )
    skewed_keys = key_counts.toDF("key_hash", "key_rows").filter(
        col("key_rows") > rows_per_key
    )
    top_keys = skewed_keys.orderBy(desc("key_rows")).limit(MAX_SKEWED_KEYS)
    return checkpoint(
        top_keys.groupBy("key_hash").agg(F.sum("key_rows").alias("key_rows"))
    )


def size_in_bytes(df: DataFrame) -> int:
    """Estimate, from its actual values, how much memory ``df`` would use as the build side of a hash join."""
    plain = [
        col(field.name)
        for field in df.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    nested = [
        to_json(field.name)
        for field in df.schema
        if not isinstance(field.dataType, AtomicType)
    ]
    n_rows, *n_bytes = df.agg(
        count("*"), *(F.sum(octet_length(column)) for column in plain + nested)
    ).first()
    return n_rows * (_ROW_OVERHEAD + 8 * len(df.columns)) + sum(filter(None, n_bytes))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return ``spark.dayloom.broadcastBytes``, which defaults to 64 MB, or less if the driver heap is small."""
    default = min(
        DEFAULT_BROADCAST_BYTES, _heap_bytes(spark) // _HEAP_TO_BROADCAST_RATIO
    )
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(default)))


def _heap_bytes(spark: SparkSession) -> int:
    return spark._jvm.Runtime.getRuntime().maxMemory()


def attach(
    rows: DataFrame,
    figures: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    counted_in: str | None = None,
    broadcast_bytes: int | None = None,
    rows_per_key: int = ROWS_PER_KEY,
) -> DataFrame:
    """Join the per-key aggregates in ``figures`` to ``rows``, using a broadcast join or a salted sort-merge join.

    ``figures`` is scanned first to estimate its size, so it should be checkpointed. If it is small it is broadcast.
    Otherwise a Bloom filter on its keys separates the rows that can't match, and the rest are shuffled: rows with
    skewed keys are salted across tasks and their aggregates are replicated for each salt. If ``figures`` has a
    per-key row count column, pass its name as ``counted_in`` to avoid an extra scan.

    ``broadcast_bytes`` is the broadcast threshold and defaults to ``get_broadcast_limit``; 0 forces a shuffle.
    """
    if broadcast_bytes is None:
        broadcast_bytes = get_broadcast_limit(rows.sparkSession)
    if broadcast_bytes > 0 and size_in_bytes(figures) <= broadcast_bytes:
        return rows.join(broadcast(figures), list(keys), how)

    # Cast join keys to a common type: equal numbers of different widths match in a join but hash differently.
    cast_keys = [
        col(key.name).cast(key.dataType)
        for key in rows.select(*keys).union(figures.select(*keys)).schema
    ]
    rows, unmatched = split_by_bloom_filter(
        rows, figures, xxhash64(*cast_keys), broadcast_bytes
    )

    n_salts = least(ceil(col("key_rows") / rows_per_key), lit(MAX_SALTS))
    skewed_keys = find_skewed_keys(
        figures if counted_in else rows, cast_keys, rows_per_key, counted_in
    )
    skewed_keys = skewed_keys.select("key_hash", n_salts.alias("n_salts"))

    def with_salt_count(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("key_hash", xxhash64(*cast_keys))
        return (
            hashed.join(broadcast(skewed_keys), "key_hash", "left")
            .fillna({"n_salts": 1})
            .drop("key_hash")
        )

    # Hash the partition ID too, so that even exact duplicate rows can get different salts.
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_hash = xxhash64(*hashable_cols, spark_partition_id())
    salted = with_salt_count(rows.withColumn("salt", row_hash)).withColumn(
        "salt", pmod("salt", "n_salts")
    )
    replicated = with_salt_count(figures).withColumn(
        "salt", explode(sequence(lit(0), col("n_salts") - 1))
    )
    joined = (
        salted.drop("n_salts")
        .join(replicated.drop("n_salts").hint("merge"), [*keys, "salt"], how)
        .drop("salt")
    )
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def spread_groups(
    rows: DataFrame, keys: Sequence[str], min_partitions: int = 1
) -> GroupedData:
    """Group small but compute-heavy data. An explicit partition count stops AQE from coalescing partitions by size."""
    spark = rows.sparkSession
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        3 * spark.sparkContext.defaultParallelism,
    )
    return rows.repartition(max(n_partitions, min_partitions), *keys).groupBy(*keys)


def repartition_by_value_count(
    rows: DataFrame, keys: Sequence[str], n_values: int
) -> DataFrame:
    """Repartition by ``keys`` so that no task gets much more than ``VALUES_PER_TASK`` of the ``n_values`` values.

    Spark sizes tasks by input bytes, which is a poor estimate for rows that are later exploded or widened.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(n_cores, math.ceil(n_values / VALUES_PER_TASK)), *keys)
