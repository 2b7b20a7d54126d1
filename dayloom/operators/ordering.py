"""Running totals and row numbers within groups of any size.

A window function sorts a whole group in one task. These operators range-partition the rows instead, apply the
window within each partition, and add the group's total from the preceding partitions as an offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from dayloom.operators.skew import ROWS_PER_KEY, find_skewed_keys
from dayloom.workspace import checkpoint


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
    are_small: bool = False,
) -> DataFrame:
    """Add a per-key cumulative sum, including the current row, for each entry in ``amounts``.

    Keys must not be null. Rows that tie on ``order_by`` stay in one partition, so it should be nearly unique. Set
    ``are_small`` to skip range partitioning when all groups are known to be small.
    """

    def add_cumulative_sums(table: DataFrame, *partition_cols: str) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return table.withColumns(
            {name: F.sum(amount).over(window) for name, amount in amounts.items()}
        )

    if are_small:
        return add_cumulative_sums(df, *keys)

    # Range boundaries are sampled; checkpoint so both consumers below and retried tasks see the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice", spark_partition_id()
        )
    )

    preceding = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = partitioned.groupBy(*keys, "slice").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = subtotals.select(
        *keys,
        "slice",
        count("*").over(preceding).alias("n_earlier"),
        struct(*(F.sum(name).over(preceding).alias(name) for name in amounts)).alias(
            "carried"
        ),
    )
    # Only a partition's first key can start in an earlier partition, so this leaves at most one row per partition.
    offsets = broadcast(offsets.filter(col("n_earlier") > 0).drop("n_earlier"))

    local_sums = add_cumulative_sums(partitioned, *keys, "slice")
    totals = {
        name: col(name) + coalesce(col("carried")[name], lit(0)) for name in amounts
    }
    return (
        local_sums.join(offsets, [*keys, "slice"], "left")
        .withColumns(totals)
        .drop("slice", "carried")
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    rows_per_key: int = ROWS_PER_KEY,
) -> DataFrame:
    """Number each key's rows from 1. Only keys with more than ``rows_per_key`` rows are range-partitioned."""
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("bigint")
    )
    skewed_keys = find_skewed_keys(df, keys, rows_per_key)
    if skewed_keys.isEmpty():
        return df.withColumn(name, row_number)

    is_skewed = xxhash64(*keys) == col("key_hash")
    regular = df.join(broadcast(skewed_keys), is_skewed, "left_anti").withColumn(
        name, row_number
    )
    skewed = running_totals(
        df.join(broadcast(skewed_keys), is_skewed, "left_semi"),
        keys,
        order_by,
        {name: lit(1)},
    )
    return regular.unionByName(skewed)
