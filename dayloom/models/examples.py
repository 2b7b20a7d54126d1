"""Sharding, summary statistics and feature vectors for training examples."""

import math
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, size, xxhash64

from dayloom.spec import DAY_KEY
from dayloom.workspace import checkpoint

N_SHARDS = 8
MAX_SHARD_ROWS = 250_000


def shard(examples: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """Hash-partition examples into ``n_shards`` shards, each sorted by a pseudorandom ``draw`` column.

    A shard must fit in one task, so the shard count grows if the average size would exceed ``MAX_SHARD_ROWS``.
    Partitioning and row order are derived from the keys and checkpointed, so seeded training is reproducible regardless
    of the cluster, input order or task retries. Splits and folds are filters on the result.
    """
    examples = checkpoint(examples)
    n_shards = max(n_shards, math.ceil(examples.count() / MAX_SHARD_ROWS))
    hashed = examples.withColumn("draw", xxhash64(lit("shard"), *DAY_KEY))
    return checkpoint(hashed.repartition(n_shards, "draw").sortWithinPartitions("draw"))


class Layout(NamedTuple):
    """Row count, feature count and label range of a set of examples. All are 0 for empty input."""

    n_rows: int
    n_inputs: int
    lowest_label: float
    highest_label: float

    @classmethod
    def of(cls, examples: DataFrame) -> "Layout":
        """Compute the statistics in a single aggregation."""
        stats = examples.agg(
            count("*"), F.max(size("inputs")), F.min("label"), F.max("label")
        ).first()
        return cls(*(value or 0 for value in stats))

    @property
    def n_classes(self) -> int:
        """The number of classes, assuming the labels are class indices. MLlib requires at least two."""
        return max(int(self.highest_label) + 1, 2)


def with_feature_vectors(
    examples: DataFrame, n_inputs: int, n_classes: int = 0
) -> DataFrame:
    """Add an MLlib ``features`` column. Feature and class counts go in metadata, so fits run no jobs to infer them."""
    features = array_to_vector("inputs").alias(
        "features", metadata={"ml_attr": {"num_attrs": n_inputs}}
    )
    df = examples.select("*", features)
    if n_classes:
        df = df.withMetadata(
            "label", {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
        )
    return df
