"""Distributed connected components, computed without collecting the graph to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from dayloom.operators.skew import attach
from dayloom.workspace import checkpoint

_LINKS_PER_TASK = 250_000


def find_local_roots(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable id for each of a tile's ``ids``. Edge endpoints are indices into ``ids``."""
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    left = inverse[left]
    right = inverse[right]
    roots = np.arange(len(unique_ids))
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return unique_ids[roots[inverse]]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of edges with star graphs that preserve its connectivity."""
    for batch in batches:
        ids, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in batch.columns]),
            return_inverse=True,
        )
        roots = find_local_roots(ids, endpoints[: len(batch)], endpoints[len(batch) :])
        yield pa.record_batch({"id": ids[ids != roots], "to": roots[ids != roots]})


def _with_parents(edges: DataFrame, n_partitions: int, fit_one_task: bool) -> DataFrame:
    """Join each edge to its source's parent (``parent``) and its target's parent (``above``, null if it has none)."""
    parents = edges.groupBy("id").agg(
        F.min("to").alias("parent"), count("*").alias("n_links")
    )
    parents = checkpoint(parents).coalesce(n_partitions)
    target_parents = parents.select("id", "parent").toDF("to", "above")
    if fit_one_task:
        return edges.join(parents, "id").join(target_parents, "to", "left")
    return attach(
        attach(edges, target_parents, ["to"], "left"),
        parents,
        ["id"],
        counted_in="n_links",
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` (the smallest reachable id) for each node connected to a smaller id.

    ``input_edges`` has two columns of non-null long ids. Edges always point from the larger id to the smaller, and a
    node's parent is its smallest target. Each iteration points nodes at their grandparents and moves their other edges
    to their parents, so a chain of length n converges in O(log n) iterations. Parents are found by partial aggregation.
    The edge count never grows, so high-degree nodes need salting only if the initial edges don't fit in one task.
    """
    edges = checkpoint(
        input_edges.mapInArrow(_contract_edges, "id long, to long").distinct()
    )
    # There are usually far fewer edges than the rows the session's partition count was sized for.
    n_edges = edges.count()
    n_partitions = n_edges // _LINKS_PER_TASK + 2
    edges = edges.coalesce(n_partitions)
    while True:
        is_parent_edge = col("to") == col("parent")
        src = when(is_parent_edge, col("id")).otherwise(col("parent"))
        dst = coalesce("above", "to")
        updated_edges = _with_parents(
            edges, n_partitions, fit_one_task=n_edges <= _LINKS_PER_TASK
        ).select(
            greatest(src, dst).alias("id"),
            least(src, dst).alias("to"),
            (~is_parent_edge | col("above").isNotNull()).alias("moved"),
        )
        updated_edges = (
            updated_edges.filter("id != to")
            .groupBy("id", "to")
            .agg(F.max("moved").alias("moved"))
        )
        updated_edges = checkpoint(updated_edges).coalesce(n_partitions)
        edges = updated_edges.drop("moved")
        if not updated_edges.filter("moved").count():
            return edges.toDF("id", "component_id")


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Join on ``id`` to add ``component_id`` and flag roots as ``kept``. A row with no edges is its own root."""
    joined = df.join(components, "id", "left").withColumn(
        "component_id", coalesce("component_id", "id")
    )
    return joined.withColumn("kept", col("id").eqNullSafe(col("component_id")))
