"""Mutual information, in nats, between each feature and a target. Columns must have no nulls."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    get,
    greatest,
    lit,
    log,
    posexplode,
    rint,
    row_number,
    stddev_pop,
    xxhash64,
)

from dayloom.functions.sampling import uniform
from dayloom.functions.values import digamma
from dayloom.operators.intervals import count_within_radius
from dayloom.operators.neighbours import NeighbourSearch
from dayloom.operators.quantiles import order_statistics
from dayloom.operators.skew import repartition_by_value_count
from dayloom.workspace import collect_at_most

# Standardised values are jittered to break ties, then quantised to a whole number of small steps so
# that adding a distance to a coordinate is exact.
_JITTER = 1e-6
_STEPS_PER_DEVIATION = 2.0**42


def binned_mutual_information(
    df: DataFrame, features: Sequence[str], target: str, n_bins: int = 10
) -> DataFrame:
    """Estimate mutual information for each ``feature_name`` using quantile bins.

    A value greater than s of the n values falls in bin floor(n_bins * s / n). This equals the number of bin edges it
    exceeds, and the edges are order statistics, so no column has to be sorted.
    """
    columns = [*features, target]
    values = df.select(posexplode(array(*columns)).alias("column", "value"))
    ranks = {
        f"edge{i}": expr(f"({i} * n_values - 1) DIV {n_bins}") for i in range(1, n_bins)
    }
    edges_df = order_statistics(values, ["column"], ranks).select(
        "column", array(*ranks)
    )
    edges = {
        columns[i]: column_edges
        for i, column_edges in collect_at_most(edges_df, len(columns), "columns")
    }

    def assign_bin(column: str) -> Column:
        return expr(
            " + ".join(
                [
                    "0",
                    *(f"int(`{column}` > {edge!r}D)" for edge in edges.get(column, ())),
                ]
            )
        )

    binned = df.select(
        assign_bin(target).alias("y"),
        *(assign_bin(feature).alias(feature) for feature in features),
    )
    joint_counts = (
        binned.unpivot("y", list(features), "feature_name", "x")
        .groupBy("feature_name", "x", "y")
        .count()
    )

    def count_by(*keys: str) -> Column:
        return F.sum("count").over(Window.partitionBy("feature_name", *keys))

    joint_prob = col("count") / count_by()
    lift = (col("count") / count_by("x")) / (count_by("y") / count_by())
    terms = joint_counts.repartition("feature_name").select(
        "feature_name", (joint_prob * log(lift)).alias("term")
    )
    return terms.groupBy("feature_name").agg(
        greatest(F.sum("term"), lit(0.0)).alias("score")
    )


def _chebyshev_distance(differences: np.ndarray) -> np.ndarray:
    return np.maximum(np.abs(differences[:, 0]), np.abs(differences[:, 1]))


def build_jittered_points(
    df: DataFrame, features: Sequence[str], target: str, keys: Sequence[str]
) -> DataFrame:
    """Build a standardised (feature, target) ``point`` per row and feature index (``group``). Jitter breaks ties."""
    columns = [*features, target]
    moments = dict(
        zip(
            columns,
            df.agg(*(array(avg(name), stddev_pop(name)) for name in columns)).first(),
        )
    )

    def to_coordinate(column: str) -> Column:
        mean, stddev = moments[column]
        jittered = (col(column) - (mean or 0.0)) / (stddev or 1.0) + _JITTER * uniform(
            keys, f"jitter {column}"
        )
        return rint(jittered * _STEPS_PER_DEVIATION).alias(column)

    points = array(*(array(feature, target) for feature in features))
    standardised = df.select(xxhash64(*keys).alias("row"), *map(to_coordinate, columns))
    standardised = repartition_by_value_count(
        standardised, ["row"], df.count() * len(features)
    )
    return standardised.select("row", posexplode(points).alias("group", "point"))


def knn_mutual_information(
    df: DataFrame, features: Sequence[str], target: str, keys: Sequence[str], k: int = 3
) -> DataFrame:
    """Estimate mutual information for each ``feature_name`` using k-NN (Kraskov et al., Phys. Rev. E 2004).

    Each row's radius is the distance to its exact k-th neighbour in (feature, target) space, and the rows strictly
    within that radius are counted along each axis. Counts come from a running total over the sorted rows and interval
    endpoints, which avoids a range join. No scores are returned for k rows or fewer.
    """
    points = build_jittered_points(df, features, target, keys)
    distances = NeighbourSearch(k + 1, _chebyshev_distance).kth_distances(
        points, len(features), n_axes=2
    )
    queries = distances.select(
        "group", "point", greatest("distance", lit(1.0)).alias("radius")
    )
    neighbour_counts = count_within_radius(queries, df.count())

    # Each count includes the row itself, which is the "+ 1" of the estimator. A row is counted once on each axis.
    n_rows = F.sum("n_balls") / 2
    digamma_sum = F.sum(col("n_balls") * digamma(col("n_inside")))
    score = digamma(n_rows) + digamma(lit(k)) - digamma_sum / n_rows
    name = get(lit(list(features)), col("group").cast("int")).alias("feature_name")
    return (
        neighbour_counts.groupBy("group")
        .agg(name, greatest(score, lit(0.0)).alias("score"))
        .drop("group")
    )


def select_top_features(scores: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` highest-scoring features, with a 1-based ``rank_no``.

    Expects one score per feature. Scores are compared to nine decimals, and ties are broken by feature name.
    """
    order = (F.round("score", 9).desc(), "feature_name")
    return (
        scores.orderBy(*order)
        .limit(top_n)
        .withColumn("rank_no", row_number().over(Window.orderBy(*order)))
    )
