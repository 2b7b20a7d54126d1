"""Exact and approximate Spearman correlation matrices with pairwise deletion of nulls.

Each pair of columns is ranked over the rows where both are non-null, and ties get their average rank. MLlib's
implementation doesn't support pairwise deletion. Results are in long format: ``column_a``, ``column_b``, ``n_pairs``
and ``correlation``, which is null if there are fewer than two complete rows or either column is constant over them.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    get,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    reverse,
    sequence,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from dayloom.functions.values import constant
from dayloom.operators.ordering import running_totals
from dayloom.operators.skew import ROWS_PER_KEY, attach, repartition_by_value_count
from dayloom.workspace import checkpoint

# (column, partner): ranks of the column over rows where its partner, the other column of the pair, is non-null.
# A partner only affects the ranks if it has nulls; otherwise it is recorded as None.
Ranking = tuple[str, str | None]

_ROUNDING_TOLERANCE = 1e-14


def _get_pair_rankings(
    df: DataFrame, columns: Sequence[str]
) -> dict[tuple[str, str], tuple[Ranking, Ranking]]:
    """Map each unordered pair of columns to the two rankings it requires."""
    has_nulls = dict(
        zip(columns, df.agg(*(bool_or(isnull(column)) for column in columns)).first())
    )

    def get_ranking(column: str, partner: str) -> Ranking:
        return column, partner if has_nulls[partner] and partner != column else None

    return {
        (a, b): (get_ranking(a, b), get_ranking(b, a))
        for a, b in combinations_with_replacement(columns, 2)
    }


def _is_present(partner: str | None) -> Column:
    return lit(True) if partner is None else col(partner).isNotNull()


def _get_pair_value(pair_values: Sequence, element_type: str) -> Column:
    """Look up a value in a small literal array, using the ``pair`` column as the index."""
    return get(constant(pair_values, f"array<{element_type}>"), col("pair").cast("int"))


def _to_correlation_matrix(
    moments: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build the symmetric, long-format matrix from each pair's ``covariance``, ``spread_a`` and ``spread_b``."""
    all_pairs = (
        moments.sparkSession.range(len(pairs), numPartitions=1)
        .toDF("pair")
        .join(moments, "pair", "left")
    )
    corr = try_divide("covariance", sqrt(col("spread_a") * col("spread_b")))
    names = _get_pair_value(pairs, "array<string>")
    return all_pairs.withColumn(
        "order", explode(array_distinct(array(names, reverse(names))))
    ).select(
        col("order")[0].alias("column_a"),
        col("order")[1].alias("column_b"),
        coalesce("n_pairs", lit(0)).alias("n_pairs"),
        when(F.abs(corr) > 1 - _ROUNDING_TOLERANCE, signum(corr))
        .otherwise(corr)
        .alias("correlation"),
    )


def rank_correlations(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute the exact Spearman correlation matrix. ``keys`` must uniquely identify each row.

    Only distinct values are sorted, so a column of mostly zeros is cheaper to rank rather than a source of skew. Rows
    are unpivoted and regrouped with a bounded number of values per task.
    """
    pairs = _get_pair_rankings(df, columns)
    rankings = list(
        dict.fromkeys(ranking for pair in pairs.values() for ranking in pair)
    )
    # Count each value once per partner, over the rows where that partner is non-null. Index 0 counts all rows.
    partners = list(dict.fromkeys([None, *(partner for _, partner in rankings)]))
    indices = range(len(partners))

    non_null_mask = array(*map(_is_present, partners)).alias("given")
    n_rows = df.count()
    values = array(*columns).cast("array<double>")
    repartitioned = repartition_by_value_count(df, keys, n_rows * len(columns))
    long_df = repartitioned.select(
        *keys, non_null_mask, posexplode(values).alias("column", "value")
    )
    long_df = long_df.filter(col("value").isNotNull())
    counts = long_df.groupBy("column", "value").agg(
        *(count_if(col("given")[i]).alias(f"n{i}") for i in indices)
    )
    count_columns = {f"upto{i}": col(f"n{i}") for i in indices}
    totals = running_totals(
        counts, ["column"], ["value"], count_columns, are_small=n_rows <= ROWS_PER_KEY
    )
    average_ranks = array(*(col(f"upto{i}") - (col(f"n{i}") - 1) / 2 for i in indices))
    value_ranks = checkpoint(
        totals.select("column", "value", "n0", average_ranks.alias("ranks"))
    )

    def pivot_rank(column: str, partner: str | None) -> Column:
        i = partners.index(partner)
        return expr(
            f"max(IF(column = {columns.index(column)} AND given[{i}], ranks[{i}], NULL))"
        )

    # A shuffle join scatters each row's values across partitions. Repartition by key first, or partial aggregation
    # would buffer and then shuffle a full row of ranks for every value.
    ranked_values = attach(long_df, value_ranks, ["column", "value"], counted_in="n0")
    ranked = (
        repartition_by_value_count(ranked_values, keys, n_rows * len(columns))
        .groupBy(*keys)
        .agg(array(*(pivot_rank(*ranking) for ranking in rankings)).alias("ranks"))
    )
    # A narrow aggregation grouped by column pair gets efficient codegen; hundreds of aggregate columns don't.
    x, y = (
        get(
            "ranks",
            _get_pair_value(
                [rankings.index(pair[side]) for pair in pairs.values()], "int"
            ),
        )
        for side in (0, 1)
    )
    moments = (
        ranked.withColumn("pair", explode(sequence(lit(0), lit(len(pairs) - 1))))
        .groupBy("pair")
        .agg(
            count(x).alias("n_pairs"),
            covar_pop(x, y).alias("covariance"),
            var_pop(x).alias("spread_a"),
            var_pop(y).alias("spread_b"),
        )
    )
    return _to_correlation_matrix(moments, list(pairs))


def approx_rank_correlations(
    df: DataFrame, columns: Sequence[str], n_quantiles: int = 500
) -> DataFrame:
    """Compute an approximate Spearman correlation matrix, with exact counts and no shuffle of the input rows.

    A sketch estimates ``n_quantiles`` quantiles per ranking, and a value's position among them approximates its rank.
    """
    pairs = _get_pair_rankings(df, columns)
    rankings = list(
        dict.fromkeys(ranking for pair in pairs.values() for ranking in pair)
    )
    probs = constant([i / n_quantiles for i in range(n_quantiles + 1)], "array<double>")
    sketches = df.agg(
        *(
            percentile_approx(
                when(_is_present(partner), col(column)), probs, 2 * n_quantiles
            ).alias(f"sketch{i}")
            for i, (column, partner) in enumerate(rankings)
        )
    ).first()
    quantiles = {
        ranking: np.array(sketch or [], dtype=float)
        for ranking, sketch in zip(rankings, sketches)
    }
    sum_names = ("n_pairs", "x", "y", "xx", "yy", "xy")

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(pairs), len(sum_names)))
        for batch in batches:
            values = {
                column: np.asarray(batch[column], dtype=float) for column in columns
            }
            non_null = {
                None: True,
                **{column: ~np.isnan(values[column]) for column in columns},
            }
            ranks = {}
            for (column, partner), edges in quantiles.items():
                # Use zero-centred integer ranks, so constant columns and excluded rows both rank exactly 0.
                rank = (
                    edges.searchsorted(values[column])
                    + edges.searchsorted(values[column], "right")
                    - len(edges)
                )
                ranks[column, partner] = np.where(
                    non_null[column] & non_null[partner], rank, 0.0
                )
            for total, ((a, b), pair_rankings) in zip(totals, pairs.items()):
                x, y = (ranks[ranking] for ranking in pair_rankings)
                total += (
                    np.count_nonzero(non_null[a] & non_null[b]),
                    x.sum(),
                    y.sum(),
                    x @ x,
                    y @ y,
                    x @ y,
                )
        yield pa.record_batch(
            [np.arange(len(pairs)), *totals.T], names=["pair", *sum_names]
        )

    schema = "pair bigint, " + ", ".join(f"{name} double" for name in sum_names)
    n, x, y, xx, yy, xy = map(F.sum, sum_names)
    moments = (
        df.select(*columns)
        .mapInArrow(compute_partial_sums, schema)
        .groupBy("pair")
        .agg(
            n.cast("bigint").alias("n_pairs"),
            (n * xy - x * y).alias("covariance"),
            (n * xx - x * x).alias("spread_a"),
            (n * yy - y * y).alias("spread_b"),
        )
    )
    return _to_correlation_matrix(moments, list(pairs))
