"""Approximate maximum inner product search over learned partitions.

A small classifier, fitted on a bounded sample (see ``router``), assigns each row to one partition and routes each query
to its most probable partitions, where rows are reranked exactly. The number of partitions to probe is calibrated by
answering a sample of queries by brute force and choosing the fewest probes that reach the target recall. Vectors with
no cluster structure therefore cost more to search but don't lose recall.

Partition size doesn't grow with the table: each large partition is split by a child classifier, fitted in a task on a
sample of that partition. A partition's rows and queries are compared in bounded-size tiles, regardless of their number.

Edge cases: rows are dropped if the id is null or the vector is null, empty, zero or has a null or non-finite component.
Rows that share an id are deduplicated, keeping the vector that sorts last. Shorter vectors are zero-padded. Ties are
broken by the smaller id. Other columns are ignored, and empty input produces an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from dayloom.arrays import iter_slices
from dayloom.llm.batches import map_tiles, lengths_to_offsets, to_padded_matrix
from dayloom.llm.corpus import count_blocks, explode_range, is_usable_vector
from dayloom.llm.router import Router, fit_router
from dayloom.operators.skew import spread_groups
from dayloom.workspace import broadcast, checkpoint, create_small_dataframe

N_PARTITIONS = 64
SAMPLE_ROWS = 8192
TRIAL_QUERIES = 256
TILE_ROWS = 4096
N_LEVELS = 3
# Maximum router weights added per level. Larger tables get larger partitions so the router can always be broadcast.
WEIGHTS_PER_LEVEL = 2**22

_RANKS_PER_BATCH = 2**21


@dataclass(frozen=True)
class LearnedIndex:
    """Indexed rows (``id``, ``vector``, ``part``), the router that partitioned them, and the partition sizes."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray


def _prepare_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    df = df.filter(col("id").isNotNull() & is_usable_vector(col("vector")))
    return df.groupBy("id").agg(F.max("vector").alias("vector"))


def _sample_vectors(
    df: DataFrame, n_rows: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors of a deterministic sample: the ``n_rows`` rows with the smallest hashes."""
    sample = (
        df.orderBy(xxhash64(lit(seed), "id"), "id")
        .limit(n_rows)
        .repartition(1)
        .toArrow()
        .sort_by("id")
    )
    return sample["id"].to_numpy(), to_padded_matrix(sample["vector"].combine_chunks())


def _count_partition_rows(df: DataFrame, n_partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("part").count().collect())
    return np.array(
        [counts.get(partition_id, 0) for partition_id in range(n_partitions)]
    )


def _with_partition_values(df: DataFrame, **columns: np.ndarray) -> DataFrame:
    """Add columns from arrays indexed by partition. They are smaller than the router's weights, so are broadcast."""
    records = (
        (partition_id, *values)
        for partition_id, values in enumerate(
            zip(*(arr.tolist() for arr in columns.values()))
        )
    )
    schema = ", ".join(f"{name} long" for name in ("part", *columns))
    return df.join(
        F.broadcast(create_small_dataframe(df.sparkSession, records, schema)), "part"
    )


def _assign_partitions(df: DataFrame, router: Router) -> LearnedIndex:
    broadcast_router = broadcast(df.sparkSession, router)

    @arrow_udf("long")
    def predict_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        router = broadcast_router()
        return (
            pa.array(router.place(to_padded_matrix(vectors, router.width)))
            for vectors in batches
        )

    assigned = checkpoint(df.withColumn("part", predict_partition("vector")))
    return LearnedIndex(
        assigned, router, _count_partition_rows(assigned, router.n_partitions)
    )


def _fit_child_routers(
    index: LearnedIndex, n_children: np.ndarray, sample_rows: int, seed: int
) -> dict[int, Router]:
    """Fit a child router for each partition that needs splitting, in parallel tasks.

    Identical vectors can't be separated, so they are deduplicated. A partition with too few distinct vectors gets no
    router.
    """
    if n_children.max() < 2:
        return {}
    width = index.router.width

    def fit_partition(sample: pa.Table) -> pa.Table:
        vectors = sample.sort_by([("draw", "ascending"), ("id", "ascending")])[
            "vector"
        ][:sample_rows]
        unique_vectors = np.unique(
            to_padded_matrix(vectors.combine_chunks(), width), axis=0
        )
        router = fit_router(unique_vectors, sample["n_pieces"][0].as_py(), seed)
        params = {"centre": router.centre, "weights": router.weights.ravel()}
        fitted = pa.table(
            {"part": sample["part"][:1]}
            | {name: [np.float32(arr)] for name, arr in params.items()}
        )
        return fitted if router.n_partitions > 1 else fitted[:0]

    oversized = _with_partition_values(
        index.rows, size=index.sizes, n_pieces=n_children
    ).filter("n_pieces > 1")
    sample = oversized.withColumn(
        "draw", pmod(xxhash64(lit(seed), "id"), "size")
    ).filter(col("draw") < sample_rows)
    fitted = spread_groups(sample, ["part"]).applyInArrow(
        fit_partition, "part long, centre array<float>, weights array<float>"
    )
    return {
        partition_id.as_py(): Router(
            centre.values.to_numpy(), weights.values.to_numpy().reshape(width, -1)
        )
        for partition_id, centre, weights in zip(*fitted.toArrow().columns)
    }


def build_index(
    vectors: DataFrame,
    n_partitions: int = N_PARTITIONS,
    sample_rows: int = SAMPLE_ROWS,
    partition_rows: int = TILE_ROWS,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> LearnedIndex:
    """Assign rows to ``n_partitions`` partitions, then split those with at least twice ``partition_rows`` rows.

    The index has up to ``N_LEVELS`` levels of classifiers. Each has at most ``n_partitions`` classes and is fitted on
    at most ``sample_rows`` rows.
    """
    df = _prepare_vectors(vectors, id_column, vector_column)
    index = _assign_partitions(
        df, fit_router(_sample_vectors(df, sample_rows, seed)[1], n_partitions, seed)
    )
    partition_rows = max(
        partition_rows,
        1 + int(index.sizes.sum()) * index.router.width // WEIGHTS_PER_LEVEL,
    )
    for level in range(1, N_LEVELS):
        n_children = np.minimum(index.sizes // partition_rows, n_partitions)
        if not (
            child_routers := _fit_child_routers(
                index, n_children, sample_rows, seed + level
            )
        ):
            break
        index = _assign_partitions(index.rows, index.router.divided(child_routers))
    return index


def _find_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, the row indices of their ``k`` nearest neighbours, and the scores.

    Rounding in a matrix product depends on position, so it is only used to select candidates within an error margin.
    Candidates are then rescored one dimension at a time, so identical vectors get identical scores in every tile.
    """
    width = min(queries.shape[1], vectors.shape[1])
    queries = queries[:, :width]
    vectors = vectors[:, :width]
    kth = -min(k, len(ids))
    margins = (
        4
        * width
        * np.finfo(float).eps
        * (np.abs(queries) @ np.abs(vectors).max(axis=0))
    )
    for chunk in iter_slices(np.arange(len(queries)), 128):
        is_not_self = query_ids[chunk, None] != ids
        approx_scores = np.where(is_not_self, queries[chunk] @ vectors.T, -np.inf)
        thresholds = np.partition(approx_scores, kth, axis=1)[:, kth] - margins[chunk]
        query_idx, row_idx = np.nonzero(
            ~(approx_scores < thresholds[:, None]) & is_not_self
        )
        query_idx = chunk[query_idx]
        scores = np.zeros(len(row_idx))
        for query_values, row_values in zip(queries.T, vectors.T):
            scores += query_values[query_idx] * row_values[row_idx]
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        yield query_idx[top_k], row_idx[top_k], scores[top_k]


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` rows per query. Spark also applies the limit in each task before the shuffle."""
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    return candidates.withColumn("rank", row_number().over(score_window)).filter(
        col("rank") <= k
    )


def _iter_partition_rankings(
    router: Router, vectors: np.ndarray
) -> Iterator[np.ndarray]:
    """Iterate over the router's partition rankings in batches to bound memory use."""
    return map(
        router.ranking,
        iter_slices(vectors, 1 + _RANKS_PER_BATCH // router.n_partitions),
    )


def measure_recall_by_probes(
    index: LearnedIndex,
    queries: DataFrame,
    k: int,
    n_trials: int = TRIAL_QUERIES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> np.ndarray:
    """Return the recall at 1, 2, ... probes, measured against brute-force search for up to ``n_trials`` queries."""
    query_ids, vectors = _sample_vectors(
        _prepare_vectors(queries, id_column, vector_column), n_trials, seed=-1
    )
    router = index.router
    if not len(query_ids):
        return np.ones(router.n_partitions)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            chunk for batch in batches for chunk in iter_slices(batch, TILE_ROWS)
        ):
            ids = rows["id"].to_numpy()
            partition_ids = rows["part"].to_numpy()
            for query_idx, row_idx, scores in _find_top_k(
                query_ids, vectors, ids, to_padded_matrix(rows["vector"]), k
            ):
                yield pa.record_batch(
                    {
                        "query_id": query_idx,
                        "id": ids[row_idx],
                        "part": partition_ids[row_idx],
                        "score": scores,
                    }
                )

    ground_truth = _rank_top_k(
        index.rows.mapInArrow(
            brute_force_search, "query_id long, id long, part long, score double"
        ),
        k,
    ).toArrow()
    if not len(ground_truth):
        return np.ones(router.n_partitions)
    query_idx = ground_truth["query_id"].to_numpy()
    partition_ids = ground_truth["part"].to_numpy()
    padded = np.pad(vectors, ((0, 0), (0, router.width)))[:, : router.width]
    rankings = (
        ranking
        for chunk in _iter_partition_rankings(router, padded)
        for ranking in chunk
    )
    hits_per_probe = sum(
        np.bincount(partition_ids[query_idx == trial], minlength=router.n_partitions)[
            ranking
        ]
        for trial, ranking in enumerate(rankings)
    )
    return np.cumsum(hits_per_probe) / len(ground_truth)


def search(
    index: LearnedIndex,
    queries: DataFrame,
    k: int,
    n_visits: int,
    tile_rows: int = TILE_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours in its ``n_visits`` most probable partitions, excluding its own id.

    More partitions are probed if a query has too few candidates; probing all of them is equivalent to brute force.
    Returns ``query_id``, ``rank`` (1 is nearest), the neighbour's id and ``score``, the double-precision inner product.
    """
    broadcast_routing = broadcast(queries.sparkSession, (index.router, index.sizes))

    @arrow_udf("array<long>")
    def route_queries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        router, sizes = broadcast_routing()
        for ranking in (
            chunk
            for batch in batches
            for chunk in _iter_partition_rankings(
                router, to_padded_matrix(batch, router.width)
            )
        ):
            n_preceding_rows = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
            is_probed = (
                (np.arange(len(sizes)) < n_visits) | (n_preceding_rows <= k)
            ) & (sizes[ranking] > 0)
            yield pa.ListArray.from_arrays(
                lengths_to_offsets(is_probed.sum(axis=1)), ranking[is_probed]
            )

    routed = checkpoint(
        _prepare_vectors(queries, id_column, vector_column).withColumn(
            "parts", route_queries("vector")
        )
    )
    probes = routed.select("id", "vector", explode("parts").alias("part"))
    counts = {
        "row_count": index.sizes,
        "query_count": _count_partition_rows(probes, len(index.sizes)),
    }

    def assign_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        """Hash each row into one block on its own side and replicate it across all blocks of the other side."""
        n_blocks, n_other_blocks = (
            count_blocks(col(f"{side}_count"), tile_rows)
            for side in (this_side, other_side)
        )
        assigned = _with_partition_values(df, **counts).filter("query_count > 0")
        assigned = assigned.withColumns(
            {
                f"{this_side}_block": pmod(F.hash("id"), n_blocks),
                "is_query": lit(this_side == "query"),
            }
        )
        return assigned.withColumn(
            f"{other_side}_block", explode_range(n_other_blocks)
        ).drop(*counts)

    def rerank(tile: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        is_query = tile["is_query"].to_numpy(zero_copy_only=False)
        if is_query.any() and not is_query.all():
            ids = tile["id"].to_numpy()
            vectors = to_padded_matrix(tile["vector"])
            for query_idx, row_idx, scores in _find_top_k(
                ids[is_query], vectors[is_query], ids[~is_query], vectors[~is_query], k
            ):
                yield ids[is_query][query_idx], ids[~is_query][row_idx], scores

    tiles = assign_tiles(index.rows, "row", "query").unionByName(
        assign_tiles(probes, "query", "row")
    )
    candidates = map_tiles(
        tiles,
        ["part", "row_block", "query_block"],
        rerank,
        "query_id long, id long, score double",
    )
    return _rank_top_k(candidates, k).select(
        "query_id", "rank", col("id").alias(id_column), "score"
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    n_partitions: int = N_PARTITIONS,
    sample_rows: int = SAMPLE_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Index ``vectors`` and ``search`` them with the fewest probes that reach ``recall``.

    The measured recall is added as the ``trial_recall`` column.
    """
    column_kwargs = {"id_column": id_column, "vector_column": vector_column}
    index = build_index(vectors, n_partitions, sample_rows, **column_kwargs)
    recalls = measure_recall_by_probes(index, queries, k, **column_kwargs)
    n_probes = min(int(np.searchsorted(recalls, recall)) + 1, len(recalls))
    neighbours = search(index, queries, k, n_probes, **column_kwargs)
    return neighbours.withColumn("trial_recall", lit(float(recalls[n_probes - 1])))
