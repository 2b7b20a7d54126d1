"""Near-duplicate vector detection using multiprobe cross-polytope LSH (Andoni et al., 2015).

Each hash function rotates a vector with three rounds of sign flips and fast Hadamard transforms, then selects the
nearest signed coordinate axis. Several hashes combine into the vector's primary bucket in each table, and the vector
also probes the next closest buckets. Two vectors are a candidate pair if they collide in the primary bucket of either
one. Candidates are verified by exact cosine similarity.

Identical vectors are deduplicated before the search. Bucket sizes are computed without the vector payload, so vectors
with no collisions are never shuffled to a bucket, and large buckets are split into tiles. Each tile emits one row per
linked vector rather than per pair. A pair is counted only in the first table where it collides, which can be
determined from the two vectors' buckets alone.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from dayloom.arrays import iter_slices, to_list_array, to_matrix
from dayloom.llm.batches import (
    HASH_MULTIPLIER,
    map_tiles,
    to_padded_matrix,
    mix64,
    normalize_rows,
)
from dayloom.llm.components import (
    connected_components,
    find_local_roots,
    with_components,
)
from dayloom.llm.corpus import explode_range, fingerprint, is_usable_vector
from dayloom.llm.tiles import grid_side
from dayloom.operators.skew import attach
from dayloom.workspace import checkpoint

_MIN_DIMENSIONS = 64
_ROTATION_BATCH_VALUES = 2**18


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    result = columns / np.sqrt(len(columns))
    n_axes = len(columns)
    for stride in 2 ** np.arange(n_axes.bit_length() - 1):
        pairs = result.reshape(n_axes // (2 * stride), 2, -1)
        result = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
    return result.reshape(columns.shape)


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Multiprobe LSH with ``n_tables`` tables, each using ``n_hashes`` hashes and ``n_probes`` probes per vector.

    The defaults give over 99.9% recall at a cosine similarity of 0.98 in 64 dimensions. Lower thresholds or higher
    dimensions need more tables; more hashes reduce false-positive collisions.
    """

    n_tables: int = 7
    n_hashes: int = 3
    n_probes: int = 3
    tile_rows: int = 256
    seed: int = 0

    def buckets(self, vectors: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return bucket ids indexed by vector, table and probe. The first probe is the primary bucket.

        Only vectors with the same group and dimension can share a bucket.
        """
        n_vectors, n_dims = vectors.shape
        n_axes = max(_MIN_DIMENSIONS, 1 << (n_dims - 1).bit_length())
        rotated = np.pad(vectors.T, ((0, n_axes - n_dims), (0, 0)))[:, None, None, :]
        for signs in np.random.default_rng(self.seed).choice(
            [-1, 1], (3, n_axes, self.n_hashes, self.n_tables, 1)
        ):
            rotated = hadamard_transform(rotated * signs)

        rotated = np.ascontiguousarray(rotated.T)
        axes = np.argsort(-np.abs(rotated), axis=-1)[..., : self.n_probes]
        top_coords = np.take_along_axis(rotated, axes, axis=-1)
        vertices = (2 * axes + (top_coords < 0)).astype(np.uint64)
        costs = (np.abs(top_coords[..., :1]) - np.abs(top_coords)) ** 2

        ranks = itertools.product(range(self.n_probes), repeat=self.n_hashes)
        ranks, hash_indices = np.array(
            [combo for combo in ranks if sum(combo) < self.n_probes]
        ), np.arange(self.n_hashes)
        probes = ranks[
            np.argsort(costs[..., hash_indices, ranks].sum(axis=-1), kind="stable")[
                ..., : self.n_probes
            ]
        ]
        buckets = mix64(groups.view(np.uint64) + np.uint64(n_dims))[:, None, None]
        buckets = buckets + np.arange(self.n_tables, dtype=np.uint64)[:, None]
        for hash_no in hash_indices:
            buckets = mix64(
                buckets * HASH_MULTIPLIER
                + np.take_along_axis(vertices[:, :, hash_no], probes[..., hash_no], -1)
            )
        return buckets.view(np.int64).reshape(n_vectors, self.n_tables, self.n_probes)


def _with_buckets(distinct: DataFrame, lsh: CrossPolytopeLSH) -> DataFrame:
    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            for length in np.unique(lengths).tolist():
                n_rows = 1 + _ROTATION_BATCH_VALUES // (
                    max(length, _MIN_DIMENSIONS) * lsh.n_tables * lsh.n_hashes
                )
                for rows in iter_slices(batch.filter(lengths == length), n_rows):
                    buckets = lsh.buckets(
                        normalize_rows(to_padded_matrix(rows["vector"])),
                        rows["group"].to_numpy(),
                    )
                    yield rows.append_column(
                        "buckets", to_list_array(buckets.reshape(len(rows), -1))
                    )

    return distinct.mapInArrow(
        add_buckets,
        distinct.withColumn("buckets", lit(None).cast("array<long>")).schema,
    )


def _is_first_collision(
    bucket: int, buckets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose first collision is in ``bucket``.

    If both vectors probe each other's primary bucket, the smaller bucket id breaks the tie.
    """
    is_first = np.zeros(len(left), bool)
    pending = np.arange(len(left))
    for table in buckets.transpose(1, 0, 2):
        a, b = table[left[pending]], table[right[pending]]
        hits_a = (b == a[:, :1]).any(axis=1)
        hits_b = (a == b[:, :1]).any(axis=1)
        collision_bucket = np.where(
            hits_a & ~(hits_b & (b[:, 0] < a[:, 0])), a[:, 0], b[:, 0]
        )
        is_first[pending] = (hits_a | hits_b) & (collision_bucket == bucket)
        pending = pending[~(hits_a | hits_b)]
        if not len(pending):
            break
    return is_first


def _verify_candidate_pairs(
    hashed: DataFrame, min_cosine: float, lsh: CrossPolytopeLSH
) -> DataFrame:
    """Verify candidates by exact cosine similarity and return one row per tile and linked vector.

    ``n_links`` is the vector's link count within the tile, and ``root`` is the root id of its tile-local component.
    """
    probes = hashed.select("node", posexplode("buckets").alias("probe_no", "bucket"))
    is_primary = col("probe_no") % lsh.n_probes == 0
    bucket_sizes = probes.groupBy("bucket").agg(
        count("*").alias("size"), F.max(is_primary).alias("is_home")
    )
    shared_buckets = bucket_sizes.filter("size > 1 AND is_home").select(
        "bucket", grid_side(col("size"), lsh.tile_rows).alias("n_blocks")
    )
    members = attach(
        probes.drop("probe_no"), checkpoint(shared_buckets), ["bucket"]
    ).join(hashed, "node")
    members = members.withColumn("block", pmod("node", "n_blocks")).withColumn(
        "other", explode_range(col("n_blocks"))
    )
    tiles = members.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )

    def verify_tile(tile: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        nodes, ids, n_copies, blocks = (
            tile[name].to_numpy() for name in ("node", "id", "n_copies", "block")
        )
        vectors = normalize_rows(to_padded_matrix(tile["vector"]))
        bucket = tile["bucket"][0].as_py()
        buckets = to_matrix(tile["buckets"]).reshape(len(tile), lsh.n_tables, -1)
        low, high = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        row_indices = np.arange(len(tile))
        n_links = np.zeros(len(tile))
        root_indices = row_indices
        for chunk in iter_slices(low, lsh.tile_rows):
            is_pair = (blocks[chunk, None] < blocks[high]) | (chunk[:, None] < high)
            left, right = np.nonzero(
                is_pair & (vectors[chunk] @ vectors[high].T >= min_cosine)
            )
            is_first = _is_first_collision(bucket, buckets, chunk[left], high[right])
            left = chunk[left[is_first]]
            right = high[right[is_first]]
            n_links += np.bincount(left, n_copies[right], len(tile)) + np.bincount(
                right, n_copies[left], len(tile)
            )
            root_indices = find_local_roots(root_indices, left, right)
        if (is_linked := n_links > 0).any():
            roots = find_local_roots(ids, row_indices, root_indices)
            yield nodes[is_linked], ids[is_linked], roots[is_linked], n_links[
                is_linked
            ].astype(np.int64)

    tiles = tiles.select(
        "bucket", "low", "high", "block", "node", "id", "n_copies", "vector", "buckets"
    )
    return map_tiles(
        tiles,
        ["bucket", "low", "high"],
        verify_tile,
        "node long, id long, root long, n_links long",
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    group_column: str | None = None,
    lsh: CrossPolytopeLSH = CrossPolytopeLSH(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``min_cosine``, optionally within groups.

    Returns each row's id, ``n_links`` (number of other rows linked directly), ``component_id`` (smallest id in its
    connected component) and ``kept`` (whether its id equals ``component_id``).

    Edge cases: a row is kept with no links if its id or group is null, or if its vector is null, empty, zero or has a
    null or non-finite element. Vectors of different lengths are never linked. Duplicate rows are linked like any other
    identical vectors, and rows with the same id belong to the same component. Other columns are ignored. Empty input
    returns an empty result.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    row_id = col(id_column).cast("long")
    vector = col(vector_column)
    group = col(group_column) if group_column else lit(0)
    is_valid = row_id.isNotNull() & group.isNotNull() & is_usable_vector(vector)
    content_hash = when(is_valid, fingerprint(group, vector))
    rows = vectors.select(row_id, xxhash64(group), vector, content_hash).toDF(
        "id", "group", "vector", "content"
    )

    distinct = rows.filter("content IS NOT NULL").groupBy("content", "group")
    distinct = distinct.agg(
        F.min("id").alias("id"),
        count("*").alias("n_copies"),
        first("vector").alias("vector"),
    )
    # Checkpoint to materialise the non-deterministic node ids before they are used.
    node_id = xxhash64(monotonically_increasing_id())
    hashed = checkpoint(_with_buckets(distinct, lsh).withColumn("node", node_id))
    matches = checkpoint(_verify_candidate_pairs(hashed, min_cosine, lsh))

    match_counts = hashed.join(
        matches.groupBy("node").agg(F.sum("n_links").alias("n_near")), "node", "left"
    )
    n_links = (col("n_copies") - 1 + coalesce("n_near", lit(0))).alias("n_links")
    linked = checkpoint(
        match_counts.select("content", col("id").alias("first_copy"), n_links).filter(
            "n_links > 0"
        )
    )
    rows = checkpoint(
        attach(rows.select("id", "content"), linked, ["content"], "left").drop(
            "content"
        )
    )

    edges = matches.select("id", "root").union(
        rows.select("id", "first_copy").filter("id != first_copy")
    )
    result = with_components(
        rows.select("id", "n_links").fillna({"n_links": 0}), connected_components(edges)
    )
    return result.withColumnRenamed("id", id_column)
