"""Near-duplicate detection using the Chosen Path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples a few positions of the MinHash sketch and has one child per token that its documents have at
those positions. Similar documents tend to share a path, while dissimilar ones diverge quickly. Small nodes are compared
exhaustively, large ones are split again, and independent trees are added until the target recall is reached. Every
edge is verified against the documents' full shingle sets.

Splitting never shrinks a large cluster of near-duplicates, and comparing all its pairs is unnecessary because only
connected components are needed. Each document is therefore first compared with a pivot from one of its nodes and with
the other documents assigned to that pivot. After that, a node's size is its number of outsiders (documents outside its
largest component), and only those are compared with the rest. Identical sets are deduplicated before building the
trees, all comparisons run in bounded-size tiles, and no tile emits its full list of matching pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    lit,
    log2,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from dayloom.arrays import iter_slices
from dayloom.llm.batches import HASH_MULTIPLIER, map_tiles, ranges, mix64
from dayloom.llm.components import (
    connected_components,
    find_local_roots,
    with_components,
)
from dayloom.llm.corpus import count_blocks, explode_range, unpack_row, pack_row
from dayloom.llm.shingles import (
    compute_minhash_signature,
    count_pairwise_intersections,
    iter_shingle_sets,
)
from dayloom.llm.tiles import grid_side, in_grid
from dayloom.operators.skew import attach
from dayloom.workspace import checkpoint

N_TOKENS = 128


@dataclass(frozen=True)
class ChosenPathConfig:
    """Settings for matching documents by the Jaccard similarity of their ``shingle_words``-word shingle sets.

    Pairs match at a similarity of ``percent`` or more. A pair exactly at the threshold is found with probability at
    least ``recall``, even if it must share a path for all ``n_passes`` of ``levels_per_pass`` levels. Most nodes finish
    after one pass and have a much lower miss rate. A node with at most ``tile_rows`` outsiders is a leaf. Nodes that
    are still larger after the last pass are also compared exhaustively.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.99
    levels_per_pass: int = 4
    n_passes: int = 3
    tile_rows: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "percent must be from 1 to 100, and recall between 0 and 1"
            )

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial distribution of the number of matching sketch tokens for a pair at the threshold."""
        p = self.percent / 100
        return np.array(
            [
                math.comb(N_TOKENS, n) * p**n * (1 - p) ** (N_TOKENS - n)
                for n in range(N_TOKENS + 1)
            ]
        )

    @property
    def least_agreement(self) -> int:
        """Minimum matching tokens for a candidate pair. This filter uses 0.1% of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()), (1 - self.recall) / 1000
            )
        )

    @property
    def n_trees(self) -> int:
        """Minimum number of trees for the target recall, based on the probability that a pair shares no full path."""
        n_children, extra_child_prob = divmod(100 / self.percent, 1)
        agreement = np.arange(N_TOKENS + 1) / N_TOKENS
        miss_prob = 0.0
        for _ in range(self.n_passes * self.levels_per_pass):
            child_miss_prob = 1 - agreement * (1 - miss_prob)
            miss_prob = child_miss_prob**n_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_prob
            )
        miss_prob[: self.least_agreement] = 1
        n_trees = 1
        while self._agreement_chances() @ miss_prob**n_trees > 1 - self.recall:
            n_trees += 1
        return n_trees


def _compute_sketches(texts: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return each row's ``id``, ``n_shingles``, ``set_id`` (a hash of its shingle set) and MinHash ``sketch``."""
    multipliers = (
        np.random.default_rng(config.seed).integers(
            2**31, size=N_TOKENS, dtype=np.uint32
        )
        * 2
        + 1
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, set_ids, sketches = [], [], []
            for shingles in iter_shingle_sets(batch["text"], config.shingle_words):
                sizes.append(len(shingles))
                set_ids.append(xxhash.xxh3_128_digest(shingles))
                sketches.append(
                    compute_minhash_signature(shingles, multipliers).tobytes()
                    if len(shingles)
                    else b""
                )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": sizes,
                    "set_id": set_ids,
                    "sketch": sketches,
                }
            )

    return texts.mapInArrow(
        sketch_batches, "id long, n_shingles long, set_id binary, sketch binary"
    )


def _unpack_sketches(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(
        b"".join(sketches.to_numpy(zero_copy_only=False)), np.uint16
    ).reshape(-1, N_TOKENS)


def _expand_nodes(assignments: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Expand each document's ``nodes`` by ``levels_per_pass`` levels and return the members of non-singleton nodes."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            chunk for input_batch in batches for chunk in iter_slices(input_batch, 2048)
        ):
            tokens = _unpack_sketches(batch["sketch"])
            nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
            rows = np.repeat(
                np.arange(len(batch)), batch["nodes"].value_lengths().to_numpy()
            )
            for _ in range(config.levels_per_pass):
                # Sample 1 / threshold positions on average, so a pair at the threshold shares one child in expectation.
                n_selected = (
                    100 / config.percent + mix64(nodes + HASH_MULTIPLIER) / 2.0**64
                ).astype(np.int64)
                selection = mix64(
                    np.repeat(nodes, n_selected) * HASH_MULTIPLIER
                    + ranges(0, n_selected).view(np.uint64)
                )
                rows = np.repeat(rows, n_selected)
                nodes = mix64(selection + tokens[rows, selection % N_TOKENS])
            yield pa.record_batch(
                {"node": nodes.view(np.int64), "id": batch["id"].take(rows)}
            )

    members = assignments.select("id", "sketch", "nodes").mapInArrow(
        expand_batches, "node long, id long"
    )
    nodes = (
        members.groupBy("node")
        .agg(count("*").alias("size"), F.min("id").alias("pivot"))
        .filter("size > 1")
    )
    return checkpoint(attach(members, checkpoint(nodes), ["node"], counted_in="size"))


def _block(n_blocks: Column) -> Column:
    return pmod(F.hash("id"), n_blocks)


def _assign_home_tiles(members: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Assign each document its most frequent ``pivot`` and one of that pivot's tiles as its ``home``."""
    pivot_stats = members.filter("id != pivot").groupBy("id", "pivot")
    pivot_stats = pivot_stats.agg(
        (-count("*")).alias("rank"), F.max("size").alias("size")
    )
    pivots = (
        pivot_stats.groupBy("id")
        .agg(F.min(struct("rank", "pivot", "size")).alias("best"))
        .select("id", "best.*")
    )
    # Round up to a power of two so documents that share a pivot through different nodes still use the same blocks.
    n_blocks = F.pow(
        lit(2), ceil(log2(count_blocks(col("size"), config.tile_rows)))
    ).cast("int")
    return checkpoint(
        pivots.select(
            "id", "pivot", xxhash64("pivot", n_blocks, _block(n_blocks)).alias("home")
        )
    )


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of nodes that span multiple components, with ``is_outsider`` and the node's ``n_outsiders``."""
    members = checkpoint(
        with_components(members.select("node", "id"), components).drop("kept")
    )
    component_sizes = members.groupBy("node", "component_id").count().groupBy("node")
    nodes = component_sizes.agg(
        F.sum("count").alias("size"),
        (F.sum("count") - F.max("count")).alias("n_outsiders"),
        F.max(struct("count", "component_id"))["component_id"].alias("largest"),
    )
    members = attach(
        members,
        checkpoint(nodes.filter("n_outsiders > 0")),
        ["node"],
        counted_in="size",
    )
    return checkpoint(
        members.withColumn("is_outsider", col("component_id") != col("largest"))
    )


def _find_candidate_probes(
    leaves: DataFrame, sketches: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Compare the sketches of each leaf's outsiders with those of all its members, one grid cell at a time.

    When two sketches match, the outsider probes the other document's ``home`` tile. Home tiles are the same in every
    tree, so a text is shuffled to a tile only once, regardless of how many trees or documents it matches in. A home
    tile is never split across cells, so a leaf emits each probe once.
    """
    grid_dims = (
        grid_side(col(count_column), config.tile_rows)
        for count_column in ("n_outsiders", "size")
    )
    rows = in_grid(
        leaves.join(sketches, "id"), F.hash("home"), col("is_outsider"), *grid_dims
    )
    rows = rows.drop("size", "n_outsiders", "largest")
    min_matches = config.least_agreement

    def compare_sketches(tile: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        ids, components, home_tiles = (
            tile[name].to_numpy() for name in ("id", "component_id", "home")
        )
        is_outsider, in_row, in_column = (
            np.array(tile[name]) for name in ("is_outsider", "in_row", "in_column")
        )
        _, first_row_idx, home_idx = np.unique(
            home_tiles, return_index=True, return_inverse=True
        )
        tokens = _unpack_sketches(tile["sketch"])
        for chunk in iter_slices(np.flatnonzero(in_row), 32):
            is_candidate = in_column & (
                (tokens[chunk, None] == tokens).sum(axis=-1) >= min_matches
            )
            is_candidate &= (components[chunk, None] != components) & (
                ~is_outsider | (ids[chunk, None] > ids)
            )
            probe_idx, match_idx = np.nonzero(is_candidate)
            probe_idx, target_idx = np.divmod(
                np.unique(probe_idx * len(ids) + first_row_idx[home_idx[match_idx]]),
                len(ids),
            )
            yield home_tiles[target_idx], ids[chunk[probe_idx]]

    return checkpoint(
        map_tiles(
            rows, ["node", "cell"], compare_sketches, "home long, id long"
        ).distinct()
    )


def _build_probe_tiles(
    probes: DataFrame, members: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Build a ``tile`` per probed home tile, salting those with too many probes and replicating their members."""
    block_counts = checkpoint(
        probes.groupBy("home").agg(
            count_blocks(count("*"), config.tile_rows).alias("n_blocks")
        )
    )
    salted_probes = attach(probes, block_counts, ["home"]).withColumn(
        "block", _block(col("n_blocks"))
    )
    replicated_members = attach(members, block_counts, ["home"]).withColumn(
        "block", explode_range(col("n_blocks"))
    )
    return salted_probes.unionByName(replicated_members).select(
        xxhash64("home", "block").alias("tile"), "id"
    )


def _verify_candidate_pairs(
    tiles: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Check exact Jaccard similarity per tile and link each document to the smallest id in its local component."""

    def verify_tile(tile: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids = tile["id"].to_numpy()
        intersections = count_pairwise_intersections(
            list(iter_shingle_sets(tile["text"], config.shingle_words))
        )
        unions = (
            intersections.diagonal()[:, None] + intersections.diagonal() - intersections
        )
        roots = find_local_roots(
            ids, *np.nonzero(100 * intersections >= config.percent * unions)
        )
        yield ids[ids != roots], roots[ids != roots]

    tile_texts = attach(texts, checkpoint(tiles.distinct()), ["id"]).distinct()
    return checkpoint(
        map_tiles(tile_texts, ["tile"], verify_tile, "id long, root long")
    )


def _find_home_tile_edges(
    home_tiles: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    tiles_with_pivots = home_tiles.select(
        col("home").alias("tile"), explode(array("id", "pivot")).alias("id")
    )
    return _verify_candidate_pairs(tiles_with_pivots, texts, config)


def find_near_duplicate_documents(
    docs: DataFrame,
    config: ChosenPathConfig = ChosenPathConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept`` flag.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with too few words forms a single shingle.

    Edge cases: rows with a null id, null text or no words match nothing and are kept. Rows that share an id are treated
    as one document with the edges of all their texts, but each still produces an output row. Other columns are ignored.
    Empty input produces an empty result.
    """
    texts = docs.select(
        col(id_column).cast("long").alias("id"), col(text_column).alias("text")
    )
    sketched = checkpoint(_compute_sketches(texts, config))
    valid_docs = sketched.filter("id IS NOT NULL AND n_shingles > 0")
    sets = valid_docs.groupBy("set_id").agg(
        F.min("id").alias("first"), count("*").alias("n"), first("sketch")
    )
    sets = checkpoint(sets.toDF("set_id", "first", "n", "sketch"))
    duplicates = attach(
        valid_docs.select("set_id", "id"),
        sets.filter("n > 1").drop("sketch"),
        ["set_id"],
        counted_in="n",
    )
    sketches = sets.select(col("first").alias("id"), "sketch")

    roots = array(
        *(xxhash64(lit(config.seed), lit(tree)) for tree in range(config.n_trees))
    )
    members = _expand_nodes(sketches.withColumn("nodes", roots), config)
    home_tiles = _assign_home_tiles(members, config)
    tiled_sketches = sketches.join(home_tiles, "id", "left").select(
        "id", "sketch", coalesce("home", "id").alias("home")
    )
    partial_components = connected_components(
        _find_home_tile_edges(home_tiles, texts, config)
    )
    nodes = _find_unresolved_nodes(members, partial_components)
    is_large = col("n_outsiders") > config.tile_rows
    for _ in range(config.n_passes - 1):
        if not nodes.filter(is_large).count():
            break
        large_nodes = (
            nodes.filter(is_large).groupBy("id").agg(collect_set("node").alias("nodes"))
        )
        members = _expand_nodes(large_nodes.join(sketches, "id"), config)
        partial_components = connected_components(
            _find_home_tile_edges(
                _assign_home_tiles(members, config), texts, config
            ).union(partial_components)
        )
        nodes = _find_unresolved_nodes(
            members.unionByName(nodes.filter(~is_large), allowMissingColumns=True),
            partial_components,
        )

    tiles = _build_probe_tiles(
        _find_candidate_probes(nodes, tiled_sketches, config),
        tiled_sketches.drop("sketch"),
        config,
    )
    edges = _verify_candidate_pairs(tiles, texts, config)
    components = connected_components(
        edges.union(partial_components).union(duplicates.select("id", "first"))
    )
    return with_components(
        sketched.select("id", "n_shingles"), components
    ).withColumnRenamed("id", id_column)


def dedup_documents(
    docs: DataFrame,
    config: ChosenPathConfig = ChosenPathConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each component unchanged.

    If several rows share that id, the one whose text sorts last is kept. All rows with a null id are kept.
    """
    keep_flags = (
        find_near_duplicate_documents(docs, config, id_column, text_column)
        .select(id_column, "kept")
        .toDF("id", "kept")
    )
    duplicate_ids = (
        keep_flags.filter("id IS NOT NULL")
        .groupBy("id", "kept")
        .count()
        .filter("count > 1 OR NOT kept")
    )
    duplicate_ids = checkpoint(duplicate_ids)
    rows = attach(
        docs.select(pack_row(), col(id_column).cast("long").alias("id")),
        duplicate_ids,
        ["id"],
        "left",
    )
    deduped = rows.filter("kept IS NULL").select("row")
    if duplicate_ids.filter("kept").count():
        max_text_row = max_by("row", struct(col("row")[text_column]))
        deduped = deduped.union(
            rows.filter("kept")
            .groupBy("id")
            .agg(max_text_row.alias("row"))
            .select("row")
        )
    return unpack_row(deduped)
