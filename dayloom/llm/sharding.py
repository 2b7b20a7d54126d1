"""Co-locate linked documents in evenly sized shards using balanced label propagation (Ugander and Backstrom, 2013).

Linked nodes are first distributed evenly, in an order that puts each node near its lowest-id neighbour. In each round
a join counts every node's neighbours per shard, and moves are proposed to shards with more neighbours than the current
one. Each shard accepts the highest-gain moves until its quota (remaining capacity) is exhausted. Isolated nodes do not
affect the edge cut, so they are assigned last to balance the shards.

Only a few aggregates per shard are collected. Running totals are computed in slices, never in a window over a whole
shard, and edges to high-degree nodes are salted across tasks whenever they are shuffled.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    get,
    greatest,
    least,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from dayloom.llm.corpus import (
    explode_range,
    fingerprint,
    null_to_empty,
    unpack_row,
    pack_row,
)
from dayloom.operators.ordering import running_totals
from dayloom.operators.skew import attach
from dayloom.workspace import checkpoint


def _get_shard_loads(assignments: DataFrame, n_shards: int) -> list[float]:
    loads = dict(assignments.groupBy("shard").agg(F.sum("size")).collect())
    return [loads.get(shard, 0) for shard in range(n_shards)]


def _assign_proportionally(
    nodes: DataFrame, total_size: float, weights: Sequence[float]
) -> DataFrame:
    """Order nodes by ``draw`` and split them into one contiguous range per shard, in proportion to ``weights``."""
    weights = weights if sum(weights) else [1] * len(weights)
    upper_bounds = lit(
        [
            total_size * cum_weight / sum(weights)
            for cum_weight in itertools.accumulate(weights)
        ]
    )
    midpoint = col("so_far") - col("size") / 2
    shard = least(
        F.size(F.filter(upper_bounds, lambda bound: bound <= midpoint)),
        lit(len(weights) - 1),
    )
    with_totals = running_totals(nodes, [], ["draw", "node"], {"so_far": col("size")})
    return checkpoint(with_totals.withColumn("shard", shard).drop("so_far"))


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, quotas: Sequence[float]
) -> DataFrame:
    """Return nodes that would ``gain`` neighbours in a shard with enough capacity, with the best such ``target``."""
    neighbours = assignments.select(col("node").alias("neighbour"), "shard", "degree")
    votes = attach(edges, neighbours, ["neighbour"], counted_in="degree")
    votes = votes.groupBy("node", "shard").count().groupBy("node")
    votes = votes.agg(collect_list(struct("count", "shard")).alias("votes"))

    current_count = get(
        F.filter("votes", lambda vote: vote["shard"] == col("shard")), 0
    )["count"]
    best = array_max(
        F.filter("votes", lambda vote: get(lit(quotas), vote["shard"]) >= col("size"))
    )
    gain = best["count"] - coalesce(current_count, lit(0))
    proposals = assignments.join(votes, "node").withColumns(
        {"target": best["shard"], "gain": gain}
    )
    return checkpoint(
        proposals.select("node", "size", "shard", "target", "gain").filter("gain > 0")
    )


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    n_shards: int,
    capacity: float,
    max_rounds: int,
) -> DataFrame:
    for _ in range(max_rounds):
        quotas = [
            float(capacity - load) for load in _get_shard_loads(assignments, n_shards)
        ]
        proposals = _propose_moves(assignments, edges, quotas)
        # Move nodes only up or only down in shard number each round, so neighbours cannot swap shards indefinitely.
        is_upward = col("target") > col("shard")
        gains = dict(proposals.groupBy(is_upward).agg(F.sum("gain")).collect())
        if not gains:
            break
        candidates = proposals.filter(
            is_upward == (gains.get(True, 0) >= gains.get(False, 0))
        )
        candidates = candidates.withColumn("rank", -col("gain") / (col("size") + 1))
        candidates = running_totals(
            candidates, ["target"], ["rank", "node"], {"admitted": col("size")}
        )
        moves = candidates.filter(col("admitted") <= get(lit(quotas), "target")).select(
            "node", "target"
        )
        assignments = assignments.join(moves, "node", "left").withColumn(
            "shard", coalesce("target", "shard")
        )
        assignments = checkpoint(assignments.drop("target"))
    return assignments


def assign_shards(
    nodes: DataFrame,
    links: DataFrame,
    n_shards: int,
    id_column: str = "doc_id",
    size_column: str = "size",
    slack: float = 0.01,
    max_rounds: int = 10,
) -> DataFrame:
    """Assign each node a zero-based ``shard`` and ``slot``. A shard's slots are contiguous, in pseudorandom order.

    ``links`` has two columns of node ids. No move fills a shard beyond ``1 + slack`` times the mean shard size, so
    larger groups are split. The result is deterministic.

    Edge cases: ids should be unique; rows with the same id share their links. Null or negative sizes count as 0.
    Links are deduplicated; self-loops and links to null or unknown ids never cause a move. Other columns pass
    through, except that ``shard`` and ``slot`` are replaced. Empty input gives an empty result.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    symmetric_links = links.toDF("node", "neighbour").unionByName(
        links.toDF("neighbour", "node")
    )
    edges = checkpoint(symmetric_links.filter("node != neighbour").distinct())
    anchor = least(F.min("neighbour"), "node").alias("anchor")
    anchors = edges.groupBy("node").agg(anchor, count("*").alias("degree"))
    size = greatest(col(size_column), lit(0)).alias("size")
    rows = nodes.select(pack_row(), col(id_column).alias("node"), size).join(
        anchors, "node", "left"
    )
    rows = checkpoint(
        rows.withColumn("draw", xxhash64(coalesce("anchor", "node"))).drop("anchor")
    )

    total_size, mean_size = (
        value or 0 for value in rows.agg(F.sum("size"), avg("size")).first()
    )
    # Assign small nodes last so they fill the capacity actually left by the large ones.
    node_category = (
        when(col("degree") > 0, "linked")
        .when(col("size") > mean_size, "large")
        .otherwise("small")
    )
    sizes = dict(rows.groupBy(node_category).agg(F.sum("size")).collect())

    assignments = _assign_proportionally(
        rows.filter(node_category == "linked"), sizes.get("linked", 0), [1] * n_shards
    )
    assignments = _propagate_labels(
        assignments, edges, n_shards, (1 + slack) * total_size / n_shards, max_rounds
    )
    for category in (category for category in ("large", "small") if category in sizes):
        quotas = [
            max(total_size / n_shards - load, 0)
            for load in _get_shard_loads(assignments, n_shards)
        ]
        assignments = assignments.unionByName(
            _assign_proportionally(
                rows.filter(node_category == category), sizes[category], quotas
            )
        )

    hashed = assignments.withColumn("draw", xxhash64("shard", "node"))
    numbered = running_totals(hashed, ["shard"], ["draw", "node"], {"number": lit(1)})
    return unpack_row(numbered, shard=col("shard"), slot=col("number") - 1)


def shard_documents(
    docs: DataFrame, n_shards: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Shard documents by byte size, co-locating identical texts where shard capacity allows.

    Returns each row's id, ``size`` (UTF-8 bytes plus one for a separator), ``text_crc32``, ``shard`` and
    ``slot``. Identical texts are linked as a star graph, so the edge count is linear in the group size.

    Edge cases: null text is treated as empty. Null ids and duplicate rows are assigned normally, each to its own
    slot. Other columns are ignored. Empty input gives an empty result.
    """
    text = null_to_empty(text_column)
    metadata = docs.select(
        col(id_column).alias("id"),
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        fingerprint(text).alias("content"),
    )
    nodes = (
        metadata.groupBy(*metadata.columns)
        .count()
        .withColumn("copy_no", explode_range(col("count")))
    )
    nodes = checkpoint(
        nodes.withColumn(
            "node", struct("id", xxhash64("content", "copy_no").alias("copy"))
        )
    )
    hubs = (
        nodes.groupBy("content")
        .agg(F.min("node").alias("hub"), count("*").alias("n"))
        .filter("n > 1")
    )
    links = attach(
        nodes.select("content", "node"), checkpoint(hubs), ["content"], counted_in="n"
    ).select("node", "hub")
    assignments = assign_shards(
        nodes.select("node", "size", "text_crc32"), links, n_shards, "node"
    )
    return assignments.select(
        col("node.id").alias(id_column), "size", "text_crc32", "shard", "slot"
    )
