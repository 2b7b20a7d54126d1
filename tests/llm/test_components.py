"""Test connected components against a reference union-find implementation."""

import random
from functools import partial

from dayloom.llm import components
from dayloom.llm.components import connected_components
from dayloom.operators.skew import attach
from tests.llm.corpora import reference_connected_components, table


def test_matches_union_find_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(400, 700)),
        (5, 5),
        (2000, 2000),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(table(spark, edges, "a long, b long", 16)).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_handles_high_degree_node_with_salted_join(spark, monkeypatch):
    monkeypatch.setattr(components, "_LINKS_PER_TASK", 300)
    monkeypatch.setattr(
        components, "attach", partial(attach, broadcast_bytes=0, rows_per_key=50)
    )
    edges = [(5, 1), *((leaf, 5) for leaf in range(10, 1000)), (2001, 2000)]
    actual = connected_components(table(spark, edges, "a long, b long", 4)).collect()
    assert sorted(actual) == [
        (5, 1),
        *((leaf, 1) for leaf in range(10, 1000)),
        (2001, 2000),
    ]


def test_size_estimates_stay_bounded_across_iterations(spark):
    result_df = connected_components(
        spark.range(8, numPartitions=8).selectExpr("id", "id + 1 AS next")
    )
    assert sorted(result_df.collect()) == [(node, 0) for node in range(1, 9)]
    assert (
        result_df._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .sizeInBytes()
        .bit_length()
        <= 64
    )
