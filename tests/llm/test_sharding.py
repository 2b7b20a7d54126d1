"""Tests that shards are balanced, slots are contiguous and label propagation reduces the edge cut."""

import random
import zlib
from collections import Counter, defaultdict

from dayloom.llm.corpus import read_corpus_table
from dayloom.llm.queries import document_shards
from dayloom.llm.sharding import assign_shards, shard_documents
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_random_text,
    table,
    with_conflicting_columns,
)


def get_shard_sizes(rows) -> list[int]:
    """Return the size of each non-empty shard, asserting that its slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return [sum(row.size for row in shard_rows) for shard_rows in shards.values()]


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    rows = document_shards(spark, sample_dir).join(docs, "doc_id").collect()
    shard_sizes = get_shard_sizes(rows)
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.02 * min(shard_sizes)
    for row in rows:
        assert (row.size, row.text_crc32) == (
            len(row.text.encode()) + 1,
            zlib.crc32(row.text.encode()),
        )
    assert (
        len({(row.text, row.shard) for row in rows})
        == len({row.text for row in rows})
        < len(rows)
    )


def test_label_propagation_reduces_edge_cut_within_capacity(spark):
    rng = random.Random(0)
    edge_rows = [
        (node, rng.randrange(node % 12, 480, 12))
        for node in range(480)
        for _ in range(4)
    ]
    nodes = with_conflicting_columns(
        table(spark, [(n, 1) for n in range(480)], "doc_id long, weight long")
    )
    edges = table(spark, [*edge_rows, (1, None), (2, 9999)], "a long, b long")

    def count_cut_edges(n_rounds):
        assignments = assign_shards(
            nodes, edges, 4, size_column="weight", slack=0.2, max_rounds=n_rounds
        )
        shard_by_doc = dict(assignments.select("doc_id", "shard").collect())
        assert (
            len(shard_by_doc) == 480
            and max(Counter(shard_by_doc.values()).values()) <= 1.2 * 120
        )
        return sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edge_rows)

    assert count_cut_edges(5) < 0.6 * count_cut_edges(0)


def test_oversized_duplicate_group_is_split_to_balance_shards(spark):
    rng = random.Random(1)
    rows = shard_documents(
        documents(
            spark,
            ["x" * 60] * 300 + [generate_random_text(rng, 10) for _ in range(600)],
        ),
        8,
    ).collect()
    shard_sizes = get_shard_sizes(rows)
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.04 * min(shard_sizes)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    rows = shard_documents(docs, 3).collect()
    assert sum(get_shard_sizes(rows)) == sum(
        len((row.text or "").encode()) + 1 for row in docs.collect()
    )
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in docs.collect()
    )
    assert shard_documents(docs.limit(0), 3).count() == 0
