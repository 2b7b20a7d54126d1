"""Test that per-source targets match an iterative reallocation reference and that sampled documents meet them."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import struct

from dayloom.llm.mixing import MixConfig, apply_mix, plan_mix
from dayloom.llm.queries import TRAINING_MIX, source_mix
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_random_text,
    uses_python_workers,
    table,
)


def reference_source_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        remaining, uncapped_weight = 1.5 * sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[s] for s in sizes if s not in capped)
        targets = {
            source: capped.get(source, remaining * weights[source] / uncapped_weight)
            for source in sizes
        }
        if not (
            newly_capped := {
                source: 2 * size
                for source, size in sizes.items()
                if targets[source] > 2 * size
            }
        ):
            return targets
        capped |= newly_capped


def assert_meets_targets(rows):
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
    for source, target in reference_source_targets(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            2, 1 + min(row.copies for row in source_rows)
        )


def test_sample_documents_meet_source_targets(spark, sample_dir):
    plan_df = source_mix(spark, sample_dir)
    assert not uses_python_workers(plan_df)
    assert_meets_targets(plan_df.collect())


def test_edge_case_rows_meet_targets_and_are_replicated_as_planned(spark):
    docs_df = make_edge_case_documents(spark)
    plan_rows = plan_mix(docs_df, TRAINING_MIX).collect()
    assert len(plan_rows) == docs_df.count()
    assert_meets_targets(plan_rows)
    mixed_df = apply_mix(docs_df.repartition(5), TRAINING_MIX)
    assert mixed_df.columns == docs_df.columns
    expected_counts = Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_sampling_is_quality_weighted_and_can_take_a_subset_of_duplicates(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            generate_random_text(rng, 4),
            "web",
            [4.0, 1.0, 0.0, None, float("nan")][n % 5],
        )
        for n in range(5000)
    ]
    rows += [(1, "the same row again", "feed", 1.0)] * 1000 + [
        (2, "not in the mix", "other", 1.0)
    ] * 250
    docs_df = table(
        spark, rows, "doc_id long, text string, source string, grade double"
    )
    config = MixConfig({"web": 1, "feed": 3}, volume=0.16, quality_column="grade")
    counts = dict(
        apply_mix(docs_df, config).groupBy(struct("source", "grade")).count().collect()
    )
    assert set(counts) == {("web", 4), ("web", 1), ("feed", 1)}
    assert (counts["web", 4] + counts["web", 1], counts["feed", 1]) == (250, 750)
    assert 2.7 < counts["web", 4] / counts["web", 1] < 5.2


def test_handles_empty_input(spark):
    assert (
        apply_mix(make_edge_case_documents(spark).limit(0), TRAINING_MIX).count() == 0
    )
