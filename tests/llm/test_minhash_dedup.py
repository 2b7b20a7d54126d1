"""Test the Chosen Path similarity join against a brute-force reference."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from dayloom.llm import shingles
from dayloom.llm.minhash_dedup import (
    ChosenPathConfig,
    dedup_documents,
    find_near_duplicate_documents,
)
from tests.llm.corpora import (
    reference_connected_components,
    documents,
    make_edge_case_documents,
    generate_random_text,
)


def reference_shingles(text, n_words):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + n_words])
        for i in range(max(len(words) - n_words + 1, bool(words)))
    }


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = generate_random_text(rng, 1)
    return " ".join(words)


def test_shingle_intersection_counts_match_reference(monkeypatch):
    rng = random.Random(0)
    base_text = generate_random_text(rng, 300)
    texts = [
        None,
        "",
        " \t",
        "One",
        "one  TWO",
        " one\x0btwo\r",
        "É é\xa0x\x1cy",
        "a a a a a a",
    ]
    texts += [base_text, apply_random_edits(rng, base_text, 9)]
    monkeypatch.setattr(shingles, "_SHINGLES_AT_ONCE", 50)
    monkeypatch.setattr(shingles, "_TEXT_BYTES", 16)
    expected = [
        [len(reference_shingles(a, 3) & reference_shingles(b, 3)) for b in texts]
        for a in texts
    ]
    assert np.array_equal(
        shingles.count_pairwise_intersections(
            list(shingles.iter_shingle_sets(pa.array(texts), 3))
        ),
        expected,
    )


def test_tree_count_increases_with_recall_and_depth():
    assert (
        ChosenPathConfig(n_passes=1).n_trees
        < ChosenPathConfig().n_trees
        < ChosenPathConfig(recall=0.9999).n_trees
    )
    assert ChosenPathConfig(percent=100).n_trees == 1


@pytest.mark.parametrize(
    "join",
    [
        ChosenPathConfig(4),
        ChosenPathConfig(4, recall=0.9999, tile_rows=4, levels_per_pass=2, n_passes=2),
    ],
)
def test_components_match_brute_force(spark, join):
    rng = random.Random(1)
    large_cluster_text = generate_random_text(rng, 120)
    small_cluster_text = generate_random_text(rng, 120)
    chain = [generate_random_text(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *chain,
        *[large_cluster_text] * 5,
        large_cluster_text.upper(),
        "two words",
        "Two\nwords",
        "two",
        "",
        None,
        None,
    ]
    texts += [
        apply_random_edits(rng, large_cluster_text, rng.randint(1, 5))
        for _ in range(60)
    ]
    texts += [apply_random_edits(rng, small_cluster_text, 2) for _ in range(30)]
    for n_words in (82, 83, 84):
        full_text = generate_random_text(rng, 103)
        texts += [full_text, " ".join(full_text.split()[:n_words])]
    rng.shuffle(texts)
    shingle_sets = [reference_shingles(text, 4) for text in texts]
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = reference_connected_components(range(len(texts)), edges)

    actual = find_near_duplicate_documents(documents(spark, texts), join).collect()
    assert sorted(actual) == [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    duplicates_df = docs_df.filter("doc_id IN (1, 3, 7)").withColumn(
        "doc_id", docs_df.doc_id + 100
    )
    deduped_df = dedup_documents(docs_df.union(duplicates_df))
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        103,
    ]


def test_handles_empty_input(spark):
    assert dedup_documents(documents(spark, [])).count() == 0
