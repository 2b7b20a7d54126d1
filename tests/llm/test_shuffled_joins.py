"""Tests that results are unchanged when per-key aggregates are too large to broadcast and shuffle joins are used."""

import random

import pytest

from dayloom.llm import queries
from dayloom.llm.minhash_dedup import dedup_documents
from dayloom.llm.mixing import apply_mix
from dayloom.operators import skew
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_random_text,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a synthetic corpus with edge-case rows and groups of exact and near duplicates."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    originals = [generate_random_text(rng, 120) for _ in range(8)]
    footer = generate_random_text(rng, 8)
    texts = [f"{originals[n % 8]}{'s' * (n % 3)}\n{footer}" for n in range(48)]
    rows = [
        (100 + n, text, "en", ["web", "books", None][n % 5 % 3], len(text))
        for n, text in enumerate(texts)
    ]
    docs = make_edge_case_documents(spark).union(
        with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    pages = docs.selectExpr(
        "doc_id AS page_id", "source AS url", "repeat(text, 2) AS html"
    )
    pages.write.parquet(f"{data_dir}/pages.parquet")
    centroids = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(5)]
    vectors = [
        (n, [value + n % 3 / 100 for value in centroids[n % 5]], n % 2)
        for n in range(60)
    ]
    vectors += [
        (60, None, 0),
        (None, centroids[0], 0),
        (61, centroids[0], None),
        vectors[0],
    ]
    embeddings = table(spark, vectors, "vec_id long, embedding array<float>, label int")
    embeddings.write.parquet(f"{data_dir}/embeddings.parquet")
    return str(data_dir)


def kept_documents(spark, data_dir):
    return dedup_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))


def mixed_documents(spark, data_dir):
    return apply_mix(
        spark.read.parquet(f"{data_dir}/documents.parquet"), queries.TRAINING_MIX
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.embedding_duplicates,
        queries.deduplicated_lines,
        queries.page_archive,
        queries.document_shards,
        kept_documents,
        mixed_documents,
    ],
)
def test_shuffle_joins_match_broadcast_joins(spark, corpus_dir, monkeypatch, job):
    expected = job(spark, corpus_dir).toArrow()
    assert expected.num_rows > 0
    monkeypatch.setattr(
        skew, "size_in_bytes", lambda _: skew.DEFAULT_BROADCAST_BYTES + 1
    )
    assert_same_rows(job(spark, corpus_dir), expected)
