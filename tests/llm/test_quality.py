"""Tests for the quality rule ensemble: sparsity, held-out accuracy and edge-case scoring."""

import math
import zlib

import pytest
from pyspark.sql.functions import lit

from dayloom.llm.corpus import read_corpus_table
from dayloom.llm.quality import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    drop_low_quality,
    score_quality,
    parse_tree_rules,
)
from dayloom.llm.queries import quality_scores
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    uses_python_workers,
    table,
)

LABEL_SCHEMA = "doc_id long, quality int"
SHORT_TEXT_PENALTY_MODEL = RuleEnsemble(
    2.0, {(Condition("n_words", False, 3.5),): -4.0}
)


def test_held_out_predictions_meet_minimum_recall(spark, sample_dir):
    scores = quality_scores(spark, sample_dir)
    assert not uses_python_workers(scores)
    rows = scores.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == read_corpus_table(spark, sample_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label, min_recall in ((1, 0.95), (0, 0.75)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert sum(is_correct) / len(is_correct) >= min_recall


def test_parses_one_rule_per_tree_branch():
    tree = """
    If (feature 0 <= 2.5)
     If (feature 0 <= 1.0E-4)
      Predict: 0.0
     Else (feature 0 > 1.0E-4)
      Predict: 1.0
    Else (feature 0 > 2.5)
     Predict: 0.0"""
    assert list(parse_tree_rules(tree, ["x"])) == [
        (("x", False, 2.5),),
        (("x", False, 1e-4),),
        (("x", False, 2.5), ("x", True, 1e-4)),
        (("x", True, 2.5),),
    ]


def test_learns_sparse_model_from_capped_sample_with_invalid_labels(spark):
    texts = [
        ("WIN!! " if n % 3 == 0 else "some words. ") * (5 + n % 7) for n in range(120)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(120)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (4, 7),
        (999, 0),
    ]
    docs = documents(spark, texts)
    model = fit_rule_ensemble(
        docs, table(spark, labels, LABEL_SCHEMA), max_training_rows=60, n_trees=4
    )
    assert 0 < len(model.describe()) <= 8
    assert sorted(
        row.doc_id for row in drop_low_quality(docs, model, 0.7).collect()
    ) == [n for n in range(120) if n % 3]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1.0), ([(1, 0), (5, 0)], 0.0), ([(3, 0), (3, 1)], 0.5)]
)
def test_uninformative_labels_give_constant_score(spark, labels, score):
    docs = make_edge_case_documents(spark)
    scores = (
        score_quality(docs, fit_rule_ensemble(docs, table(spark, labels, LABEL_SCHEMA)))
        .select("score")
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx([score] * docs.count())


def test_scores_edge_case_rows_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark).withColumn("score", lit("old"))
    scored = score_quality(docs, SHORT_TEXT_PENALTY_MODEL)
    assert scored.columns == docs.columns
    for row in scored.collect():
        assert row.words == "own"
        assert row.score == pytest.approx(
            1 / (1 + math.exp(2 if row.doc_id in (2, 3, 4) else -2))
        )
    assert drop_low_quality(docs.limit(0), SHORT_TEXT_PENALTY_MODEL, 0.7).count() == 0
