"""Test that the sharded Katz model matches a dictionary-based reference and is exactly normalised."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from dayloom.llm.blocks import Exchange
from dayloom.llm.katz import (
    read_backoff_table,
    fit_katz,
    good_turing_discounts,
    load_katz,
    read_ngram_table,
    score_texts,
)
from dayloom.llm.queries import language_model_scores
from dayloom.llm.queries_sql import ADD_ONE_SCORES
from tests.llm.corpora import documents, make_edge_case_documents


def extract_ngrams(text, order):
    tokens = [b"\n"] * (order - 1) + (text or "").encode().lower().split() + [b"\n"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def make_reference_scorer(texts, order):
    next_word_counts = defaultdict(dict)
    discounts = {}
    for n in range(1, order + 1):
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text, n))
        discounts[n] = good_turing_discounts(
            np.bincount(list(counts.values()), minlength=7)[:7]
        )
        for ngram, count in counts.items():
            next_word_counts[ngram[:-1]][ngram[-1]] = count

    @cache
    def get_probs_and_backoff(context):
        discounted = {
            word: count * discounts[len(context) + 1][min(count, 6)]
            for word, count in next_word_counts[context].items()
        }
        total = sum(next_word_counts[context].values())
        seen_probs = {
            word: count / (total + (sum(discounted.values()) == total))
            for word, count in discounted.items()
        }
        lower_order_mass = (
            sum(probability((*context[1:], word)) for word in seen_probs)
            if context
            else 0
        )
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(ngram):
        seen_probs, backoff = get_probs_and_backoff(ngram[:-1])
        return seen_probs.get(ngram[-1]) or backoff * (
            probability(ngram[1:]) if len(ngram) > 1 else 1
        )

    return lambda text: sum(
        math.log10(probability(ngram)) for ngram in extract_ngrams(text, order)
    )


def generate_skewed_texts(seed, n_texts):
    """Generate texts with Zipf-distributed words, where the most frequent word is about a third of all tokens."""
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(1500)]
    weights = [1 / (n + 1) ** 1.35 for n in range(1500)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(60)))
        for _ in range(n_texts)
    ]


@pytest.fixture(scope="module")
def trigrams(spark):
    return fit_katz(
        documents(spark, generate_skewed_texts(0, 300)),
        order=3,
        exchange=Exchange(n_shards=7, fan_out=3),
    )


def test_total_discount_equals_singleton_count():
    count_of_counts = np.array([0, 1000, 300, 140, 80, 50, 35])
    discounts = good_turing_discounts(count_of_counts)
    assert (
        discounts[1] == pytest.approx((0.6 - 0.21) / (1 - 0.21)) and discounts[6] == 1
    )
    assert ((1 - discounts) * np.arange(7) * count_of_counts).sum() == pytest.approx(
        1000
    )
    assert good_turing_discounts(np.array([0, 0, 9, 0, 0, 0, 0]))[1:3].tolist() == [
        0.5,
        0.75,
    ]


def test_scores_match_reference_on_seen_and_unseen_texts(spark, trigrams):
    texts = generate_skewed_texts(0, 30) + generate_skewed_texts(1, 100)
    reference_scorer = make_reference_scorer(generate_skewed_texts(0, 300), 3)
    rows = sorted(
        score_texts(documents(spark, texts), load_katz(spark, trigrams.path)).collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        [reference_scorer(text) for text in texts], rel=1e-9
    )
    assert [row.n_tokens for row in rows] == [len(text.split()) + 1 for text in texts]
    assert any(row.n_known < row.n_tokens for row in rows)


def test_stored_probabilities_sum_to_one_per_context(spark, trigrams):
    orders = (1, 2, 3)
    log_probs = {
        (row.context, row.word): row.log_p
        for n in orders
        for row in read_ngram_table(spark, trigrams, n).collect()
    }
    backoffs = dict(
        row for n in orders for row in read_backoff_table(spark, trigrams, n).collect()
    )

    def log_p(context, word):
        if (context, word) in log_probs:
            return log_probs[context, word]
        return backoffs.get(context, 0) + (
            log_p(context.partition(" ")[2], word) if context else 0
        )

    vocabulary = [word for context, word in log_probs if not context] + ["never seen"]
    for context in [
        "",
        "w0",
        "w0 w0",
        "\n \n",
        *random.Random(0).sample(sorted(backoffs), 200),
    ]:
        assert sum(10 ** log_p(context, word) for word in vocabulary) == pytest.approx(
            1, abs=1e-9
        )


def test_sample_counts_and_baseline_scores_match_duckdb(spark, sample_dir):
    actual = language_model_scores(spark, sample_dir).toArrow().sort_by("doc_id")
    conn = duckdb.connect()
    ids = actual["doc_id"].to_pylist()
    conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    conn.register(
        "folds",
        pa.table(
            {
                "doc_id": ids,
                "held_out": [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in ids],
            }
        ),
    )
    for column, expected in conn.sql(ADD_ONE_SCORES).order("doc_id").df().items():
        assert actual[column].to_pylist() == pytest.approx(
            expected.tolist(), rel=1e-9
        ), column
    held_out = actual.filter(actual["held_out"]).to_pandas()
    assert held_out.base_score.sum() < held_out.score.sum() < 0


def test_handles_edge_case_rows(spark):
    train_df = make_edge_case_documents(spark).where("doc_id IS DISTINCT FROM 7")
    model = fit_katz(train_df)
    texts = make_edge_case_documents(spark).select("doc_id", "text").collect()
    reference_scorer = make_reference_scorer(
        [text for doc_id, text in texts if doc_id != 7], 2
    )
    rows = score_texts(make_edge_case_documents(spark), model).collect()
    actual = sorted((row.doc_id or 0, row.n_tokens, row.score) for row in rows)
    expected = sorted(
        (doc_id or 0, len(extract_ngrams(text, 1)), reference_scorer(text))
        for doc_id, text in texts
    )
    assert np.array(actual) == pytest.approx(np.array(expected))
    assert score_texts(train_df.limit(0), model).count() == 0


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    model = fit_katz(documents(spark, []))
    assert score_texts(documents(spark, ["two words"]), model).collect() == [
        (0, 3, 0, 0.0, 0.0)
    ]
