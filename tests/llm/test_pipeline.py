"""End-to-end tests that each stage of the corpus pipeline is applied to the output."""

import random
from collections import Counter

from corpus_pipeline import STAGES, run
from dayloom.llm.piece_model import load_piece_model
from dayloom.llm.pieces import decode_texts
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_random_text,
    table,
    with_conflicting_columns,
)


def run_pipeline(spark, data_dir, docs, labels):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return run(spark, str(data_dir), f"{data_dir}/out")


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = {
        n: generate_random_text(rng, rng.choice([0, 1, 5, 40, 200]))
        for n in range(100, 160)
    }
    # Add synthetic spam and duplicates.
    texts |= {n: "BUY!! " * rng.randrange(1, 200) for n in range(200, 220)}
    original = generate_random_text(rng, 200)
    unique_line = generate_random_text(rng, 30)
    texts |= {
        300: original,
        301: original,
        302: f"{unique_line}\n{original}.",
        303: f"{original} and a few words more",
    }
    rows = [
        (n, text, "en", ["web", "books", "news"][n % 3], len(text))
        for n, text in texts.items()
    ]
    docs = make_edge_case_documents(spark).union(
        with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    )
    result = run_pipeline(
        spark,
        tmp_path,
        docs,
        [(n, int(n < 200)) for n in [*range(1, 9), *range(100, 220)]],
    )

    stages = [
        docs,
        *(spark.read.parquet(f"{tmp_path}/out/{name}") for name, _ in STAGES[:-1]),
    ]
    assert all(stage.dtypes == docs.dtypes for stage in stages)
    id_counts = [
        Counter(row.doc_id for row in stage.select("doc_id").collect())
        for stage in stages
    ]
    assert [
        set(before - after) for before, after in zip(id_counts, id_counts[1:4])
    ] == [set(range(200, 220)), {301}, {5, 6, 303}]
    assert stages[2].filter("doc_id = 302").select("text", "n_chars").collect() == [
        (unique_line, len(unique_line))
    ]
    assert max(id_counts[4].values()) == 2
    decoded = (
        decode_texts(result, load_piece_model()).select("doc_id", "text").collect()
    )
    assert Counter(decoded) == Counter(stages[4].select("doc_id", "text").collect())


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        run_pipeline(spark, tmp_path, table(spark, [], DOCUMENT_SCHEMA), []).count()
        == 0
    )
