"""Tests that corpus jobs match their brute-force reference SQL in DuckDB."""

import duckdb
import pytest

from dayloom.llm import queries, queries_sql

REFERENCE_SQL = {
    queries.embedding_duplicates: queries_sql.VECTOR_COMPONENTS,
    queries.document_duplicates: queries_sql.SHINGLE_COMPONENTS,
    queries.page_archive: queries_sql.ARCHIVED_PAYLOADS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, sample_dir, job):
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "pages"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    actual = job(spark, sample_dir)
    expected = connection.sql(REFERENCE_SQL[job])
    assert actual.columns == expected.columns
    assert sorted(actual.collect()) == sorted(expected.fetchall())
