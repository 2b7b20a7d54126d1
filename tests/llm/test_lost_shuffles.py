"""Test that jobs return the same rows when shuffle output is lost mid-run, as happens on executor failure."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from dayloom.llm import queries
from tests.compare import assert_same_rows


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all shuffle output once in every other job, rarely enough that Spark does not abort a stage."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    affected_job_ids = set()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()

    def inject_shuffle_loss():
        while not stop_event.wait(0.01):
            if (
                new_job_ids := {
                    job_id
                    for job_id in sc.statusTracker().getActiveJobsIds()
                    if job_id % 2
                }
                - affected_job_ids
            ):
                map_output_tracker.removeOutputsOnExecutor(
                    sc.getConf().get("spark.executor.id")
                )
                affected_job_ids.update(new_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert affected_job_ids


@pytest.mark.parametrize(
    "job",
    [
        queries.source_mix,
        queries.page_archive,
        queries.language_model_scores,
        queries.document_duplicates,
    ],
)
def test_results_are_unchanged_after_shuffle_loss(spark, tiny_dir, job):
    expected = job(spark, tiny_dir).toArrow()
    assert expected.num_rows > 0
    with losing_shuffle_output(spark):
        assert_same_rows(job(spark, tiny_dir), expected)
