"""Test that results are unchanged when completed shuffle output is lost mid-job."""

import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from photomill.llm import queries

JOBS_BETWEEN_FAILURES = 3


@contextmanager
def losing_shuffles(spark):
    """Simulate the loss of the worker holding all shuffle files, once every few jobs."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    failure_job_ids = []
    scala_sc = sc._jsc.sc()
    host = scala_sc.env().blockManager().blockManagerId().host()

    def inject_failures():
        while not stop_event.wait(0.02):
            job_id = max(sc.statusTracker().getActiveJobsIds(), default=None)
            if job_id is not None and (
                not failure_job_ids
                or job_id >= failure_job_ids[-1] + JOBS_BETWEEN_FAILURES
            ):
                scala_sc.dagScheduler().workerRemoved(
                    "worker", host, "made up for the test"
                )
                failure_job_ids.append(job_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield failure_job_ids
        finally:
            stop_event.set()
            future.result()


def test_shuffle_loss_reruns_completed_tasks(spark):
    task_runs = spark.sparkContext.accumulator(0)

    def count_runs(rows):
        task_runs.add(1)
        return rows

    shuffled = (
        spark.sparkContext.range(9, numSlices=1)
        .mapPartitions(count_runs)
        .repartition(2)
    )
    assert (shuffled.count(), shuffled.count(), task_runs.value) == (9, 9, 1)
    with losing_shuffles(spark) as failure_job_ids:
        while not failure_job_ids:
            spark.range(10**7).count()
    assert (shuffled.count(), task_runs.value) == (9, 2)


@pytest.mark.parametrize(
    "query",
    [
        queries.passage_removal,
        queries.near_duplicate_groups,
        queries.source_mix,
        queries.perplexity_filter,
        queries.similar_documents,
        queries.benchmark_resample,
    ],
)
def test_results_are_unchanged_after_shuffle_loss(spark, given, query):
    expected = Counter(query(spark, given).collect())
    with losing_shuffles(spark) as failure_job_ids:
        actual = Counter(query(spark, given).collect())
    assert len(failure_job_ids) > 1 and actual == expected
