"""Fault injection that removes shuffle output from running jobs to simulate executor loss."""

import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest
from pyspark.sql import DataFrame, SparkSession

from millrace.session import setting
from tests.support import assert_rows, collect_rows

MAX_PAUSE_SECONDS = 0.15


def assert_recovers_from_shuffle_loss(
    spark: SparkSession, query: Callable[[SparkSession, str], DataFrame], data_dir: str
) -> None:
    """Assert that the query returns the same rows when each job loses all shuffle output once, at a random time.

    Stages have more tasks than there are cores, so that some tasks read the original output and others
    the recomputed output. A shuffle with nondeterministic partitioning then drops or duplicates rows.
    """
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    finished = Event()
    with (
        setting(spark, "spark.sql.shuffle.partitions", str(num_partitions)),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        ThreadPoolExecutor(1) as pool,
    ):
        expected = collect_rows(query(spark, data_dir))
        failure_count_future = pool.submit(_inject_shuffle_loss, spark, finished)
        try:
            assert_rows(query(spark, data_dir), expected)
        finally:
            finished.set()
    if not failure_count_future.result():
        pytest.skip("No loss came while a task needed the output")


def _inject_shuffle_loss(spark: SparkSession, finished: Event) -> int:
    """Remove shuffle output from active jobs and return the number of failed tasks plus stage retries.

    Each job is disrupted at most once, since Spark allows only a few attempts per stage.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    rng, disrupted_job_ids = random.Random(0), set()
    while not finished.wait(rng.uniform(0, MAX_PAUSE_SECONDS)):
        active_job_ids = set(status_tracker.getActiveJobsIds())
        if active_job_ids and not active_job_ids & disrupted_job_ids:
            map_output_tracker.removeOutputsOnExecutor(
                spark.sparkContext.getConf().get("spark.executor.id")
            )
            disrupted_job_ids |= active_job_ids | set(status_tracker.getActiveJobsIds())
    stage_ids = {
        stage_id
        for job in map(status_tracker.getJobInfo, disrupted_job_ids)
        if job
        for stage_id in job.stageIds
    }
    return sum(
        stage.numFailedTasks + stage.currentAttemptId
        for stage in map(status_tracker.getStageInfo, stage_ids)
        if stage
    )
