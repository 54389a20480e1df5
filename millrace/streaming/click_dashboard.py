"""End-to-end click pipeline: ingest requests, count clicks and build the dashboard from checkpointed state."""

import time
from collections.abc import Callable, Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.errors import NotReady
from millrace.operators.clicks import INPUT_TOPIC, OUTPUT_TOPIC
from millrace.plans.clicks.counts import list_users, summarize
from millrace.sources.logs import Log
from millrace.sources.scratch import Scratch, materialize, create_scratch_folder
from millrace.sources.tables import table_path
from millrace.streaming.click_counter import read_counts, start_click_counter
from millrace.streaming.click_ingest import start_click_ingest
from millrace.streaming.runner import AVAILABLE_NOW

REFRESH_INTERVAL = timedelta(seconds=1.5)


def refresh_dashboard(spark: SparkSession, requests: Log | str, home: str) -> DataFrame:
    """Ingest the requests received since the last call and return the dashboard metrics.

    Requests with a blank user id are rejected. Both logs and both checkpoints are stored under ``home``.
    """
    click_log = f"{home}/{INPUT_TOPIC}"
    counter_checkpoint = f"{home}/counter-checkpoint"
    start_click_ingest(
        spark,
        requests,
        click_log,
        f"{home}/ingest-checkpoint",
        AVAILABLE_NOW,
        refuse_blank=True,
    ).wait()
    start_click_counter(
        spark, click_log, f"{home}/{OUTPUT_TOPIC}", counter_checkpoint, AVAILABLE_NOW
    ).wait()
    return read_dashboard(spark, counter_checkpoint)


def read_dashboard(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the total, the active user count and the user list by name from a running or stopped counter.

    All values come from the same completed batch, and reading does not affect the counter. Raises ``NotReady``
    before its first batch, and ``StateUnreadable`` if the state cannot be read.
    """
    return _build_dashboard_rows(materialize(read_counts(spark, checkpoint)))


def read_dashboard_or_placeholder(
    spark: SparkSession,
    checkpoint: str,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Like ``read_dashboard``, but return one row in the ``not_ready`` section if the counter is not ready."""
    try:
        return _build_dashboard_rows(materialize_fn(read_counts(spark, checkpoint)))
    except NotReady:
        placeholder_columns = {
            "section": lit("not_ready"),
            "figure": lit(None).cast("long"),
        }
        return _to_summary_rows(
            spark.range(1, numPartitions=1).withColumns(placeholder_columns)
        )


def poll_dashboard(
    spark: SparkSession, checkpoint: str, interval: timedelta = REFRESH_INTERVAL
) -> Iterator[DataFrame]:
    """Poll ``read_dashboard_or_placeholder`` indefinitely. Each DataFrame is valid until the next is requested."""
    while True:
        next_poll_at = time.monotonic() + interval.total_seconds()
        with Scratch() as scratch:
            yield read_dashboard_or_placeholder(spark, checkpoint, scratch.materialize)
        time.sleep(max(0.0, next_poll_at - time.monotonic()))


def _build_dashboard_rows(counts: DataFrame) -> DataFrame:
    users = list_users(counts).select(
        lit("user"), "user_name", "list_position", "clicks"
    )
    return _to_summary_rows(
        summarize(counts).unpivot([], None, "section", "figure")
    ).union(users)


def _to_summary_rows(metrics: DataFrame) -> DataFrame:
    position = lit(0).cast("long").alias("list_position")
    return metrics.select("section", lit("").alias("user_name"), position, "figure")


def click_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all click requests and return the dashboard: total clicks, active users and the user list."""
    return refresh_dashboard(
        spark,
        table_path(data_dir, "click_requests"),
        create_scratch_folder(spark, "dashboard"),
    )
