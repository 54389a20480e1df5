"""Run the three streaming applications concurrently and monitor their lag."""

import logging
from collections.abc import Callable
from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    max_by,
    try_divide,
    when,
)

from millrace.functions.times import micros, micros_between
from millrace.operators import clicks, messages, readings
from millrace.operators.records import union
from millrace.sources.logs import FileLog, Log, open_log
from millrace.sources.saved_state import read_committed_files
from millrace.sources.scratch import materialize, create_scratch_folder
from millrace.sources.tables import table_path
from millrace.streaming.click_counter import start_click_counter
from millrace.streaming.progress import RECEIVED_METRIC, read_reports
from millrace.streaming.runner import AVAILABLE_NOW, Job
from millrace.streaming.text_cleaner import start_text_cleaner
from millrace.streaming.weather_analyzer import start_weather_analyzer

logger = logging.getLogger(__name__)

# Each application's entry point and topics. The input topic is listed first.
APPLICATIONS = {
    "text-cleaner": (
        start_text_cleaner,
        [messages.INPUT_TOPIC, messages.CLEAN_TOPIC, messages.DEAD_LETTER_TOPIC],
    ),
    "weather-analyzer": (
        start_weather_analyzer,
        [readings.INPUT_TOPIC, readings.OUTPUT_TOPIC],
    ),
    "click-counter": (start_click_counter, [clicks.INPUT_TOPIC, clicks.OUTPUT_TOPIC]),
}
INPUT_TABLES = {
    messages.INPUT_TOPIC: "text_input",
    readings.INPUT_TOPIC: "weather_lines",
    clicks.INPUT_TOPIC: "click_log",
}

# Either a base address (``kafka://host:port`` or a directory) or a function that resolves a topic name.
Topics = str | Callable[[str], Log | str]


def start_applications(
    spark: SparkSession, topics: Topics, checkpoints: str, catch_up: bool = False
) -> list[Job]:
    """Start all three applications on their default topics, each resuming from its own checkpoint.

    If one fails to start, those already running are stopped.
    """
    trigger_kwargs = {"every": AVAILABLE_NOW} if catch_up else {}
    jobs = []
    with ExitStack() as stack:
        for name, (start, topic_names) in APPLICATIONS.items():
            logs = [_open(spark, topics, topic) for topic in topic_names]
            jobs.append(
                stack.enter_context(
                    start(spark, *logs, f"{checkpoints}/{name}", **trigger_kwargs)
                )
            )
        stack.pop_all()
    return jobs


def measure_lag(
    spark: SparkSession,
    topics: Topics,
    checkpoints: str,
    tolerance: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Return each application's current throughput, state size and backlog. Works from any process.

    An application is flagged as behind, and a warning is logged, if clearing its backlog at its recent
    throughput would take longer than ``tolerance``, if it has a backlog but has processed nothing yet, or if
    its backlog is unknown. A broker's backlog is known only from a batch that ended within ``tolerance``.
    """
    progress = union(
        _read_progress(
            spark,
            name,
            _open(spark, topics, topic_names[0]),
            f"{checkpoints}/{name}",
            tolerance,
        )
        for name, (_, topic_names) in APPLICATIONS.items()
    )
    backlog = col("backlog_records")
    catch_up_seconds = when(backlog == 0, 0.0).otherwise(
        try_divide(backlog, "records_per_second")
    )
    is_behind = coalesce(catch_up_seconds > tolerance.total_seconds(), lit(True))
    lag = materialize(
        progress.withColumns(
            {"catch_up_seconds": catch_up_seconds, "is_behind": is_behind}
        )
    )
    for row in lag.filter("is_behind").collect():
        backlog_label = (
            "an unknown number of"
            if row.backlog_records is None
            else row.backlog_records
        )
        logger.warning("%s is behind by %s records", row.application, backlog_label)
    return lag


def _open(spark: SparkSession, topics: Topics, name: str) -> Log:
    return open_log(spark, topics(name) if callable(topics) else f"{topics}/{name}")


def _read_progress(
    spark: SparkSession, name: str, source: Log, checkpoint: str, tolerance: timedelta
) -> DataFrame:
    """Aggregate an application's recent progress reports into one row.

    A broker's backlog comes from the batch reports. A file log's is the record count of its uncommitted files.
    """
    reports = read_reports(spark, checkpoint)

    def get_latest_value(metric: str) -> Column:
        return coalesce(max_by(metric, "batch_id"), lit(0))

    age_micros = (
        micros_between("started_at", current_timestamp()) - col("duration_ms") * 1000
    )
    backlog = max_by(
        when(age_micros <= micros(tolerance), col("broker_backlog")), "batch_id"
    )
    if isinstance(source, FileLog):
        backlog = lit(
            source.count_besides(read_committed_files(spark, checkpoint))
        ).cast("bigint")
    return reports.agg(
        lit(name).alias("application"),
        coalesce(F.max("batch_id") + 1, lit(0)).alias("batches"),
        F.max("started_at").alias("last_batch_at"),
        get_latest_value(f"counts.{RECEIVED_METRIC}").alias("last_batch_records"),
        try_divide(
            F.sum(f"counts.{RECEIVED_METRIC}") * 1000, F.sum("duration_ms")
        ).alias("records_per_second"),
        get_latest_value("state_rows").alias("state_rows"),
        get_latest_value("state_bytes").alias("state_bytes"),
        backlog.alias("backlog_records"),
    )


def stream_lag_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each application's backlog, throughput and state size while running and after catching up."""
    work_dir = create_scratch_folder(spark, "applications")

    def resolve_topic(name: str) -> str:
        return (
            table_path(data_dir, INPUT_TABLES[name])
            if name in INPUT_TABLES
            else f"{work_dir}/{name}"
        )

    def snapshot_lag(phase: str) -> DataFrame:
        return measure_lag(spark, resolve_topic, f"{work_dir}/checkpoints").select(
            lit(phase).alias("moment"), "*"
        )

    jobs = start_applications(
        spark, resolve_topic, f"{work_dir}/checkpoints", catch_up=True
    )
    running_lag = snapshot_lag("running")
    for job in jobs:
        job.wait()
    return running_lag.unionByName(snapshot_lag("finished"))
