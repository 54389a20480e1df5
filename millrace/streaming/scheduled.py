"""Replay a stored log through the streaming jobs on a commit schedule and capture the output of each commit.

A schedule gives the offset each log had reached at each commit. Commits are numbered from 1 in commit ID
order, and a final commit covers the remaining records. The replay runs the production jobs, and each
non-empty commit becomes one micro-batch.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, when

from millrace.operators import clicks, readings
from millrace.operators.records import union
from millrace.sources.logs import FileLog
from millrace.sources.saved_state import get_last_committed_batch_id
from millrace.sources.scratch import create_scratch_folder
from millrace.sources.tables import load
from millrace.streaming.click_counter import COUNT_UPDATE_SCHEMA, start_click_counter
from millrace.streaming.click_dashboard import read_dashboard_or_placeholder
from millrace.streaming.runner import NO_DELAY, Job
from millrace.streaming.weather_analyzer import (
    AVERAGE_UPDATE_SCHEMA,
    start_weather_analyzer,
)


def feed(
    start_job: Callable[..., Job],
    records: DataFrame,
    offsets: Sequence[int | None],
    scratch_dir: str,
) -> Iterator[tuple[int, bool]]:
    """Replay records through a job in a new ``scratch_dir``, yielding ``(commit_no, has_records)`` per commit.

    At each yield, the job has completed that commit and is still running. A record is assigned to the first
    commit whose offset is at least its ``seq``, so a null or decreasing offset produces an empty commit.
    """
    spark = records.sparkSession
    input_log = FileLog(spark, f"{scratch_dir}/inbox")
    commit_cases = (
        when(col("seq") <= lit(offset), commit_no)
        for commit_no, offset in enumerate(offsets, 1)
    )
    assigned_records = records.withColumn(
        "commit_no", coalesce(*commit_cases, lit(len(offsets) + 1))
    )
    assigned_records.write.partitionBy("commit_no").parquet(f"{scratch_dir}/waiting")
    staging_dir = FileLog(spark, f"{scratch_dir}/waiting").root
    batch_id = 0
    input_log.create()
    with start_job(
        spark,
        input_log,
        f"{scratch_dir}/output",
        f"{scratch_dir}/checkpoint",
        every=NO_DELAY,
    ) as job:
        for commit_no in range(1, len(offsets) + 2):
            partition_dir = staging_dir / f"commit_no={commit_no}"
            has_records = partition_dir.exists() and partition_dir.rename(
                input_log.batch_folder(batch_id)
            )
            while (
                has_records
                and get_last_committed_batch_id(spark, f"{scratch_dir}/checkpoint")
                != batch_id
            ):
                job.query.processAllAvailable()
            batch_id += has_records
            yield commit_no, has_records


def trace_updates(
    start_job: Callable[..., Job],
    records: DataFrame,
    offsets: Sequence[int | None],
    schema: str,
) -> DataFrame:
    """Replay records on a commit schedule and return the job's update log, tagged with ``commit_no``."""
    scratch_dir = create_scratch_folder(records.sparkSession, "trace")
    non_empty_commits = [
        number
        for number, has_records in feed(start_job, records, offsets, scratch_dir)
        if has_records
    ]
    commit_no = get(
        lit(non_empty_commits).cast("array<long>"), col("batch_id").cast("int")
    )
    return (
        FileLog(records.sparkSession, f"{scratch_dir}/output")
        .read(schema)
        .withColumn("commit_no", commit_no)
    )


def _load_commit_positions(
    spark: SparkSession, data_dir: str, offset_column: str
) -> list[int | None]:
    return [
        row[offset_column]
        for row in load(spark, data_dir, "commit_points").orderBy("commit_id").collect()
    ]


def published_update_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all weather analyzer and click counter updates, merged per key within each scheduled commit."""

    def trace_job(
        start_job: Callable[..., Job], table: str, offset_column: str, schema: str
    ) -> DataFrame:
        return trace_updates(
            start_job,
            load(spark, data_dir, table),
            _load_commit_positions(spark, data_dir, offset_column),
            schema,
        )

    average_updates = trace_job(
        start_weather_analyzer, "weather_lines", "weather_seq", AVERAGE_UPDATE_SCHEMA
    )
    count_updates = trace_job(
        start_click_counter, "click_log", "click_seq", COUNT_UPDATE_SCHEMA
    )
    updates = union(
        [
            average_updates.withColumns(
                {"topic": lit(readings.OUTPUT_TOPIC), "scope": lit("station")}
            ),
            count_updates.withColumn("topic", lit(clicks.OUTPUT_TOPIC)),
        ]
    )
    return updates.select("commit_no", "topic", "scope", "record_key", "record_value")


def live_click_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dashboard snapshot after each scheduled commit of a single running click counter."""
    scratch_dir = create_scratch_folder(spark, "live-dashboard")
    snapshots = []
    offsets = _load_commit_positions(spark, data_dir, "click_seq")
    for commit_no, _ in feed(
        start_click_counter, load(spark, data_dir, "click_log"), offsets, scratch_dir
    ):
        dashboard = read_dashboard_or_placeholder(spark, f"{scratch_dir}/checkpoint")
        snapshots.append(
            dashboard.select(lit(commit_no).cast("long").alias("commit_no"), "*")
        )
    return union(snapshots)
