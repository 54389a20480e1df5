"""Test that every streaming job matches its batch result regardless of micro-batch boundaries or crashes."""

import inspect
import random
from collections.abc import Callable
from dataclasses import dataclass, field

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from millrace.plans.weather.daily_table import read_daily
from millrace.sources.logs import FileLog
from millrace.sources.saved_table import SavedTable, read_table
from millrace.sources.storage import Location
from millrace.sources.tables import SCHEMAS, table_path
from millrace.streaming import (
    click_counter,
    click_ingest,
    click_sessions,
    click_views,
    count_table,
    heat_alerts,
    request_delivery,
    station_views,
    takeover,
    text_cleaner,
    weather_analyzer,
    word_counter,
)
from millrace.streaming.runner import AVAILABLE_NOW
from tests.support import add_parquet_file, timestamp_at


@dataclass
class RestartCase:
    start: Callable
    inputs: list[str]
    read: Callable
    earlier: list[str] = field(default_factory=list)
    needs_order: bool = False


def start_cleaner(spark, source, output, checkpoint, every):
    return text_cleaner.start_text_cleaner(
        spark, source, f"{output}/clean", f"{output}/dead", checkpoint, every
    )


def start_cleaner_and_counter(spark, source, output, checkpoint, every):
    start_cleaner(spark, source, output, f"{checkpoint}/cleaner", every).wait()
    return word_counter.start_word_counter(
        spark, f"{output}/clean", f"{output}/words", f"{checkpoint}/words", every
    )


def read_both_logs(spark, output):
    clean_df = (
        FileLog(spark, f"{output}/clean").read().withColumn("topic", lit("text-clean"))
    )
    dead_letter_df = (
        FileLog(spark, f"{output}/dead")
        .read()
        .withColumn("topic", lit("text-dead-letter"))
    )
    return clean_df.union(dead_letter_df).select(
        "seq", "topic", "record_key", "record_value"
    )


def last_published(keys, schema, subdir=""):
    return lambda spark, output: FileLog(spark, f"{output}/{subdir}").last_published(
        keys, schema
    )


def read_averages(spark, output):
    updates_df = FileLog(spark, output).last_published(
        ["record_key"], weather_analyzer.AVERAGE_UPDATE_SCHEMA
    )
    return updates_df.withColumnRenamed("record_key", "station")


def read_ingested(spark, output):
    return (
        FileLog(spark, output)
        .read()
        .drop("batch_id")
        .withColumnRenamed("seq", "request_id")
    )


def make_log_reader(schema):
    return lambda spark, output: FileLog(spark, output).read(schema).drop("batch_id")


def make_table_reader(*drop_columns):
    return lambda spark, output: read_table(spark, output).drop(*drop_columns)


TEXT = ["text_input"]
WEATHER = ["weather_lines"]
CLICKS = ["click_log"]
CASES = {
    "text_cleaner_job": RestartCase(start_cleaner, TEXT, read_both_logs),
    "stream_clean_word_counts": RestartCase(
        start_cleaner_and_counter,
        TEXT,
        last_published(["word"], word_counter.WORD_COUNT_SCHEMA, "words"),
    ),
    "weather_analyzer_job": RestartCase(
        weather_analyzer.start_weather_analyzer, WEATHER, read_averages
    ),
    "stream_station_windows": RestartCase(
        station_views.start_station_windows,
        WEATHER,
        last_published(
            ["station", "window_start"], station_views.STATION_WINDOW_SCHEMA
        ),
    ),
    "station_daily_merge": RestartCase(
        station_views.start_station_days, WEATHER, read_daily
    ),
    "stream_latest_readings": RestartCase(
        station_views.start_latest_readings, WEATHER, station_views.read_latest_readings
    ),
    "stream_heat_alerts": RestartCase(
        heat_alerts.start_heat_alerts,
        WEATHER,
        make_log_reader(heat_alerts.ALERT_SCHEMA),
        needs_order=True,
    ),
    "stream_rejected_lines": RestartCase(
        weather_analyzer.start_line_quarantine,
        WEATHER,
        make_log_reader(weather_analyzer.REJECTED_LINE_SCHEMA),
    ),
    "resume_station_averages": RestartCase(
        takeover.start_weather_takeover,
        WEATHER,
        takeover.read_resumed_averages,
        ["average_updates"],
    ),
    "click_ingest_job": RestartCase(
        click_ingest.start_click_ingest, ["click_requests"], read_ingested
    ),
    "click_counter_job": RestartCase(
        click_counter.start_click_counter,
        CLICKS,
        last_published(
            click_counter.COUNTER_KEY_COLUMNS, click_counter.COUNT_UPDATE_SCHEMA
        ),
    ),
    "upsert_count_table": RestartCase(
        count_table.start_count_table, ["count_updates"], count_table.read_count_table
    ),
    "resume_click_counts": RestartCase(
        takeover.start_click_takeover,
        CLICKS,
        takeover.read_resumed_counts,
        ["count_updates"],
    ),
    "stream_dedup_click_counts": RestartCase(
        click_views.start_distinct_clicks, CLICKS, read_table
    ),
    "stream_hourly_user_clicks": RestartCase(
        click_views.start_hourly_clicks, CLICKS, make_table_reader("event_date")
    ),
    "stream_top_users": RestartCase(click_views.start_leaderboard, CLICKS, read_table),
    "stream_click_sessions": RestartCase(
        click_sessions.start_click_sessions, CLICKS, make_table_reader("last_date")
    ),
    "stream_request_delivery": RestartCase(
        request_delivery.start_request_delivery,
        ["click_requests", *CLICKS],
        make_table_reader("ts", "event_date"),
    ),
}
TOTALS = {
    "text_cleaner_job": (text_cleaner.read_text_flow, "observe_text_flow"),
    "weather_analyzer_job": (
        weather_analyzer.read_weather_flow,
        "observe_weather_flow",
    ),
    "click_counter_job": (click_counter.read_count, "lookup_click_total"),
}
TABLE_OUTPUT_JOBS = [
    "stream_latest_readings",
    "resume_station_averages",
    "upsert_count_table",
    "resume_click_counts",
    "stream_dedup_click_counts",
    "stream_hourly_user_clicks",
    "stream_click_sessions",
    "stream_request_delivery",
]


def crash_after_every_write(monkeypatch, run_job):
    """Retry the job until it succeeds, injecting a crash after each output commit. Return the crash count."""
    original_rename = Location.rename

    def rename_and_crash(source, target):
        if original_rename(source, target) and "/reports/" not in str(target):
            raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch:
        patch.setattr(Location, "rename", rename_and_crash)
        for crash_count in range(5):
            try:
                run_job()
                return crash_count
            except StreamingQueryException as error:
                assert "made-up crash" in str(error)
    pytest.fail("The job makes no progress between crashes")


def make_job_starter(spark, case, odd_dir, base_dir):
    """Return a function that starts the case's job, streaming each input table from ``base_dir / table``."""
    input_paths = [table_path(odd_dir, table) for table in case.earlier] + [
        str(base_dir / table) for table in case.inputs
    ]
    start_params = inspect.signature(case.start).parameters
    path_kwargs = {
        param: str(base_dir / param)
        for param in ("output", "quarantine", "checkpoint")
        if param in start_params
    }
    return lambda: case.start(spark, *input_paths, **path_kwargs, every=AVAILABLE_NOW)


@pytest.mark.parametrize("name", TABLE_OUTPUT_JOBS)
def test_late_record_cost_is_independent_of_history_size(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    case = CASES[name]
    value_templates = {
        "weather_lines": "S{},35,50",
        "click_log": "click",
        "count_updates": "7",
    }
    monkeypatch.setattr(
        SavedTable, "_changes", lambda *_: pytest.fail("The batch read a saved table")
    )

    def run_batch(key_ids, delay):
        """Process one batch and return the counts of state rows updated and output rows written."""
        for table in case.inputs:
            rows = [
                (n + 10_000 * delay, timestamp_at(delay, hours=n), f"user-{n}")
                for n in key_ids
            ]
            rows = (
                [
                    (*row, value_templates[table].format(n))
                    for row, n in zip(rows, key_ids)
                ]
                if table in value_templates
                else rows
            )
            add_parquet_file(tmp_path / table, rows, SCHEMAS[table])
        existing_files = set((tmp_path / "output").rglob("*.parquet"))
        job = make_job_starter(spark, case, odd_dir, tmp_path)()
        job.wait()
        new_files = set((tmp_path / "output").rglob("*.parquet")) - existing_files
        rows_written = sum(pq.read_metadata(file).num_rows for file in new_files)
        return (
            sum(
                operator.numRowsUpdated
                for operator in job.query.lastProgress.stateOperators
            ),
            rows_written,
        )

    run_batch(range(60), delay=0)
    baseline_cost = run_batch(range(0, 60, 10), delay=10)
    run_batch(range(60, 600), delay=0)
    assert (
        run_batch(range(0, 60, 10), delay=20) == baseline_cost
        and 0 < max(baseline_cost) <= 12
    )
