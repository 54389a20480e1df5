"""Tests for streaming job lifecycle, state queries and monitoring."""

import shutil
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from millrace.errors import NotReady, OutputConflict, SourceError, StateUnreadable
from millrace.sources.logs import FileLog
from millrace.sources.saved_table import read_table
from millrace.sources.tables import CLICK_REQUEST_SCHEMA
from millrace.streaming.applications import measure_lag, start_applications
from millrace.streaming.click_counter import (
    COUNT_UPDATE_SCHEMA,
    read_count,
    read_user_counts,
    start_click_counter,
)
from millrace.streaming.click_dashboard import read_dashboard, refresh_dashboard
from millrace.streaming.click_sessions import start_click_sessions
from millrace.streaming.heat_alerts import ALERT_SCHEMA, start_heat_alerts
from millrace.streaming.progress import read_reports
from millrace.streaming.runner import AVAILABLE_NOW, STATE_SETTINGS
from millrace.streaming.text_cleaner import read_text_flow, start_text_cleaner
from millrace.streaming.weather_analyzer import (
    read_station_state,
    read_weather_flow,
    start_weather_analyzer,
)
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_rows,
    timestamp_at,
    make_log_rows,
)


@pytest.fixture
def count_clicks(spark, tmp_path):
    def run(*users, checkpoint="checkpoint"):
        add_parquet_file(
            tmp_path / "clicks", make_log_rows((user, "click") for user in users)
        )
        start_click_counter(
            spark,
            tmp_path / "clicks",
            tmp_path / "updates",
            tmp_path / checkpoint,
            AVAILABLE_NOW,
        ).wait()
        return tmp_path / checkpoint

    return run


def wait_for_path(path):
    deadline = time.monotonic() + 60
    while not path.exists():
        assert time.monotonic() < deadline, f"{path} did not appear"
        time.sleep(0.1)


def test_only_changed_counts_are_published(spark, tmp_path, count_clicks):
    count_clicks("ann", "bob")
    count_clicks("ann", "ann")
    second_batch_df = (
        FileLog(spark, tmp_path / "updates")
        .read(COUNT_UPDATE_SCHEMA)
        .filter("batch_id = 1")
        .drop("batch_id")
    )
    assert_rows(second_batch_df, [("user", "ann", "3"), ("total", "totalClicks", "4")])


def test_reports_and_total_persist_across_restarts(spark, count_clicks):
    count_clicks("ann", "bob")
    count_clicks("ann")
    checkpoint = count_clicks()
    assert_rows(
        read_reports(spark, checkpoint).select("batch_id", "counts.received"),
        [(0, 2), (1, 1), (2, 0)],
    )
    assert_rows(read_count(spark, checkpoint), [("totalClicks", 3)])


def test_reading_total_requires_batch_totals_but_not_user_state(spark, count_clicks):
    checkpoint = count_clicks("ann", "bob")
    shutil.rmtree(checkpoint / "state/0")
    assert_rows(read_count(spark, checkpoint), [("totalClicks", 2)])
    shutil.rmtree(checkpoint / "totals")
    with pytest.raises(StateUnreadable, match="totals of batch 0"):
        read_count(spark, checkpoint)


def test_state_queries_work_without_input_and_leave_checkpoint_resumable(
    spark, tmp_path, count_clicks
):
    checkpoint = count_clicks("ann", "totalClicks", None)
    snapshot_df = read_user_counts(spark, checkpoint)
    assert_rows(read_count(spark, checkpoint), [("totalClicks", 3)])
    count_clicks("ann")
    shutil.rmtree(tmp_path / "clicks")
    shutil.rmtree(tmp_path / "updates")
    assert_rows(snapshot_df, [("ann", 1), ("totalClicks", 1)])
    assert_rows(read_user_counts(spark, checkpoint), [("ann", 2), ("totalClicks", 1)])
    assert_rows(read_count(spark, checkpoint, "totalClicks"), [("totalClicks", 1)])
    assert_rows(read_count(spark, checkpoint, "nobody"), [("nobody", 0)])


def test_read_count_distinguishes_not_ready_from_zero(spark, tmp_path, count_clicks):
    with pytest.raises(NotReady):
        read_count(spark, tmp_path / "checkpoint")
    checkpoint = count_clicks()
    assert_rows(read_count(spark, checkpoint), [("totalClicks", 0)])
    assert_rows(read_user_counts(spark, checkpoint), [])


def test_state_read_fails_on_job_mismatch_or_missing_state(spark, count_clicks):
    checkpoint = count_clicks("ann")
    with pytest.raises(StateUnreadable, match="another job"):
        read_station_state(spark, checkpoint)
    shutil.rmtree(checkpoint / "state")
    with pytest.raises(StateUnreadable):
        read_count(spark, checkpoint)


def test_rejects_new_checkpoint_for_existing_output(count_clicks):
    count_clicks("ann")
    with pytest.raises(OutputConflict):
        count_clicks("bob", checkpoint="another")


def test_job_does_not_leak_session_config_or_active_queries(spark, count_clicks):
    count_clicks("ann")
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)
    assert not spark.streams.active


def test_running_job_processes_new_input_and_stops_cleanly(spark, tmp_path):
    add_parquet_file(tmp_path / "clicks", make_log_rows([("ann", "click")]))
    with start_click_counter(
        spark, tmp_path / "clicks", tmp_path / "updates", tmp_path / "checkpoint"
    ) as job:
        wait_for_path(tmp_path / "checkpoint/reports/000000000000.json")
        add_parquet_file(tmp_path / "clicks", make_log_rows([("ann", "click")]))
        wait_for_path(tmp_path / "checkpoint/reports/000000000001.json")
        assert_rows(read_user_counts(spark, tmp_path / "checkpoint"), [("ann", 2)])
        assert_rows(read_count(spark, tmp_path / "checkpoint"), [("totalClicks", 2)])
        expected = [
            ("total", "", 0, 2),
            ("active_users", "", 0, 1),
            ("user", "ann", 1, 2),
        ]
        assert_rows(read_dashboard(spark, tmp_path / "checkpoint"), expected)
        assert job.query.isActive
    assert not job.query.isActive


def test_missing_source_stops_all_applications_at_startup(spark, tmp_path):
    add_parquet_file(tmp_path / "text-input", [])
    with pytest.raises(SourceError, match="weather-data"):
        start_applications(spark, str(tmp_path), tmp_path / "checkpoints")
    assert not spark.streams.active


def test_accepts_empty_source_folder_and_rejects_schema_mismatch(spark, tmp_path):
    def run():
        start_click_counter(
            spark,
            tmp_path / "source",
            tmp_path / "updates",
            tmp_path / "checkpoint",
            AVAILABLE_NOW,
        ).wait()

    (tmp_path / "source").mkdir()
    run()
    add_parquet_file(
        tmp_path / "source", [(1, timestamp_at(0), "ann")], CLICK_REQUEST_SCHEMA
    )
    with pytest.raises(
        SourceError, match="lacks the columns seq, record_key, record_value"
    ):
        run()


@pytest.mark.parametrize(
    ("kind", "template"), [("text", "%s"), ("json", '{"record_value": "%s"}')]
)
def test_reads_sensor_lines_from_text_and_json_files(spark, tmp_path, kind, template):
    lines = ["North,32.0,70", "South,35.0,50", "", "South,40.0,45", "North,28.0,60"]
    (tmp_path / "lines").write_text("\n".join(template % line for line in lines))
    source = FileLog(spark, tmp_path / "lines", {"format": kind})
    start_weather_analyzer(
        spark, source, tmp_path / "means", tmp_path / "checkpoint", AVAILABLE_NOW
    ).wait()
    state_df = read_station_state(spark, tmp_path / "checkpoint").select(
        "station", "temp_average", "humidity_average"
    )
    assert_rows(state_df, [("North", 89.6, 70.0), ("South", 99.5, 47.5)])


def test_flow_counts_accumulate_across_batches(spark, odd_dir, tmp_path):
    def make_rate_limited_source(table_name):
        return FileLog(
            spark, f"{odd_dir}/{table_name}.parquet", {"maxFilesPerTrigger": "1"}
        )

    text_checkpoint = tmp_path / "text"
    weather_checkpoint = tmp_path / "weather"
    start_text_cleaner(
        spark,
        make_rate_limited_source("text_input"),
        tmp_path / "clean",
        tmp_path / "dead",
        text_checkpoint,
        AVAILABLE_NOW,
    ).wait()
    start_weather_analyzer(
        spark,
        make_rate_limited_source("weather_lines"),
        tmp_path / "means",
        weather_checkpoint,
        AVAILABLE_NOW,
    ).wait()
    assert (
        read_reports(spark, text_checkpoint).count()
        == read_reports(spark, weather_checkpoint).count()
        == 2
    )
    assert_matches_sql(
        read_text_flow(spark, text_checkpoint), odd_dir, "observe_text_flow"
    )
    assert_matches_sql(
        read_weather_flow(spark, weather_checkpoint), odd_dir, "observe_weather_flow"
    )


def test_measure_lag_warns_about_lagging_application(spark, tmp_path, caplog):
    for topic in ("text-input", "weather-data", "clicks"):
        add_parquet_file(tmp_path / topic, make_log_rows([("ann", "S,35,50")] * 3))
    for job in start_applications(
        spark, str(tmp_path), tmp_path / "checkpoints", catch_up=True
    ):
        job.wait()
    add_parquet_file(
        tmp_path / "clicks",
        [(-seq, timestamp_at(0), "bob", "click") for seq in range(1, 8)],
    )
    lag_df = measure_lag(
        spark, str(tmp_path), tmp_path / "checkpoints", tolerance=timedelta(0)
    )
    assert_rows(
        lag_df.select(
            "application",
            "last_batch_records",
            "state_rows",
            "backlog_records",
            "is_behind",
        ),
        [
            ("text-cleaner", 3, 0, 0, False),
            ("weather-analyzer", 3, 1, 0, False),
            ("click-counter", 3, 2, 7, True),
        ],
    )
    assert "click-counter is behind by 7 records" in caplog.text


def test_measure_lag_counts_text_file_backlog_after_many_batches(spark, tmp_path):
    def get_topic_log(topic):
        return FileLog(
            spark,
            tmp_path / "two words" / topic,
            {"format": "text", "maxFilesPerTrigger": "1"},
        )

    for topic in ("text-input", "weather-data", "clicks"):
        get_topic_log(topic).create()
    for file_index in range(11):
        (tmp_path / f"two words/text-input/{file_index}.txt").write_text("hello")
    output_paths = (
        tmp_path / "clean",
        tmp_path / "dead",
        tmp_path / "checkpoints/text-cleaner",
    )
    start_text_cleaner(
        spark, get_topic_log("text-input"), *output_paths, AVAILABLE_NOW
    ).wait()
    for topic in ("text-input", "clicks"):
        (tmp_path / f"two words/{topic}/new.txt").write_text("one\ntwo")
    lag_df = measure_lag(spark, get_topic_log, tmp_path / "checkpoints").select(
        "application", "backlog_records"
    )
    assert_rows(
        lag_df, [("text-cleaner", 2), ("weather-analyzer", 0), ("click-counter", 2)]
    )


def test_heat_alerts_reject_out_of_order_batch_for_same_station(spark, tmp_path):
    def run(*readings):
        add_parquet_file(
            tmp_path / "lines",
            [
                (seq, timestamp_at(seconds), None, line)
                for seq, seconds, line in readings
            ],
        )
        start_heat_alerts(
            spark,
            tmp_path / "lines",
            tmp_path / "alerts",
            tmp_path / "checkpoint",
            AVAILABLE_NOW,
        ).wait()

    run((1, 10, "S,35,50"), (4, 5, "S,20,50"))
    run((2, 0, "Other,35,50"))
    with pytest.raises(
        StreamingQueryException, match="goes back in the readings of station 'S'"
    ):
        run((3, 20, "S,20,50"))
    assert_rows(
        FileLog(spark, tmp_path / "alerts").read(ALERT_SCHEMA).select("seq"),
        [(1,), (2,)],
    )


def test_dashboard_refresh_includes_new_requests(spark, tmp_path):
    def append_and_refresh(*requests):
        add_parquet_file(
            tmp_path / "requests",
            [
                (request_id, timestamp_at(request_id), user)
                for request_id, user in requests
            ],
            CLICK_REQUEST_SCHEMA,
        )
        return refresh_dashboard(spark, tmp_path / "requests", tmp_path / "home")

    assert_rows(
        append_and_refresh((1, " ")), [("total", "", 0, 0), ("active_users", "", 0, 0)]
    )
    append_and_refresh((2, " Bob "), (3, "totalClicks"))
    user_counts = [("alice", 1), ("anonymous", 1), ("Bob", 2), ("error", 1)]
    assert_rows(
        append_and_refresh(
            (2, " Bob "), (4, "Bob"), (5, None), (6, "error"), (7, "alice")
        ),
        [
            ("total", "", 0, 6),
            ("active_users", "", 0, 4),
            *(
                ("user", user, position, count)
                for position, (user, count) in enumerate(user_counts, 1)
            ),
        ],
    )


def test_late_click_merges_two_sessions_across_midnight(spark, tmp_path):
    sessions_path = tmp_path / "sessions"
    for minutes in ([-30, 30], [0]):
        add_parquet_file(
            tmp_path / "clicks",
            [
                (minute, timestamp_at(minutes=minute), "ann", "click")
                for minute in minutes
            ],
        )
        start_click_sessions(
            spark,
            tmp_path / "clicks",
            sessions_path,
            tmp_path / "checkpoint",
            AVAILABLE_NOW,
        ).wait()
    assert_rows(
        read_table(spark, sessions_path).drop("last_date"),
        [("ann", timestamp_at(minutes=-30), timestamp_at(minutes=30), 3)],
    )
