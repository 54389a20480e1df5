"""Tests for Kafka topics, with the connector's read and write calls stubbed using Parquet directories."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from millrace.errors import SourceError
from millrace.sources.broker import BrokerTopic
from millrace.sources.logs import open_log
from millrace.streaming.applications import measure_lag, start_applications
from millrace.streaming.click_ingest import start_click_ingest
from millrace.streaming.progress import to_report
from millrace.streaming.runner import AVAILABLE_NOW
from millrace.streaming.station_views import read_latest_readings, start_latest_readings
from tests.support import add_parquet_file, assert_rows, timestamp_at

# Placeholder address; the tests never connect to it.
BROKER = "kafka://broker.invalid:9092"
KAFKA_RECORD_SCHEMA = (
    "partition bigint, offset bigint, timestamp timestamp, key binary, value binary"
)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    def fake_subscribe(topic):
        return spark.readStream.schema(KAFKA_RECORD_SCHEMA).parquet(
            str(tmp_path / topic.read_options["subscribe"])
        )

    def fake_send(topic, messages_df):
        messages_df.write.parquet(
            str(tmp_path / topic.write_options["topic"]), mode="append"
        )

    monkeypatch.setattr(BrokerTopic, "_subscribe", fake_subscribe)
    monkeypatch.setattr(BrokerTopic, "_send", fake_send)
    return lambda topic, key, value, partition=0: add_parquet_file(
        tmp_path / topic,
        [(partition, 5, timestamp_at(0), key, value)],
        KAFKA_RECORD_SCHEMA,
    )


def read_published(spark, topic_dir):
    return spark.read.parquet(str(topic_dir)).select("key", "value")


def test_open_log_parses_bootstrap_servers_and_topic(spark):
    options = open_log(
        spark, "kafka://a:1,b:2/clicks", {"maxOffsetsPerTrigger": "5"}
    ).read_options
    assert options["kafka.bootstrap.servers"] == "a:1,b:2"
    assert (options["subscribe"], options["startingOffsets"]) == ("clicks", "earliest")
    assert options["maxOffsetsPerTrigger"] == "5"
    with pytest.raises(SourceError):
        open_log(spark, BROKER)


def test_applications_read_and_write_utf8_and_resume_from_checkpoint(
    spark, tmp_path, deliver
):
    # The invalid UTF-8 key is synthetic test data.
    for text, line in ((" é ".encode(), b"S,35,50"), (None, b"S,40,45")):
        deliver("text-input", None, text)
        deliver("weather-data", b"gateway", line)
        deliver("clicks", b"a\xff", b"click")
        for job in start_applications(
            spark, BROKER, tmp_path / "checkpoints", catch_up=True
        ):
            job.wait()
    assert_rows(read_published(spark, tmp_path / "text-clean"), [(None, "É".encode())])
    assert_rows(
        read_published(spark, tmp_path / "text-dead-letter"),
        [(None, "Message rejeté".encode())],
    )
    template = b"S : Temperature moyenne = %.1f F , Humidite moyenne = %.1f %%"
    assert_rows(
        read_published(spark, tmp_path / "station-averages"),
        [(b"S", template % (95, 50)), (b"S", template % (99.5, 47.5))],
    )
    assert_rows(
        read_published(spark, tmp_path / "click-counts"),
        [
            (key, count)
            for key in ("a\ufffd".encode(), b"totalClicks")
            for count in (b"1", b"2")
        ],
    )


def test_same_offset_in_different_partitions_gets_distinct_seq(
    spark, tmp_path, deliver
):
    for partition in (1, 2, 0):
        deliver("weather-data", None, b"S,%d,50" % (10 * partition), partition)
    start_latest_readings(
        spark,
        f"{BROKER}/weather-data",
        tmp_path / "latest",
        tmp_path / "state",
        AVAILABLE_NOW,
    ).wait()
    assert "partition" in open_log(spark, f"{BROKER}/weather-data").stream().columns
    assert_rows(
        read_latest_readings(spark, tmp_path / "latest").select("seq", "temperature"),
        [((2 << 48) + 5, 68.0)],
    )


def test_backlog_is_unknown_when_report_is_stale(spark, tmp_path, caplog):
    now = datetime.now(timezone.utc)
    for name, started_at in (
        ("text-cleaner", now),
        ("weather-analyzer", now - timedelta(hours=1)),
    ):
        report = {
            "batch_id": 0,
            "started_at": started_at.isoformat(),
            "duration_ms": 10,
            "broker_backlog": 0,
        }
        (tmp_path / name / "reports").mkdir(parents=True)
        (tmp_path / name / "reports/0.json").write_text(json.dumps(report))
    lag_df = measure_lag(spark, BROKER, tmp_path, timedelta(minutes=5))
    assert_rows(
        lag_df.select("application", "backlog_records", "is_behind"),
        [
            ("text-cleaner", 0, False),
            ("weather-analyzer", None, True),
            ("click-counter", None, True),
        ],
    )
    assert "weather-analyzer is behind by an unknown number" in caplog.text


def test_click_ingest_parses_and_deduplicates_json_requests(spark, tmp_path, deliver):
    for _ in range(2):
        deliver(
            "requests",
            None,
            b'{"request_id": 1, "ts": "2025-06-02T00:00:00Z", "user_id": " ann "}',
        )
    start_click_ingest(
        spark,
        f"{BROKER}/requests",
        f"{BROKER}/clicks",
        tmp_path / "checkpoint",
        AVAILABLE_NOW,
    ).wait()
    assert_rows(read_published(spark, tmp_path / "clicks"), [(b"ann", b"click")])


def test_report_computes_backlog_from_offsets():
    source = {
        "endOffset": {"clicks": {"0": 10}},
        "latestOffset": {"clicks": {"0": 25, "1": 4}},
    }
    progress = {
        "batchId": 3,
        "timestamp": "",
        "durationMs": {"triggerExecution": 1},
        "stateOperators": [],
    }
    assert to_report({**progress, "sources": [source]})["broker_backlog"] == 19
