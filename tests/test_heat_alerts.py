"""Tests that alert state propagates across a skewed station's partitions without rescanning its readings."""

import random

import pytest

from millrace.sources.logs import FileLog
from millrace.streaming.heat_alerts import (
    ALERT_SCHEMA,
    detect_alerts,
    start_heat_alerts,
)
from millrace.streaming.runner import AVAILABLE_NOW
from tests.support import add_parquet_file, assert_rows, timestamp_at, make_df

HISTORY_SCHEMA = (
    "station string, seq bigint, ts timestamp, temperature double, is_new boolean"
)
TIMESTAMP_GENERATORS = {
    "jitter": lambda seq, rng: timestamp_at(seq // 3 + rng.randint(-2, 2)),
    "long ties": lambda seq, rng: timestamp_at(seq // 150),
    "one fast clock": lambda seq, rng: timestamp_at(2_000 if 500 <= seq < 505 else seq),
    "missing times": lambda seq, rng: (
        None if seq < 1_000 or rng.random() < 0.3 else timestamp_at(seq // 40)
    ),
}


def readings(generate_ts):
    """Generate readings in arrival order. The previously saved reading comes first, regardless of its ``seq``."""
    rng = random.Random(0)
    stations = ["Busy"] * 6 + [""] * 2 + [None, "Quiet"]
    new_rows = [
        (
            rng.choice(stations),
            seq,
            generate_ts(seq, rng),
            rng.choice([30.0, 35.0]),
            True,
        )
        for seq in range(3_000)
    ]
    return [
        ("Busy", 5_000, generate_ts(0, rng), 35.0, False),
        ("", None, generate_ts(0, rng), 35.0, True),
        *new_rows,
    ]


def brute_force_alerts(history):
    latest_ts, was_hot = {}, {}
    for station, seq, ts, temperature, is_new in history:
        if latest_ts.get(station) is None or (
            ts is not None and ts > latest_ts[station]
        ):
            is_hot = temperature > 30
            if is_new and is_hot != was_hot.get(station, False):
                yield seq, station, ts, temperature * 1.8 + 32, (
                    "raised" if is_hot else "cleared"
                )
            latest_ts[station], was_hot[station] = ts, is_hot


@pytest.mark.parametrize("clock", TIMESTAMP_GENERATORS)
def test_skewed_station_alerts_match_sequential_reference_with_nulls_and_duplicates(
    spark, clock
):
    history = [
        row
        for index, row in enumerate(readings(TIMESTAMP_GENERATORS[clock]))
        for _ in range(1 + (index % 7 == 0))
    ]
    shuffled = random.Random(1).sample(history, len(history))
    assert_rows(
        detect_alerts(make_df(spark, shuffled, HISTORY_SCHEMA)),
        brute_force_alerts(history),
    )


def test_detect_alerts_uses_one_scan_and_one_shuffle_with_skewed_station(
    spark, tmp_path, capsys
):
    add_parquet_file(tmp_path, readings(TIMESTAMP_GENERATORS["jitter"]), HISTORY_SCHEMA)
    detect_alerts(spark.read.parquet(str(tmp_path))).explain()
    plan = capsys.readouterr().out
    assert "_carried" in plan
    assert (plan.count("FileScan"), plan.count("- Exchange")) == (1, 1)


def test_micro_batch_avoids_count_action_and_handles_no_valid_readings(
    spark, tmp_path, monkeypatch
):
    def run_batch(*lines):
        add_parquet_file(
            tmp_path / "lines",
            [(seq, timestamp_at(seq), None, line) for seq, line in lines],
        )
        start_heat_alerts(
            spark,
            tmp_path / "lines",
            tmp_path / "alerts",
            tmp_path / "checkpoint",
            AVAILABLE_NOW,
        ).wait()
        return (
            FileLog(spark, tmp_path / "alerts")
            .read(ALERT_SCHEMA)
            .select("seq", "alert")
        )

    count_calls = []
    original_count = type(spark.range(0)).count
    monkeypatch.setattr(
        type(spark.range(0)),
        "count",
        lambda df: count_calls.append(df) or original_count(df),
    )
    assert_rows(run_batch((1, None), (2, "S,NaN,50")), [])
    assert_rows(
        run_batch((3, "S,35,50"), (4, "S,20,50")), [(3, "raised"), (4, "cleared")]
    )
    assert not count_calls
