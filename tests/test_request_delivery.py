"""Tests for matching requests to their next click across time buckets, including late and malformed records."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from millrace.functions.times import micros
from millrace.sources.saved_table import read_table
from millrace.sources.tables import CLICK_REQUEST_SCHEMA
from millrace.streaming.request_delivery import (
    DELIVERY_TIMEOUT,
    match_requests_to_clicks,
    start_request_delivery,
)
from millrace.streaming.runner import AVAILABLE_NOW
from tests.support import add_parquet_file, assert_rows, timestamp_at, make_df

VERDICT_COLUMNS = ["request_id", "delivered", "click_seq", "delay_us"]


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that processes one batch and returns the cumulative delivery results."""

    def run_batch(requests=(), clicks=()):
        add_parquet_file(tmp_path / "requests", requests, CLICK_REQUEST_SCHEMA)
        add_parquet_file(tmp_path / "clicks", clicks)
        paths = (
            str(tmp_path / name)
            for name in ("requests", "clicks", "verdicts", "checkpoint")
        )
        start_request_delivery(spark, *paths, AVAILABLE_NOW).wait()
        return read_table(spark, tmp_path / "verdicts").select(*VERDICT_COLUMNS)

    return run_batch


@pytest.mark.parametrize(
    "patience",
    [DELIVERY_TIMEOUT, timedelta(microseconds=1), timedelta(microseconds=7)],
    ids=str,
)
def test_delivery_results_match_brute_force_before_and_after_epoch(spark, patience):
    rng = random.Random(0)
    epoch = datetime.fromtimestamp(0, timezone.utc)
    microsecond = timedelta(microseconds=1)

    def make_event(event_id):
        return (
            event_id,
            epoch
            + rng.randint(-60, 60) * patience / 2
            + rng.randint(-1, 1) * microsecond,
            rng.choice("aaabc"),
        )

    def brute_force_match(request_id, request_ts, user):
        matches = [
            (ts, seq)
            for seq, ts, key, _ in clicks
            if key == user and request_ts <= ts <= request_ts + patience
        ]
        return (
            (request_id, True, min(matches)[1], micros(min(matches)[0] - request_ts))
            if matches
            else (request_id, False, None, None)
        )

    requests = list(map(make_event, range(1_000)))
    clicks = [(*make_event(seq), "click") for seq in range(200)]
    result_df = match_requests_to_clicks(
        make_df(spark, requests, CLICK_REQUEST_SCHEMA), make_df(spark, clicks), patience
    )
    assert_rows(
        result_df.select(*VERDICT_COLUMNS),
        [brute_force_match(*request) for request in requests],
    )


def test_late_requests_and_clicks_update_results_across_bucket_boundary(deliver):
    def make_click(seq, seconds):
        return seq, timestamp_at(seconds), "ann", "click"

    assert_rows(
        deliver([(1, timestamp_at(5), "ann")], [make_click(10, 7.5)]),
        [(1, False, None, None)],
    )
    assert_rows(deliver([], [make_click(12, 6.5)]), [(1, True, 12, 1_500_000)])
    assert_rows(
        deliver([], [make_click(11, 6.5), make_click(13, 7)]),
        [(1, True, 11, 1_500_000)],
    )
    result_df = deliver(
        [(1, timestamp_at(5), "ann"), (2, timestamp_at(5.75), "ann")],
        [make_click(14, 5.5)],
    )
    assert_rows(result_df, [(1, True, 14, 500_000), (2, True, 11, 750_000)])


def test_handles_nulls_blank_users_and_duplicates(deliver):
    requests = [
        (1, timestamp_at(5), None),
        (2, timestamp_at(5), " "),
        (2, timestamp_at(5), " "),
        (3, timestamp_at(5), "ann"),
        (4, None, "ann"),
        (None, timestamp_at(5), "bob"),
    ]
    clicks = [
        (1, timestamp_at(5), None, "click"),
        (2, timestamp_at(6), "anonymous", "click"),
        (3, timestamp_at(6), "", ""),
        (3, timestamp_at(6), "", ""),
        (4, timestamp_at(6), "ann", None),
        (5, None, "ann", "click"),
    ]
    assert_rows(
        deliver(requests, clicks),
        [
            (1, True, 2, 1_000_000),
            (2, True, 3, 1_000_000),
            (3, False, None, None),
            (4, False, None, None),
        ],
    )
