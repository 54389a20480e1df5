"""Tests that sessionization stays correct per user when users share bucketed state rows."""

import random
from datetime import timedelta

import pytest

from millrace.errors import StateUnreadable
from millrace.sources.saved_table import read_table
from millrace.streaming.click_sessions import start_click_sessions
from millrace.streaming.runner import AVAILABLE_NOW
from tests.support import add_parquet_file, assert_rows, timestamp_at


@pytest.fixture
def add_clicks(spark, tmp_path):
    """Process a batch of ``(user, timestamp)`` clicks and return the sessions and the number of updated state rows."""

    def run_batch(clicks, **options):
        add_parquet_file(
            tmp_path / "clicks",
            [(seq, ts, user, "click") for seq, (user, ts) in enumerate(clicks)],
        )
        paths = (tmp_path / name for name in ("clicks", "sessions", "checkpoint"))
        job = start_click_sessions(spark, *paths, AVAILABLE_NOW, **options)
        job.wait()
        num_state_updates = job.query.lastProgress.stateOperators[0].numRowsUpdated
        return (
            read_table(spark, tmp_path / "sessions").drop("last_date"),
            num_state_updates,
        )

    return run_batch


def brute_force_sessions(clicks):
    sessions = []
    for user, ts in sorted(clicks):
        if (
            sessions
            and sessions[-1][0] == user
            and ts - sessions[-1][2] <= timedelta(minutes=30)
        ):
            sessions[-1][2:] = ts, sessions[-1][3] + 1
        else:
            sessions.append([user, ts, ts, 1])
    return sessions


def test_stateful_function_handles_multiple_users_per_call(add_clicks):
    clicks = [(f"user-{i}", timestamp_at(i)) for i in range(40_000)]
    sessions_df, num_state_updates = add_clicks(clicks)
    assert num_state_updates < len(clicks) / 2
    assert_rows(sessions_df, brute_force_sessions(clicks))


def test_users_in_same_bucket_stay_isolated_when_restarts_request_different_bucket_counts(
    add_clicks,
):
    rng = random.Random(0)
    users = ["", " ", "ann", "Ann", "ann\0", "é", "é", "None"]
    all_clicks = []
    for num_buckets, active_users in (
        (2, users[:5]),
        (7, users[3:]),
        (1, users),
        (2, users[:1]),
    ):
        timestamps = [
            timestamp_at(
                minutes=10 * rng.randrange(-60, 60), microseconds=rng.randrange(2)
            )
            for _ in range(80)
        ]
        clicks = [(rng.choice(active_users), ts) for ts in timestamps]
        all_clicks += clicks
        sessions_df, num_state_updates = add_clicks(clicks, buckets=num_buckets)
        assert_rows(sessions_df, brute_force_sessions(all_clicks))
        assert num_state_updates <= min(2, len(active_users))


def test_rejects_existing_checkpoint_without_bucket_count(add_clicks, tmp_path):
    (tmp_path / "checkpoint/offsets").mkdir(parents=True)
    with pytest.raises(StateUnreadable, match="new checkpoint"):
        add_clicks([("ann", timestamp_at())])
