"""Tests for click counting rules, the dashboard user list and sketch-based estimates."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from millrace.operators import clicks
from millrace.plans.clicks.counts import list_users, summarize
from millrace.plans.clicks.estimates import (
    estimate_active_users,
    find_heavy_users,
    save_daily_summaries,
)
from millrace.sources.saved_table import read_table
from tests.support import (
    assert_rows,
    timestamp_at,
    make_df,
    make_log_rows,
    collect_rows,
)


def count_clicks_for_users(spark, users):
    return clicks.count(
        make_df(spark, make_log_rows((user, "click") for user in users))
    )


def test_null_keys_count_toward_total_and_null_values_are_ignored(spark):
    records = make_log_rows(
        [
            ("ann", "click"),
            ("ann", ""),
            ("ann", None),
            (None, "click"),
            ("totalClicks", "click"),
        ]
    )
    counts_df = clicks.count(make_df(spark, records))
    expected = [
        ("user", "ann", "2"),
        ("user", "totalClicks", "1"),
        ("total", "totalClicks", "4"),
    ]
    assert_rows(clicks.to_records(counts_df), expected)
    assert_rows(summarize(counts_df), [(4, 1)])


def test_users_are_sorted_by_collation_then_code_point(spark):
    names = [
        "",
        "_x",
        "10",
        "9",
        "alice",
        "Alice",
        "álice",
        "bob",
        "Bob",
        "e\u0301",
        "é",
        "user-10",
        "user-2",
        "userA",
    ]
    users_df = list_users(
        count_clicks_for_users(spark, [*reversed(names), "totalClicks"])
    )
    assert_rows(users_df.select("list_position", "user_name"), enumerate(names, 1))


def test_long_user_list_preserves_collation_order_across_partitions(spark):
    names = [
        f"{letter}{n:03d}"
        for letters in ("aAá", "bB", "eEé", "zZ")
        for n in range(80)
        for letter in letters
    ]
    assert_rows(
        list_users(count_clicks_for_users(spark, names)).select(
            "list_position", "user_name"
        ),
        enumerate(names, 1),
    )


def test_estimates_active_users_from_incremental_summaries(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (
            n,
            timestamp_at(days=rng.randrange(10)),
            f"user-{rng.randrange(40_000)}",
            "click",
        )
        for n in range(80_000)
    ]
    rows.append((-1, timestamp_at(days=20), "", "click"))
    reserved_key_rows = [(0, timestamp_at(0), "totalClicks", "click")]
    for batch_id, batch_rows in [
        (0, rows[::2]),
        (1, rows[1::2]),
        (1, rows[1::2]),
        (2, reserved_key_rows),
    ]:
        save_daily_summaries(make_df(spark, batch_rows), tmp_path, batch_id)

    users_by_period = defaultdict(list)
    for _, ts, user, _ in rows:
        for period in [
            ("day", str(ts.date())),
            ("week", str(ts.date() - timedelta(ts.weekday()))),
            ("all", "all"),
        ]:
            users_by_period[period].append(user)
    estimates = collect_rows(estimate_active_users(read_table(spark, tmp_path)))
    assert len(estimates) == len(users_by_period)
    for grain, period_label, click_count, estimated_users in estimates:
        assert click_count == len(users_by_period[grain, period_label])
        assert estimated_users == pytest.approx(
            len(set(users_by_period[grain, period_label])), rel=0.03
        )


def test_finds_heavy_hitters_when_user_count_exceeds_sketch_capacity(spark):
    top_user_counts = {"guest": 60_000, "": 500, "on the line": 200, "below half": 99}
    users = [user for user, count in top_user_counts.items() for _ in range(count)]
    users += [f"user-{n}" for n in range(200_000 - len(users))]
    random.Random(0).shuffle(users)
    heavy_hitters = collect_rows(
        find_heavy_users(
            make_df(
                spark, make_log_rows((user, "click") for user in [*users, None])
            ).repartition(3)
        )
    )
    assert {user for user, _, _ in heavy_hitters} == {"guest", "", "on the line"}
    assert all(
        abs(count - Counter(users)[user]) <= 100 and total == 200_000
        for user, count, total in heavy_hitters
    )
