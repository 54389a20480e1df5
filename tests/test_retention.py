"""Tests for user erasure and record expiry, including reruns, crash recovery and late records."""

from datetime import timedelta

import pytest

from millrace.plans.logs import retention
from millrace.sources.storage import Location
from millrace.sources.tables import load
from millrace.sql import load_statement
from tests.odd_tables import FIRST_DAY
from tests.support import assert_rows, make_df, collect_rows, run_sql


def crash_at_second_commit(monkeypatch, run_job):
    original_rename, commits = Location.rename, []

    def rename_or_crash(source, target):
        commits.append(target)
        if len(commits) == 2:
            raise RuntimeError("made-up crash")
        return original_rename(source, target)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(Location, "rename", rename_or_crash)
        run_job()


def test_user_erasure_is_resumable_and_preserves_other_rows(
    spark, odd_dir, tmp_path, monkeypatch
):
    tables = {name: load(spark, odd_dir, name) for name in retention.PERSONAL_DATA_LOGS}
    for name, rows in tables.items():
        retention.append_to_log_table(rows, tmp_path, name)
    users_df = make_df(
        spark, [("guest",), ("guest",), (None,), ("nobody",)], "user_name string"
    )
    crash_at_second_commit(
        monkeypatch, lambda: retention.erase_users(users_df, tmp_path)
    )
    resumed_report, rerun_report = (
        retention.erase_users(users_df, tmp_path) for _ in range(2)
    )

    retained_rows = {
        "click_log": collect_rows(
            tables["click_log"].filter("NOT record_key <=> 'guest'")
        ),
        "click_requests": collect_rows(
            tables["click_requests"].filter("NOT btrim(user_id, ' \t') <=> 'guest'")
        ),
        "count_lookups": collect_rows(
            tables["count_lookups"].filter("NOT user_id <=> 'guest'")
        ),
    }
    for name, rows in retained_rows.items():
        files = retention.open_log_table(spark, tmp_path, name).read().inputFiles()
        assert_rows(spark.read.parquet(*files), rows)
    removed_counts = {
        name: tables[name].count() - len(rows) for name, rows in retained_rows.items()
    } | {"click_log": 0}
    assert_rows(
        resumed_report,
        [
            (name, removed_counts[name], len(rows))
            for name, rows in retained_rows.items()
        ],
    )
    assert_rows(
        rerun_report, [(name, 0, len(rows)) for name, rows in retained_rows.items()]
    )


def test_incremental_expiry_counts_records_exactly_once_despite_late_data_and_crash(
    spark, odd_dir, tmp_path, monkeypatch
):
    def append_records(condition):
        for name in ("weather_lines", "click_log"):
            retention.append_to_log_table(
                load(spark, odd_dir, name).filter(condition), tmp_path, name
            )

    def expire():
        retention.expire_records(spark, tmp_path, tmp_path / "base", cutoff)

    append_records("seq % 2 = 0")
    cutoff = FIRST_DAY + timedelta(hours=30)
    expire()
    append_records("seq % 2 != 0")
    cutoff = FIRST_DAY + timedelta(days=3, hours=8)
    crash_at_second_commit(monkeypatch, expire)
    expire()
    expire()
    expected = run_sql(
        odd_dir,
        load_statement("expire_input_logs").replace(
            "2025-06-23 00:00:00+00", cutoff.isoformat()
        ),
    )
    assert_rows(
        retention.rebuild_published_values(spark, tmp_path), collect_rows(expected)
    )
    retained_rows = [
        row
        for row in collect_rows(load(spark, odd_dir, "click_log"))
        if row[1] >= cutoff
    ]
    assert_rows(
        retention.open_log_table(spark, tmp_path, "click_log")
        .read()
        .drop("event_date"),
        retained_rows,
    )
