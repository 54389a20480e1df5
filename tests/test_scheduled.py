"""Test published updates and dashboard results at each scheduled commit against a plain Python reference."""

from millrace.streaming.scheduled import live_click_dashboard, published_update_trace
from tests import brute_force
from tests.odd_tables import odd_tables
from tests.support import assert_rows, collect_rows


def commits(table, column_index):
    """Yield each commit's number, its batch of records, and the cumulative records."""
    pending, committed = odd_tables()[table], []
    for commit_no, commit_point in enumerate(
        [*sorted(odd_tables()["commit_points"]), (None, 2**63, 2**63)], 1
    ):
        max_seq = commit_point[column_index]
        batch = [
            record for record in pending if max_seq is not None and record[0] <= max_seq
        ]
        pending, committed = pending[len(batch) :], committed + batch
        yield commit_no, batch, committed


def test_each_commit_publishes_cumulative_values_for_changed_keys(spark, odd_dir):
    expected = []
    for commit_no, batch, committed in commits("weather_lines", 1):
        averages = brute_force.published_averages([record[3] for record in committed])
        changed = brute_force.published_averages([record[3] for record in batch])
        expected += [
            (commit_no, "station-averages", "station", station, averages[station])
            for station in changed
        ]
    for commit_no, batch, committed in commits("click_log", 2):
        counts = brute_force.click_counts([record[2:] for record in committed])
        changed = brute_force.click_counts([record[2:] for record in batch])
        expected += [
            (commit_no, "click-counts", *key, str(counts[key])) for key in changed
        ]
    assert_rows(published_update_trace(spark, odd_dir), expected)


def test_each_commit_produces_dashboard_snapshot(spark, odd_dir):
    expected, positions = [], []
    for commit_no, _, committed in commits("click_log", 2):
        counts = brute_force.click_counts([record[2:] for record in committed])
        user_rows = [
            (commit_no, "user", user, clicks)
            for (_, user), clicks in counts.items()
            if user != "totalClicks"
        ]
        summary_rows = [
            (commit_no, "total", "", counts["total", "totalClicks"]),
            (commit_no, "active_users", "", len(user_rows)),
        ]
        expected += (
            user_rows + summary_rows
            if committed
            else [(commit_no, "not_ready", "", None)]
        )
        positions += [(commit_no, position + 1) for position in range(len(user_rows))]
    snapshots = live_click_dashboard(spark, odd_dir).toArrow()
    assert_rows(snapshots.drop_columns("list_position"), expected)
    assert (
        sorted(
            row
            for row in collect_rows(snapshots.select(["commit_no", "list_position"]))
            if row[1]
        )
        == positions
    )
