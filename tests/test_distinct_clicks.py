"""Tests that clustering distinct clicks improves shuffle compression without changing the counts."""

import random

import pytest

from millrace.sources.saved_table import read_table
from millrace.streaming import click_views
from millrace.streaming.combine import combine_in_tasks
from millrace.streaming.runner import AVAILABLE_NOW
from tests.support import add_parquet_file, assert_rows, timestamp_at, collect_rows


@pytest.fixture
def catch_up(spark, tmp_path):
    """Run the job on all available clicks and return the counts and the shuffle bytes written by the last batch."""

    def sum_shuffle_bytes(plan_node):
        metric = plan_node.metrics().get("shuffleBytesWritten")
        children = plan_node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(index)) for index in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    def run_job(name="job"):
        source = tmp_path / "clicks"
        output = tmp_path / name / "counts"
        checkpoint = tmp_path / name / "checkpoint"
        job = click_views.start_distinct_clicks(
            spark, source, output, checkpoint, AVAILABLE_NOW
        )
        job.wait()
        return read_table(spark, output), sum_shuffle_bytes(
            job.query._jsq.streamingQuery().lastExecution().executedPlan()
        )

    return run_job


def test_clustering_shuffles_fewer_bytes_than_arrival_order(
    tmp_path, monkeypatch, catch_up
):
    rng = random.Random(0)
    users = [rng.randbytes(rng.randint(3, 9)).hex() for _ in range(2_000)]
    add_parquet_file(
        tmp_path / "clicks",
        [(seq, timestamp_at(seq), rng.choice(users), "click") for seq in range(50_000)],
    )
    clustered_counts_df, clustered_bytes = catch_up()
    monkeypatch.setattr(
        click_views,
        "combine_in_tasks",
        lambda df, keys, **_: combine_in_tasks(df, keys),
    )
    unclustered_counts_df, unclustered_bytes = catch_up("plain")
    assert_rows(clustered_counts_df, collect_rows(unclustered_counts_df))
    assert clustered_bytes < 0.8 * unclustered_bytes


def test_handles_nulls_similar_names_and_duplicates_across_restarts(tmp_path, catch_up):
    users = ["", " ", "ann", "Ann", "ann ", "\u00e9", "e\u0301", "x" * 5_000]
    clicks = [(timestamp_at(), user, "click") for user in users]
    edge_cases = [
        (timestamp_at(), None, "click"),
        (timestamp_at(), "bob", None),
        (timestamp_at(), "bob", ""),
        (None, "bob", ""),
        (None, "bob", ""),
    ]
    for batch in (edge_cases[:2], clicks + edge_cases, clicks * 2 + edge_cases):
        add_parquet_file(tmp_path / "clicks", [(1, *record) for record in batch])
        counts_df, _ = catch_up()
    assert_rows(counts_df, [("bob", 2, 4), *((user, 1, 2) for user in users)])
