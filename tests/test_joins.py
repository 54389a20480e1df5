"""Tests for joins where the lookup table is too large to broadcast."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from millrace.catalog import all_queries
from millrace.operators import joins
from millrace.sources.scratch import materialize
from tests.support import assert_matches_sql, assert_rows, collect_rows


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(3_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = materialize(
        spark.range(0, 3_000, 2).selectExpr("id AS key", "-id AS figure")
    )
    assert_rows(
        joins.lookup_join(df, lookup_df, ["key"], how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_salting_spreads_hot_key_across_partitions(spark):
    df = spark.range(20_000).selectExpr("0 AS key", "id")
    joined_df = joins.lookup_join(df, materialize(df.select("key").distinct()), ["key"])
    assert joined_df.select(spark_partition_id()).distinct().count() > 2


def test_rejects_lookup_table_of_unknown_size(spark):
    with pytest.raises(ValueError, match="materialized"):
        joins.lookup_join(spark.range(1), spark.range(1), ["id"])


@pytest.mark.parametrize(
    "name",
    [
        "click_bursts",
        "lookup_counts",
        "repair_station_averages",
        "spam_sender_rings",
        "station_moving_averages",
        "station_outages",
    ],
)
def test_queries_match_sql_with_broadcast_disabled(spark, odd_dir, name):
    assert_matches_sql(all_queries()[name](spark, odd_dir), odd_dir, name)


def test_salting_spreads_identical_rows_and_preserves_arbitrary_columns(spark):
    extra_columns = [
        "map('k', 1) AS tags",
        "struct(array(map('k', 1))) AS nested",
        "parse_json('1') AS any",
        "1 AS `a.b`",
    ]
    df = spark.range(6400, numPartitions=64).selectExpr("7L AS key", *extra_columns)
    lookup_df = materialize(spark.range(9).selectExpr("id AS key", "-id AS figure"))
    joined_df = joins.lookup_join(df, lookup_df, ["key"])
    assert joined_df.columns == [*df.columns, "figure"]
    partition_counts_df = (
        joined_df.filter("figure = -7 AND tags.k = 1")
        .groupBy(spark_partition_id())
        .count()
    )
    total_rows, max_partition_rows = partition_counts_df.select(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 6400 and max_partition_rows < total_rows / 3
