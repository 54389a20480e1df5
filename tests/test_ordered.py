"""Test skew-resistant running aggregates, trailing sums and connected components against brute force."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millrace.operators.components import connected_components
from millrace.operators.ordered import (
    KeyOrder,
    RunningLast,
    RunningMax,
    RunningSum,
    scan,
)
from millrace.operators.trailing import compute_trailing_sums
from tests.support import assert_rows, timestamp_at, make_df, collect_rows

REFERENCE_AGGREGATES = {
    RunningSum: sum,
    RunningMax: lambda values: max(values, default=None),
    RunningLast: lambda values: values[-1] if values else None,
}


@pytest.mark.parametrize("size", [0, 5, 900])
@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "overall"])
def test_scans_match_brute_force(spark, keys, size):
    rng = random.Random(size)
    positions = sorted(rng.randrange(-(2**63), 2**63) for _ in range(size))
    # Use sparse values so that some slices contain only nulls.
    values = [rng.choice([None] * 20 + [rng.randint(-9, 9)]) for _ in positions]
    rows = [
        (rng.choice(["busy", None, f"k{rng.randrange(40)}"]), *pair)
        for pair in zip(positions, values)
    ]
    variants = list(product(REFERENCE_AGGREGATES, (False, True), (False, True)))

    def brute_force_scan(row, aggregate_cls, exclusive, reverse):
        partition = [other for other in rows if not keys or other[0] == row[0]][
            :: -1 if reverse else 1
        ]
        window_frame = partition[: partition.index(row) + (not exclusive)]
        return REFERENCE_AGGREGATES[aggregate_cls](
            [value for _, _, value in window_frame if value is not None]
        )

    aggregates = {
        f"c{n}": aggregate_cls(col("value"), *options)
        for n, (aggregate_cls, *options) in enumerate(variants)
    }
    unordered_df = make_df(
        spark, rng.sample(rows, size), "key string, position bigint, value bigint"
    )
    expected = [
        (*row, *(brute_force_scan(row, *variant) for variant in variants))
        for row in rows
    ]
    assert_rows(scan(unordered_df, keys, ["position"], **aggregates), expected)


@pytest.mark.parametrize("size", [0, 5, 900])
def test_global_and_per_key_row_numbers_match_brute_force(spark, size):
    rng = random.Random(size)
    key_counts = Counter()
    expected = []
    for row_number, position in enumerate(
        sorted(rng.sample(range(-(10**6), 10**6), size)), 1
    ):
        key = rng.choice(["busy", "", None, f"k{rng.randrange(40)}"])
        key_counts[key] += 1
        expected.append((key, position, row_number, key_counts[key]))
    df = make_df(
        spark,
        [row[:2] for row in rng.sample(expected, size)],
        "key string, position bigint",
    )
    assert_rows(
        KeyOrder.number(df, ["position"], overall=[], within_key=["key"]), expected
    )


@pytest.mark.parametrize(
    "position", ["id", "id * id * id", "if(id < 100, id * 1000000000000, -id)"]
)
def test_hot_key_is_split_across_window_partitions(spark, position):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", f"{position} AS position"
    )
    scanned_df = KeyOrder(df, ["key"], ["position"]).scan(df, rank=RunningSum(lit(1)))
    window_sizes_df = scanned_df.groupBy(
        *scanned_df.drop("position", "rank").columns
    ).count()
    assert window_sizes_df.agg(F.max("count")).first()[0] < 90_000 / 10
    assert scanned_df.agg(F.max("rank")).first()[0] == 30_000


@pytest.mark.parametrize("micros", [123_000, 123_456])
def test_burst_with_identical_timestamps_is_split_across_window_partitions(
    spark, micros
):
    df = spark.range(100_000).selectExpr(
        "'guest' AS key", f"timestamp_micros({micros}) AS ts", "id AS seq"
    )
    scanned_df = KeyOrder(df, ["key"], ["ts", "seq"]).scan(df, rank=RunningSum(lit(1)))
    window_sizes_df = scanned_df.groupBy(
        *scanned_df.drop("seq", "rank").columns
    ).count()
    assert window_sizes_df.agg(F.max("count")).first()[0] < 100_000 / 10
    assert scanned_df.filter("rank != seq + 1").isEmpty()


def test_trailing_sums_match_brute_force(spark):
    rng = random.Random(0)
    events = [
        (rng.choice("aaab"), timestamp_at(rng.randrange(-150, 150)), rng.randint(1, 9))
        for _ in range(900)
    ]
    lookback = timedelta(seconds=100)
    result_df = compute_trailing_sums(
        make_df(spark, events, "key string, ts timestamp, n bigint"),
        ["key"],
        lookback,
        total=F.sum("n"),
    )
    expected = {
        (key, ts, sum(n for k, t, n in events if k == key and ts - lookback < t <= ts))
        for key, ts, _ in events
    }
    assert_rows(result_df, expected)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1200)]
    edges = [*chain, *star, (-1, -2), (-2, -3), (-3, -1), (-2, -1), (5000, 5000)]
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(make_df(spark, edges, "a bigint, b bigint"))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {-1, -2, -3},
        set(range(1000, 1200)),
        set(range(301)),
    ]
