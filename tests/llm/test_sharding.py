import pytest
from pyspark.sql.functions import collect_list

from millrace.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.llm.support import (
    assert_colliding_columns_preserved,
    assert_no_python_udfs,
    documents,
    with_colliding_columns,
)
from tests.support import collect_rows

NUM_KEYS = 20_000


def count_shard_moves(spark, old_shards, new_shards) -> dict[tuple[int, int], int]:
    counts = (
        spark.range(NUM_KEYS)
        .groupBy(
            shard_for_key("id", old_shards).alias("old"),
            shard_for_key("id", new_shards).alias("new"),
        )
        .count()
    )
    return {(old, new): count for old, new, count in counts.collect() if old != new}


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = dict(
        spark.range(NUM_KEYS)
        .groupBy(shard_for_key("id", {0: 1, 5: 2, 9: 5}))
        .count()
        .collect()
    )
    assert counts == pytest.approx(
        {0: NUM_KEYS / 8, 5: NUM_KEYS / 4, 9: NUM_KEYS * 5 / 8}, rel=0.06
    )


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    moves = count_shard_moves(spark, 9, 10)
    assert {new for _, new in moves} == {9} and sum(moves.values()) == pytest.approx(
        NUM_KEYS / 10, rel=0.08
    )


def test_rebalancing_only_involves_removed_or_reweighted_shard(spark):
    assert set(count_shard_moves(spark, 3, {0: 1, 2: 1})) == {(1, 0), (1, 2)}
    assert set(count_shard_moves(spark, 3, {0: 1, 1: 2, 2: 1})) == {(0, 1), (2, 1)}


def test_slots_are_contiguous_and_deterministic_with_null_and_duplicate_keys(
    spark, capsys, tmp_path
):
    rows = [(key, None) for key in range(400)] + [(None, str(i)) for i in range(200)]
    rows += [(7, ""), (7, ""), (8, "x" * 1_000_000)]
    first_df, second_df = (
        assign_shards(
            with_colliding_columns(documents(spark, rows, partitions)),
            "doc_id",
            4,
            tie_breakers=["text"],
        )
        for partitions in (1, 5)
    )
    assert_no_python_udfs(first_df, capsys)
    assert_colliding_columns_preserved(first_df.toArrow())
    assert collect_rows(first_df) == collect_rows(second_df)
    assert first_df.filter("doc_id IS NULL").select("shard").distinct().count() == 1

    write_shards(first_df, str(tmp_path / "shards"))
    shards = (
        spark.read.parquet(str(tmp_path / "shards"))
        .groupBy("shard")
        .agg(collect_list("slot"))
        .collect()
    )
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in shards)
    assert sum(len(slots) for _, slots in shards) == len(rows)


@pytest.mark.parametrize("shards", [0, {}, {0: 1, 1: 0}, {0: float("nan")}])
def test_rejects_invalid_shard_config(spark, shards):
    with pytest.raises(ValueError, match="shard"):
        shard_for_key("id", shards)
