"""Tests for input tables, file logs, saved tables and the sharded log."""

import random
import shutil
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from millrace.errors import NotReady, OutputConflict, SourceError
from millrace.plans.logs.sharding import write_records
from millrace.sources import saved_table
from millrace.sources.logs import FileLog
from millrace.sources.saved_table import KeyedTable, SavedTable, read_table
from millrace.sources.scratch import Scratch, create_scratch_folder
from millrace.sources.sharded_log import ShardedLog
from millrace.sources.tables import RECORD_SCHEMA, read_parquet
from tests.odd_tables import odd_tables
from tests.support import (
    add_parquet_file,
    assert_rows,
    make_df,
    collect_rows,
    make_log_from_values,
)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, "key string, day bigint, n bigint")


def with_injected_failure(df):
    return df.withColumn("n", raise_error("made-up failure").cast("bigint"))


def test_read_parquet_reports_missing_source_or_columns(spark, tmp_path):
    with pytest.raises(SourceError, match="does not exist"):
        read_parquet(spark, tmp_path / "absent", RECORD_SCHEMA)
    add_parquet_file(tmp_path, [(1, "k")], "seq bigint, record_key string")
    with pytest.raises(SourceError, match="lacks the columns ts, record_value"):
        read_parquet(spark, tmp_path, RECORD_SCHEMA)


def test_scratch_folder_uses_checkpoint_dir_with_warehouse_fallback(
    spark, tmp_path, monkeypatch
):
    assert create_scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    monkeypatch.setattr(
        spark.conf, "get", {"spark.sql.warehouse.dir": str(tmp_path)}.get
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert create_scratch_folder(spark, "test").startswith(str(tmp_path))


def test_scratch_tables_are_deleted_on_release_or_context_exit(spark, rows):
    def list_scratch_folders():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())

    initial_folders = list_scratch_folders()
    with pytest.raises(PySparkException, match="made-up failure"), Scratch() as scratch:
        first_df, second_df = (scratch.materialize(rows(("a", 1, n))) for n in (1, 2))
        scratch.release(first_df)
        assert (
            len(list_scratch_folders() - initial_folders) == 1
            and second_df.first().n == 2
        )
        scratch.materialize(with_injected_failure(second_df))
    assert list_scratch_folders() == initial_folders


def test_file_log_append_is_atomic_and_idempotent(spark, tmp_path, rows):
    log = FileLog(spark, tmp_path)
    log.append(rows(("a", 1, 1), ("b", 1, 1)), 0)
    with pytest.raises(Exception, match="made-up failure"):
        log.append(with_injected_failure(rows(("a", 1, 0))), 1)
    for _ in range(2):
        log.append(rows(("a", 1, 2)), 1)
    assert_rows(
        log.read("key string, n bigint"), [("a", 1, 0), ("b", 1, 0), ("a", 2, 1)]
    )
    assert_rows(
        log.last_published(["key"], "key string, n bigint"), [("a", 2), ("b", 1)]
    )


def test_read_table_distinguishes_unwritten_from_empty(spark, tmp_path, rows):
    with pytest.raises(NotReady):
        read_table(spark, tmp_path)
    SavedTable(spark, tmp_path, partition_by="day").replace(rows())
    assert read_table(spark, tmp_path).dtypes == rows().dtypes
    assert read_table(spark, tmp_path).count() == 0


def test_reads_are_snapshot_isolated_and_exclude_failed_writes(spark, tmp_path, rows):
    table = SavedTable(spark, tmp_path, partition_by="day")
    table.replace(rows(("a", 1, 1), ("b", 2, 1)))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="made-up failure"):
        table.append(with_injected_failure(rows(("x", 1, 0))))
    table.append(rows(("c", 2, 2), ("d", 1, 2)), replacing=[2])
    assert_rows(snapshot_df, [("a", 1, 1), ("b", 2, 1)])
    assert_rows(table.read(), [("a", 1, 1), ("c", 2, 2), ("d", 1, 2)])


def test_table_remains_usable_after_deleting_unused_paths(spark, tmp_path, rows):
    table = SavedTable(spark, tmp_path)
    for batch_id in range(3):
        table.replace(rows(("a", 1, batch_id)), batch_id)
    unused_paths = [Path(path) for path in table.unused_paths()]
    assert len(unused_paths) == 4
    for path in unused_paths:
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)
    for batch_id in (2, 3):
        table.append(rows(("b", 1, batch_id)), batch_id)
    assert_rows(table.read(), [("a", 1, 2), ("b", 1, 3)])


def test_concurrent_write_raises_output_conflict(spark, tmp_path, rows, monkeypatch):
    slow_writer = SavedTable(spark, tmp_path)
    stale_version = slow_writer.version()
    SavedTable(spark, tmp_path).replace(rows(("fast", 1, 1)))
    monkeypatch.setattr(slow_writer, "version", lambda: stale_version)
    with pytest.raises(OutputConflict):
        slow_writer.replace(rows(("slow", 1, 1)))
    assert_rows(read_table(spark, tmp_path), [("fast", 1, 1)])


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_compaction_preserves_upserts_deletes_and_merges(
    spark, tmp_path, rows, monkeypatch, partition_by
):
    monkeypatch.setattr(saved_table, "WRITES_PER_COMPACTION", 2)
    table = KeyedTable(spark, tmp_path, ["key", "day"], partition_by)
    expected = Counter()
    rng = random.Random(0)
    for batch_id in range(12):
        first_key, second_key, deleted_key = rng.sample(
            [(key, day) for key in "abc" for day in (1, 2)], 3
        )
        if batch_id % 4 == 3:
            for _ in range(2):
                table.merge(
                    rows((*first_key, 10), (*first_key, 10)),
                    [F.sum("n").alias("n")],
                    batch_id,
                )
            expected[first_key] += 20
        else:
            table.upsert(
                rows((*first_key, batch_id), (*second_key, batch_id)),
                batch_id,
                deletes=rows((*deleted_key, None)),
            )
            expected[first_key] = expected[second_key] = batch_id
            del expected[deleted_key]
        assert_rows(
            read_table(spark, tmp_path), [(*key, n) for key, n in expected.items()]
        )


def test_compaction_limits_folder_count_after_many_appends(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(saved_table, "WRITES_PER_COMPACTION", 2)
    table = SavedTable(spark, tmp_path, partition_by="day")
    for n in range(16):
        table.append(rows(("a", 1, n)))
    assert_rows(table.read(), [("a", 1, n) for n in range(16)])
    assert len(table.version().folders) <= 5


def assert_sharded(result_df, expected_records):
    assert_rows(result_df.drop("shard", "log_offset"), expected_records)
    offsets_by_shard = defaultdict(list)
    shards_by_key = defaultdict(set)
    for _, shard, offset, _, key, _ in sorted(collect_rows(result_df)):
        offsets_by_shard[shard].append(offset)
        shards_by_key[key].add(shard)
    assert sorted(offsets_by_shard) == list(range(8))
    assert all(
        offsets == list(range(len(offsets))) for offsets in offsets_by_shard.values()
    )
    assert all(
        (len(shards) == 1) == (key is not None) for key, shards in shards_by_key.items()
    )


def test_sharded_log_preserves_records_and_per_key_order(spark, odd_dir):
    assert_sharded(write_records(spark, odd_dir), odd_tables()["text_input"])


def test_sharded_log_continues_offsets_and_deduplicates_retries(spark, tmp_path):
    records = odd_tables()["text_input"]
    batches = records[:200], records[:200], records[150:]
    appended_counts = [
        ShardedLog(spark, tmp_path).append(make_df(spark, batch)) for batch in batches
    ]
    assert appended_counts == [200, 0, len(records) - 200]
    assert_sharded(ShardedLog(spark, tmp_path).read(), records)
    assert len(list(tmp_path.glob("shard=*"))) == 8
    with pytest.raises(OutputConflict):
        ShardedLog(spark, tmp_path, shards=4).append(make_log_from_values(spark, ["x"]))
