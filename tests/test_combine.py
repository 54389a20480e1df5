"""Tests that map-side combining preserves results and uses bounded memory regardless of a task's input size."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, repeat, rpad, when

from millrace.session import setting
from millrace.streaming.combine import CHUNK_BYTES, combine_in_tasks
from millrace.streaming.runner import AVAILABLE_NOW, start
from tests.support import assert_rows, collect_rows


@pytest.fixture
def most_rows_held(spark, monkeypatch):
    """Run one task's combiner on batches of distinct rows and return the peak number of buffered rows."""
    monkeypatch.setattr(
        type(spark.range(0)), "mapInArrow", lambda df, func, schema: func
    )

    def measure(batches, schema, keys, **aggregates):
        buffered_rows = peak_rows = 0

        def track_input_batches():
            nonlocal buffered_rows, peak_rows
            for batch in batches:
                buffered_rows += batch.num_rows
                peak_rows = max(peak_rows, buffered_rows)
                yield batch

        for batch in combine_in_tasks(
            spark.createDataFrame([], schema), keys, **aggregates
        )(track_input_batches()):
            buffered_rows -= batch.num_rows
        assert buffered_rows == 0
        return peak_rows

    return measure


def test_buffer_does_not_grow_with_input_size(most_rows_held):
    def measure_peak_rows(num_rows):
        batches = pa.table(
            {"key": np.arange(num_rows), "seq": np.arange(num_rows)}
        ).to_batches(10_000)
        return most_rows_held(batches, "key bigint, seq bigint", ["key"], seq="min")

    assert measure_peak_rows(2_000_000) == measure_peak_rows(200_000) < 100_000


@pytest.mark.parametrize("value_bytes, rows", [(5, 100_000), (2_000, 4_000)])
def test_deduplication_buffer_is_bounded_for_short_and_long_values(
    most_rows_held, value_bytes, rows
):
    def measure_peak_rows(num_rows):
        records = pa.table(
            {
                "ts": np.arange(num_rows),
                "record_value": pa.repeat("x" * value_bytes, num_rows),
            }
        )
        return most_rows_held(
            records.to_batches(500),
            "ts bigint, record_value string",
            ["ts", "record_value"],
        )

    assert measure_peak_rows(10 * rows) == measure_peak_rows(rows) < rows


def test_emits_hot_key_once_per_task_and_preserves_aggregates(spark):
    id_col = col("id")
    key = when(id_col % 5 > 0, -1).otherwise(id_col % 60_000)
    df = spark.range(0, 300_000, numPartitions=1).select(
        key.alias("key"), *(id_col.alias(name) for name in ("low", "high", "total"))
    )
    combined_df = combine_in_tasks(df, ["key"], low="min", high="max", total="sum")
    agg_exprs = F.min("low"), F.max("high"), F.sum("total")
    assert_rows(
        combined_df.groupBy("key").agg(*agg_exprs),
        collect_rows(df.groupBy("key").agg(*agg_exprs)),
    )
    assert combined_df.filter("key = -1").count() == 1


@pytest.mark.parametrize(
    "value_sizes",
    [[6_000] * 10_000, [5] * 9_000 + [50_000] * 1_000, [5] * 1_000_000],
    ids=["long values", "uneven values", "many rows"],
)
def test_combining_large_batch_allocates_less_than_half_its_size(
    spark, monkeypatch, value_sizes
):
    monkeypatch.setattr(
        type(spark.range(0)), "mapInArrow", lambda df, func, schema: func
    )
    combine = combine_in_tasks(
        spark.createDataFrame([], "ts bigint, record_value string"),
        ["ts", "record_value"],
    )
    batch = pa.record_batch(
        {
            "ts": np.arange(len(value_sizes)),
            "record_value": ["x" * size for size in value_sizes],
        }
    )
    baseline_bytes = pa.total_allocated_bytes()
    num_rows = 0
    peak_bytes = 0
    for chunk in combine([batch]):
        num_rows += chunk.num_rows
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
    assert num_rows == batch.num_rows
    assert peak_bytes < batch.nbytes / 2


def test_preserves_aggregates_when_single_value_exceeds_chunk_size(spark):
    id_col = col("id")
    key_prefix = when(id_col % 3 > 0, "busy").otherwise((id_col % 900).cast("string"))
    key = rpad(key_prefix, when(id_col == 1_500, 5_000_000).otherwise(6_000), "x")
    df = spark.range(0, 3_001, numPartitions=1).select(
        key.alias("key"), id_col.alias("total")
    )
    combined_df = combine_in_tasks(df, ["key"], total="sum")
    assert_rows(
        combined_df.groupBy(md5("key")).sum("total"),
        collect_rows(df.groupBy(md5("key")).sum("total")),
    )
    assert combined_df.filter(col("key").startswith("busy")).count() == 1


def test_emits_duplicate_key_larger_than_chunk_once_per_task(spark):
    df = spark.range(0, 5, numPartitions=1).select(
        repeat(lit("x"), CHUNK_BYTES + 1).alias("key"), "id"
    )
    assert [
        row.id for row in combine_in_tasks(df, ["key"], id="sum").select("id").collect()
    ] == [10]


def test_job_limits_arrow_batches_to_chunk_size_and_preserves_session_config(
    spark, tmp_path
):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    values_df = spark.range(0, 5_000, numPartitions=1).select(
        rpad(col("id").cast("string"), 6_000, "x").alias("text")
    )
    values_df.write.parquet(f"{tmp_path}/log")
    sizes_df = spark.readStream.load(
        f"{tmp_path}/log", schema=values_df.schema
    ).mapInArrow(measure_batch_sizes, "rows long, bytes long")
    batch_sizes = []
    with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "64MB"):
        start(
            "sizes",
            sizes_df,
            lambda df, _: batch_sizes.extend(df.collect()),
            [],
            f"{tmp_path}/state",
            AVAILABLE_NOW,
        ).wait()
        assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "64MB"
    assert sum(size.rows for size in batch_sizes) == 5_000
    assert max(size.bytes for size in batch_sizes) < CHUNK_BYTES + 2 * 6_000


def test_clustering_orders_each_chunk_without_extra_memory(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.range(0)), "mapInArrow", lambda df, func, schema: func
    )
    batch = pa.record_batch(
        {"name": [str(i % 1_009) for i in range(500_000)], "ts": np.arange(500_000)}
    )

    def run_combiner(**options):
        combine = combine_in_tasks(
            spark.createDataFrame([], "name string, ts bigint"),
            ["name", "ts"],
            **options,
        )
        num_rows, peak_bytes, is_ordered = 0, 0, True
        for chunk in combine([batch]):
            numbers = list(map(int, chunk["name"].to_pylist()))
            num_rows = num_rows + chunk.num_rows
            peak_bytes = max(peak_bytes, pa.total_allocated_bytes())
            is_ordered &= numbers == sorted(numbers)
        assert num_rows == batch.num_rows
        return peak_bytes, is_ordered

    (unclustered_bytes, _), (clustered_bytes, is_ordered) = (
        run_combiner(),
        run_combiner(cluster_by="name"),
    )
    assert is_ordered and clustered_bytes < 1.01 * unclustered_bytes
