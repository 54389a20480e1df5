"""Read and validate a raw binary dump of sharded topics.

Dumps overlap. Rows with the same topic, shard and offset are duplicates and are counted once.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    when,
)

from millrace.functions.strings import decode_utf8, is_invalid_utf8
from millrace.operators.ordered import KeyOrder, RunningLast, RunningSum
from millrace.sources.tables import load

POSITION_COLUMNS = ["topic", "shard", "log_offset"]


def decode_archive(archive: DataFrame) -> DataFrame:
    """Deduplicate records and decode keys and values as UTF-8; ``damaged`` flags malformed bytes."""
    key = col("key_bytes")
    value = col("value_bytes")
    return archive.distinct().select(
        *POSITION_COLUMNS,
        "ts",
        decode_utf8(key).alias("record_key"),
        decode_utf8(value).alias("record_value"),
        (is_invalid_utf8(key) | is_invalid_utf8(value)).alias("damaged"),
    )


def assign_seq_by_time(archive: DataFrame) -> DataFrame:
    """Assign a 0-based ``seq`` within each topic, ordered by timestamp, shard and offset."""
    positions = archive.select(*POSITION_COLUMNS, "ts")
    order = KeyOrder(positions, ["topic"], ["ts", "shard", "log_offset"])
    return order.scan(
        positions.distinct(), seq=RunningSum(lit(1), exclusive=True)
    ).select(*positions.columns, "seq")


def find_offset_gaps(archive: DataFrame) -> DataFrame:
    """Find the missing offset ranges between each shard's first and last record."""
    positions = archive.select(*POSITION_COLUMNS, "ts")
    offset = col("log_offset")
    previous_offset = col("lower")
    with_previous = KeyOrder(positions, ["topic", "shard"], ["log_offset"]).scan(
        positions.distinct(),
        lower=RunningLast(offset, exclusive=True),
        ts_before=RunningLast(col("ts"), exclusive=True),
    )
    return with_previous.filter(previous_offset + 1 < offset).select(
        "topic",
        "shard",
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing"),
        "ts_before",
        col("ts").alias("ts_after"),
    )


def compute_shard_stats(archive: DataFrame) -> DataFrame:
    """Compute each shard's load, its top key's record count, and how many of its keys occur in other shards.

    Both windows have at most one row per shard in each partition.
    """
    payload_bytes = sum(
        coalesce(octet_length(name), lit(0)).cast("bigint")
        for name in ("key_bytes", "value_bytes")
    )
    per_key = (
        archive.select(*POSITION_COLUMNS, "key_bytes", payload_bytes.alias("size"))
        .distinct()
        .groupBy("topic", "shard", "key_bytes")
        .agg(count("*").alias("records"), F.sum("size").alias("size"))
        .withColumn("shards", count("*").over(Window.partitionBy("topic", "key_bytes")))
    )
    has_key = col("key_bytes").isNotNull()
    record_count = col("records")
    per_shard = per_key.groupBy("topic", "shard").agg(
        F.sum(record_count).alias("records"),
        F.sum(when(has_key, 0).otherwise(record_count)).alias("keyless"),
        F.sum("size").alias("payload_bytes"),
        count_if(has_key).alias("distinct_keys"),
        F.max(when(has_key, record_count).otherwise(0)).alias("top_key_records"),
        count_if(has_key & (col("shards") > 1)).alias("split_keys"),
    )
    return per_shard.withColumn(
        "load_ratio", record_count / avg(record_count).over(Window.partitionBy("topic"))
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a raw dump as UTF-8 key-value records, tolerating malformed bytes and overlapping dumps."""
    return decode_archive(load(spark, data_dir, "log_archive"))


def sequence_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a total order to each sharded topic, so that order-dependent jobs can replay it."""
    return assign_seq_by_time(load(spark, data_dir, "log_archive"))


def archive_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset ranges missing from a dump. Check these before relying on a replay."""
    return find_offset_gaps(load(spark, data_dir, "log_archive"))


def shard_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load skew across each topic's shards, and where keys span shards and lose their ordering."""
    return compute_shard_stats(load(spark, data_dir, "log_archive"))
