"""Copy a stored log into a sharded log."""

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.scratch import create_scratch_folder
from millrace.sources.sharded_log import ShardedLog
from millrace.sources.tables import load


def write_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages to a new eight-shard log, preserving per-key order, and read them back."""
    log = ShardedLog(spark, create_scratch_folder(spark, "shards"), shards=8)
    log.append(load(spark, data_dir, "text_input"))
    return log.read()
