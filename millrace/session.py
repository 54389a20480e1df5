"""Spark session setup for the CLI. The library itself accepts any classic (non-Connect) session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every expression slows down jobs that build a new plan for each batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(app_name: str = "millrace") -> SparkSession:
    """Return the active session or create one. Master and resource settings come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it when the block exits."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
