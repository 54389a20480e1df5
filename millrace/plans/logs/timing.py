"""Measure record lateness relative to each log's stream time."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, when

from millrace.functions.times import DAY, HOUR, micros, micros_between
from millrace.operators.ordered import RunningMax, scan
from millrace.operators.records import union
from millrace.sources.tables import load

# Inclusive upper bound of each lateness bucket; later records fall into the "longer" bucket.
LATENESS_BUCKETS = {
    "on_time": timedelta(0),
    "minute": timedelta(minutes=1),
    "hour": HOUR,
    "day": DAY,
}


def measure_lateness(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Bucket and count each log's records by their lag behind the maximum event time seen so far."""
    # Replace the log name with an integer index to reduce shuffle size.
    records = union(
        log.select(lit(index).alias("log"), "seq", "ts")
        for index, log in enumerate(logs.values())
    )
    with_stream_time = scan(
        records, ["log"], ["seq"], stream_time=RunningMax(col("ts"))
    )
    lateness = col("lateness")
    bucket_exprs = (
        when(lateness <= micros(limit), bucket)
        for bucket, limit in LATENESS_BUCKETS.items()
    )
    return (
        with_stream_time.withColumn("lateness", micros_between("ts", "stream_time"))
        .groupBy("log", coalesce(*bucket_exprs, lit("longer")).alias("band"))
        .agg(count("*").alias("records"), F.max(lateness).alias("max_late_us"))
        .select(
            get(lit(list(logs)), col("log")).alias("log_name"),
            "band",
            "records",
            "max_late_us",
        )
    )


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event-time lateness in the input logs to help decide when a time window is complete."""
    log_names = ["text_input", "weather_lines", "click_log"]
    return measure_lateness({name: load(spark, data_dir, name) for name in log_names})
