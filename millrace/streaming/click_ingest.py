"""The click producer, which converts click requests to keyed click records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from millrace.operators import clicks
from millrace.sources.logs import FileLog, Log, open_log
from millrace.sources.tables import CLICK_REQUEST_SCHEMA
from millrace.streaming.runner import (
    NO_DELAY,
    Job,
    TriggerInterval,
    run_to_completion,
    start,
)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears.

    A streaming ``dropDuplicates`` shuffles every duplicate of a row to one task, whereas an aggregation
    combines them map-side. A row is new while all its occurrences share one batch timestamp,
    which Spark stores in the checkpoint and reuses when it replays a batch.
    """
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    distinct_rows = (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg(is_new)
    )
    return distinct_rows.filter("is_new").drop("is_new")


def start_click_ingest(
    spark: SparkSession,
    source: Log | str,
    output: Log | str,
    checkpoint: str,
    every: TriggerInterval = NO_DELAY,
    refuse_blank: bool = False,
) -> Job:
    """Append one click record per distinct request to a log that the click counter can read.

    Duplicate requests are dropped regardless of how far apart they arrive.
    """
    sink = open_log(spark, output)
    records = clicks.from_requests(
        deduplicate_stream(open_log(spark, source).stream(CLICK_REQUEST_SCHEMA)),
        refuse_blank,
    )
    return start("click-ingest", records, sink.append, [sink], checkpoint, every)


def click_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of click requests and return the resulting click log."""
    run = run_to_completion(start_click_ingest, spark, data_dir, "click_requests")
    return (
        FileLog(spark, run.output)
        .read()
        .drop("batch_id")
        .withColumnRenamed("seq", "request_id")
    )
