"""Weather analyzer job: publish cumulative averages of each station's hot readings as they change."""

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from millrace.operators import readings
from millrace.operators.readings import HOT_THRESHOLD_C, PUBLISH_INTERVAL
from millrace.sources.logs import FileLog, Log, open_log
from millrace.sources.saved_state import get_last_committed_batch_id, read_aggregation
from millrace.sources.tables import RECORD_SCHEMA
from millrace.streaming.progress import (
    RECEIVED_METRIC,
    build_flow_metrics,
    observe_flow,
)
from millrace.streaming.runner import Job, TriggerInterval, run_to_completion, start

AVERAGE_UPDATE_SCHEMA = "record_key string, record_value string"
REJECTED_LINE_SCHEMA = f"{RECORD_SCHEMA}, reason string"


def start_weather_analyzer(
    spark: SparkSession,
    source: Log | str,
    output: Log | str,
    checkpoint: str,
    every: TriggerInterval = PUBLISH_INTERVAL,
    threshold_c: float = HOT_THRESHOLD_C,
) -> Job:
    """Start a job that sums and counts each station's hot readings and publishes updated averages.

    State never expires, so late readings are always included. Malformed lines are skipped. Each batch's
    progress report counts them by reason and includes one sample; ``start_line_quarantine`` retains them all.
    Line counts per outcome are also held in state, so those totals have the same guarantees as the averages.
    """
    output_log = open_log(spark, output)
    classified_lines = readings.classify_lines(open_log(spark, source).stream())
    lines = observe_flow(
        classified_lines,
        _flow_conditions(threshold_c),
        is_faulty=col("reason") != "blank",
    )
    outcome = coalesce(
        "reason", when(readings.is_hot(threshold_c), "kept").otherwise("filtered")
    )
    hot_reading_columns = (
        when(outcome == "kept", col(name)).alias(name)
        for name in ("station", "temperature", "humidity")
    )
    sums = readings.sum_by_station(
        readings.convert_to_fahrenheit(
            lines.select(outcome.alias("outcome"), *hot_reading_columns)
        ),
        "outcome",
    )
    updates = readings.to_records(_select_station_state(sums))
    return start(
        "weather-analyzer", updates, output_log.append, [output_log], checkpoint, every
    )


def start_line_quarantine(
    spark: SparkSession,
    source: Log | str,
    output: Log | str,
    checkpoint: str,
    every: TriggerInterval = PUBLISH_INTERVAL,
) -> Job:
    """Start a job that appends malformed lines to a quarantine log, unchanged and with their rejection reasons."""
    output_log = open_log(spark, output)
    rejected_lines = readings.rejected_lines(open_log(spark, source).stream())
    return start(
        "line-quarantine",
        rejected_lines,
        output_log.append,
        [output_log],
        checkpoint,
        every,
    )


def read_station_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read each station's unrounded sums, counts and averages using only the analyzer's checkpoint."""
    return _select_station_state(
        _read_checkpoint_sums(spark, checkpoint).withColumn(
            "humidity_count", col("temp_count")
        )
    )


def read_weather_flow(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the number of lines that passed or were dropped at each stage of the analyzer."""
    totals = Counter()
    if get_last_committed_batch_id(spark, checkpoint) is not None:
        totals.update(
            dict(
                _read_checkpoint_sums(spark, checkpoint)
                .groupBy("outcome")
                .sum("temp_count")
                .collect()
            )
        )
    totals.update(
        {RECEIVED_METRIC: totals.total(), "parsed": totals["kept"] + totals["filtered"]}
    )
    return build_flow_metrics(spark, totals, _flow_conditions(HOT_THRESHOLD_C))


def _read_checkpoint_sums(spark: SparkSession, checkpoint: str) -> DataFrame:
    grouping_keys = ["station", "outcome"]
    return read_aggregation(
        spark,
        checkpoint,
        grouping_keys,
        temp_count="count",
        temp_sum="sum",
        humidity_sum="sum",
    )


def _select_station_state(sums: DataFrame) -> DataFrame:
    """Select the hot-reading aggregates and add their averages.

    Filter on a sum because a predicate on ``outcome`` would be pushed down below the aggregation.
    """
    return readings.with_averages(
        sums.filter(col("temp_sum").isNotNull()).drop("outcome")
    )


def _flow_conditions(threshold_c: float) -> dict[str, Column]:
    is_parsed = col("reason").isNull()
    is_hot = readings.is_hot(threshold_c)
    return {
        **{reason: col("reason") == reason for reason in readings.REJECTION_REASONS},
        "parsed": is_parsed,
        "kept": is_parsed & is_hot,
        "filtered": is_parsed & ~is_hot,
    }


def weather_analyzer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analyzer to completion and return each station's latest published averages."""
    run = run_to_completion(start_weather_analyzer, spark, data_dir, "weather_lines")
    updates = FileLog(spark, run.output).last_published(
        ["record_key"], AVERAGE_UPDATE_SCHEMA
    )
    return updates.withColumnRenamed("record_key", "station")


def observe_weather_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analyzer and return the number of lines that passed or were dropped at each stage."""
    run = run_to_completion(start_weather_analyzer, spark, data_dir, "weather_lines")
    return read_weather_flow(spark, run.checkpoint)


def scan_station_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analyzer and return each station's unrounded sums, counts and averages from its state store."""
    run = run_to_completion(start_weather_analyzer, spark, data_dir, "weather_lines")
    return read_station_state(spark, run.checkpoint)


def stream_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed sensor lines, quarantined on arrival so that a faulty station is visible immediately."""
    run = run_to_completion(start_line_quarantine, spark, data_dir, "weather_lines")
    return FileLog(spark, run.output).read(REJECTED_LINE_SCHEMA).drop("batch_id")
