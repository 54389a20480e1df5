"""Streaming views of the sensor data: sliding windows, daily aggregates and latest readings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, window

from millrace.operators.readings import (
    has_finite_numbers,
    get_hot_readings_fahrenheit,
    convert_to_fahrenheit,
    is_hot,
    means,
    parse_lines,
)
from millrace.plans.weather.daily_table import merge_lines, open_daily_table
from millrace.sources.logs import FileLog, Log, open_log
from millrace.sources.saved_table import KeyedTable, read_table
from millrace.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    Job,
    TriggerInterval,
    run_to_completion,
    start,
)

STATION_WINDOW_SCHEMA = (
    "station string, window_start timestamp, window_end timestamp, "
    "readings bigint, temp_average double, humidity_average double"
)


def window_averages(
    readings: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Average each station's hot readings over sliding windows aligned to UTC midnight."""
    return (
        get_hot_readings_fahrenheit(readings)
        .groupBy("station", window("ts", window_duration, slide_duration))
        .agg(count("*").alias("readings"), *means())
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .drop("window")
    )


def start_station_windows(
    spark: SparkSession,
    source: Log | str,
    output: str,
    checkpoint: str,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> Job:
    """Start a job that publishes updated 24-hour windows. There is no watermark, so late readings are never dropped."""
    output_log = FileLog(spark, output)
    windows = window_averages(parse_lines(open_log(spark, source).stream()))
    return start(
        "station-windows", windows, output_log.append, [output_log], checkpoint, every
    )


def start_station_days(
    spark: SparkSession,
    source: Log | str,
    output: str,
    checkpoint: str,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> Job:
    """Start a job that maintains daily aggregates per station. Lines may arrive out of order."""
    table = open_daily_table(spark, output)
    lines = open_log(spark, source).stream().select("ts", "record_value")
    return start(
        "station-days", lines, partial(merge_lines, table), [table], checkpoint, every
    )


def start_latest_readings(
    spark: SparkSession,
    source: Log | str,
    output: str,
    checkpoint: str,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> Job:
    """Start a job that upserts each station's latest finite reading, ordered by ``ts`` and then ``seq``.

    The maximum is held in keyed state, so late readings and out-of-order batches cannot overwrite a newer
    reading, and a batch never has to read the table.
    """
    table = KeyedTable(spark, output, ["station"])
    finite_readings = parse_lines(open_log(spark, source).stream()).filter(
        has_finite_numbers()
    )
    latest_readings = finite_readings.groupBy("station").agg(
        F.max(struct("ts", "seq", "temperature", "humidity")).alias("reading")
    )
    return start(
        "latest-readings", latest_readings, table.upsert, [table], checkpoint, every
    )


def read_latest_readings(spark: SparkSession, output: str) -> DataFrame:
    """Return each station's latest saved reading, with the temperature in Fahrenheit."""
    latest_readings = (
        read_table(spark, output)
        .select("station", "reading.*")
        .withColumn("is_hot", is_hot())
    )
    return convert_to_fahrenheit(latest_readings).select(
        "station", "seq", "ts", "temperature", "humidity", "is_hot"
    )


def stream_station_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's hot-reading averages over 24-hour windows that slide every six hours."""
    run = run_to_completion(start_station_windows, spark, data_dir, "weather_lines")
    return FileLog(spark, run.output).last_published(
        ["station", "window_start"], STATION_WINDOW_SCHEMA
    )


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest reading by event time, regardless of arrival order."""
    run = run_to_completion(start_latest_readings, spark, data_dir, "weather_lines")
    return read_latest_readings(spark, run.output)
