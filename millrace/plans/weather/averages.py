"""Final, running, moving and repaired averages of each station's hot readings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from millrace.functions.times import DAY
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import RunningSum, scan
from millrace.operators.readings import (
    has_finite_numbers,
    get_hot_readings_fahrenheit,
    station_state,
    to_records,
)
from millrace.operators.trailing import compute_trailing_sums
from millrace.plans.weather.parsing import parse_readings
from millrace.sources.scratch import materialize


def averages_after_each(readings: DataFrame) -> DataFrame:
    """Compute each station's running count and averages of hot readings, ordered by ``seq``."""
    hot_readings = materialize(
        get_hot_readings_fahrenheit(readings).select(
            "seq", "station", "temperature", "humidity"
        )
    )
    running_sums = scan(
        hot_readings,
        ["station"],
        ["seq"],
        reading_count=RunningSum(lit(1)),
        temp_sum=RunningSum(col("temperature")),
        humidity_sum=RunningSum(col("humidity")),
    )
    return running_sums.select(
        "seq", "station", "reading_count", *_average_columns("reading_count")
    )


def moving_averages(readings: DataFrame, window_duration: timedelta = DAY) -> DataFrame:
    """Compute per-station moving averages of finite hot readings over ``(ts - window_duration, ts]``."""
    hot_readings = materialize(
        get_hot_readings_fahrenheit(readings.filter(has_finite_numbers()))
    )
    sums = compute_trailing_sums(
        hot_readings,
        ["station"],
        window_duration,
        readings=count("*"),
        temp_sum=F.sum("temperature"),
        humidity_sum=F.sum("humidity"),
    )
    per_reading = lookup_join(hot_readings, materialize(sums), ["station", "ts"])
    return per_reading.select(
        "seq", "station", "ts", "readings", *_average_columns("readings")
    )


def repair_averages(readings: DataFrame) -> DataFrame:
    """Find stations whose cumulative averages are corrupted by NaN or infinity and recompute from finite readings."""
    hot_readings = materialize(
        get_hot_readings_fahrenheit(
            readings.withColumn("good", has_finite_numbers())
        ).drop("ts")
    )
    is_finite = col("good")
    affected_stations = materialize(
        hot_readings.filter(~is_finite)
        .groupBy("station")
        .agg(F.min("seq").alias("first_bad_seq"))
    )
    return (
        lookup_join(hot_readings, affected_stations, ["station"])
        .groupBy("station", "first_bad_seq")
        .agg(
            count_if(~is_finite).alias("bad_readings"),
            count_if(is_finite).alias("good_readings"),
            count_if(col("seq") >= col("first_bad_seq")).alias("spoiled_updates"),
            avg(when(is_finite, col("temperature"))).alias("temp_average"),
            avg(when(is_finite, col("humidity"))).alias("humidity_average"),
        )
    )


def _average_columns(count_column: str) -> list[Column]:
    return [
        (col(f"{name}_sum") / col(count_column)).alias(f"{name}_average")
        for name in ("temp", "humidity")
    ]


def station_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's full state in one batch: sums, counts and averages of its hot readings."""
    return station_state(parse_readings(spark, data_dir))


def format_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each station's averages as the text record that the analyser publishes."""
    return to_records(station_averages(spark, data_dir))


def running_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather analyser's per-record changelog: station averages after every hot reading."""
    return averages_after_each(parse_readings(spark, data_dir))


def station_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 24-hour moving averages of hot readings to complement the analyser's cumulative averages."""
    return moving_averages(parse_readings(spark, data_dir))


def repair_station_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute station averages permanently corrupted by NaN or infinity, excluding non-finite readings."""
    return repair_averages(parse_readings(spark, data_dir))
