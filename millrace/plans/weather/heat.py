"""Heat reports: threshold sweeps, daily station rankings and heat waves."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    least,
    lit,
    row_number,
    sequence,
    struct,
)

from millrace.functions.times import utc_date
from millrace.operators.readings import (
    celsius_to_fahrenheit,
    has_finite_numbers,
    has_finite_temperature,
    is_hot,
    is_plausible,
)
from millrace.operators.records import union
from millrace.plans.weather.parsing import parse_readings


def sweep_thresholds(
    readings: DataFrame, min_threshold_c: int = 20, max_threshold_c: int = 45
) -> DataFrame:
    """Compute counts and averages of the finite readings above each integer temperature threshold.

    Readings are pre-aggregated once, by the highest threshold they exceed. Only these partial sums are
    then exploded across the lower thresholds.
    """
    temperature = col("temperature")
    bucket = (ceil(least(temperature, lit(max_threshold_c + 1.0))) - 1).cast("int")
    bucket_sums = (
        readings.filter(has_finite_numbers() & (temperature > min_threshold_c))
        .groupBy("station", bucket.alias("level"))
        .agg(
            count("*").alias("readings"),
            F.sum(celsius_to_fahrenheit(temperature)).alias("temp_sum"),
            F.sum("humidity").alias("humidity_sum"),
        )
    )
    # Count each station once per threshold using its highest bucket, which covers every threshold it exceeds.
    flagged = bucket_sums.withColumn(
        "is_top", col("level") == F.max("level").over(Window.partitionBy("station"))
    )
    exploded = flagged.withColumn(
        "threshold_c", explode(sequence(lit(min_threshold_c), "level"))
    )
    thresholds = readings.sparkSession.range(
        min_threshold_c, max_threshold_c + 1, numPartitions=1
    )
    return (
        union([exploded, thresholds.select(col("id").cast("int").alias("threshold_c"))])
        .groupBy("threshold_c")
        .agg(
            coalesce(F.sum("readings"), lit(0)).alias("readings"),
            count_if("is_top").alias("stations"),
            (F.sum("temp_sum") / F.sum("readings")).alias("temp_average"),
            (F.sum("humidity_sum") / F.sum("readings")).alias("humidity_average"),
        )
    )


def rank_hottest(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` stations per UTC date by highest plausible hot reading, breaking ties by name."""
    # Negate the temperature so that a single min() finds the highest value and its earliest timestamp.
    peak = F.min(struct((-col("temperature")).alias("negated"), "ts"))
    daily_peaks = (
        readings.filter(is_plausible() & is_hot())
        .groupBy(utc_date("ts").alias("event_date"), "station")
        .agg(peak.alias("peak"), count("*").alias("hot_readings"))
    )
    rank = row_number().over(
        Window.partitionBy("event_date").orderBy("peak.negated", "station")
    )
    return daily_peaks.select(
        "event_date",
        rank.alias("place"),
        "station",
        celsius_to_fahrenheit(-col("peak.negated")).alias("temp_max"),
        col("peak.ts").alias("peak_ts"),
        "hot_readings",
    ).filter(col("place") <= top_n)


def find_heat_waves(readings: DataFrame, min_days: int = 3) -> DataFrame:
    """Find each station's runs of at least ``min_days`` consecutive UTC dates with a finite hot reading.

    The window input has one row per station and date, so its size is bounded by the date range, not data volume.
    """
    hot_days = (
        readings.filter(has_finite_temperature() & is_hot())
        .groupBy("station", utc_date("ts").alias("event_date"))
        .agg(count("*").alias("readings"), F.max("temperature").alias("high"))
    )
    # Gaps and islands: the date minus its row number is constant across consecutive dates.
    run_id = date_sub(
        "event_date",
        row_number().over(Window.partitionBy("station").orderBy("event_date")),
    )
    runs = (
        hot_days.withColumn("run", run_id)
        .groupBy("station", "run")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            count("*").cast("int").alias("hot_days"),
            F.sum("readings").alias("hot_readings"),
            celsius_to_fahrenheit(F.max("high")).alias("temp_max"),
        )
    )
    return runs.filter(col("hot_days") >= min_days).drop("run")


def hot_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the readings that would pass the analyser's filter at each threshold from 20 to 45 degrees Celsius."""
    return sweep_thresholds(parse_readings(spark, data_dir))


def hottest_stations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest stations for each day."""
    return rank_hottest(parse_readings(spark, data_dir))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's runs of three or more consecutive hot days."""
    return find_heat_waves(parse_readings(spark, data_dir))
