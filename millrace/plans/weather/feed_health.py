"""Station feed health: data quality metrics, outage detection and gap-filled hourly series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from millrace.functions.times import HOUR, micros_between, period_number, period_start
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import KeyOrder, RunningLast, RunningSum, scan
from millrace.operators.readings import (
    classify_lines,
    has_finite_numbers,
    convert_to_fahrenheit,
    is_plausible,
)
from millrace.plans.weather.parsing import parse_readings
from millrace.sources.scratch import materialize
from millrace.sources.tables import load


def compute_feed_quality(lines: DataFrame) -> DataFrame:
    """Count each station's resends and lines per quality category. Rejected lines count toward the station they name.

    Lines are deduplicated first, so each is parsed once and large numbers of duplicates are not shuffled.
    """
    deduplicated = lines.groupBy("ts", "record_key", "record_value").agg(
        count("*").alias("copies")
    )
    classified = classify_lines(deduplicated).filter(~col("reason").eqNullSafe("blank"))
    is_reading = col("reason").isNull()

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    station_counts = classified.groupBy("station").agg(
        F.sum("copies").alias("line_count"),
        count_lines_where(~is_reading).alias("rejected"),
        count_lines_where(is_reading & ~has_finite_numbers()).alias("non_finite"),
        count_lines_where(is_reading & has_finite_numbers() & ~is_plausible()).alias(
            "out_of_range"
        ),
        count_lines_where(is_reading & is_plausible()).alias("good"),
        F.sum(col("copies") - 1).alias("resends"),
    )
    with_readings = station_counts.filter(col("rejected") < col("line_count"))
    return with_readings.withColumn("good_share", col("good") / col("line_count"))


def find_outages(readings: DataFrame, factor: int = 5) -> DataFrame:
    """Find gaps between a station's readings that exceed ``factor`` times its median gap."""
    timestamps = materialize(readings.select("station", "ts", "seq"))
    with_previous_ts = scan(
        timestamps,
        ["station"],
        ["ts", "seq"],
        silent_from=RunningLast(col("ts"), exclusive=True),
    )
    intervals = with_previous_ts.select(
        "station",
        "silent_from",
        col("ts").alias("silent_until"),
        micros_between("silent_from", "ts").alias("gap_us"),
    )
    gaps = materialize(intervals.filter(col("gap_us") > 0))
    median_gaps = materialize(_median_gaps(gaps))
    return lookup_join(gaps, median_gaps, ["station"]).filter(
        col("gap_us") > factor * col("usual_gap_us")
    )


def _median_gaps(gaps: DataFrame) -> DataFrame:
    """Compute the exact lower median by rank. ``percentile`` would hold a station's gaps in one task's memory."""
    gap_counts = gaps.groupBy("station", "gap_us").agg(count("*").alias("times"))
    frequency = col("times")
    ranked = KeyOrder(gaps, ["station"], ["gap_us"]).scan(
        gap_counts,
        shorter=RunningSum(frequency, exclusive=True),
        longer=RunningSum(frequency, exclusive=True, reverse=True),
    )
    shorter_count = col("shorter")
    longer_count = col("longer")
    is_median = (shorter_count < frequency + longer_count) & (
        shorter_count + frequency >= longer_count
    )
    return ranked.filter(is_median).select(
        "station", col("gap_us").alias("usual_gap_us")
    )


def hourly_series(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample plausible readings to hourly means in Fahrenheit, filling short gaps by linear interpolation.

    The window input has one row per station and hour, so its size is bounded by the time range, not data volume.
    """
    measures = ["temperature", "humidity"]
    hourly_means = (
        convert_to_fahrenheit(readings.filter(is_plausible()))
        .groupBy("station", period_number("ts", HOUR).alias("hour"))
        .agg(
            count("*").alias("readings"), *(avg(name).alias(name) for name in measures)
        )
    )
    next_row = lead(struct("hour", *measures)).over(
        Window.partitionBy("station").orderBy("hour")
    )
    hours_to_next = col("following.hour") - col("hour")
    hours_to_fill = when(
        hours_to_next <= max_gap_hours + 1, hours_to_next - 1
    ).otherwise(0)
    grid = hourly_means.withColumn("following", next_row).withColumn(
        "step", explode(sequence(lit(0), hours_to_fill))
    )
    step = col("step")

    def interpolate(name: str) -> Column:
        delta = (col("following")[name] - col(name)) * step / hours_to_next
        return when(step == 0, col(name)).otherwise(col(name) + delta).alias(name)

    return grid.select(
        "station",
        period_start(col("hour") + step, HOUR).alias("hour_start"),
        when(step == 0, col("readings")).otherwise(0).alias("readings"),
        *map(interpolate, measures),
    )


def station_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's feed quality: malformed lines, non-finite and out-of-range values, and resends."""
    return compute_feed_quality(load(spark, data_dir, "weather_lines"))


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outages relative to each station's median reporting interval."""
    return find_outages(parse_readings(spark, data_dir))


def hourly_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hourly series per station with short gaps interpolated, for charts and comparisons."""
    return hourly_series(parse_readings(spark, data_dir))
