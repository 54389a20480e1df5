"""Outlier-resistant station temperature statistics: quantiles and sigma-clipped means."""

import math
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    raise_error,
    sqrt,
    when,
)

from millrace.operators.joins import lookup_join
from millrace.operators.readings import has_finite_temperature, convert_to_fahrenheit
from millrace.operators.records import union
from millrace.plans.weather.parsing import parse_readings
from millrace.sources.scratch import Scratch, materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
CLIP_SIGMAS = 3.0
# Prevents floating-point error from clipping values that lie exactly on the threshold.
CLIP_TOLERANCE = 1e-6
# At or below this sample size, no value can be more than CLIP_SIGMAS standard deviations from the mean.
TOO_FEW_TO_CLIP = int(CLIP_SIGMAS**2) + 1


def temperature_quantiles(readings: DataFrame, accuracy: int = 400) -> DataFrame:
    """Estimate quantiles of each station's finite temperatures in Fahrenheit, with rank error at most 1/accuracy.

    The quantile sketches are small and mergeable, so hot keys are partially aggregated before the shuffle.
    """
    estimates = percentile_approx("temperature", list(QUANTILES.values()), accuracy)
    stats = (
        convert_to_fahrenheit(readings.filter(has_finite_temperature()))
        .groupBy("station")
        .agg(count("*").alias("readings"), estimates.alias("estimates"))
    )
    return stats.select(
        "station",
        "readings",
        *(col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def clipped_means(readings: DataFrame) -> DataFrame:
    """Compute each station's mean temperature in Fahrenheit after iterative three-sigma clipping.

    Readings are aggregated into a distributed histogram with one count per distinct value. A station's
    remaining values always form a range, so each iteration only aggregates the histogram and tightens the
    bounds. Values are scaled by the range's largest magnitude before summing to avoid overflow.
    A temperature that overflows on conversion to Fahrenheit is clamped to the finite range.
    """
    value = col("value")
    frequency = col("times")
    scale = col("scale")
    bounds_aggs = [
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.sum(frequency).alias("kept"),
    ]
    midpoint = (col("low") / scale + col("high") / scale) / 2
    centered = value / scale - midpoint
    moments = [
        (F.sum(centered**power * frequency) / F.sum(frequency)).alias(f"moment_{power}")
        for power in (1, 2)
    ]
    stddev = sqrt(greatest(col("moment_2") - col("moment_1") ** 2, lit(0.0)))
    threshold = when(stddev < math.inf, CLIP_SIGMAS * stddev + CLIP_TOLERANCE / scale)

    def is_inlier(column: Column) -> Column:
        checked_threshold = threshold.otherwise(
            raise_error("A station's deviation is not finite")
        )
        return F.abs(column / scale - midpoint - col("moment_1")) <= checked_threshold

    has_converged = (col("kept") <= TOO_FEW_TO_CLIP) | (
        is_inlier(col("low")) & is_inlier(col("high"))
    )
    clamped = greatest(
        least("temperature", lit(sys.float_info.max)), lit(-sys.float_info.max)
    )
    temperatures = convert_to_fahrenheit(
        readings.filter(has_finite_temperature())
    ).withColumn("value", clamped)
    with Scratch() as scratch:
        histogram = scratch.materialize(
            temperatures.groupBy("station", "value").agg(count("*").alias("times"))
        )
        bounds, converged = (
            histogram.groupBy("station").agg(
                *bounds_aggs, F.sum(frequency).alias("readings")
            ),
            [],
        )
        while True:
            bounds = scratch.materialize(
                bounds.withColumn("scale", greatest(-col("low"), "high", lit(1.0)))
            )
            stats = scratch.materialize(
                _filter_within_bounds(histogram, bounds)
                .groupBy(*bounds.columns)
                .agg(*moments)
            )
            scratch.release(bounds)
            converged.append(
                stats.filter(has_converged).withColumn("rounds", lit(len(converged)))
            )
            if stats.filter(~has_converged).isEmpty():
                break
            inliers = _filter_within_bounds(
                histogram, stats.filter(~has_converged)
            ).filter(is_inlier(value))
            bounds = inliers.groupBy("station", "readings").agg(*bounds_aggs)
        removed = col("readings") - col("kept")
        mean = (midpoint + col("moment_1")) * scale
        result = union(converged).select(
            "station",
            "kept",
            removed.alias("removed"),
            "rounds",
            mean.alias("temp_mean"),
        )
        return materialize(result)


def _filter_within_bounds(histogram: DataFrame, bounds: DataFrame) -> DataFrame:
    return lookup_join(histogram, bounds, ["station"]).filter(
        col("value").between(col("low"), col("high"))
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's approximate 50th, 90th and 99th temperature percentiles."""
    return temperature_quantiles(parse_readings(spark, data_dir))


def clipped_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's mean temperature after iteratively removing outliers until none remain."""
    return clipped_means(parse_readings(spark, data_dir))
