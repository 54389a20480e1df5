"""Per-station linear regression of humidity on temperature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_r2, regr_slope

from millrace.operators.readings import is_plausible
from millrace.plans.weather.parsing import parse_readings


def fit_linear_regressions(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Regress humidity on Celsius temperature for each station whose plausible readings vary in both.

    The least-squares fit uses mergeable moments, so it takes one pass and is unaffected by key skew.
    """
    has_variance = (F.min("temperature") < F.max("temperature")) & (
        F.min("humidity") < F.max("humidity")
    )
    regressions = (
        readings.filter(is_plausible())
        .groupBy("station")
        .agg(
            count("*").alias("readings"),
            regr_slope("humidity", "temperature").alias("slope"),
            regr_intercept("humidity", "temperature").alias("intercept"),
            regr_r2("humidity", "temperature").alias("r_squared"),
            has_variance.alias("varies"),
        )
    )
    return regressions.filter((col("readings") >= min_readings) & col("varies")).drop(
        "varies"
    )


def station_humidity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's humidity regression, which can be used to impute out-of-range humidity values."""
    return fit_linear_regressions(parse_readings(spark, data_dir))
