"""Forecast each station's next-day high temperature.

A single linear model is shared by all stations. It predicts the change from the previous high using
the previous day's deviation from the station's historical mean.
"""

import logging
import math
from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    date_add,
    lag,
    lit,
    pmod,
    sin,
    unix_micros,
)

from millrace.functions.times import DAY, micros, utc_date
from millrace.models.training import DEFAULT_CUTOFF, with_features, add_prior_examples
from millrace.operators.readings import convert_to_fahrenheit, is_plausible
from millrace.operators.records import union
from millrace.plans.weather.parsing import parse_readings
from millrace.sources.scratch import materialize, create_scratch_folder

logger = logging.getLogger(__name__)

MIN_TRAINING_DAYS = 3
MIN_FORECAST_DAYS = 7
_BASE_FEATURES = ["level", "sine", "cosine"]
_NUMERIC_COLUMNS = [
    "actual",
    *_BASE_FEATURES,
    *(f"late_{name}" for name in _BASE_FEATURES),
]


def station_days(readings: DataFrame, with_next_day: bool = False) -> DataFrame:
    """Return each station's high per UTC date in Fahrenheit, with model ``inputs`` from earlier dates only.

    The daily features are the high, the mean, and a mean weighted towards the end of the day to
    capture the trend. Cyclical time-of-day features correct both means for sampling bias at stations
    whose sparse readings fall in the warm or cool part of the day.

    ``with_next_day`` appends the day after each station's last date, with a null high.
    """
    time_of_day = (pmod(unix_micros("ts"), lit(micros(DAY))) + 1) / micros(DAY)
    angle = 2 * math.pi * time_of_day
    weight = time_of_day * time_of_day * time_of_day
    features = dict(zip(_BASE_FEATURES, [col("temperature"), sin(angle), cos(angle)]))
    daily_stats = (
        convert_to_fahrenheit(readings.filter(is_plausible()))
        .groupBy("station", utc_date("ts").alias("event_date"))
        .agg(
            F.max("temperature").alias("actual"),
            *(avg(feature).alias(name) for name, feature in features.items()),
            *(
                (F.sum(feature * weight) / F.sum(weight)).alias(f"late_{name}")
                for name, feature in features.items()
            ),
        )
    )
    if with_next_day:
        daily_stats = union(
            [
                daily_stats,
                daily_stats.groupBy("station").agg(
                    date_add(F.max("event_date"), 1).alias("event_date")
                ),
            ]
        )
    window = Window.partitionBy("station").orderBy("event_date")
    history_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return daily_stats.select(
        "station",
        "event_date",
        "actual",
        lag("actual").over(window).alias("previous"),
        count("*").over(history_window).alias("earlier_days"),
        array(
            *(
                lag(name).over(window) - avg(name).over(history_window)
                for name in _NUMERIC_COLUMNS
            )
        ).alias("inputs"),
    )


def train(daily_features: DataFrame, model_path: str, before: date) -> None:
    """Fit the model on rows dated earlier than ``before`` and save it to a new path."""
    examples = daily_features.filter(
        (col("event_date") < before) & (col("earlier_days") >= MIN_TRAINING_DAYS)
    )
    labeled_df = examples.withColumn("label", col("actual") - col("previous")).dropna(
        subset="label"
    )
    train_df = with_features(
        add_prior_examples(labeled_df, lit([0.0] * len(_NUMERIC_COLUMNS)), [-1.0, 1.0])
    )
    LinearRegression(fitIntercept=False, regParam=0.01, solver="normal").fit(
        train_df
    ).save(model_path)


def forecast(daily_features: DataFrame, model_path: str, since: date) -> DataFrame:
    """Forecast highs from ``since`` onwards with the saved model, for rows with at least a week of history."""
    eligible_df = daily_features.filter(
        (col("event_date") >= since) & (col("earlier_days") >= MIN_FORECAST_DAYS)
    )
    predictions = LinearRegressionModel.load(model_path).transform(
        with_features(eligible_df)
    )
    forecast_high = (col("previous") + col("prediction")).alias("forecast")
    return predictions.select(
        "station", "event_date", "actual", "previous", forecast_high
    )


def report_errors(forecasts: DataFrame) -> dict[str, float | None]:
    """Log and return the mean absolute error of the forecast and of a baseline that repeats the previous high."""
    mae_exprs = (
        avg(F.abs(col(name) - col("actual"))).alias(name)
        for name in ("forecast", "previous")
    )
    metrics = forecasts.agg(*mae_exprs).first().asDict()
    logger.info("Mean absolute error in °F: %s", metrics)
    return metrics


def forecast_daily_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's forecast, actual and previous high for each day of the last week."""
    daily_features = materialize(station_days(parse_readings(spark, data_dir)))
    model_path = f"{create_scratch_folder(spark, 'daily-high')}/model"
    train(daily_features, model_path, before=DEFAULT_CUTOFF.date())
    forecasts = forecast(daily_features, model_path, since=DEFAULT_CUTOFF.date())
    report_errors(forecasts)
    return forecasts
