"""Predict which users will click again in the next week.

The model is trained on features as of one week before the cutoff, so its labels are fully observed.
"""

import logging
from datetime import datetime

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log,
    log1p,
    var_pop,
    when,
)

from millrace.functions.times import DAY, micros, micros_between
from millrace.models.training import (
    DEFAULT_CUTOFF,
    area_under_roc,
    with_features,
    add_prior_examples,
)
from millrace.operators import clicks
from millrace.sources.scratch import materialize, create_scratch_folder
from millrace.sources.tables import load

logger = logging.getLogger(__name__)

HORIZON_DAYS = 7
_NUM_FEATURES = 4


def count_daily_user_clicks(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Count clicks per user and ``day``, an offset from the cutoff where -1 is the day before it."""
    elapsed_days = micros_between(lit(cutoff), "ts") / micros(DAY)
    return (
        clicks.user_clicks(records)
        .groupBy("user_name", floor(elapsed_days).alias("day"))
        .agg(
            count("*").alias("clicks"),
            F.max("ts").alias("last_ts"),
            F.max(elapsed_days).alias("elapsed"),
        )
    )


def _user_features_as_of(daily_clicks: DataFrame, as_of_day: int) -> DataFrame:
    """Build point-in-time features (``inputs``) and the ``returned`` label for users seen before ``as_of_day``."""
    day_offset = col("day") - as_of_day

    def historical_col(name: str) -> Column:
        return when(day_offset < 0, col(name))

    active_days = count_if(day_offset < 0)
    idle_days = as_of_day - F.max(historical_col("elapsed"))
    avg_gap_days = (
        F.max(historical_col("elapsed")) - F.min(historical_col("elapsed")) + 1
    ) / greatest(active_days, lit(1))
    features = array(
        log1p(idle_days),
        log1p(idle_days / avg_gap_days),
        log(active_days),
        count_if(day_offset.between(-HORIZON_DAYS, -1)),
    )
    users = daily_clicks.groupBy("user_name").agg(
        F.sum(historical_col("clicks")).alias("clicks"),
        F.max(historical_col("last_ts")).alias("last_ts"),
        bool_or(day_offset.between(0, HORIZON_DAYS - 1)).alias("returned"),
        features.alias("inputs"),
    )
    return users.filter(col("clicks") > 0)


def train(daily_clicks: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the days before the cutoff and save it to a new path."""
    examples = _user_features_as_of(
        daily_clicks.filter(col("day") < 0), -HORIZON_DAYS
    ).withColumnRenamed("returned", "label")
    train_df = materialize(
        add_prior_examples(examples, lit([0.0] * _NUM_FEATURES), [0.0, 1.0])
    )
    # With so few features, iteratively reweighted least squares needs a tenth of the passes of a gradient method.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, tol=1e-4
    )
    regression.fit(with_features(train_df)).save(model_path)


def predict(daily_clicks: DataFrame, model_path: str) -> DataFrame:
    """Predict the return probability of each user seen before the cutoff, and include the actual outcome."""
    predictions = GeneralizedLinearRegressionModel.load(model_path).transform(
        with_features(_user_features_as_of(daily_clicks, 0))
    )
    return predictions.select(
        "user_name",
        "clicks",
        "last_ts",
        "returned",
        col("prediction").alias("probability"),
    )


def report_metrics(predictions: DataFrame) -> dict[str, float | None]:
    """Log and return the ROC AUC and the mean squared error of both the model and the best constant baseline."""
    label = col("returned").cast("double")
    probability = col("probability")
    errors = predictions.agg(
        avg((probability - label) ** 2).alias("squared_error"),
        var_pop(label).alias("constant_squared_error"),
    )
    metrics = {
        **errors.first().asDict(),
        "area_under_roc": area_under_roc(predictions, probability, label),
    }
    logger.info("Return model: %s", metrics)
    return metrics


def predict_user_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the earlier weeks and predict each user's probability of clicking again in the last week."""
    daily_clicks = materialize(
        count_daily_user_clicks(load(spark, data_dir, "click_log"), DEFAULT_CUTOFF)
    )
    model_path = f"{create_scratch_folder(spark, 'user-return')}/model"
    train(daily_clicks, model_path)
    predictions = materialize(predict(daily_clicks, model_path))
    report_metrics(predictions)
    return predictions
