"""Score users by how automated their clicks appear, so that bot traffic can be discounted.

Bots click faster or more regularly than humans. The baseline is estimated from the users themselves
using medians, which are robust to a minority of bots.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    stddev_samp,
    tanh,
    try_divide,
    when,
)

from millrace.functions.times import micros, micros_between
from millrace.operators import clicks
from millrace.operators.ordered import RunningLast, scan
from millrace.sources.saved_table import SavedTable, read_table
from millrace.sources.scratch import materialize, create_scratch_folder
from millrace.sources.tables import load

SESSION_TIMEOUT = timedelta(minutes=30)
MIN_TRAINING_INTERVALS = 5
# A user this many standard deviations faster or more regular than the baseline scores 0.5.
ANOMALY_THRESHOLD = 3.0
_NORMAL_INTERQUARTILE_RANGE = 1.349


def compute_click_interval_stats(click_log_df: DataFrame) -> DataFrame:
    """Compute the count, mean and standard deviation of each user's in-session click intervals, in log seconds.

    Zero-length intervals are excluded, since a resent click has the same timestamp as its original.
    """
    clicks_df = clicks.user_clicks(click_log_df).select("user_name", "ts", "seq")
    lagged_df = scan(
        clicks_df,
        ["user_name"],
        ["ts", "seq"],
        previous=RunningLast(col("ts"), exclusive=True),
    )
    interval_micros = micros_between("previous", "ts")
    log_interval = when(
        interval_micros.between(1, micros(SESSION_TIMEOUT)), log(interval_micros / 1e6)
    )
    return lagged_df.groupBy("user_name").agg(
        count("*").alias("clicks"),
        count(log_interval).alias("pauses"),
        avg(log_interval).alias("tempo"),
        stddev_samp(log_interval).alias("variation"),
    )


def train(stats_df: DataFrame, model_path: str) -> None:
    """Save the baseline: the median and IQR-based standard deviation of ``tempo`` and ``variation`` across users."""
    agg_exprs = []
    for feature in ("tempo", "variation"):
        quartiles = percentile_approx(feature, [0.25, 0.5, 0.75])
        robust_stddev = (quartiles[2] - quartiles[0]) / _NORMAL_INTERQUARTILE_RANGE
        agg_exprs += [
            quartiles[1].alias(feature),
            robust_stddev.alias(f"{feature}_spread"),
        ]
    baseline_df = stats_df.filter(col("pauses") >= MIN_TRAINING_INTERVALS).agg(
        *agg_exprs
    )
    SavedTable(stats_df.sparkSession, model_path).replace(baseline_df)


def score(stats_df: DataFrame, model_path: str) -> DataFrame:
    """Return each user's automation ``score`` from 0 to 1, and their click count discounted by it.

    The fewer intervals a user has, the more of their deviation is attributed to sampling error. Users
    with no intervals score 0.
    """
    baseline = read_table(stats_df.sparkSession, model_path).first()
    within_user_variance = lit(baseline.variation).cast("double") ** 2

    def stddevs_below_baseline(feature: str, sample_size: Column) -> Column:
        variance = lit(baseline[f"{feature}_spread"]).cast("double") ** 2 + try_divide(
            within_user_variance, sample_size
        )
        return try_divide(lit(baseline[feature]) - col(feature), sqrt(variance))

    num_intervals = col("pauses")
    z_score = greatest(
        stddevs_below_baseline("tempo", num_intervals),
        stddevs_below_baseline("variation", 2 * (num_intervals - 1)),
    )
    automation_score = coalesce((1 + tanh(z_score - ANOMALY_THRESHOLD)) / 2, lit(0.0))
    return stats_df.select(
        "user_name",
        "clicks",
        "pauses",
        exp("tempo").alias("typical_pause_s"),
        "variation",
        automation_score.alias("score"),
        (col("clicks") * (1 - automation_score)).alias("discounted_clicks"),
    )


def score_automated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a baseline on the click log and score each user by how much faster or more regularly they click."""
    stats_df = materialize(
        compute_click_interval_stats(load(spark, data_dir, "click_log"))
    )
    model_path = create_scratch_folder(spark, "click-rhythms")
    train(stats_df, model_path)
    return score(stats_df, model_path)
