"""Exact reports on user click activity over time.

Each report first aggregates the log to one row per user and period. Windows only run over those rows
or daily totals, so their size is bounded by the date range, regardless of a user's click volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    format_string,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from millrace.functions.times import HOUR, period_number, utc_date
from millrace.operators import clicks
from millrace.operators.records import union
from millrace.sources.tables import load

WEEK_DAYS = 7


def roll_up_by_time(records: DataFrame) -> DataFrame:
    """Count clicks, null-key clicks and distinct users per UTC hour, per UTC date and overall."""
    hour = pmod(period_number("ts", HOUR), lit(24)).alias("hour")
    hourly = (
        clicks.all_clicks(records)
        .groupBy("record_key", utc_date("ts").alias("day"), hour)
        .count()
    )
    daily = hourly.groupBy("record_key", "day").agg(F.sum("count").alias("count"))
    overall = daily.groupBy("record_key").agg(F.sum("count").alias("count"))

    def aggregate_by_period(
        per_user: DataFrame, group_cols: list[str], grain: str, period_name: Column
    ) -> DataFrame:
        totals = per_user.groupBy(*group_cols).agg(
            coalesce(F.sum("count"), lit(0)).alias("clicks"),
            coalesce(
                F.sum(when(col("record_key").isNull(), col("count"))), lit(0)
            ).alias("keyless_clicks"),
            count("record_key").alias("users"),
        )
        return totals.select(
            lit(grain).alias("grain"), period_name.alias("period_name"), "*"
        ).drop(*group_cols)

    day_label = col("day").cast("string")
    return union(
        [
            aggregate_by_period(
                hourly,
                ["day", "hour"],
                "hour",
                format_string("%s %02d", day_label, "hour"),
            ),
            aggregate_by_period(daily, ["day"], "day", day_label),
            aggregate_by_period(overall, [], "all", lit("all")),
        ]
    )


def _active_days(user_clicks: DataFrame) -> DataFrame:
    return user_clicks.select(
        "user_name", utc_date("ts").alias("event_date")
    ).distinct()


def track_active_users(records: DataFrame) -> DataFrame:
    """Count active, new, seven-day active and cumulative users by date, excluding the total key.

    Each active day starts an interval that lasts seven days or until the user's next active day. A user's
    intervals never overlap, so counting them gives distinct users without exploding each user to seven dates.
    """
    user_window = Window.partitionBy("user_name").orderBy("event_date")
    days_until_next = datediff(lead("event_date").over(user_window), "event_date")
    intervals = _active_days(
        clicks.exclude_total_key(clicks.user_clicks(records))
    ).select(
        "event_date",
        least(days_until_next, lit(WEEK_DAYS)).alias("days"),
        lag("event_date").over(user_window).isNull().alias("is_new"),
    )
    interval_counts = intervals.groupBy(*intervals.columns).count()
    exploded = interval_counts.withColumn(
        "later", explode(sequence(lit(0), col("days") - 1))
    )

    def count_users_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_active_day = col("later") == 0
    daily = exploded.groupBy(date_add("event_date", "later").alias("event_date")).agg(
        count_users_if(is_active_day).alias("active_users"),
        count_users_if(is_active_day & col("is_new")).alias("new_users"),
        F.sum("count").alias("active_7d"),
    )
    cumulative_users = F.sum("new_users").over(Window.orderBy("event_date"))
    return daily.filter(col("active_users") > 0).withColumn(
        "users_so_far", cumulative_users
    )


def retention_by_cohort(records: DataFrame) -> DataFrame:
    """Compute day-N retention, with cohorts defined by the UTC date of each user's first click."""
    first_date = F.min("event_date").over(Window.partitionBy("user_name"))
    cohort_activity = (
        _active_days(clicks.user_clicks(records))
        .withColumn("cohort_date", first_date)
        .groupBy(
            "cohort_date", datediff("event_date", "cohort_date").alias("days_later")
        )
        .agg(count("*").alias("users"))
    )
    # Every user is active on day 0, so a cohort's maximum count is its size.
    with_cohort_size = cohort_activity.withColumn(
        "cohort_size", F.max("users").over(Window.partitionBy("cohort_date"))
    )
    return with_cohort_size.withColumn("retention", col("users") / col("cohort_size"))


def click_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report click and user counts by hour, by day and overall."""
    return roll_up_by_time(load(spark, data_dir, "click_log"))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dashboard's cumulative user count by day, along with new, daily and seven-day active users."""
    return track_active_users(load(spark, data_dir, "click_log"))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many users return on each day after their first click."""
    return retention_by_cohort(load(spark, data_dir, "click_log"))
