"""Data quality checks for click counts: lost or surplus clicks, and bursts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, when

from millrace.functions.times import period_number, utc_date, utc_midnight
from millrace.operators import clicks
from millrace.operators.joins import lookup_join
from millrace.operators.records import collect_distinct_values, union
from millrace.operators.trailing import compute_trailing_sums
from millrace.sources.scratch import materialize
from millrace.sources.tables import load


def reconcile_clicks_with_requests(
    requests: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the users and UTC dates whose logged click count differs from their distinct request count.

    The request log has shorter retention than the click log, so only dates with a request are compared.
    """
    day = utc_date("ts").alias("event_date")
    distinct_requests = requests.select(
        "request_id", day, clicks.request_user().alias("user_name")
    ).distinct()
    dates = collect_distinct_values(requests, day)
    # Unlike the date list filter, a lower bound on the timestamp lets the scan skip older files.
    recent_records = (
        records.filter(col("ts") >= utc_midnight(min(dates))) if dates else records
    )
    logged_clicks = (
        clicks.user_clicks(recent_records)
        .select(day, "user_name")
        .filter(col("event_date").isin(dates))
    )
    totals = (
        union([distinct_requests, logged_clicks])
        .groupBy("event_date", "user_name")
        .agg(
            count("request_id").alias("requests"),
            count_if(col("request_id").isNull()).alias("clicks"),
        )
    )
    finding = when(col("requests") > col("clicks"), "lost").otherwise("surplus")
    return totals.filter(col("requests") != col("clicks")).withColumn(
        "finding", finding
    )


def find_bursts(
    records: DataFrame,
    duration: timedelta = timedelta(seconds=60),
    min_clicks: int = 20,
) -> DataFrame:
    """Find users with at least ``min_clicks`` clicks within ``duration``. Clicks sharing a timestamp count once.

    A burst overlaps at most two tumbling windows, so one of them holds at least half of it. A cheap
    count per window therefore filters out most users before any clicks are sorted.
    """
    click_events = clicks.user_clicks(records).select("user_name", "ts", "seq")
    candidate_windows = (
        click_events.groupBy("user_name", period_number("ts", duration))
        .count()
        .filter(2 * col("count") >= min_clicks)
    )
    candidate_users = materialize(candidate_windows.select("user_name").distinct())
    rates = compute_trailing_sums(
        lookup_join(click_events, candidate_users, ["user_name"]),
        ["user_name"],
        duration,
        pace=lit(1),
    )
    per_rate = rates.groupBy("user_name", "pace").agg(
        count("*").alias("clicks"), F.min("ts").alias("first_ts")
    )
    user_stats = per_rate.groupBy("user_name").agg(
        F.max("pace").alias("peak_clicks"),
        max_by("first_ts", "pace").alias("peak_ts"),
        F.sum(when(col("pace") >= min_clicks, col("clicks"))).alias("fast_clicks"),
        F.sum("clicks").alias("clicks"),
    )
    return user_stats.filter(col("peak_clicks") >= min_clicks)


def reconcile_requests_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the users and days whose logged clicks differ from their acknowledged requests."""
    return reconcile_clicks_with_requests(
        load(spark, data_dir, "click_requests"), load(spark, data_dir, "click_log")
    )


def click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users whose counts are inflated by twenty or more clicks within a minute."""
    return find_bursts(load(spark, data_dir, "click_log"))
