"""Final, running and point-in-time click counts over a stored log, and the user listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collate, count, count_if, lit, when

from millrace.operators import clicks
from millrace.operators.clicks import TOTAL_KEY, TOTAL_SCOPE, USER_SCOPE
from millrace.operators.ordered import KeyOrder, RunningSum, scan
from millrace.sources.scratch import materialize
from millrace.sources.tables import load


def compute_running_counts(records: DataFrame) -> DataFrame:
    """Compute the user's count and the overall total after each click, ordered by ``seq``."""
    click_events = clicks.all_clicks(records).select("seq", "record_key")
    with_counts = KeyOrder.number(
        click_events, ["seq"], total_count=[], user_count=["record_key"]
    )
    user_count = when(col("record_key").isNotNull(), col("user_count"))
    return with_counts.select(
        "seq", "record_key", user_count.alias("user_count"), "total_count"
    )


def with_counter_keys(lookups: DataFrame) -> DataFrame:
    """Map each lookup to the ``scope`` and ``record_key`` of the counter it queries."""
    by_user = col("by_user")
    return lookups.select(
        "lookup_id",
        "ts",
        when(by_user, USER_SCOPE).otherwise(TOTAL_SCOPE).alias("scope"),
        when(by_user, col("user_id")).otherwise(TOTAL_KEY).alias("record_key"),
    )


def get_counts_as_of(lookups: DataFrame, records: DataFrame) -> DataFrame:
    """Return the click count as of each distinct lookup's timestamp, including late-arriving clicks.

    Lookups are unioned with their counter's clicks and resolved from a running count in event-time
    order, which avoids joining lookups to clicks. The total is treated as another counter.
    """
    counter_keys = ["scope", "record_key"]
    is_lookup = col("is_question")
    increments = clicks.explode_by_counter(records).select(
        *counter_keys, "ts", lit(False).alias("is_question"), "seq"
    )
    lookup_events = with_counter_keys(lookups).select(
        *counter_keys, "ts", lit(True), "lookup_id"
    )
    order = KeyOrder(
        increments.union(lookup_events), counter_keys, ["ts", "is_question", "seq"]
    )
    timeline = order.scan(
        increments.union(lookup_events.distinct()),
        clicks=RunningSum(when(~is_lookup, 1)),
    )
    return timeline.filter(is_lookup).select(
        col("seq").alias("lookup_id"), "ts", "scope", "clicks"
    )


def list_users(counts: DataFrame) -> DataFrame:
    """Return user counts with a ``list_position`` ordered by name, e.g. alice, Bob, user-10, user-2.

    Names use the Unicode root collation, with ties broken by code point. The total key is excluded.
    """
    users = clicks.exclude_total_key(clicks.select_user_counts(counts)).withColumn(
        "collated", collate("user_name", "UNICODE")
    )
    return scan(
        users, [], ["collated", "user_name"], list_position=RunningSum(lit(1))
    ).drop("collated")


def summarize(counts: DataFrame) -> DataFrame:
    """Return one row with the ``total`` and the number of listed users, ``active_users``. Both may be 0."""
    scope = col("scope")
    return counts.agg(
        coalesce(F.sum(when(scope == TOTAL_SCOPE, col("clicks"))), lit(0)).alias(
            "total"
        ),
        count_if((scope == USER_SCOPE) & (col("record_key") != TOTAL_KEY)).alias(
            "active_users"
        ),
    )


def _load_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks.count(load(spark, data_dir, "click_log"))


def ingest_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert deduplicated requests to click records, dropping those with a blank user id."""
    return clicks.from_requests(
        load(spark, data_dir, "click_requests").distinct(), refuse_blank=True
    )


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per user, skipping records with a null key or value."""
    return (
        clicks.user_clicks(load(spark, data_dir, "click_log"))
        .groupBy("user_name")
        .agg(count("*").alias("clicks"))
    )


def count_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all clicks under ``TOTAL_KEY``, including null-key clicks. Returns no rows if there are no clicks."""
    click_events = clicks.all_clicks(load(spark, data_dir, "click_log"))
    return click_events.groupBy(lit(TOTAL_KEY).alias("record_key")).agg(
        count("*").alias("clicks")
    )


def click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final user counts and total as the click counter's output records."""
    return clicks.to_records(_load_click_counts(spark, data_dir))


def user_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's list of users and their counts, numbered in name order."""
    return list_users(materialize(_load_click_counts(spark, data_dir)))


def click_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's summary metrics: total clicks and active users."""
    return summarize(_load_click_counts(spark, data_dir))


def running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click counter's full changelog: the user's count and the total after every click."""
    return compute_running_counts(load(spark, data_dir, "click_log"))


def counts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time click count for each historical lookup."""
    return get_counts_as_of(
        load(spark, data_dir, "count_lookups"), load(spark, data_dir, "click_log")
    )
