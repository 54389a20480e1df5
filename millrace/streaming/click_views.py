"""Live views of the click stream: deduplicated counts, hourly counts and a leaderboard."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, lit, row_number, try_divide

from millrace.functions.times import utc_date, utc_hour_start
from millrace.operators import clicks
from millrace.operators.records import union
from millrace.sources.logs import Log, open_log
from millrace.sources.saved_table import KeyedTable, SavedTable, read_table
from millrace.sources.scratch import cached
from millrace.streaming.combine import combine_in_tasks
from millrace.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    Job,
    TriggerInterval,
    run_to_completion,
    start,
)


def start_distinct_clicks(
    spark: SparkSession,
    source: Log | str,
    output: str,
    checkpoint: str,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> Job:
    """Upsert each user's distinct click and resend counts into a table as they change.

    Records with the same timestamp, user and value count as one click. Every click is retained in keyed
    state, so a single lookup detects a duplicate no matter how late it arrives.
    """
    table = KeyedTable(spark, output, ["user_name"])
    records = clicks.user_clicks(open_log(spark, source).stream())
    preaggregated = combine_in_tasks(
        records, ["user_name", "ts", "record_value"], cluster_by="user_name"
    )
    distinct_clicks = preaggregated.dropDuplicates()
    # Count every record as a resend, then subtract one for the first occurrence of each click.
    deltas = union(
        [
            records.select(
                "user_name", lit(0).alias("clicks"), lit(1).alias("resends")
            ),
            distinct_clicks.select(
                "user_name", lit(1).alias("clicks"), lit(-1).alias("resends")
            ),
        ]
    )
    counts = deltas.groupBy("user_name").agg(
        *(F.sum(name).alias(name) for name in ("clicks", "resends"))
    )
    return start("distinct-clicks", counts, table.upsert, [table], checkpoint, every)


def start_hourly_clicks(
    spark: SparkSession,
    source: Log | str,
    output: str,
    checkpoint: str,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> Job:
    """Maintain a table of clicks per user and UTC hour, updating past hours when late clicks arrive.

    Counts are kept in keyed state, so a batch writes the updated hours without reading the table.
    """
    table = KeyedTable(
        spark,
        output,
        ["user_name", "hour_start", "event_date"],
        partition_by="event_date",
    )
    hourly_counts = (
        clicks.user_clicks(open_log(spark, source).stream())
        .groupBy("user_name", utc_hour_start("ts").alias("hour_start"))
        .agg(count("*").alias("clicks"))
        .withColumn("event_date", utc_date("hour_start"))
    )
    return start(
        "hourly-clicks", hourly_counts, table.upsert, [table], checkpoint, every
    )


def start_leaderboard(
    spark: SparkSession,
    source: Log | str,
    output: str,
    checkpoint: str,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
    places: int = 100,
) -> Job:
    """Overwrite the leaderboard after each batch with the top users by clicks, excluding the total key.

    Counts only increase, so only the previous top users and those updated in this batch need to be ranked.
    """
    table = SavedTable(spark, output)
    sort_order = [desc("clicks"), asc("user_name")]

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            total = clicks.get_count(updates).first().clicks
            if total == 0 and table.exists():
                return
            previous_top_users = [table.read()] if table.exists() else []
            candidates = union(
                [
                    clicks.exclude_total_key(clicks.select_user_counts(updates)),
                    *previous_top_users,
                ]
            )
            counts = candidates.groupBy("user_name").agg(
                F.max("clicks").alias("clicks")
            )
            top_users = counts.orderBy(*sort_order).limit(places)
            rank = row_number().over(Window.orderBy(*sort_order)).alias("place")
            share = try_divide("clicks", lit(total)).alias("total_share")
            table.replace(
                top_users.select(rank, "user_name", "clicks", share), batch_id
            )

    return start(
        "leaderboard",
        clicks.count(open_log(spark, source).stream()),
        write_batch,
        [table],
        checkpoint,
        every,
    )


def stream_dedup_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's deduplicated click count and the number of resends excluded from it."""
    run = run_to_completion(start_distinct_clicks, spark, data_dir, "click_log")
    return read_table(spark, run.output)


def stream_hourly_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's hourly click counts over the full click stream, including late clicks."""
    run = run_to_completion(start_hourly_clicks, spark, data_dir, "click_log")
    return read_table(spark, run.output).drop("event_date")


def stream_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard of the top 100 users by clicks after consuming the full click stream."""
    run = run_to_completion(start_leaderboard, spark, data_dir, "click_log")
    return read_table(spark, run.output)
