"""Check whether each acknowledged click request appears in the click log within the delivery timeout.

A stream-stream join needs watermarks, which would drop late matches, and it pairs every request with
every nearby click. Instead, state is keyed by user and a time bucket as long as the timeout (``patience``).
Each bucket holds its requests and all their candidate clicks, so a micro-batch reads and re-evaluates only
the buckets it updates, no matter how late its records arrive.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from millrace.functions.times import micros, micros_between, period_number, utc_date
from millrace.operators import clicks
from millrace.operators.records import evaluate_once, union
from millrace.sources.logs import Log, open_log
from millrace.sources.saved_table import KeyedTable, read_table
from millrace.sources.tables import CLICK_REQUEST_SCHEMA
from millrace.streaming.combine import combine_in_tasks
from millrace.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    Job,
    TriggerInterval,
    run_to_completion,
    start,
)

DELIVERY_TIMEOUT = timedelta(seconds=2)


def match_requests_to_clicks(
    requests: DataFrame,
    click_records: DataFrame,
    patience: timedelta = DELIVERY_TIMEOUT,
) -> DataFrame:
    """Match each distinct request to the user's next click within the ``patience`` timeout, if any.

    Accepts batch or streaming DataFrames. Only a user's first click at a given timestamp can match, so
    clicks are deduplicated up front to reduce bursts of retries.
    """
    period = period_number("ts", patience)
    user_clicks = combine_in_tasks(
        clicks.user_clicks(click_records), ["user_name", "ts"], seq="min"
    )
    events = union(
        [
            requests.select(
                "request_id",
                clicks.request_user().alias("user_name"),
                "ts",
                period.alias("period"),
            ),
            user_clicks.withColumn("period", explode(array(period, period - 1))),
        ]
    )
    # Nulls sort first, so a request precedes clicks with the same timestamp.
    sorted_events = sort_array(collect_set(struct("ts", "seq", "request_id")))
    buckets = events.groupBy("user_name", "period").agg(sorted_events.alias("events"))
    buckets = evaluate_once(
        buckets, clicks=F.filter("events", lambda event: event["request_id"].isNull())
    )

    def with_next_click(request: Column, num_prior_requests: Column) -> Column:
        num_prior_clicks = request["place"] - num_prior_requests
        return request.withField("next", get("clicks", num_prior_clicks))

    indexed_events = transform(
        "events", lambda event, index: event.withField("place", index)
    )
    paired_requests = transform(
        F.filter(indexed_events, lambda event: event["request_id"].isNotNull()),
        with_next_click,
    )
    delay_us = micros_between("ts", "next.ts")
    is_delivered = coalesce(delay_us <= micros(patience), lit(False))
    return buckets.select("user_name", inline(paired_requests)).select(
        "request_id",
        "user_name",
        "ts",
        utc_date("ts").alias("event_date"),
        is_delivered.alias("delivered"),
        when(is_delivered, col("next.seq")).alias("click_seq"),
        when(is_delivered, delay_us).alias("delay_us"),
    )


def start_request_delivery(
    spark: SparkSession,
    requests: Log | str,
    source: Log | str,
    output: str,
    checkpoint: str,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
    patience: timedelta = DELIVERY_TIMEOUT,
) -> Job:
    """Start a job that upserts each request's delivery status and corrects it when a late click arrives."""
    table = KeyedTable(spark, output, ["request_id"], partition_by="event_date")
    request_stream = open_log(spark, requests).stream(CLICK_REQUEST_SCHEMA)
    delivery_statuses = match_requests_to_clicks(
        request_stream, open_log(spark, source).stream(), patience
    )
    return start(
        "request-delivery", delivery_statuses, table.upsert, [table], checkpoint, every
    )


def stream_request_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click request with the click that followed it within two seconds, if any."""
    run = run_to_completion(
        start_request_delivery, spark, data_dir, "click_requests", "click_log"
    )
    return read_table(spark, run.output).select(
        "request_id", "user_name", "delivered", "click_seq", "delay_us"
    )
