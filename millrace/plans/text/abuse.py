"""Detect abuse that per-message validation cannot catch: message floods and spam rings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from millrace.functions.times import utc_date
from millrace.operators import messages
from millrace.operators.components import connected_components
from millrace.operators.joins import lookup_join
from millrace.operators.messages import DEFAULT_RULES, ValidationRules
from millrace.plans.text.validation import load_verdicts
from millrace.sources.scratch import materialize
from millrace.sources.tables import load


def find_floods(
    records: DataFrame, min_posts: int = 5, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Find texts that a sender posted at ``min_posts`` or more distinct timestamps on one UTC date.

    Resends have the same timestamp as the original, so they are deduplicated before counting.
    """
    posts = (
        messages.normalize(records.filter(col("record_key").isNotNull()))
        .filter(col("clean_text") != "")
        .select(col("record_key").alias("sender"), "clean_text", "ts")
        .distinct()
    )
    return (
        posts.groupBy("sender", utc_date("ts").alias("event_date"), "clean_text")
        .agg(
            count("*").alias("posts"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .filter(col("posts") >= min_posts)
        .withColumn("is_valid", rules.reason(col("clean_text")).isNull())
    )


def find_abuse_rings(validated: DataFrame) -> DataFrame:
    """Find rings: connected components of senders linked by shared forbidden texts.

    A ring is identified by its minimum sender key. Each sender is linked only to the minimum sender of
    each of their texts, so a widely shared text yields a star graph rather than a quadratic number of edges.
    """
    posts = materialize(
        messages.filter_forbidden(validated.filter(col("record_key").isNotNull()))
        .groupBy(col("record_key").alias("sender"), "clean_text")
        .agg(count("*").alias("messages"))
    )
    text_stats = posts.groupBy("clean_text").agg(
        F.min("sender").alias("b"), count("*").alias("senders")
    )
    edges = lookup_join(
        posts, materialize(text_stats.filter(col("senders") > 1)), ["clean_text"]
    )
    components = connected_components(edges.select(col("sender").alias("a"), "b"))

    members = components.withColumnRenamed("node", "sender")
    message_counts = posts.groupBy("sender").agg(F.sum("messages").alias("messages"))
    rings = (
        members.join(message_counts, "sender")
        .groupBy("component")
        .agg(
            F.min("sender").alias("ring"),
            count("*").alias("ring_size"),
            F.sum("messages").alias("ring_messages"),
        )
    )
    return lookup_join(members, materialize(rings), ["component"]).drop("component")


def message_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report senders who post the same message five or more times in a day."""
    return find_floods(load(spark, data_dir, "text_input"))


def spam_sender_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group senders linked by the same forbidden messages so that each ring can be handled as a unit."""
    return find_abuse_rings(load_verdicts(spark, data_dir))
