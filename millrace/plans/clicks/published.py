"""Reports derived from published cumulative counts, for when the raw clicks are no longer available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from millrace.functions.times import utc_date
from millrace.operators.clicks import classify_updates
from millrace.operators.ordered import KeyOrder, RunningLast, RunningMax, RunningSum
from millrace.sources.tables import load

# Sentinel for a deletion. Valid counts are never negative.
_DELETED_COUNT = -1


def audit_counts(updates: DataFrame) -> DataFrame:
    """Return updates with a null key, an invalid value, or a count no higher than the previous one."""
    count = col("clicks")
    previous = col("previous")
    is_valid = col("fault").isNull()
    effective_count = when(is_valid, coalesce(count, lit(_DELETED_COUNT)))
    order = KeyOrder(updates, ["record_key"], ["seq"])
    with_previous = order.scan(
        classify_updates(updates), previous=RunningLast(effective_count, exclusive=True)
    )
    finding = coalesce(
        "fault", when(count < previous, "fell").when(count == previous, "repeated")
    )
    return with_previous.select(
        "seq",
        "record_key",
        "record_value",
        finding.alias("finding"),
        when(is_valid, previous).alias("previous_count"),
    ).filter(col("finding").isNotNull())


def compute_daily_increases(updates: DataFrame) -> DataFrame:
    """Sum the increases above the high-water mark since the last deletion, per key and UTC date.

    A redelivered count adds nothing. Ordering counts by generation (the number of preceding
    deletions) lets a single running maximum reset at each deletion.
    """
    count, generation = col("clicks"), col("life")
    valid_updates = (
        classify_updates(updates)
        .filter(col("fault").isNull())
        .select("record_key", "seq", "ts", count)
    )
    order = KeyOrder(updates, ["record_key"], ["seq"])
    with_generation = order.scan(
        valid_updates, life=RunningSum(count.isNull().cast("int"))
    ).filter(count.isNotNull())
    with_max = order.scan(
        with_generation, highest=RunningMax(struct(generation, count), exclusive=True)
    )
    high_water_mark = when(
        col("highest.life") == generation, col("highest.clicks")
    ).otherwise(0)
    return with_max.groupBy("record_key", utc_date("ts").alias("event_date")).agg(
        F.count("*").alias("updates"),
        F.sum(greatest(count - high_water_mark, lit(0))).alias("increase"),
    )


def audit_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report published counts that are invalid or not strictly increasing."""
    return audit_counts(load(spark, data_dir, "count_updates"))


def daily_count_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive clicks per key and day from published cumulative counts."""
    return compute_daily_increases(load(spark, data_dir, "count_updates"))
