"""Approximate user metrics from mergeable sketches whose size does not grow with the log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    trunc,
    xxhash64,
)

from millrace.functions.times import utc_date
from millrace.operators import clicks
from millrace.operators.records import union
from millrace.sources.saved_table import KeyedTable, read_table
from millrace.sources.scratch import create_scratch_folder
from millrace.sources.tables import load

# 2^15 registers: at most 32 KB a day, with a standard error of 0.6%.
SKETCH_LG_K = 15
# Per-task sketches are first merged in this many groups, so that no single task merges them all.
MERGE_GROUPS = 256


def save_daily_summaries(
    records: DataFrame, output: str, batch_id: int | None = None
) -> None:
    """Merge click counts and HyperLogLog user sketches into a table with one row per UTC date."""
    # Hash the user names because the sketch skips empty strings, and the empty key is a valid user.
    user_sketch = hll_sketch_agg(xxhash64("user_name"), SKETCH_LG_K)
    daily_summaries = (
        clicks.exclude_total_key(clicks.user_clicks(records))
        .groupBy(utc_date("ts").alias("event_date"))
        .agg(count("*").alias("clicks"), user_sketch.alias("users"))
    )
    merge_exprs = [
        F.sum("clicks").alias("clicks"),
        hll_union_agg("users").alias("users"),
    ]
    KeyedTable(records.sparkSession, output, ["event_date"]).merge(
        daily_summaries, merge_exprs, batch_id
    )


def estimate_active_users(summaries: DataFrame) -> DataFrame:
    """Return exact click counts and estimated distinct users per day, per Monday-to-Sunday week and overall."""

    def aggregate_by_period(grain: str, start: Column | None) -> DataFrame:
        grouped = (
            summaries.groupBy()
            if start is None
            else summaries.groupBy(start.alias("start"))
        )
        return grouped.agg(
            coalesce(F.sum("clicks"), lit(0)).alias("clicks"),
            hll_sketch_estimate(hll_union_agg("users")).alias("users"),
        ).select(
            lit(grain).alias("grain"),
            (lit("all") if start is None else col("start").cast("string")).alias(
                "period_name"
            ),
            "clicks",
            "users",
        )

    day = col("event_date")
    return union(
        [
            aggregate_by_period("day", day),
            aggregate_by_period("week", trunc(day, "week")),
            aggregate_by_period("all", None),
        ]
    )


def find_heavy_users(records: DataFrame, k: int = 1_000) -> DataFrame:
    """Find heavy hitters: every user with at least ``1 / k`` of the clicks, and none with under half that share.

    Builds Spark's frequent-items sketch in one pass. It never underestimates, and with sixteen
    counters per possible heavy hitter it overestimates by less than a quarter of the threshold.
    """
    sketch = call_function("approx_top_k_accumulate", col("user_name"), lit(16 * k))
    partial_sketches = (
        clicks.user_clicks(records)
        .withColumn("group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(sketch.alias("sketch"), count("*").alias("clicks"))
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), lit(16 * k))
    top_users = call_function("approx_top_k_estimate", merged_sketch, lit(2 * k))
    summary = partial_sketches.groupBy(lit("all")).agg(
        top_users.alias("top"), F.sum("clicks").alias("all_clicks")
    )
    candidates = summary.select(
        inline("top").alias("user_name", "clicks"), "all_clicks"
    )
    return candidates.filter(col("clicks") * k >= col("all_clicks"))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users per day, per week and overall, using only the saved daily summaries."""
    output = create_scratch_folder(spark, "daily-users")
    save_daily_summaries(load(spark, data_dir, "click_log"), output)
    return estimate_active_users(read_table(spark, output))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with at least 0.1% of all clicks, using constant memory."""
    return find_heavy_users(load(spark, data_dir, "click_log"))
