"""Bootstrap a job from a previous run when only that run's published state is available.

The previous state is copied into the checkpoint once and unioned into the aggregation as a second stream.
It is therefore counted exactly once across restarts, and each batch can write its updated rows without
reading the table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from millrace.operators import clicks, readings
from millrace.operators.clicks import TOTAL_KEY, TOTAL_SCOPE, USER_SCOPE
from millrace.plans.weather.state import classify_state_updates, get_latest_state
from millrace.sources.logs import FileLog, Log, open_log
from millrace.sources.saved_table import KeyedTable, read_table
from millrace.sources.tables import RECORD_SCHEMA, read_parquet
from millrace.streaming.count_table import get_latest_published_counts
from millrace.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    Job,
    TriggerInterval,
    run_to_completion,
    start,
)

_SUM_COLUMNS = ["temp_sum", "temp_count", "humidity_sum", "humidity_count"]
_RESTORED_SUMS_SCHEMA = "station string, temp_sum double, temp_count bigint, humidity_sum double, humidity_count bigint"
_RESTORED_COUNTS_SCHEMA = (
    "scope string, record_key string, restored bigint, added bigint"
)


def start_weather_takeover(
    spark: SparkSession,
    earlier: str,
    source: Log | str,
    output: str,
    checkpoint: str,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> Job:
    """Start a job that restores station averages from a previous run's changelog and adds new sensor lines."""
    table = KeyedTable(spark, output, ["station"])
    hot_readings = readings.get_hot_readings_fahrenheit(
        readings.parse_lines(open_log(spark, source).stream())
    )
    increments = hot_readings.select(
        "station", "temperature", lit(1), "humidity", lit(1), lit(True)
    )
    restored_state = _stream_restored_state(
        spark, earlier, checkpoint, _restore_sums, _RESTORED_SUMS_SCHEMA
    ).withColumn("is_new", lit(False))
    origin_flags = [
        bool_or(~col("is_new")).alias("restored"),
        bool_or("is_new").alias("added"),
    ]
    sums = (
        restored_state.union(increments)
        .groupBy("station")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS), *origin_flags)
    )
    return start("weather-takeover", sums, table.upsert, [table], checkpoint, every)


def read_resumed_averages(spark: SparkSession, output: str) -> DataFrame:
    """Read each station's state with its ``origin``: the previous run, new readings or both."""
    origin = (
        when(~col("added"), "restored").when(~col("restored"), "new").otherwise("both")
    )
    return readings.with_averages(
        read_table(spark, output).select(
            "station", origin.alias("origin"), *_SUM_COLUMNS
        )
    )


def start_click_takeover(
    spark: SparkSession,
    earlier: str,
    source: Log | str,
    output: str,
    checkpoint: str,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> Job:
    """Start a job that resumes per-user and total click counts from a previous run's published counts."""
    table = KeyedTable(spark, output, ["scope", "record_key"])
    increments = clicks.explode_by_counter(open_log(spark, source).stream()).select(
        *table.keys, lit(0), lit(1)
    )
    restored_state = _stream_restored_state(
        spark, earlier, checkpoint, _restore_counts, _RESTORED_COUNTS_SCHEMA
    )
    counts = (
        restored_state.union(increments)
        .groupBy(*table.keys)
        .agg(*(F.sum(name).alias(name) for name in ("restored", "added")))
    )
    return start("click-takeover", counts, table.upsert, [table], checkpoint, every)


def read_resumed_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read each counter's ``restored`` and ``added`` clicks, along with their sum."""
    return read_table(spark, output).withColumn(
        "clicks", col("restored") + col("added")
    )


def _stream_restored_state(
    spark: SparkSession,
    changelog_path: str,
    checkpoint: str,
    restore_state: Callable[[DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    state_log = FileLog(spark, f"{checkpoint}/restored")
    if not state_log.has_batch(0):
        state_log.append(
            restore_state(read_parquet(spark, changelog_path, RECORD_SCHEMA)), 0
        )
    return state_log.stream(schema).drop("batch_id")


def _restore_sums(updates: DataFrame) -> DataFrame:
    return get_latest_state(classify_state_updates(updates)).select(
        "station", *_SUM_COLUMNS
    )


def _restore_counts(updates: DataFrame) -> DataFrame:
    """Restore published counts. They have no scope, so ``TOTAL_KEY`` is treated as the total (0 if absent)."""
    is_total = col("record_key") == TOTAL_KEY
    counts = get_latest_published_counts(updates).withColumn(
        "scope", when(is_total, TOTAL_SCOPE).otherwise(USER_SCOPE)
    )
    total = clicks.get_count(counts).withColumn("scope", lit(TOTAL_SCOPE))
    return (
        counts.filter(~is_total)
        .drop("last_seq")
        .unionByName(total)
        .select(
            "scope",
            "record_key",
            col("clicks").alias("restored"),
            lit(0).cast("bigint").alias("added"),
        )
    )


def resume_station_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station averages restored from a previous run's state and updated with new readings."""
    run = run_to_completion(
        start_weather_takeover, spark, data_dir, "average_updates", "weather_lines"
    )
    return read_resumed_averages(spark, run.output)


def resume_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click counts restored from a previous run's published counts and updated with new clicks."""
    run = run_to_completion(
        start_click_takeover, spark, data_dir, "count_updates", "click_log"
    )
    return read_resumed_counts(spark, run.output)
