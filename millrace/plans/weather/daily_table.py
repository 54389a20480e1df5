"""Incrementally load a table of daily station aggregates, with support for late-arriving readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millrace.functions.times import utc_date
from millrace.operators.readings import (
    celsius_to_fahrenheit,
    has_finite_numbers,
    is_hot,
    parse_lines,
)
from millrace.sources.saved_table import KeyedTable, read_table
from millrace.sources.scratch import create_scratch_folder
from millrace.sources.tables import load

# Store sums instead of means so that the same aggregate functions can merge new readings and existing rows.
_MERGE_FUNCTIONS = {
    "readings": F.sum,
    "hot_readings": F.sum,
    "temp_min": F.min,
    "temp_max": F.max,
    "temp_sum": F.sum,
    "humidity_sum": F.sum,
}


def open_daily_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, output, ["station", "event_date"], partition_by="event_date"
    )


def merge_lines(
    table: KeyedTable,
    lines: DataFrame,
    batch_id: int | None = None,
    notes: dict | None = None,
) -> None:
    """Merge finite readings from new lines into their UTC date partitions. Other partitions are unchanged."""
    temperature = celsius_to_fahrenheit(col("temperature"))
    updates = (
        parse_lines(lines)
        .filter(has_finite_numbers())
        .select(
            "station",
            utc_date("ts").alias("event_date"),
            lit(1).alias("readings"),
            is_hot().cast("int").alias("hot_readings"),
            *(temperature.alias(name) for name in ("temp_min", "temp_max", "temp_sum")),
            col("humidity").alias("humidity_sum"),
        )
    )
    table.merge(
        updates,
        [aggregate(name).alias(name) for name, aggregate in _MERGE_FUNCTIONS.items()],
        batch_id,
        notes,
    )


def load_increment(
    lines: DataFrame, output: str, through_seq: int | None = None
) -> None:
    """Merge lines appended since the last run, optionally up to and including ``through_seq``.

    The ``seq`` high-water mark is committed atomically with the rows, so a retry never double-counts,
    and file statistics let Spark skip lines that are already loaded. If files can arrive out of ``seq``
    order, use the streaming job ``start_station_days``, which tracks processed files instead.
    """
    table = open_daily_table(lines.sparkSession, output)
    high_water_mark = table.version().notes.get("through_seq")
    if high_water_mark is not None:
        lines = lines.filter(col("seq") > high_water_mark)
    if through_seq is not None:
        lines = lines.filter(col("seq") <= through_seq)
    max_seq = lines.agg(F.max("seq")).first()[0]
    if max_seq is not None or not table.exists():
        merge_lines(table, lines, notes={"through_seq": max_seq})


def read_daily(spark: SparkSession, output: str) -> DataFrame:
    """Return counts, extremes and means per station and UTC date, with temperatures in Fahrenheit."""
    means = {
        f"{name}_mean": col(f"{name}_sum") / col("readings")
        for name in ("temp", "humidity")
    }
    return read_table(spark, output).withColumns(means).drop("temp_sum", "humidity_sum")


def backfill(lines: DataFrame, output: str, increments: int) -> None:
    """Load a full log in increments so that a failure loses at most one increment of work."""
    min_seq, max_seq = lines.agg(F.min("seq"), F.max("seq")).first()
    for increment in range(1, increments + 1):
        load_increment(
            lines,
            output,
            (
                None
                if min_seq is None
                else min_seq + (max_seq - min_seq) * increment // increments
            ),
        )


def station_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sensor log in three increments and return the daily station aggregates."""
    output = create_scratch_folder(spark, "station-days")
    backfill(load(spark, data_dir, "weather_lines"), output, increments=3)
    return read_daily(spark, output)
