"""Delete records from stored logs for user erasure and data retention.

Each log is a versioned table partitioned by UTC date. Only partitions with deleted rows are
rewritten, and each log is updated in a single commit, so a run can be safely retried or resumed. After
the commit, no active data file contains a deleted row. Superseded files are listed by
``SavedTable.unused_paths``; the library never deletes stored data, so the retention job must remove them.
"""

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from millrace.functions.times import utc_date
from millrace.operators import clicks, readings
from millrace.operators.joins import lookup_join
from millrace.operators.records import latest, union
from millrace.sources.saved_table import SavedTable
from millrace.sources.scratch import Scratch, create_scratch_folder
from millrace.sources.tables import load

RETENTION_CUTOFF = datetime(2025, 6, 23, tzinfo=timezone.utc)
# Logs that contain user identifiers, mapped to their record ID column.
PERSONAL_DATA_LOGS = {
    "click_log": "seq",
    "click_requests": "request_id",
    "count_lookups": "lookup_id",
}

_KEY_COLUMNS = ["scope", "record_key"]
_SUM_COLUMNS = ["records", "temp_sum", "humidity_sum"]


def open_log_table(spark: SparkSession, logs_dir: str, name: str) -> SavedTable:
    return SavedTable(spark, f"{logs_dir}/{name}", partition_by="event_date")


def append_to_log_table(
    records: DataFrame, logs_dir: str, name: str, batch_id: int | None = None
) -> None:
    """Append records to the named log table. The write is idempotent when ``batch_id`` is given."""
    log = open_log_table(records.sparkSession, logs_dir, name)
    log.append(
        log.clustered(records.withColumn("event_date", utc_date("ts"))), batch_id
    )


def erase_users(users: DataFrame, logs_dir: str) -> DataFrame:
    """Delete all rows for the given ``user_name`` values and return ``removed`` and ``remaining`` counts per log."""
    spark, report = users.sparkSession, []
    with Scratch() as scratch:
        user_names = scratch.materialize(users.select("user_name").distinct())
        for name in PERSONAL_DATA_LOGS:
            log = open_log_table(spark, logs_dir, name)
            to_delete = lookup_join(
                log.read().withColumn("user_name", _user_column(name)),
                user_names,
                ["user_name"],
                "left_semi",
            )
            removed_by_date = dict(to_delete.groupBy("event_date").count().collect())
            if removed_by_date:
                partition_rows = log.read(removed_by_date).withColumn(
                    "user_name", _user_column(name)
                )
                retained = lookup_join(
                    partition_rows, user_names, ["user_name"], "left_anti"
                ).drop("user_name")
                log.append(log.clustered(retained), replacing=removed_by_date)
            report.append((name, sum(removed_by_date.values()), log.read().count()))
    return spark.createDataFrame(
        report, "log_name string, removed bigint, remaining bigint"
    )


def find_deleted_users(count_updates: DataFrame) -> DataFrame:
    """Return users whose latest valid count update is a tombstone."""
    valid_updates = clicks.classify_updates(count_updates).filter(col("fault").isNull())
    latest_updates = latest(
        valid_updates.select(col("record_key").alias("user_name"), "seq", "clicks"),
        ["user_name"],
        "seq",
    )
    return (
        clicks.exclude_total_key(latest_updates)
        .filter(col("clicks").isNull())
        .select("user_name")
    )


def expire_records(
    spark: SparkSession, logs_dir: str, base_dir: str, cutoff: datetime
) -> None:
    """Roll up weather and click records older than the cutoff into per-key sums in ``base_dir``, then delete them.

    Each run writes new base aggregates. A single commit deletes the records and points the log to the new base.
    """
    cutoff_date = cutoff.astimezone(timezone.utc).date().isoformat()
    for name, aggregate in _AGGREGATORS.items():
        log = open_log_table(spark, logs_dir, name)
        affected_dates = [date for date in log.partitions() if date <= cutoff_date]
        expired = log.read(affected_dates).filter(col("ts") < cutoff)
        if not expired.isEmpty():
            base_path = f"{base_dir}/{name}-{uuid.uuid4().hex}"
            sums = union(
                [aggregate(expired), *_read_base_aggregates(spark, log.version().notes)]
            )
            sums.groupBy(*_KEY_COLUMNS).agg(
                *(F.sum(column).alias(column) for column in _SUM_COLUMNS)
            ).write.parquet(base_path)
            log.append(
                log.read([cutoff_date]).filter(col("ts") >= cutoff),
                replacing=affected_dates,
                notes={"base": base_path},
            )


def rebuild_published_values(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Recompute each key's published value from base aggregates and retained logs, with record counts for both."""
    partial_sums = []
    for name, aggregate in _AGGREGATORS.items():
        log = open_log_table(spark, logs_dir, name)
        version = log.version()
        partial_sums.append(
            aggregate(log.read(version=version)).withColumn("retained", col("records"))
        )
        partial_sums += _read_base_aggregates(spark, version.notes)
    totals = (
        union(partial_sums)
        .groupBy(*_KEY_COLUMNS)
        .agg(*(F.sum(column).alias(column) for column in (*_SUM_COLUMNS, "retained")))
    )
    total_count = col("records")
    retained_count = coalesce("retained", lit(0))
    means = {
        f"{measure}_average": col(f"{measure}_sum") / total_count
        for measure in ("temp", "humidity")
    }
    value = when(col("scope") == "station", readings.format_averages()).otherwise(
        total_count.cast("string")
    )
    return totals.withColumns(means | {"station": col("record_key")}).select(
        *_KEY_COLUMNS,
        (total_count - retained_count).alias("expired"),
        retained_count.alias("retained"),
        value.alias("record_value"),
    )


def _user_column(log_name: str) -> Column:
    if log_name == "click_requests":
        return clicks.request_user()
    return col("record_key" if log_name == "click_log" else "user_id")


def _station_sums(lines: DataFrame) -> DataFrame:
    sums = readings.sum_by_station(
        readings.get_hot_readings_fahrenheit(readings.parse_lines(lines))
    )
    return sums.select(
        lit("station"), "station", "temp_count", "temp_sum", "humidity_sum"
    ).toDF(*_KEY_COLUMNS, *_SUM_COLUMNS)


def _click_sums(records: DataFrame) -> DataFrame:
    return (
        clicks.count(records)
        .select("*", lit(0.0), lit(0.0))
        .toDF(*_KEY_COLUMNS, *_SUM_COLUMNS)
    )


def _read_base_aggregates(spark: SparkSession, metadata: dict) -> list[DataFrame]:
    return [spark.read.parquet(metadata["base"])] if "base" in metadata else []


_AGGREGATORS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "weather_lines": _station_sums,
    "click_log": _click_sums,
}


def erase_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users whose counts were deleted and return the remaining click, request and lookup records."""
    logs_dir = create_scratch_folder(spark, "logs")
    for name in PERSONAL_DATA_LOGS:
        append_to_log_table(load(spark, data_dir, name), logs_dir, name)
    erase_users(find_deleted_users(load(spark, data_dir, "count_updates")), logs_dir)
    columns = ["log_name", "record_id", "ts", "user_name"]
    remaining = union(
        open_log_table(spark, logs_dir, name)
        .read()
        .select(lit(name), id_column, "ts", _user_column(name))
        .toDF(*columns)
        for name, id_column in PERSONAL_DATA_LOGS.items()
    )
    return remaining.groupBy(*columns).agg(count("*").alias("copies"))


def expire_input_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up expired records into base aggregates, then rebuild the published means and counts."""
    logs_dir = create_scratch_folder(spark, "logs")
    for name in _AGGREGATORS:
        append_to_log_table(load(spark, data_dir, name), logs_dir, name)
    expire_records(spark, logs_dir, f"{logs_dir}/base", RETENTION_CUTOFF)
    return rebuild_published_values(spark, logs_dir)
