"""Snapshot station state as JSON, restore it from a changelog, and audit that changelog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    try_divide,
    when,
)

from millrace.functions.numbers import is_finite
from millrace.operators.json_records import STATION_STATE_FIELDS, decode, encode
from millrace.operators.ordered import KeyOrder, RunningLast
from millrace.operators.records import latest
from millrace.plans.weather.averages import station_averages
from millrace.sources.logs import FileLog, Log, open_log
from millrace.sources.saved_table import KeyedTable, SavedTable, read_table
from millrace.sources.scratch import cached, create_scratch_folder
from millrace.sources.tables import RECORD_SCHEMA, load

METRIC_COLUMNS = [
    field.column for field in STATION_STATE_FIELDS if field.column != "station"
]
AVERAGE_TOLERANCE = 1e-6
SNAPSHOT_SCHEMA = (
    f"{RECORD_SCHEMA}, temp_count bigint, temp_average double, humidity_average double"
)


def save_snapshot(state: DataFrame, output: Log | str, number: int) -> None:
    """Append each station's state to a changelog as JSON so that another run can restore it.

    The snapshot ``number`` is used as each record's ``seq``, so later snapshots take precedence.
    A file log ignores a number that has already been written.
    """
    records = state.select(
        lit(number).cast("bigint").alias("seq"),
        current_timestamp().alias("ts"),
        col("station").alias("record_key"),
        encode(STATION_STATE_FIELDS).alias("record_value"),
        "temp_count",
        "temp_average",
        "humidity_average",
    )
    open_log(state.sparkSession, output).append(records, number)


def classify_state_updates(updates: DataFrame) -> DataFrame:
    """Decode a changelog and add a ``fault`` column, which is null for valid states and tombstones."""
    reject_reason = when(col("status") == "error", "undecodable").when(
        col("record_key").isNull(), "no_key"
    )
    return decode(updates, STATION_STATE_FIELDS).withColumn("fault", reject_reason)


def get_latest_state(classified: DataFrame) -> DataFrame:
    """Return each key's latest valid state by ``seq``, exactly as stored, unless a tombstone follows it."""
    valid_updates = classified.filter(col("fault").isNull()).select(
        col("record_key").alias("station"),
        col("seq").alias("last_seq"),
        "status",
        *METRIC_COLUMNS,
    )
    return (
        latest(valid_updates, ["station"], by="last_seq")
        .filter(col("status") == "ok")
        .drop("status")
    )


def restore(updates: DataFrame, output_path: str, quarantine_path: str) -> None:
    """Rebuild the station state table from its changelog and quarantine invalid records."""
    spark = updates.sparkSession
    rejected_value = when(col("fault").isNotNull(), col("record_value"))
    with cached(
        classify_state_updates(updates).withColumn("record_value", rejected_value)
    ) as classified:
        KeyedTable(spark, output_path, ["station"]).replace(
            get_latest_state(classified)
        )
        invalid_updates = classified.filter(col("fault").isNotNull())
        SavedTable(spark, quarantine_path).replace(
            invalid_updates.select(*updates.columns, "fault")
        )


def audit_state_updates(updates: DataFrame) -> DataFrame:
    """Return changelog records that violate the analyser's invariants, each with its first failed check."""
    status = col("status")
    key = col("record_key")
    station = col("station")
    count = col("temp_count")

    def is_non_finite(metric: str) -> Column:
        return ~(is_finite(col(f"{metric}_sum")) & is_finite(col(f"{metric}_average")))

    def has_average_mismatch(metric: str) -> Column:
        return (
            F.abs(col(f"{metric}_average") - try_divide(f"{metric}_sum", count))
            > AVERAGE_TOLERANCE
        )

    row_error = (
        when(status == "null", None)
        .when(status == "error", "undecodable")
        .when(key.isNull() | ~key.eqNullSafe(station), "key_mismatch")
        .when((count != col("humidity_count")) | (count < 1), "bad_counts")
        .when(is_non_finite("temp") | is_non_finite("humidity"), "non_finite")
        .when(
            has_average_mismatch("temp") | has_average_mismatch("humidity"),
            "wrong_average",
        )
    )
    # A tombstone resets the level to 0, which is below any count that passes the row-level checks.
    level = when(status != "error", coalesce(count, lit(0)))
    checked = decode(updates, STATION_STATE_FIELDS).select(
        "seq", key, row_error.alias("flaw"), level.alias("level")
    )
    ordered = KeyOrder(updates, ["record_key"], ["seq"]).scan(
        checked, before=RunningLast(col("level"), exclusive=True)
    )
    is_non_increasing = (col("level") > 0) & (col("before") >= col("level"))
    findings = ordered.select(
        "seq",
        key,
        coalesce("flaw", when(is_non_increasing, "not_rising")).alias("finding"),
    )
    return findings.filter(col("finding").isNotNull())


def encode_averages_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of each station's cumulative state as JSON records."""
    log = FileLog(spark, create_scratch_folder(spark, "snapshot"))
    save_snapshot(station_averages(spark, data_dir), log, number=0)
    return log.read(SNAPSHOT_SCHEMA).drop("seq", "ts", "batch_id")


def decode_averages_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the JSON station changelog into typed columns, distinguishing tombstones from malformed records."""
    decoded = decode(load(spark, data_dir, "average_updates"), STATION_STATE_FIELDS)
    return decoded.select("seq", "record_key", "status", "station", *METRIC_COLUMNS)


def restore_station_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station state table rebuilt from its changelog, with deletes applied."""
    scratch_dir = create_scratch_folder(spark, "restore")
    restore(
        load(spark, data_dir, "average_updates"),
        f"{scratch_dir}/state",
        f"{scratch_dir}/quarantine",
    )
    return read_table(spark, f"{scratch_dir}/state")


def audit_station_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station changelog records that violate the analyser's invariants."""
    return audit_state_updates(load(spark, data_dir, "average_updates"))
