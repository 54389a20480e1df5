"""Export and parse JSON readings, and aggregate them together with the line feed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count_if, lit, when

from millrace.operators.json_records import READING_FIELDS, decode, encode
from millrace.operators.readings import (
    classify_lines,
    get_hot_readings_fahrenheit,
    convert_to_fahrenheit,
    is_hot,
    means,
)
from millrace.operators.records import rekey
from millrace.plans.weather.parsing import parse_readings
from millrace.sources.logs import FileLog, Log, open_log
from millrace.sources.scratch import materialize, create_scratch_folder
from millrace.sources.tables import RECORD_SCHEMA, load

logger = logging.getLogger(__name__)

EXPORTED_READING_SCHEMA = f"{RECORD_SCHEMA}, temperature double, humidity double"


def export_readings(readings: DataFrame, output: Log | str, batch_id: int) -> None:
    """Append hot readings in Fahrenheit to a log as JSON keyed by station. File log writes are idempotent per batch."""
    keyed = rekey(get_hot_readings_fahrenheit(readings), col("station"))
    records = keyed.select(
        "seq",
        "ts",
        "record_key",
        encode(READING_FIELDS).alias("record_value"),
        "temperature",
        "humidity",
    )
    open_log(readings.sparkSession, output).append(records, batch_id)


def combine_feeds(
    lines: DataFrame, json_records: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Return per-station averages of hot readings from both feeds, and malformed record counts by error type.

    Errors are counted in the same aggregation as the station averages, so each feed is parsed once.
    """
    columns = ["station", "temperature", "humidity"]
    parsed_lines = classify_lines(lines).select(
        *columns,
        lit("line").alias("feed"),
        concat(lit("line:"), "reason").alias("fault"),
    )
    parsed_json = decode(json_records, READING_FIELDS).select(
        *columns,
        lit("json").alias("feed"),
        when(col("status") == "error", "json:error").alias("fault"),
    )
    is_valid = col("fault").isNull()
    combined = parsed_lines.unionByName(parsed_json).filter(
        ~is_valid | (is_hot() & col("station").isNotNull())
    )
    totals = materialize(
        convert_to_fahrenheit(combined)
        .groupBy("fault", when(is_valid, col("station")).alias("station"))
        .agg(
            count_if(col("feed") == "line").alias("line_readings"),
            count_if(col("feed") == "json").alias("json_readings"),
            *means(),
        )
    )
    error_counts = dict(
        totals.filter(~is_valid)
        .select("fault", col("line_readings") + col("json_readings"))
        .collect()
    )
    if error_counts:
        logger.warning("Skipped unreadable records: %s", error_counts)
    return totals.filter(is_valid).drop("fault"), error_counts


def encode_readings_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export hot readings in Fahrenheit to a log of JSON records keyed by station, and read them back."""
    log = FileLog(spark, create_scratch_folder(spark, "readings"))
    export_readings(parse_readings(spark, data_dir), log, batch_id=0)
    return log.read(EXPORTED_READING_SCHEMA).drop("ts", "batch_id")


def decode_readings_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON readings into typed columns, distinguishing null records from malformed ones."""
    decoded = decode(load(spark, data_dir, "reading_json"), READING_FIELDS)
    return decoded.select("seq", "status", "station", "temperature", "humidity")


def combined_feed_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station averages across both wire formats: comma-separated lines and JSON."""
    averages, _ = combine_feeds(
        load(spark, data_dir, "weather_lines"), load(spark, data_dir, "reading_json")
    )
    return averages
