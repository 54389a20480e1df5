"""Apply the weather analyser's stateless transformations to a stored log of sensor lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.operators.readings import (
    get_hot_readings_fahrenheit,
    convert_to_fahrenheit,
    is_hot,
    parse_lines,
    rejected_lines,
)
from millrace.operators.records import rekey
from millrace.sources.saved_table import SavedTable, read_table
from millrace.sources.scratch import create_scratch_folder
from millrace.sources.tables import load


def quarantine_lines(lines: DataFrame, quarantine_path: str) -> None:
    """Overwrite the quarantine table with the raw lines that fail to parse and their rejection reasons."""
    SavedTable(lines.sparkSession, quarantine_path).replace(rejected_lines(lines))


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all well-formed sensor lines into typed columns, with temperatures in Celsius."""
    return parse_lines(load(spark, data_dir, "weather_lines")).select(
        "seq", "ts", "station", "temperature", "humidity"
    )


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return sensor lines that are blank, have the wrong field count or contain non-numeric values."""
    quarantine_path = create_scratch_folder(spark, "quarantine")
    quarantine_lines(load(spark, data_dir, "weather_lines"), quarantine_path)
    return read_table(spark, quarantine_path).drop("ts")


def filter_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings strictly above 30 degrees Celsius, without converting units."""
    return parse_readings(spark, data_dir).filter(is_hot())


def to_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with temperatures converted to Fahrenheit."""
    return convert_to_fahrenheit(parse_readings(spark, data_dir))


def rekey_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hot readings in Fahrenheit, keyed by station instead of source gateway."""
    return rekey(
        get_hot_readings_fahrenheit(parse_readings(spark, data_dir)), col("station")
    )
