"""Batch normalization, validation and routing of a stored message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.strings import utf16_length
from millrace.operators import messages
from millrace.sources.tables import load


def load_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``text_input`` and add each message's normalized text and rejection reason."""
    return messages.validate(load(spark, data_dir, "text_input"))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each message, collapse whitespace and convert to uppercase, leaving keys unchanged."""
    return messages.normalize(load(spark, data_dir, "text_input")).select(
        "seq", "record_key", "clean_text"
    )


def validate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's validation result, including the rejection reason that the dead-letter log omits."""
    return load_verdicts(spark, data_dir).select(
        "seq",
        "record_key",
        "clean_text",
        utf16_length(col("clean_text")).alias("text_length"),
        "reason",
        col("reason").isNull().alias("is_valid"),
    )


def route_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each message to one output record for either the clean or the dead-letter topic."""
    return messages.to_output_records(load_verdicts(spark, data_dir)).select(
        "seq", "topic", "record_key", "record_value"
    )


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the dead-letter records, each with its original key and a fixed notice as its value."""
    return (
        route_records(spark, data_dir)
        .filter(col("topic") == messages.DEAD_LETTER_TOPIC)
        .drop("topic")
    )
