"""Reprocess dead letters after the validation rules have been relaxed.

Clean messages and dead letters are two partitions of one versioned table. Messages therefore move
between them in one atomic commit, so a crash cannot duplicate or lose a message.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace.operators import messages
from millrace.operators.messages import (
    CLEAN_TOPIC,
    DEAD_LETTER_TOPIC,
    DEFAULT_RULES,
    ValidationRules,
)
from millrace.sources.saved_table import SavedTable, read_table
from millrace.sources.scratch import create_scratch_folder
from millrace.sources.tables import load

_OUTPUT_COLUMNS = ["seq", "topic", "record_key", "record_value"]


def route_to_tables(
    records: DataFrame, output: str, rules: ValidationRules = DEFAULT_RULES
) -> None:
    """Validate a stored message log and overwrite the output with its clean messages and dead letters."""
    routed = messages.to_output_records(messages.validate(records, rules))
    _open_output_table(records.sparkSession, output).replace(
        routed.select(*_OUTPUT_COLUMNS, lit(False).alias("redriven"))
    )


def redrive(records: DataFrame, output: str, rules: ValidationRules) -> None:
    """Revalidate dead letters and move those that pass to the clean partition without rewriting its files.

    Dead letters do not retain the original text, so it is looked up in ``records``. If the original is
    missing, the dead letter stays in place. The operation is idempotent.
    """
    table = _open_output_table(records.sparkSession, output)
    dead_letters = (
        table.read()
        .filter(col("topic") == DEAD_LETTER_TOPIC)
        .select("seq", "record_key")
    )
    originals = dead_letters.join(records.select("seq", "record_value"), "seq", "left")
    revalidated = messages.to_output_records(messages.validate(originals, rules))
    redriven = (col("topic") == CLEAN_TOPIC).alias("redriven")
    table.append(
        revalidated.select(*_OUTPUT_COLUMNS, redriven), replacing=[DEAD_LETTER_TOPIC]
    )


def _open_output_table(spark: SparkSession, output: str) -> SavedTable:
    return SavedTable(spark, output, partition_by="topic")


def redrive_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive dead letters with the length limit raised to 200 and return both output partitions."""
    records = load(spark, data_dir, "text_input")
    output = create_scratch_folder(spark, "redrive")
    route_to_tables(records, output)
    redrive(records, output, ValidationRules(max_length=200))
    return read_table(spark, output)
