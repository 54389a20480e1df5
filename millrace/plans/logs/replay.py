"""Backfill by replaying a dump of the input topics through all three applications."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace.operators import clicks, messages, readings
from millrace.operators.records import union
from millrace.plans.logs.archive import POSITION_COLUMNS, decode_archive
from millrace.sources.saved_table import SavedTable, read_table
from millrace.sources.scratch import create_scratch_folder
from millrace.sources.tables import ARCHIVE_SCHEMA, read_parquet, table_path

logger = logging.getLogger(__name__)


def _clean_text(records: DataFrame) -> DataFrame:
    return messages.to_output_records(messages.validate(records))


def _average_weather(records: DataFrame) -> DataFrame:
    state = readings.station_state(readings.parse_lines(records))
    return readings.to_records(state).withColumn("topic", lit(readings.OUTPUT_TOPIC))


def _count_clicks(records: DataFrame) -> DataFrame:
    return clicks.to_records(clicks.count(records)).withColumn(
        "topic", lit(clicks.OUTPUT_TOPIC)
    )


APPLICATIONS = {
    messages.INPUT_TOPIC: _clean_text,
    readings.INPUT_TOPIC: _average_weather,
    clicks.INPUT_TOPIC: _count_clicks,
}


def replay(spark: SparkSession, dump: str, output: str) -> int:
    """Rebuild the four output topics from a dump into a table partitioned by topic.

    All four are written in one commit, which overwrites any earlier replay. Returns the number of
    records skipped because no application consumes their topic.
    """
    archive = read_parquet(spark, dump, ARCHIVE_SCHEMA)
    topic = col("topic")
    outputs = union(
        application(decode_archive(archive.filter(topic == input_topic))).select(
            topic, "record_key", "record_value"
        )
        for input_topic, application in APPLICATIONS.items()
    )
    SavedTable(spark, output, partition_by="topic").replace(outputs)
    num_skipped = (
        archive.filter(~topic.isin(*APPLICATIONS))
        .select(*POSITION_COLUMNS)
        .distinct()
        .count()
    )
    logger.log(
        logging.WARNING if num_skipped else logging.INFO,
        "Skipped %d records of unknown topics",
        num_skipped,
    )
    return num_skipped


def replay_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the three applications' four output topics from the raw dump."""
    output = create_scratch_folder(spark, "replay")
    replay(spark, table_path(data_dir, "log_archive"), output)
    return read_table(spark, output)
