"""Word counter job: keep cumulative word counts for accepted messages, downstream of the text cleaner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, count_if, posexplode

from millrace.functions.strings import words
from millrace.operators.messages import CLEAN_TOPIC
from millrace.sources.logs import FileLog, Log, open_log
from millrace.streaming.runner import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER_INTERVAL,
    Job,
    TriggerInterval,
    start,
)
from millrace.streaming.text_cleaner import run_cleaner_to_completion

WORD_COUNT_SCHEMA = "word string, occurrences bigint, messages bigint"


def count_words(clean_records: DataFrame) -> DataFrame:
    """Count each word's occurrences and the number of messages that contain it."""
    occurrences = clean_records.select(
        words(col("record_value")).alias("words")
    ).select("words", posexplode("words").alias("position", "word"))
    is_first_occurrence = array_position("words", col("word")) == col("position") + 1
    return occurrences.groupBy("word").agg(
        count("*").alias("occurrences"), count_if(is_first_occurrence).alias("messages")
    )


def start_word_counter(
    spark: SparkSession,
    source: Log | str,
    output: str,
    checkpoint: str,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> Job:
    """Start a job that counts words in the text cleaner's clean log and publishes updated counts."""
    output_log = FileLog(spark, output)
    return start(
        "word-counter",
        count_words(open_log(spark, source).stream()),
        output_log.append,
        [output_log],
        checkpoint,
        every,
    )


def stream_clean_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published count for each word in the messages accepted by the text cleaner."""
    scratch_dir = run_cleaner_to_completion(spark, data_dir)
    output = f"{scratch_dir}/word-counts"
    start_word_counter(
        spark,
        f"{scratch_dir}/{CLEAN_TOPIC}",
        output,
        f"{scratch_dir}/word-checkpoint",
        AVAILABLE_NOW,
    ).wait()
    return FileLog(spark, output).last_published(["word"], WORD_COUNT_SCHEMA)
