"""Text cleaner job: write valid messages to the clean log and rejection notices to the dead-letter log."""

import logging
from collections import Counter

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit

from millrace.operators import messages
from millrace.operators.messages import (
    CLEAN_TOPIC,
    DEAD_LETTER_TOPIC,
    DEFAULT_RULES,
    ValidationRules,
)
from millrace.operators.records import union
from millrace.sources.logs import FileLog, Log, append_by_topic, open_log
from millrace.sources.saved_state import RunningTotalsStore, get_last_committed_batch_id
from millrace.sources.scratch import create_scratch_folder
from millrace.sources.tables import table_path
from millrace.streaming.progress import flow_counts, build_flow_metrics, observe_flow
from millrace.streaming.runner import (
    NO_DELAY,
    AVAILABLE_NOW,
    Job,
    TriggerInterval,
    start,
)

logger = logging.getLogger(__name__)


def start_text_cleaner(
    spark: SparkSession,
    source: Log | str,
    clean: Log | str,
    dead_letters: Log | str,
    checkpoint: str,
    every: TriggerInterval = NO_DELAY,
    rules: ValidationRules = DEFAULT_RULES,
) -> Job:
    """Start a job that cleans and validates messages, routing each to the clean or dead-letter log.

    The job needs no shuffle, and dead letters written to a file log retain their ``reason``. Metrics are
    collected in the same pass that writes a batch, logged, and added to running totals committed with it.
    """
    sinks = {
        CLEAN_TOPIC: open_log(spark, clean),
        DEAD_LETTER_TOPIC: open_log(spark, dead_letters),
    }
    totals_store = RunningTotalsStore(spark, checkpoint)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_totals = totals_store.after(batch_id - 1)
        observation = Observation()
        append_by_topic(
            messages.to_output_records(
                batch_df.observe(observation, *flow_counts(_flow_conditions(rules)))
            ),
            sinks,
            batch_id,
        )
        logger.info("text-cleaner, batch %d: %s", batch_id, observation.get)
        totals_store.save(batch_id, Counter(previous_totals) + Counter(observation.get))

    validated_messages = messages.validate(
        observe_flow(open_log(spark, source).stream(), {}), rules
    )
    return start(
        "text-cleaner",
        validated_messages,
        write_batch,
        [*sinks.values()],
        checkpoint,
        every,
    )


def read_text_flow(
    spark: SparkSession, checkpoint: str, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Read the cleaner's counts of messages received, changed, accepted and rejected (by reason)."""
    totals = (
        {}
        if get_last_committed_batch_id(spark, checkpoint) is None
        else RunningTotalsStore(spark, checkpoint).committed()
    )
    return build_flow_metrics(spark, totals, _flow_conditions(rules))


def _flow_conditions(rules: ValidationRules) -> dict[str, Column]:
    reason = col("reason")
    return {
        "changed": ~col("clean_text").eqNullSafe(col("record_value")),
        "accepted": reason.isNull(),
        **{name: reason == name for name in rules.reasons},
    }


def run_cleaner_to_completion(spark: SparkSession, data_dir: str) -> str:
    """Run the cleaner over the messages in ``data_dir`` and return the directory holding its logs and checkpoint."""
    scratch_dir = create_scratch_folder(spark, "text-cleaner")
    output_paths = f"{scratch_dir}/{CLEAN_TOPIC}", f"{scratch_dir}/{DEAD_LETTER_TOPIC}"
    start_text_cleaner(
        spark,
        table_path(data_dir, "text_input"),
        *output_paths,
        f"{scratch_dir}/checkpoint",
        AVAILABLE_NOW,
    ).wait()
    return scratch_dir


def text_cleaner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the text cleaner to completion and return the union of its clean and dead-letter logs."""
    scratch_dir = run_cleaner_to_completion(spark, data_dir)
    output_records = union(
        FileLog(spark, f"{scratch_dir}/{topic}").read().withColumn("topic", lit(topic))
        for topic in (CLEAN_TOPIC, DEAD_LETTER_TOPIC)
    )
    return output_records.select("seq", "topic", "record_key", "record_value")


def observe_text_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the text cleaner and return its counts of messages received, changed, accepted and rejected."""
    return read_text_flow(
        spark, f"{run_cleaner_to_completion(spark, data_dir)}/checkpoint"
    )
