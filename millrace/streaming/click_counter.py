"""The click counter job and queries over its checkpointed state."""

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from millrace.errors import StateUnreadable
from millrace.operators import clicks
from millrace.operators.clicks import PUBLISH_INTERVAL, TOTAL_KEY, TOTAL_SCOPE
from millrace.operators.joins import lookup_join
from millrace.plans.clicks.counts import with_counter_keys
from millrace.sources.logs import FileLog, Log, open_log
from millrace.sources.saved_state import RunningTotalsStore, read_aggregation
from millrace.sources.scratch import materialize
from millrace.sources.storage import Location
from millrace.sources.tables import load
from millrace.streaming.progress import observe_flow
from millrace.streaming.runner import Job, TriggerInterval, run_to_completion, start

COUNTER_KEY_COLUMNS = ["scope", "record_key"]
COUNT_UPDATE_SCHEMA = "scope string, record_key string, record_value string"


def start_click_counter(
    spark: SparkSession,
    source: Log | str,
    output: Log | str,
    checkpoint: str,
    every: TriggerInterval = PUBLISH_INTERVAL,
) -> Job:
    """Count clicks per user and overall, and publish the updated counts to a single log.

    State never expires, so late clicks are always counted. The total is also stored separately
    with each batch, so it can be read without scanning per-user state.
    """
    sink = open_log(spark, output)
    totals_store = RunningTotalsStore(spark, checkpoint)

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        observation = Observation()
        total = F.max(when(col("scope") == TOTAL_SCOPE, col("clicks")))
        sink.append(
            clicks.to_records(updates.observe(observation, total.alias(TOTAL_KEY))),
            batch_id,
        )
        totals_store.save(
            batch_id,
            {
                TOTAL_KEY: observation.get[TOTAL_KEY]
                or totals_store.after(batch_id - 1).get(TOTAL_KEY, 0)
            },
        )

    counts = clicks.count(observe_flow(open_log(spark, source).stream(), {}))
    return start("click-counter", counts, write_batch, [sink], checkpoint, every)


def read_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read ``(scope, record_key, clicks)`` directly from a counter's checkpoint, as of one completed batch.

    Raises ``NotReady`` before any state is saved, and ``StateUnreadable`` if it cannot be read.
    """
    return read_aggregation(spark, checkpoint, COUNTER_KEY_COLUMNS, clicks="count")


def read_user_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return each user's current count, excluding the overall total."""
    return clicks.select_user_counts(read_counts(spark, checkpoint))


def read_count(
    spark: SparkSession, checkpoint: str, user: str | None = None
) -> DataFrame:
    """Return the current total, or one user's count, as a single row. A missing key has a count of 0."""
    if user is not None:
        return clicks.get_count(read_counts(spark, checkpoint), user)
    totals = RunningTotalsStore(spark, checkpoint).committed()
    if TOTAL_KEY not in totals or not (Location(spark, checkpoint) / "state").exists():
        raise StateUnreadable(
            f"{checkpoint} does not hold the state of a click counter"
        )
    return spark.createDataFrame(
        pa.table({"record_key": [TOTAL_KEY], "clicks": [totals[TOTAL_KEY]]})
    )


def answer_lookups(lookups: DataFrame, checkpoint: str) -> DataFrame:
    """Return the current count for each distinct lookup, or 0 for an unknown user."""
    counts = materialize(read_counts(lookups.sparkSession, checkpoint))
    joined = lookup_join(
        with_counter_keys(lookups).drop("ts").distinct(),
        counts,
        COUNTER_KEY_COLUMNS,
        "left",
    )
    return joined.select(
        "lookup_id", "scope", coalesce("clicks", lit(0)).alias("clicks")
    )


def click_counter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published per-user and total counts after consuming the click stream."""
    run = run_to_completion(start_click_counter, spark, data_dir, "click_log")
    return FileLog(spark, run.output).last_published(
        COUNTER_KEY_COLUMNS, COUNT_UPDATE_SCHEMA
    )


def scan_click_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the click counter and read each user's count from its checkpointed state."""
    run = run_to_completion(start_click_counter, spark, data_dir, "click_log")
    return read_user_counts(spark, run.checkpoint)


def lookup_click_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the click counter and read the overall total from its checkpointed state."""
    run = run_to_completion(start_click_counter, spark, data_dir, "click_log")
    return read_count(spark, run.checkpoint)


def lookup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the click counter and resolve a table of count lookups against its checkpointed state."""
    run = run_to_completion(start_click_counter, spark, data_dir, "click_log")
    return answer_lookups(load(spark, data_dir, "count_lookups"), run.checkpoint)
