"""A serving table of current counts, kept up to date from published count updates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from millrace.operators.clicks import classify_updates
from millrace.operators.records import union
from millrace.sources.logs import Log, open_log
from millrace.sources.saved_table import KeyedTable, read_table
from millrace.sources.scratch import cached, create_scratch_folder
from millrace.sources.tables import table_path
from millrace.streaming.runner import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER_INTERVAL,
    Job,
    TriggerInterval,
    start,
)


def start_count_table(
    spark: SparkSession,
    source: Log | str,
    output: str,
    quarantine: Log | str,
    checkpoint: str,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> Job:
    """Apply published count updates and deletes to a table, keeping the highest ``seq`` per key.

    A deleted key is retained as a tombstone (null count), so an older update cannot restore it. Records
    with a missing key or invalid value go to the quarantine log. Each key's latest update is kept in keyed
    state, so a batch never reads the table.
    """
    table = KeyedTable(spark, output, ["record_key"])
    quarantine_log = open_log(spark, quarantine)
    updates = classify_updates(open_log(spark, source).stream())
    is_invalid = col("fault").isNotNull()
    latest_counts = (
        _select_valid_updates(updates)
        .groupBy("record_key")
        .agg(*_latest_count_aggregates())
    )
    invalid_updates = updates.filter(is_invalid).drop("clicks")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            quarantine_log.append(
                batch.filter(is_invalid).select(*invalid_updates.columns), batch_id
            )
            table.upsert(
                batch.filter(~is_invalid).select(*latest_counts.columns), batch_id
            )

    return start(
        "count-table",
        union([latest_counts, invalid_updates]),
        write_batch,
        [table, quarantine_log],
        checkpoint,
        every,
    )


def read_count_table(spark: SparkSession, output: str) -> DataFrame:
    """Return each non-deleted key's count, with the ``last_seq`` that set it."""
    return _drop_tombstones(read_table(spark, output))


def get_latest_published_counts(updates: DataFrame) -> DataFrame:
    """Compute the serving table's rows from the given updates as a batch query."""
    return _drop_tombstones(
        _select_valid_updates(classify_updates(updates))
        .groupBy("record_key")
        .agg(*_latest_count_aggregates())
    )


def _select_valid_updates(classified: DataFrame) -> DataFrame:
    return classified.filter(col("fault").isNull()).select(
        "record_key", "clicks", col("seq").alias("last_seq")
    )


def _latest_count_aggregates() -> list[Column]:
    return [
        max_by("clicks", "last_seq").alias("clicks"),
        F.max("last_seq").alias("last_seq"),
    ]


def _drop_tombstones(counts: DataFrame) -> DataFrame:
    return counts.filter(col("clicks").isNotNull())


def upsert_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table after applying all inserts, updates and deletes in the count update stream."""
    work_dir = create_scratch_folder(spark, "count-table")
    source = table_path(data_dir, "count_updates")
    start_count_table(
        spark,
        source,
        f"{work_dir}/counts",
        f"{work_dir}/quarantine",
        f"{work_dir}/checkpoint",
        AVAILABLE_NOW,
    ).wait()
    return read_count_table(spark, f"{work_dir}/counts")
