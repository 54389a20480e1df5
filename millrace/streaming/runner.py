"""Start, await and stop streaming jobs."""

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.errors import OutputConflict
from millrace.session import setting
from millrace.sources.logs import Log
from millrace.sources.saved_table import SavedTable
from millrace.sources.scratch import create_scratch_folder
from millrace.sources.storage import Location
from millrace.sources.tables import table_path
from millrace.streaming.combine import CHUNK_BYTES
from millrace.streaming.progress import Reporter

logger = logging.getLogger(__name__)

# Interval between micro-batches. AVAILABLE_NOW processes all available data and then stops the job.
TriggerInterval = timedelta | None
AVAILABLE_NOW: TriggerInterval = None
NO_DELAY: TriggerInterval = timedelta(0)
DEFAULT_TRIGGER_INTERVAL: TriggerInterval = timedelta(seconds=30)

# Keys never expire, so store state on disk and upload only the changelog on each commit.
# Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Every job lowers this limit; otherwise large values would reach each Python worker in 64 MB Arrow batches.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_LAST_REPORT_TIMEOUT_SECONDS = 60


class Job:
    """A running streaming job. When used as a context manager, it stops on exit."""

    def __init__(self, spark: SparkSession, query: StreamingQuery, reporter: Reporter):
        self._spark = spark
        self._reporter = reporter
        self.query = query

    def wait(self) -> None:
        """Block until the job terminates and its final progress report is saved. Raise if the job failed."""
        try:
            self.query.awaitTermination()
        finally:
            if not self.query.isActive:
                self._detach()

    def stop(self, grace_period: timedelta = timedelta(seconds=30)) -> None:
        """Stop after the current batch finishes. A batch that exceeds the grace period is replayed on restart."""
        deadline = time.monotonic() + grace_period.total_seconds()
        while (
            self.query.isActive
            and self.query.status["isTriggerActive"]
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        self.query.stop()
        self._detach()

    def __enter__(self) -> "Job":
        return self

    def __exit__(self, *_) -> None:
        self.stop()

    def _detach(self) -> None:
        if not self._reporter.finished.wait(_LAST_REPORT_TIMEOUT_SECONDS):
            logger.warning(
                "The last reports of %s did not arrive in time, and are not saved",
                self.query.name,
            )
        self._spark.streams.removeListener(self._reporter)


def start(
    name: str,
    rows: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    sinks: Sequence[Log | SavedTable],
    checkpoint: str,
    every: TriggerInterval,
) -> Job:
    """Start or resume a query that passes each micro-batch of new or updated rows to ``write_batch``.

    Sinks detect replayed batches by batch ID, and IDs restart at 0 with a new checkpoint.
    A new checkpoint therefore raises ``OutputConflict`` if any sink already contains batches.
    """
    spark = rows.sparkSession
    is_new_checkpoint = not (Location(spark, checkpoint) / "offsets").exists()
    for sink in sinks:
        if is_new_checkpoint and sink.has_batch(0):
            raise OutputConflict(
                f"An output of {name} was written with another checkpoint than {checkpoint}"
            )
        sink.create()

    query_name = f"{name}-{uuid.uuid4().hex[:8]}"
    trigger = (
        {"availableNow": True}
        if every is AVAILABLE_NOW
        else {"processingTime": f"{every.total_seconds()} seconds"}
    )
    writer = (
        rows.writeStream.queryName(query_name)
        .outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    reporter = Reporter(spark, query_name, checkpoint)
    spark.streams.addListener(reporter)
    try:
        with _temporary_state_settings(spark), setting(
            spark, _ARROW_BATCH_BYTES_KEY, str(CHUNK_BYTES)
        ):
            return Job(
                spark, writer.start(checkpointLocation=str(checkpoint)), reporter
            )
    except Exception:
        spark.streams.removeListener(reporter)
        raise


class FinishedRun(NamedTuple):
    output: str
    checkpoint: str


def run_to_completion(
    start_job: Callable[..., Job], spark: SparkSession, data_dir: str, *tables: str
) -> FinishedRun:
    """Run a single-output job to completion over tables in ``data_dir``, using a new scratch directory."""
    scratch_dir = create_scratch_folder(
        spark, start_job.__name__.removeprefix("start_")
    )
    run = FinishedRun(f"{scratch_dir}/output", f"{scratch_dir}/checkpoint")
    start_job(
        spark,
        *(table_path(data_dir, table) for table in tables),
        *run,
        every=AVAILABLE_NOW,
    ).wait()
    return run


@contextmanager
def _temporary_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. A query copies its config at startup, so they can then be unset."""
    settings = dict(STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Every batch commits every state partition, and Spark's default of 200 is far too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
