"""Access a streaming job's checkpointed state without reading its input."""

import json
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryManager
from pyspark.sql.types import StructField, StructType

from millrace.errors import NotReady, StateUnreadable
from millrace.sources.storage import Location


class RunningTotalsStore:
    """A store for a job's running totals, saved with each batch before Spark commits it.

    The totals stay consistent with the job's outputs after a crash and can be read from one small file.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._spark, self._checkpoint = spark, checkpoint

    def save(self, batch_id: int, totals: Mapping[str, int]) -> None:
        """Save the totals after a batch, unless an earlier attempt already saved them."""
        if not self._entry(batch_id).exists():
            self._entry(batch_id).publish_text(json.dumps(totals))

    def after(self, batch_id: int) -> dict[str, int]:
        """Return the totals after a batch, or an empty dict for a negative ``batch_id``.

        Raises ``StateUnreadable`` if the batch's totals are missing or corrupt.
        """
        try:
            return (
                json.loads(self._entry(batch_id).read_text()) if batch_id >= 0 else {}
            )
        except (Py4JJavaError, ValueError) as error:
            raise StateUnreadable(
                f"Cannot read the totals of batch {batch_id} in {self._checkpoint}"
            ) from error

    def committed(self) -> dict[str, int]:
        """Return the totals after the last committed batch. Raises ``NotReady`` if there is none."""
        return self.after(_require_committed_batch_id(self._spark, self._checkpoint))

    def _entry(self, batch_id: int) -> Location:
        return Location(self._spark, self._checkpoint) / f"totals/{batch_id:012d}.json"


def get_last_committed_batch_id(spark: SparkSession, checkpoint: str) -> int | None:
    """Return the ID of a job's last committed batch, or None if no batch has been committed."""
    commit_files = (Location(spark, checkpoint) / "commits").glob("*")
    return max((int(name) for name in commit_files if name.isdigit()), default=None)


def read_committed_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the ``path`` of each file processed in a committed batch. Assumes a single file source."""
    root = Location(spark, checkpoint)
    batch_id = get_last_committed_batch_id(spark, checkpoint)
    log_paths = []
    if batch_id is not None:
        log_offset = json.loads(
            (root / f"offsets/{batch_id}").read_text().splitlines()[-1]
        )["logOffset"]
        # Spark logs each batch's input files and periodically compacts those logs into one file.
        while (
            log_offset >= 0 and not (root / f"sources/0/{log_offset}.compact").exists()
        ):
            log_paths.append(f"{root}/sources/0/{log_offset}")
            log_offset -= 1
        log_paths += (
            [f"{root}/sources/0/{log_offset}.compact"] if log_offset >= 0 else []
        )
    return spark.read.schema("path string").json(log_paths).dropna()


def read_aggregation(
    spark: SparkSession, checkpoint: str, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Read each key's aggregates from the state store as of the last committed batch.

    Spark stores an aggregate under its function's name, so ``aggregates`` maps output column names to
    functions, as in ``clicks="count"``. Aggregates that share a function must be given in the job's order.

    The DataFrame is pinned to that batch, so queries on it stay consistent while the job keeps running.
    The checkpoint is not modified. Raises ``NotReady`` if no batch has been committed, and
    ``StateUnreadable`` if the checkpoint is corrupt or belongs to another job.
    """
    batch_id = _require_committed_batch_id(spark, checkpoint)
    _start_state_coordinator(spark)
    try:
        state = (
            spark.read.format("statestore")
            .option("batchId", batch_id)
            .load(str(checkpoint))
        )
    except (PySparkException, Py4JJavaError) as error:
        raise StateUnreadable(f"Cannot read the state in {checkpoint}") from error
    stored_keys, stored_funcs = (
        state.schema[column].dataType.names for column in ("key", "value")
    )
    if stored_keys != list(keys) or sorted(stored_funcs) != sorted(aggregates.values()):
        raise StateUnreadable(
            f"{checkpoint} holds the state of another job: {stored_funcs} by {stored_keys}"
        )
    aliases = {
        func: iter([alias for alias in aggregates if aggregates[alias] == func])
        for func in stored_funcs
    }
    # Duplicate field names are ambiguous in a select, so rename them by position with a cast first.
    value_schema = StructType(
        [
            StructField(next(aliases[f.name]), f.dataType)
            for f in state.schema["value"].dataType
        ]
    )
    return state.select("key", state["value"].cast(value_schema)).select(
        "key.*", "value.*"
    )


def _require_committed_batch_id(spark: SparkSession, checkpoint: str) -> int:
    batch_id = get_last_committed_batch_id(spark, checkpoint)
    if batch_id is None:
        raise NotReady(f"No state has been saved in {checkpoint} yet")
    return batch_id


def _start_state_coordinator(spark: SparkSession) -> StreamingQueryManager:
    """Start the coordinator needed to load state. Spark creates it lazily on first access to ``spark.streams``."""
    return spark.streams
