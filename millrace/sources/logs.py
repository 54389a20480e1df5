"""Append-only logs for streaming jobs, backed by Parquet directories or Kafka topics."""

import re
from collections.abc import Mapping, Sequence
from typing import Protocol, runtime_checkable
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace.functions.strings import decode_utf8
from millrace.operators.records import latest
from millrace.sources.broker import SCHEME, BrokerTopic
from millrace.sources.scratch import cached, force_evaluation
from millrace.sources.storage import Location
from millrace.sources.tables import RECORD_SCHEMA, validate_source


@runtime_checkable
class Log(Protocol):
    """An append-only sequence of records."""

    def stream(self, schema: str = RECORD_SCHEMA) -> DataFrame:
        """Return a streaming DataFrame of all records, starting from the earliest."""

    def append(self, records: DataFrame, batch_id: int) -> None:
        """Append a batch of records under the given batch ID."""

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the log is known to contain this batch."""

    def create(self) -> None:
        """Create the log if needed, so that a reader can start before the first batch is written."""


class FileLog:
    """A log backed by a single Parquet file, a directory of them, or batches written by ``append``.

    Each batch is written to a staging directory and then renamed to ``batch_id=<n>``, which makes
    appends atomic and idempotent.

    ``options``, such as ``maxBytesPerTrigger``, are passed to the stream reader. With ``format`` set to
    ``json``, the stream reads one record per line. With ``text``, each line becomes a record value,
    with the file's modification time as its timestamp and a null key and ``seq``.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self.root = Location(spark, path)
        # By default Spark ignores a file that arrives with a modification time over a week old.
        self._options = {
            "maxFileAge": "36500d",
            "recursiveFileLookup": "true",
            **(options or {}),
        }
        self._format = self._options.pop("format", "parquet")

    def stream(self, schema: str = RECORD_SCHEMA) -> DataFrame:
        path = str(self.root)
        validate_source(
            self._spark, path, schema if self._format == "parquet" else None
        )
        if self.root.is_file():
            # The file source rejects a single file path, but accepts a glob that matches only that file.
            path = re.sub(r"[^/]+$", r"{\g<0>}", path)
        reader = self._spark.readStream.format(self._format).options(**self._options)
        if self._format != "text":
            return reader.load(path, schema=schema, mode="FAILFAST")
        return reader.load(path).select(
            lit(None).cast("bigint").alias("seq"),
            col("_metadata.file_modification_time").alias("ts"),
            lit(None).cast("string").alias("record_key"),
            decode_utf8(col("value")).alias("record_value"),
        )

    def read(self, schema: str = RECORD_SCHEMA) -> DataFrame:
        """Read all current records. ``batch_id`` is populated for those written by ``append``."""
        return self._spark.read.schema(f"{schema}, batch_id bigint").parquet(
            str(self.root)
        )

    def count_besides(self, excluded: DataFrame) -> int:
        """Count records in files not listed in the ``path`` column of ``excluded``. Excluded files are not opened."""
        reader = self._spark.read.format(self._format).options(**self._options)
        reader = reader if self._format == "text" else reader.schema(RECORD_SCHEMA)
        all_files = pa.table(
            {"path": pa.array(reader.load(str(self.root)).inputFiles(), pa.string())}
        )
        remaining = [
            unquote(row.path)
            for row in self._spark.createDataFrame(all_files)
            .subtract(excluded)
            .collect()
        ]
        return reader.load(remaining).count() if remaining else 0

    def last_published(self, keys: Sequence[str], schema: str) -> DataFrame:
        """Return the latest row for each key in a changelog. Keys must be unique within each batch."""
        return latest(self.read(schema), keys, by="batch_id").drop("batch_id")

    def append(self, records: DataFrame, batch_id: int) -> None:
        if self.has_batch(batch_id):
            force_evaluation(records)
            return
        with self.root.draft_folder() as staging_dir:
            records.write.parquet(f"{staging_dir}/batch")
            (staging_dir / "batch").rename(self.batch_folder(batch_id))

    def has_batch(self, batch_id: int) -> bool:
        return self.batch_folder(batch_id).exists()

    def create(self) -> None:
        self.root.make_folder()

    def batch_folder(self, batch_id: int) -> Location:
        return self.root / f"batch_id={batch_id}"


def append_by_topic(records: DataFrame, logs: Mapping[str, Log], batch_id: int) -> None:
    """Append each record to the log for its ``topic``, evaluating the DataFrame only once.

    File logs on the same file system share one partitioned write, so even large batches need no caching.
    """
    roots = [log.root for log in logs.values() if isinstance(log, FileLog)]
    if len(roots) < len(logs) or not all(map(roots[0].shares_file_system, roots)):
        with cached(records):
            for topic, log in logs.items():
                log.append(
                    records.filter(col("topic") == topic).drop("topic"), batch_id
                )
        return
    with roots[0].draft_folder() as staging_dir:
        records.write.partitionBy("topic").parquet(f"{staging_dir}/batch")
        for topic, log in logs.items():
            topic_dir = staging_dir / f"batch/topic={topic}"
            topic_dir.make_folder()
            topic_dir.rename(log.batch_folder(batch_id))


def open_log(
    spark: SparkSession, log: Log | str, options: Mapping[str, str] | None = None
) -> Log:
    """Open the log at ``kafka://host:port/topic`` or a file path. A ``Log`` instance is returned unchanged."""
    if isinstance(log, Log):
        return log
    uri = str(log)
    if uri.startswith(SCHEME):
        servers, _, topic = uri.removeprefix(SCHEME).partition("/")
        return BrokerTopic(spark, servers, topic, options)
    return FileLog(spark, uri, options)
