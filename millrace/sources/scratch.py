"""Materialize and cache intermediate results in ways that tolerate executor loss."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from millrace.session import setting
from millrace.sources.storage import Location

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a directory on shared storage that is deleted when the application exits.

    It is created under ``spark.checkpoint.dir``, or in the warehouse if no checkpoint directory is set.
    """
    return str(_shared_root(spark).new_scratch_folder(f"millrace-{label}"))


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back. The files are kept until the application exits.

    Like ``checkpoint()``, this truncates the lineage. Later reads also get column pruning, predicate
    pushdown and accurate size statistics, which determine whether a join can broadcast the result.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, "rows"))


class Scratch:
    """A context manager for temporary materialized tables, which are deleted on exit.

    A DataFrame used after the block must not depend on them; pass it to the module-level ``materialize`` first.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ExitStack] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def materialize(self, rows: DataFrame) -> DataFrame:
        with ExitStack() as stack:
            temp_dir = stack.enter_context(
                _shared_root(rows.sparkSession).temporary_folder("millrace-rows")
            )
            table = _write_and_reload(rows, str(temp_dir))
            self._folders[table] = stack.pop_all()
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables of this context. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).close()


def stored_bytes(rows: DataFrame) -> int:
    """Return the on-disk size in bytes of the materialized data that a DataFrame reads."""
    folders = set(map(dirname, rows.inputFiles()))
    if not folders:
        raise ValueError("Only materialized rows have a known size")
    return sum(
        Location(rows.sparkSession, unquote(folder)).size() for folder in folders
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate all rows and discard them. A streaming query commits state only if its batch is fully consumed."""
    rows.write.format("noop").mode("append").save()


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    """Write to Parquet and read back, cleaning up shuffle files that Spark would keep until garbage collection."""
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.parquet(f"{folder}/data")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/data")


def _shared_root(spark: SparkSession) -> Location:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return Location(spark, checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir"))
