"""Versioned Parquet tables with atomic commits that need no table format on the classpath.

Each write adds new data directories, then commits a small version file that lists the active ones.
Readers therefore never see a partial write, a crash leaves the previous version intact, and nothing is
ever deleted or overwritten. A table supports only one writer at a time.
"""

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from millrace.errors import NotReady, OutputConflict
from millrace.operators.records import collect_distinct_values, latest, union
from millrace.sources.scratch import cached, force_evaluation
from millrace.sources.storage import Location

# Number of same-generation writes a partition accumulates before they are compacted into the next generation.
# This keeps write amplification and the number of directories per partition logarithmic in the batch count.
WRITES_PER_COMPACTION = 8

_WRITE_ID_COLUMN = "write_id"
_DELETED_COLUMN = "_deleted"
_VERSION_FILE_GLOB = "_versions/*.json"


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot. ``notes`` holds writer-defined metadata, committed atomically with the rows."""

    number: int = -1
    batch_id: int | None = None
    schema: dict | None = None
    keys: list[str] = field(default_factory=list)
    # Maps each active data directory to its compaction generation.
    folders: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def has_batch(self, batch_id: int | None) -> bool:
        return (
            batch_id is not None
            and self.batch_id is not None
            and batch_id <= self.batch_id
        )


class SavedTable:
    """A table that supports appends and overwrites, optionally partitioned by one column.

    Writes with a ``batch_id`` are idempotent: an already committed batch leaves the table unchanged.
    """

    keys: Sequence[str] = ()

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self._spark = spark
        self._root = Location(spark, path)
        self._partition_by = partition_by

    def version(self) -> TableVersion:
        matches = self._root.glob(_VERSION_FILE_GLOB, last=1)
        return (
            TableVersion(**json.loads((self._root / matches[0]).read_text()))
            if matches
            else TableVersion()
        )

    def exists(self) -> bool:
        return bool(self._root.glob(_VERSION_FILE_GLOB, last=1))

    def create(self) -> None:
        self._root.make_folder()

    def has_batch(self, batch_id: int) -> bool:
        return self.version().has_batch(batch_id)

    def partitions(self) -> list[str]:
        """Return the partition values that have data, as strings."""
        return sorted(set(map(_parse_partition_value, self.version().folders)))

    def read(
        self,
        partitions: Collection | None = None,
        matching: DataFrame | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read a table version, by default the latest. The DataFrame is a snapshot unaffected by later writes.

        ``partitions`` prunes the read to those partitions, and ``matching`` filters rows with a
        semi join. For a keyed table, the columns of ``matching`` must be determined by the key.
        """
        version = version or self.version()
        selected = None if partitions is None else set(map(str, partitions))
        folders = [
            folder
            for folder in version.folders
            if selected is None or _parse_partition_value(folder) in selected
        ]
        return _drop_tombstones(self._changes(version, folders, matching))

    def unused_paths(self) -> list[str]:
        """List unreferenced paths from old versions and failed writes, for a retention job to delete."""
        version = self.version()
        data_dirs = self._root.glob(f"{_WRITE_ID_COLUMN}=*") + self._root.glob(
            f"*=*/{_WRITE_ID_COLUMN}=*"
        )
        stale_dirs = [
            name
            for name in data_dirs
            if name not in version.folders
            and _parse_version_number(name) <= version.number
        ]
        stale_files = [
            name
            for name in self._root.glob(_VERSION_FILE_GLOB)
            if name < _version_file_path(version.number)
        ]
        return [f"{self._root}/{name}" for name in stale_dirs + stale_files]

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Replace the table's entire contents with ``rows``."""
        self.append(rows, batch_id, replacing=self.partitions())

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        replacing: Collection = (),
        notes: dict | None = None,
    ) -> None:
        """Append rows and, in the same commit, drop the existing rows of the partitions in ``replacing``."""
        base = self.version()
        if base.has_batch(batch_id):
            force_evaluation(rows)
            return
        added = self._write(base, rows, generation=0)
        replaced = set(map(str, replacing))
        retained = {
            folder: gen
            for folder, gen in base.folders.items()
            if _parse_partition_value(folder) not in replaced
        }
        version = TableVersion(
            number=base.number + 1,
            batch_id=base.batch_id if batch_id is None else batch_id,
            schema=rows.drop(_DELETED_COLUMN).schema.jsonValue(),
            keys=list(self.keys),
            folders=self._compacted(base, retained, set(map(dirname, added))) | added,
            notes=base.notes | (notes or {}),
        )
        if not (self._root / _version_file_path(version.number)).publish_text(
            json.dumps(asdict(version))
        ):
            raise OutputConflict(
                f"Another writer changed {self._root} during this write"
            )

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files. Large partitions are still split across tasks."""
        return (
            rows.hint("rebalance", self._partition_by) if self._partition_by else rows
        )

    def _write(
        self, base: TableVersion, rows: DataFrame, generation: int
    ) -> dict[str, int]:
        """Write new data directories. Write IDs sort by version, then with compacted data before new data."""
        write_id = f"{base.number + 1:012d}-{'compacted' if generation else 'fresh'}-{uuid.uuid4().hex[:12]}"
        if self._partition_by is None:
            rows.write.parquet(f"{self._root}/{_WRITE_ID_COLUMN}={write_id}")
            return {f"{_WRITE_ID_COLUMN}={write_id}": generation}
        writer = rows.withColumn(_WRITE_ID_COLUMN, lit(write_id)).write.partitionBy(
            self._partition_by, _WRITE_ID_COLUMN
        )
        writer.parquet(str(self._root), mode="append")
        return dict.fromkeys(
            self._root.glob(f"{self._partition_by}=*/{_WRITE_ID_COLUMN}={write_id}"),
            generation,
        )

    def _compacted(
        self, base: TableVersion, folders: dict[str, int], modified: set[str]
    ) -> dict[str, int]:
        """Compact the ``modified`` partitions and return the resulting active directories.

        A generation that has reached ``WRITES_PER_COMPACTION`` is merged with all newer writes into one write.
        """
        write_counts = Counter(
            (dirname(folder), gen)
            for folder, gen in folders.items()
            if dirname(folder) in modified
        )
        full_gens = dict(
            sorted(
                key
                for key, count in write_counts.items()
                if count >= WRITES_PER_COMPACTION
            )
        )
        max_gens = dict(sorted(write_counts))
        result, compaction_groups = {}, defaultdict(list)
        for folder, gen in folders.items():
            cutoff_gen = full_gens.get(dirname(folder), -1)
            if gen <= cutoff_gen:
                compaction_groups[
                    cutoff_gen, cutoff_gen == max_gens[dirname(folder)]
                ].append(folder)
            else:
                result[folder] = gen
        for (generation, is_whole_partition), group in compaction_groups.items():
            changes = self._changes(base, group)
            # Tombstones must be retained as long as an older write may still contain their keys.
            rows = _drop_tombstones(changes) if is_whole_partition else changes
            result |= self._write(base, self.clustered(rows), generation + 1)
        return result

    def _changes(
        self,
        version: TableVersion,
        folders: list[str],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the rows and tombstones in ``folders``. Keyed tables are deduplicated to the latest write per key."""
        if version.schema is None:
            raise NotReady(f"Nothing has been saved in {self._root} yet")
        schema = (
            StructType.fromJson(version.schema)
            .add(_DELETED_COLUMN, "boolean")
            .add(_WRITE_ID_COLUMN, "string")
        )
        reader = self._spark.read.schema(schema).option("basePath", str(self._root))
        rows = reader.parquet(*(f"{self._root}/{folder}" for folder in folders))
        if matching is not None:
            rows = rows.join(matching, matching.columns, "left_semi")
        if version.keys and len(set(map(dirname, folders))) < len(folders):
            rows = latest(rows, version.keys, by=_WRITE_ID_COLUMN)
        return rows.select(*schema.names).drop(_WRITE_ID_COLUMN)


class KeyedTable(SavedTable):
    """A versioned table with one row per non-null key. The partition value must be determined by the key.

    An upsert writes only the changed rows and leaves other partitions untouched.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: str | None = None,
    ):
        super().__init__(spark, path, partition_by)
        self.keys = list(keys)

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        deletes: DataFrame | None = None,
        notes: dict | None = None,
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``deletes``. Keys must be unique across both inputs."""
        changes = (
            rows
            if deletes is None
            else union([rows, deletes.withColumn(_DELETED_COLUMN, lit(True))])
        )
        self.append(self.clustered(changes), batch_id, notes=notes)

    def merge(
        self,
        rows: DataFrame,
        aggregates: Sequence[Column],
        batch_id: int | None = None,
        notes: dict | None = None,
    ) -> None:
        """Aggregate each key's new rows with its existing row and upsert the result.

        ``aggregates`` must also be valid on their own output, such as a sum of sums or a maximum of maxima.
        """
        changes = rows.groupBy(*self.keys).agg(*aggregates)
        if not self.exists():
            self.upsert(changes, batch_id, notes=notes)
            return
        with cached(changes):
            partitions = (
                collect_distinct_values(changes, self._partition_by)
                if self._partition_by
                else None
            )
            existing = self.read(partitions, matching=changes.select(*self.keys))
            self.upsert(
                existing.unionByName(changes).groupBy(*self.keys).agg(*aggregates),
                batch_id,
                notes=notes,
            )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a ``SavedTable`` or ``KeyedTable``."""
    return SavedTable(spark, path).read()


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter(col(_DELETED_COLUMN).isNull()).drop(_DELETED_COLUMN)


def _parse_partition_value(folder: str) -> str:
    return dirname(folder).partition("=")[2]


def _version_file_path(number: int) -> str:
    return f"_versions/{number:012d}.json"


def _parse_version_number(folder: str) -> int:
    return int(folder.rpartition("=")[2].partition("-")[0])
