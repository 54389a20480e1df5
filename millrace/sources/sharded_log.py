"""A file-backed log that is partitioned by shard and preserves per-key ordering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, pmod, when, xxhash64

from millrace.errors import OutputConflict
from millrace.operators.ordered import RunningSum, scan
from millrace.sources.saved_table import SavedTable


class ShardedLog:
    """A log that assigns each record a ``shard`` and a consecutive ``log_offset`` within that shard.

    Records are hash-partitioned by key, and those with null keys are distributed evenly. The shard count
    does not limit parallelism: offset assignment and writes for a large shard are split across tasks.
    """

    def __init__(self, spark: SparkSession, path: str, shards: int = 8):
        self._table = SavedTable(spark, path, partition_by="shard")
        self._shards = shards

    def read(self) -> DataFrame:
        return self._table.read()

    def append(self, records: DataFrame) -> int:
        """Append records in ``seq`` order after each shard's last offset and return the number appended.

        Records whose ``seq`` is already in the log are skipped, so retries are idempotent.
        """
        base_offsets = self._table.version().notes.get(
            "next_offsets", [0] * self._shards
        )
        if len(base_offsets) != self._shards:
            raise OutputConflict(
                f"The log has {len(base_offsets)} shards, not {self._shards}"
            )

        key_hash = when(col("record_key").isNull(), xxhash64("seq")).otherwise(
            xxhash64("record_key")
        )
        sharded = self._unseen(records).withColumn(
            "shard", pmod(key_hash, lit(self._shards)).cast("int")
        )
        shard_counts = dict(sharded.groupBy("shard").count().collect())
        numbered = scan(
            sharded, ["shard"], ["seq"], earlier=RunningSum(lit(1), exclusive=True)
        )
        offset = get(lit(base_offsets), col("shard")) + col("earlier")
        self._table.append(
            numbered.select(
                "seq",
                "shard",
                offset.alias("log_offset"),
                "ts",
                "record_key",
                "record_value",
            ),
            notes={
                "next_offsets": [
                    base + shard_counts.get(shard, 0)
                    for shard, base in enumerate(base_offsets)
                ]
            },
        )
        return sum(shard_counts.values())

    def _unseen(self, records: DataFrame) -> DataFrame:
        if not self._table.exists():
            return records
        # Filter on the minimum incoming seq so that Parquet statistics can skip older data.
        min_seq = records.agg(F.min("seq")).first()[0]
        return records.join(
            self.read().filter(col("seq") >= min_seq).select("seq"), "seq", "left_anti"
        )
