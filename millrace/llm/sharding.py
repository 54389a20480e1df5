"""Stable sharding by weighted rendezvous hashing (Schindelhauer and Schomaker, SPAA 2005), in plain SQL.

Each shard is scored against a record's key, and the record goes to the lowest-scoring shard. A score
depends only on the key and that shard, so adding a shard or increasing its weight only moves records
into it, and removing a shard only reassigns that shard's records.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from millrace.llm.columns import unnest_columns, nest_columns, alias_columns
from millrace.session import get_shuffle_partitions

SLICES_PER_PARTITION = 16


def shard_for_key(
    key: Column | str, shards: int | Mapping[int, float], seed: int = 0
) -> Column:
    """Return the shard for a key. ``shards`` is a count of equal shards numbered from 0, or a weight per shard.

    Keys are distributed in proportion to shard weight. Null is treated like any other key.
    """
    weights = _shard_weights(shards)
    key_hash = xxhash64(lit(seed), key)

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key_hash, shard), 12) + 0.5) / float(
            1 << 52
        )
        return struct(*alias_columns(wait=-log(uniform) / weight, shard=shard))

    return array_min(
        zip_with(lit(list(weights)), lit(list(weights.values())), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame,
    key: str,
    shards: int | Mapping[int, float],
    *,
    tie_breakers: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the zero-based row index within the shard in a reproducible shuffled order.

    Rows with equal keys, including nulls, share a shard and get different slots. For skewed keys, pass
    ``tie_breakers`` to spread the rows across tasks and make their order deterministic. Existing ``shard``
    or ``slot`` columns are replaced; all others pass through unread. Empty input gives empty output.

    No task holds a whole shard: each numbers one slice and offsets it by the sizes of the preceding slices.
    The offsets are broadcast, and their count depends only on the number of shards and partitions.
    """
    num_slices = math.ceil(
        SLICES_PER_PARTITION
        * get_shuffle_partitions(df.sparkSession)
        / len(_shard_weights(shards))
    )
    position = xxhash64(lit("slot"), lit(seed), key, *tie_breakers)
    assigned = nest_columns(
        df,
        key=col(key),
        shard=shard_for_key(key, shards, seed),
        position=position,
        slice=pmod(position, num_slices),
    )
    shard_window = Window.partitionBy("shard").orderBy("slice")
    slice_offsets = (
        assigned.groupBy("shard", "slice")
        .count()
        .select(
            "shard",
            "slice",
            (F.sum("count").over(shard_window) - col("count")).alias("start"),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "slice").orderBy("position", "key")
    )
    numbered = assigned.withColumn("number", row_number).join(
        broadcast(slice_offsets), ["shard", "slice"], "left"
    )
    return unnest_columns(
        numbered, shard=col("shard"), slot=col("start") + col("number") - 1
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` as Parquet partitioned by shard, with a range of slots per file."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _shard_weights(shards: int | Mapping[int, float]) -> dict[int, float]:
    weights = dict.fromkeys(range(shards), 1) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be at least one shard, and every weight must be positive"
        )
    return {shard: float(weight) for shard, weight in weights.items()}
