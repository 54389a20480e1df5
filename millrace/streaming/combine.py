"""Map-side pre-aggregation for stateful streaming operators that do not support partial aggregation."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# A chunk ends at whichever limit it hits first. Grouping small rows takes far more memory than their byte size.
CHUNK_ROWS = 1 << 16
CHUNK_BYTES = 4 << 20


def combine_in_tasks(
    rows: DataFrame,
    keys: Sequence[str],
    cluster_by: str | None = None,
    **aggregates: str,
) -> DataFrame:
    """Pre-aggregate rows by ``keys`` within each task, applying ``min``, ``max`` or ``sum`` to each named column.

    Spark does not allow an aggregation before another stateful operator in update mode, so every row of a
    hot key would be shuffled to one task. A key may still be emitted more than once, so the downstream
    operator must merge the partial results.

    Each task reads in chunks, buffering a key only while it keeps repeating and emitting the rest immediately.
    Beyond Spark's input batch, memory use is bounded by a few chunks, regardless of row count or row size.

    ``cluster_by`` names a string key column. Each output chunk is sorted so that equal and similar values
    are adjacent, which improves compression in the following shuffle. Partitioning is unaffected.
    """
    columns = [*keys, *aggregates]
    result_columns = [
        *keys,
        *(f"{name}_{function}" for name, function in aggregates.items()),
    ]

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Halve batches with zero-copy slices until each fits the chunk limits or is a single row."""
        for batch in batches:
            midpoint = batch.num_rows // 2
            if midpoint and (batch.num_rows > CHUNK_ROWS or batch.nbytes > CHUNK_BYTES):
                yield from split_batches(
                    [batch.slice(0, midpoint), batch.slice(midpoint)]
                )
            else:
                yield batch

    def sort_by_cluster_key(groups: pa.Table) -> pa.Table:
        """Sort by length, then value, since rows with equal-length strings also share sizes and padding."""
        sort_keys = pa.table(
            {"length": pc.binary_length(groups[cluster_by]), "text": groups[cluster_by]}
        )
        return groups.take(
            pc.sort_indices(sort_keys, [("length", "ascending"), ("text", "ascending")])
        )

    def aggregate_chunk(
        batches: list[pa.RecordBatch],
    ) -> tuple[list[pa.RecordBatch], list[pa.RecordBatch]]:
        table = pa.Table.from_batches(batches)
        groups = table.group_by(keys, use_threads=False).aggregate(
            [*aggregates.items(), ([], "count_all")]
        )
        if cluster_by:
            groups = sort_by_cluster_key(groups)
        combined = (
            groups.select(result_columns).rename_columns(columns).cast(table.schema)
        )
        is_repeated = pc.greater(groups["count_all"], 1)
        return (
            combined.filter(pc.invert(is_repeated)).to_batches(),
            combined.filter(is_repeated).to_batches(),
        )

    def combine_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered, num_rows, num_bytes = [], 0, 0
        for batch in split_batches(batches):
            buffered.append(batch)
            num_rows += batch.num_rows
            num_bytes += batch.nbytes
            # Detecting a repeated key takes at least two rows, even if one row exceeds the byte limit.
            if num_rows > 1 and (num_rows >= CHUNK_ROWS or num_bytes >= CHUNK_BYTES):
                unique_key_batches, buffered = aggregate_chunk(buffered)
                num_rows = num_bytes = 0
                yield from unique_key_batches
        if buffered:
            for output_batches in aggregate_chunk(buffered):
                yield from output_batches

    projected = rows.select(*columns)
    return projected.mapInArrow(combine_partition, projected.schema.toNullable())
