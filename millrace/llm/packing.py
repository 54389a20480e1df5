"""Pack documents into training sequences with bounded-space online best-fit bin packing (Csirik and Johnson, 2001).

Documents are hash-partitioned, with one partition per task. Each task keeps a fixed number of sequences
open and assigns each chunk to the one it fits best. Memory use is therefore independent of corpus size,
and a retried task produces the same sequences.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.llm.batches import slice_by_bytes
from millrace.llm.bpe import BATCH_BYTES, TOKEN_DTYPE, to_encoder_input
from millrace.llm.columns import alias_columns
from millrace.session import get_shuffle_partitions
from millrace.sources.shipping import distribute_library

# Avoid small partitions, since each one ends with a few partially filled sequences.
MIN_DOCUMENTS_PER_STREAM = 2048

_CHUNK_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


class OpenBins:
    """Tracks up to ``limit`` open bins. Bit ``n`` of a bitmask is set if some bin has exactly ``n`` free slots."""

    def __init__(self, capacity: int, limit: int, first_number: int = 0):
        self._capacity = capacity
        self._limit = limit
        self._next_number = first_number
        self._bins: dict[int, list[int]] = defaultdict(list)
        self._free_spaces = 0
        self._open = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin and return the bin number and the offset within it.

        Opens a new bin if the item fits in none, and closes the fullest bin if that would exceed the limit.
        """
        if fit_mask := self._free_spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            number = self._take(free_space)
        else:
            free_space = self._capacity
            number = self._next_number
            self._next_number += 1
        if free_space > length:
            if self._open == self._limit:
                self._take(_lowest_set_bit(self._free_spaces))
            self._put(free_space - length, number)
        return number, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        self._open -= 1
        if len(self._bins[free_space]) == 1:
            self._free_spaces ^= 1 << free_space
        return self._bins[free_space].pop()

    def _put(self, free_space: int, number: int) -> None:
        self._open += 1
        self._free_spaces |= 1 << free_space
        self._bins[free_space].append(number)


def pack_documents(
    docs: DataFrame,
    tokenize: Callable[[pa.Array], pa.Array],
    *,
    capacity: int = 2048,
    end_id: int = 0,
    open_bins: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per chunk: the id, ``piece``, ``start``, ``length``, ``token_ids``, ``sequence_id``, ``offset``.

    ``tokenize`` converts texts to packed token ids, like ``BytePairCode.encode``, and ``end_id`` is appended
    to each document. Only documents longer than ``capacity`` are split; the first chunk may be shorter and
    the rest are full. Chunks are placed in batches of ``open_bins``, longest first, which packs much more
    tightly than arrival order.

    A null or empty text yields only the end token. Every row is packed, including duplicates and rows
    with a null id. Other columns are ignored, and empty input produces no chunks.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("The capacity and the number of open bins must be positive")

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(
            capacity, open_bins, first_number=TaskContext.get().partitionId() << 32
        )
        chunks = _tokenize_and_chunk(batches, tokenize, capacity, end_id)
        while pending := sorted(
            islice(chunks, open_bins), key=lambda chunk: -chunk.length
        ):
            packed_rows = [(*chunk, *bins.place(chunk.length)) for chunk in pending]
            yield pa.record_batch(
                [list(column) for column in zip(*packed_rows)], schema=_CHUNK_SCHEMA
            )

    distribute_library(docs.sparkSession)
    texts = docs.select(
        *alias_columns(
            id=col(id_column).cast("long"), text=to_encoder_input(text_column)
        )
    )
    num_partitions = min(
        max(1, docs.count() // MIN_DOCUMENTS_PER_STREAM),
        get_shuffle_partitions(docs.sparkSession),
    )
    hashed = texts.withColumn("draw", xxhash64("id", "text"))
    partitioned = (
        hashed.repartition(num_partitions, "draw")
        .sortWithinPartitions("draw", "id")
        .drop("draw")
    )
    return partitioned.mapInArrow(
        pack_partition, from_arrow_schema(_CHUNK_SCHEMA)
    ).withColumnRenamed("id", id_column)


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, packed ``token_ids``, and ``piece_lengths`` for attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "token_ids")))
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        *alias_columns(token_ids=token_ids, piece_lengths=col("pieces.length")),
    )


class _Chunk(NamedTuple):
    id: int | None
    number: int
    start: int
    length: int
    token_ids: bytes


def _tokenize_and_chunk(
    batches: Iterable[pa.RecordBatch],
    tokenize: Callable[[pa.Array], pa.Array],
    capacity: int,
    end_id: int,
) -> Iterator[_Chunk]:
    end_token = np.array(end_id, TOKEN_DTYPE).tobytes()
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], BATCH_BYTES):
            for doc_id, ids in zip(
                batch["id"][row_slice].to_pylist(),
                tokenize(batch["text"][row_slice]).to_pylist(),
            ):
                ids += end_token
                chunk_ends = range(len(ids) // TOKEN_DTYPE.itemsize, 0, -capacity)[::-1]
                for chunk_index, end in enumerate(chunk_ends):
                    start = max(0, end - capacity)
                    yield _Chunk(
                        doc_id,
                        chunk_index,
                        start,
                        end - start,
                        ids[start * TOKEN_DTYPE.itemsize : end * TOKEN_DTYPE.itemsize],
                    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
