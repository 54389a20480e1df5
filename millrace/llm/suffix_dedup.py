"""Substring deduplication with a range-partitioned suffix array (after Lee et al., ACL 2022).

A byte is removed if it is covered by a substring of ``length`` bytes that also occurs earlier: in a
document with a smaller id, or at a lower offset in the same one. The result is exact, since bytes are
compared rather than hashes. See ``suffixes`` for why sorting one suffix in forty is sufficient.

1. Sample suffix prefixes to choose splitters, which range-partition the suffixes into buckets.
2. Each task deduplicates its suffixes locally and shuffles the rest to their buckets in compressed
   blocks. Small blocks compress poorly, so when there are many buckets, a block covers a range of
   them. The receiving task splits the range on local disk, avoiding a second shuffle.
3. Sort each bucket with multikey quicksort and compare adjacent suffixes.
4. Prefixes too frequent for one bucket are salted across several. The first occurrences in each of
   those buckets are then compared across buckets by repeating these steps with the whole substring
   as the prefix. Bucket size therefore does not grow with the frequency of a passage.

Texts are UTF-8 bytes of any length, and null is treated as empty. Null ids sort last, and different texts
with the same id are ordered by hash. Rows with equal id and text count as one document and get the same
result. Empty input gives empty output.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise, starmap

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.llm.batches import (
    GOLDEN_RATIO_64,
    to_binary_array,
    slice_by_bytes,
    flatten_bytes,
    limit_arrow_batch_size,
)
from millrace.llm.columns import (
    unnest_columns,
    document_key,
    nest_columns,
    alias_columns,
    to_utf8_bytes,
)
from millrace.llm.suffixes import (
    POSITION_DTYPE,
    SPAN_DTYPE,
    WindowLayout,
    Suffixes,
    merge_spans,
)
from millrace.operators.joins import lookup_join
from millrace.operators.records import union
from millrace.session import get_shuffle_partitions
from millrace.sources.scratch import Scratch, materialize
from millrace.sources.shipping import distribute_library

PREFIX_BYTES = 24
MAX_LENGTH = 1000
# Bytes of suffix data a task holds in memory at once, on either side of the shuffle.
BUCKET_BYTES = 12 << 20
# Long texts are split into overlapping segments of this many windows.
SEGMENT_WINDOWS = 1 << 16
SAMPLES_PER_BUCKET = 32
# Bounds the sample size and splitter count. A corpus that needs more buckets is sorted in multiple passes.
MAX_BUCKETS = 1 << 17
# Maximum number of bucket ranges in the shuffle, unless the session has more shuffle partitions.
FAN_OUT = 512

_MATCH_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "variant": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "data": pa.binary(),
    }
)
_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "places": pa.binary(),
        "contexts": pa.binary(),
        "repeats": pa.binary(),
    }
)


def mark_repeats(
    docs: DataFrame,
    *,
    length: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
    max_buckets: int = MAX_BUCKETS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Add or replace the ``repeats`` column: the sorted, maximal byte ranges ``(start, end)`` to remove."""
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"The length of a repeat must be from 1 to {MAX_LENGTH} bytes")
    distribute_library(docs.sparkSession)
    key = document_key(id_column, text_column)
    segments = _split_into_segments(
        docs.select(*alias_columns(**key, data=to_utf8_bytes(text_column))), length
    )
    is_unresolved = col("data").isNotNull()
    with limit_arrow_batch_size(docs.sparkSession), Scratch() as scratch:
        prefix_sort = _DistributedSuffixSort(
            WindowLayout(length, min(length, PREFIX_BYTES)),
            bucket_bytes,
            max_buckets,
            fan_out,
            cuts_runs=True,
        )
        cross_bucket_sort = _DistributedSuffixSort(
            WindowLayout(length, length),
            bucket_bytes,
            max_buckets,
            fan_out,
            cuts_runs=False,
        )
        matches = prefix_sort.run(segments, scratch)
        if not matches.where(is_unresolved).isEmpty():
            matches = matches.where(~is_unresolved).union(
                cross_bucket_sort.run(matches.where(is_unresolved), scratch)
            )
        repeats = materialize(_merge_document_spans(matches))
    marked = lookup_join(nest_columns(docs, **key), repeats, list(key), "left")
    return unnest_columns(marked, repeats=coalesce("repeats", array()))


def remove_repeats(
    docs: DataFrame,
    *,
    length: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove repeated spans from each text, and drop documents that consist entirely of repeats.

    A character that straddles a span boundary is removed entirely, so texts remain valid UTF-8. Texts
    without repeats, including nulls, and all other columns are unchanged.
    """
    nested = nest_columns(docs, id=col(id_column), text=col(text_column))
    marked = mark_repeats(nested, length=length, id_column="id", text_column="text")
    is_unchanged = F.size("repeats") == 0
    remaining = marked.where(
        is_unchanged | (removed_bytes("repeats") < octet_length("text"))
    )
    deduped_text = remaining_bytes(
        when(~is_unchanged, col("text")), "repeats", whole_characters=True
    ).cast("string")
    return unnest_columns(
        remaining,
        **{text_column: when(is_unchanged, col("text")).otherwise(deduped_text)},
    )


def removed_bytes(repeats: Column | str) -> Column:
    return aggregate(
        repeats,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remaining_bytes(
    text: Column | str, repeats: Column | str, whole_characters: bool = False
) -> Column:
    """Return the bytes of a text outside its repeated spans, optionally dropping partial UTF-8 characters."""

    def remove_spans(data: bytes, spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(bound for span in spans for bound in (span["start"], span["end"])),
            len(data),
        ]
        parts = (data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            (
                remove_spans(data.as_py(), doc_spans.as_py())
                for data, doc_spans in zip(texts, spans)
            ),
            pa.binary(),
        )

    return remove_spans_udf(to_utf8_bytes(text), repeats)


@dataclass(frozen=True)
class _DistributedSuffixSort:
    """A distributed suffix sort. With ``cuts_runs``, suffixes with equal prefixes may be split across buckets."""

    layout: WindowLayout
    bucket_bytes: int
    max_buckets: int
    fan_out: int
    cuts_runs: bool

    def run(self, segments: DataFrame, scratch: Scratch) -> DataFrame:
        """Return repeated spans, plus unresolved spans with their ``data`` for cross-bucket comparison."""
        num_windows = (
            segments.select(
                F.sum(octet_length("data") - self.layout.length + 1)
            ).first()[0]
            or 1
        )
        estimated_suffixes = num_windows * self.layout.anchors_per_window
        required_buckets = math.ceil(
            estimated_suffixes * self.layout.width / self.bucket_bytes
        )
        num_passes = math.ceil(required_buckets / self.max_buckets)
        num_buckets = max(
            math.ceil(required_buckets / num_passes),
            min(get_shuffle_partitions(segments.sparkSession), self.max_buckets),
        )
        segment_fraction = min(1.0, 4 * num_buckets * SEGMENT_WINDOWS / num_windows)
        suffix_fraction = (
            SAMPLES_PER_BUCKET
            * num_buckets
            * num_passes
            / (estimated_suffixes * segment_fraction)
        )
        match_dfs = []
        for pass_id in range(num_passes):
            splitters = self._splitters(
                segments.sample(segment_fraction, seed=0),
                suffix_fraction,
                num_buckets,
                pass_id,
                num_passes,
            )
            match_dfs.append(
                scratch.materialize(
                    self._sort_wave(segments, splitters, pass_id, num_passes)
                )
            )
        return union(match_dfs)

    def _splitters(
        self,
        segments: DataFrame,
        fraction: float,
        num_buckets: int,
        pass_id: int,
        num_passes: int,
    ) -> np.ndarray:
        """Return evenly spaced prefixes from a sorted sample. They affect only load balancing, not the result."""

        def sample_prefixes(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rng = np.random.default_rng(0)
            for suffixes, _ in self._suffixes(batches, pass_id, num_passes):
                prefixes = suffixes[rng.random(len(suffixes)) < fraction].leads
                yield pa.record_batch(
                    {"lead": to_binary_array(prefixes, np.arange(len(prefixes) + 1))}
                )

        sample = (
            segments.mapInArrow(sample_prefixes, "lead binary")
            .limit(4 * SAMPLES_PER_BUCKET * num_buckets)
            .toArrow()
        )
        prefixes = np.sort(
            flatten_bytes(sample["lead"].combine_chunks())[0].view(
                f"S{self.layout.lead}"
            )
        )
        splitters = prefixes[SAMPLES_PER_BUCKET::SAMPLES_PER_BUCKET]
        return splitters.copy() if self.cuts_runs else np.unique(splitters)

    def _sort_wave(
        self, segments: DataFrame, splitters: np.ndarray, pass_id: int, num_passes: int
    ) -> DataFrame:
        num_buckets = len(splitters) + 1
        buckets_per_range = math.ceil(
            num_buckets
            / max(self.fan_out, get_shuffle_partitions(segments.sparkSession))
        )

        def partition_chunk(suffixes: Suffixes, repeats: np.ndarray) -> pa.RecordBatch:
            return _blocks(
                suffixes,
                _assign_buckets(suffixes, splitters) // buckets_per_range,
                merge_spans(repeats),
            )

        def partition_suffixes(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return starmap(
                partition_chunk, self._suffixes(batches, pass_id, num_passes)
            )

        def split_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in _batch_blocks(_rows(batches), self.bucket_bytes):
                suffixes = self._unpacked_suffixes(chunk)
                yield _blocks(
                    suffixes,
                    _assign_buckets(suffixes, splitters),
                    _decompress_column(chunk["repeats"], SPAN_DTYPE),
                )

        def sort_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, bucket in groupby(
                _rows(batches), lambda block: block["bucket"][0].as_py()
            ):
                yield from self._compare(
                    pa.Table.from_batches(bucket), splitters
                ).to_batches()

        blocks = segments.mapInArrow(
            partition_suffixes, from_arrow_schema(_BLOCK_SCHEMA)
        )
        blocks = blocks.repartitionById(
            math.ceil(num_buckets / buckets_per_range), "bucket"
        )
        if buckets_per_range > 1:
            blocks = blocks.mapInArrow(split_range, from_arrow_schema(_BLOCK_SCHEMA))
        return blocks.sortWithinPartitions("bucket").mapInArrow(
            sort_buckets, from_arrow_schema(_MATCH_SCHEMA)
        )

    def _suffixes(
        self, batches: Iterable[pa.RecordBatch], pass_id: int, num_passes: int
    ) -> Iterator[tuple[Suffixes, np.ndarray]]:
        """Yield one pass's suffixes in bounded, deduplicated chunks, each with the spans of its removed duplicates."""
        buffer, buffered_bytes = [], 0
        for batch in batches:
            segment_spans = np.rec.fromarrays(
                [batch[name].to_numpy() for name in SPAN_DTYPE.names], SPAN_DTYPE
            )
            for rows in slice_by_bytes(batch["data"], 2 * SEGMENT_WINDOWS):
                suffixes = Suffixes.at_anchors(
                    self.layout,
                    *flatten_bytes(batch["data"][rows]),
                    segment_spans[rows],
                )
                buffer.append(
                    suffixes
                    if num_passes == 1
                    else suffixes[_assign_passes(suffixes, num_passes) == pass_id]
                )
                buffered_bytes += buffer[-1].contexts.nbytes
                if buffered_bytes >= self.bucket_bytes:
                    buffered_bytes = 0
                    yield Suffixes.take_all(buffer).without_copies()
        if buffered_bytes:
            yield Suffixes.take_all(buffer).without_copies()

    def _unpacked_suffixes(self, blocks: pa.Table) -> Suffixes:
        contexts = _decompress_column(blocks["contexts"], np.dtype(np.uint8)).reshape(
            -1, self.layout.width
        )
        return Suffixes(
            self.layout, _decompress_column(blocks["places"], POSITION_DTYPE), contexts
        )

    def _compare(self, blocks: pa.Table, splitters: np.ndarray) -> pa.Table:
        suffixes, duplicate_spans = self._unpacked_suffixes(blocks).without_copies()
        is_repeated = suffixes.repeated_windows()
        repeats = np.concatenate(
            [
                _decompress_column(blocks["repeats"], SPAN_DTYPE),
                duplicate_spans,
                suffixes.spans_of(is_repeated),
            ]
        )

        bounds = splitters[: blocks["bucket"][0].as_py() + 1][-3:]
        is_salted = np.isin(suffixes.leads, bounds[1:][bounds[1:] == bounds[:-1]])
        unresolved = suffixes[is_salted]
        first_in_bucket = unresolved.windows() & ~is_repeated[is_salted]
        spans = np.concatenate([repeats, unresolved.spans_of(first_in_bucket)])
        data = pa.chunked_array(
            [pa.nulls(len(repeats), pa.binary()), unresolved.texts_of(first_in_bucket)],
            pa.binary(),
        )
        return pa.table(
            [*(spans[name].copy() for name in SPAN_DTYPE.names), data],
            schema=_MATCH_SCHEMA,
        )


def _split_into_segments(texts: DataFrame, length: int) -> DataFrame:
    size = octet_length("data")
    starts = explode(sequence(lit(0), size - length, lit(SEGMENT_WINDOWS)))
    exploded = texts.where(size >= length).withColumn("start", starts)
    segments = exploded.withColumn(
        "data", substring("data", col("start") + 1, SEGMENT_WINDOWS + length - 1)
    )
    return segments.withColumn("end", col("start") + size)


def _assign_passes(suffixes: Suffixes, num_passes: int) -> np.ndarray:
    prefixes = suffixes.leads.view(np.uint8).reshape(-1, suffixes.layout.lead)
    return (
        prefixes @ np.cumprod(np.full(prefixes.shape[1], GOLDEN_RATIO_64, np.uint64))
        >> 32
    ) % num_passes


def _assign_buckets(suffixes: Suffixes, splitters: np.ndarray) -> np.ndarray:
    """Assign bucket ``n`` from splitter ``n - 1`` on. A prefix equal to several splitters is salted across their buckets."""
    prefixes = suffixes.leads
    positions = suffixes.places
    bucket_ids = np.searchsorted(splitters, prefixes, "right")
    if len(splitters):
        tied = np.flatnonzero(splitters[bucket_ids - 1] == prefixes)
        num_salts = bucket_ids[tied] - np.searchsorted(splitters, prefixes[tied])
        bucket_ids[tied] -= (
            positions["doc"][tied]
            ^ positions["variant"][tied]
            ^ positions["anchor"][tied]
        ) % num_salts
    return bucket_ids


def _blocks(
    suffixes: Suffixes, bucket_ids: np.ndarray, repeats: np.ndarray
) -> pa.RecordBatch:
    """Build one compressed row per bucket, distributing the known repeats evenly across the rows."""
    order = np.argsort(bucket_ids, kind="stable")
    unique_ids, starts = np.unique(bucket_ids[order], return_index=True)
    compress = zstandard.ZstdCompressor(level=1).compress
    blocks = []
    for (start, end), block_repeats in zip(
        pairwise([*starts, len(order)]), np.array_split(repeats, len(unique_ids))
    ):
        block = suffixes[order[start:end]]
        blocks.append(
            [
                compress(values.tobytes())
                for values in (block.places, block.contexts, block_repeats)
            ]
        )
    return pa.record_batch(
        [unique_ids.astype(np.int32), *map(list, zip(*blocks))], schema=_BLOCK_SCHEMA
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _batch_blocks(
    blocks: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Batch consecutive blocks, flushing once their uncompressed size reaches ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for block in blocks:
        buffer.append(block)
        buffered_bytes += zstandard.frame_content_size(block["contexts"][0].as_buffer())
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _decompress_column(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(zstandard.ZstdDecompressor().decompress, column.to_pylist())),
        dtype,
    )


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per document. Group size is bounded by the length of one text."""
    doc_window = Window.partitionBy("doc", "variant").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    distinct = spans.select(*SPAN_DTYPE.names).distinct()
    flagged = distinct.withColumn("opens", col("start") > prev_max_end)
    numbered = flagged.withColumn(
        "run",
        count_if("opens").over(doc_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    merged = numbered.groupBy("doc", "variant", "run").agg(
        *alias_columns(start=F.min("start"), end=F.max("end"))
    )
    return merged.groupBy("doc", "variant").agg(
        sort_array(collect_list(struct("start", "end"))).alias("repeats")
    )
