"""Write web pages to deterministic, sharded WARC archives and read them back.

The same pages and parameters produce byte-identical output regardless of input partitioning or task
retries: records are sorted, range splitters come from a hash-based sample, and no header depends on the
clock or a random number.

Tasks write each file to a temporary path and then rename it to a content-addressed name, so task attempts
never conflict. Archives are committed by renaming the manifest into place as the last step, and readers
rely only on the manifest. The folder must be on storage that Arrow can access from every executor.
"""

import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    left,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.errors import NotReady, OutputConflict, SourceError
from millrace.llm import warc_format
from millrace.llm.batches import slice_by_bytes
from millrace.llm.columns import MAX_LONG, alias_columns, to_utf8_bytes
from millrace.operators.joins import lookup_join
from millrace.operators.records import evaluate_once
from millrace.session import get_shuffle_partitions
from millrace.sources.scratch import Scratch, materialize
from millrace.sources.shipping import distribute_library
from millrace.sources.storage import Location

MANIFEST = "manifest"
RESPONSE, REVISIT = "response", "revisit"
SAMPLES_PER_SHARD = 32
# Splitter URLs are truncated to this length to bound their size. Records are still sorted by the full URL.
SPLITTER_CHARACTERS = 256
BATCH_BYTES = 4 << 20

_SORT_COLUMNS = ["url", "id", "digest"]
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    *,
    crawled_at: datetime = datetime(1970, 1, 1, tzinfo=timezone.utc),
    shards: int | None = None,
    file_bytes: int = 10**9,
    min_revisit_bytes: int = 100,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per row, sorted by URL, and return the manifest. Fails if the folder already has archives.

    Rows are range-partitioned by URL into at most ``shards`` shards, by default one per shuffle partition.
    Files roll over before exceeding ``file_bytes`` compressed; a larger record gets its own file. Payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    response and the others as revisits, whose payloads are neither shuffled nor stored.

    A null payload is written as empty, a null or empty URL as ``about:blank``, and null ids rank last
    when choosing the response. A duplicate row gets its own record, which is a revisit if its payload
    is large enough. Other columns are ignored. Empty input gives an empty manifest.
    """
    spark = pages_df.sparkSession
    target = Location(spark, folder)
    if (target / MANIFEST).exists():
        raise OutputConflict(f"{folder} already holds archives")
    distribute_library(spark)
    shards = shards or get_shuffle_partitions(spark)
    payload = to_utf8_bytes(html_column)
    records_df = pages_df.select(
        *alias_columns(
            id=col(id_column).cast("long"),
            url=make_valid_utf8(url_column),
            payload=payload,
        ),
        *alias_columns(digest=sha2(payload, 256), size=octet_length(payload)),
    )
    date = crawled_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    writer = _ShardWriter(target.uri(), date, file_bytes)
    with Scratch() as scratch, target.draft_folder() as staging_dir:
        index_df = scratch.materialize(records_df.drop("payload"))
        joined_df = lookup_join(
            records_df,
            scratch.materialize(_find_original_pages(index_df, min_revisit_bytes)),
            ["digest"],
            "left",
        )
        is_original = col("original.id").eqNullSafe(col("id")) & col(
            "original.url"
        ).eqNullSafe(col("url"))
        deduped_df = joined_df.withColumn(
            "payload", when(col("original").isNull() | is_original, col("payload"))
        )
        sharded_df = evaluate_once(
            deduped_df, shard=_range_shard_id(index_df, shards)
        ).repartitionById(shards, "shard")
        manifest_df = sharded_df.sortWithinPartitions(
            "shard", *_SORT_COLUMNS
        ).mapInArrow(writer.write, from_arrow_schema(_MANIFEST_SCHEMA))
        manifest_df.write.json(str(staging_dir / MANIFEST))
        if not (staging_dir / MANIFEST).rename(target / MANIFEST):
            raise OutputConflict(f"Another job has written archives to {folder}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive's ``file``, ``shard``, ``records``, ``bytes`` and ``sha256``. File names sort in record order."""
    manifest = Location(spark, folder) / MANIFEST
    if not manifest.exists():
        raise NotReady(f"{folder} holds no committed archives")
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        str(manifest), mode="FAILFAST"
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read each page's ``file``, ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to`` and ``payload``.

    Files are streamed, so they need not fit in memory. All digests and per-file record counts are validated,
    and corruption fails the job. A revisit has a null payload and its response's record id in ``refers_to``.
    """
    distribute_library(spark)
    root_uri = Location(spark, folder).uri()

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for record in _read_archive_file(root_uri, entry["file"], entry["records"]):
                buffer.append(record)
                buffered_bytes += sum(
                    len(value)
                    for value in record.values()
                    if isinstance(value, str | bytes)
                )
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    manifest_df = read_manifest(spark, folder).repartition(
        get_shuffle_partitions(spark), "file"
    )
    return manifest_df.mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA))


def index_records(records_df: DataFrame) -> DataFrame:
    """Build an index from the output of ``read_archives``, resolving each revisit to its response.

    Returns ``page_id``, the ``payload_bytes`` and ``payload_digest`` of the full payload, ``record_type``,
    and for a revisit the response's page id as ``refers_to``.
    """
    metadata = struct(
        *alias_columns(
            page_id=col("page_id"),
            bytes=octet_length("payload"),
            digest=sha2("payload", 256),
        )
    )
    index_df = materialize(
        records_df.select(
            "record_id", "record_type", "refers_to", metadata.alias("own")
        )
    )
    referenced_ids_df = index_df.select(col("refers_to").alias("record_id")).distinct()
    responses_df = index_df.join(referenced_ids_df, "record_id", "left_semi").select(
        "record_id", "own"
    )
    resolved_df = lookup_join(
        index_df,
        materialize(responses_df.toDF("refers_to", "response")),
        ["refers_to"],
        "left",
    )
    source = coalesce("response", "own")
    return resolved_df.select(
        "own.page_id",
        *alias_columns(
            payload_bytes=source["bytes"].cast("long"), payload_digest=source["digest"]
        ),
        "record_type",
        col("response.page_id").alias("refers_to"),
    )


@dataclass(frozen=True)
class _ShardWriter:
    root: str
    date: str
    file_bytes: int

    def write(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write sorted rows to archive files and yield their manifest entries."""
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["payload"], BATCH_BYTES)
        )
        for shard, rows in groupby(
            (row for chunk in chunks for row in chunk.to_pylist()), itemgetter("shard")
        ):
            duplicate_groups = (
                group for _, group in groupby(rows, itemgetter(*_SORT_COLUMNS))
            )
            members = (
                self._page_record(row, occurrence)
                for group in duplicate_groups
                for occurrence, row in enumerate(group)
            )
            yield pa.RecordBatch.from_pylist(
                list(self._files(shard, members)), _MANIFEST_SCHEMA
            )

    def _files(self, shard: int, members: Iterator[bytes]) -> Iterator[dict]:
        fs, folder = FileSystem.from_uri(self.root)
        part_numbers = count()
        member = next(members, None)
        while member:
            stem = f"{shard:06d}-{next(part_numbers):05d}"
            temp_path = f"{folder}/.writing-{uuid.uuid4().hex}"
            warcinfo = self._info_record(stem)
            checksum = hashlib.sha256(warcinfo)
            size = len(warcinfo)
            record_count = 0
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as file:
                file.write(warcinfo)
                while member and (
                    not record_count or size + len(member) <= self.file_bytes
                ):
                    file.write(member)
                    checksum.update(member)
                    size, record_count, member = (
                        size + len(member),
                        record_count + 1,
                        next(members, None),
                    )
            file_name = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
            fs.move(temp_path, f"{folder}/{file_name}")
            yield {
                "file": file_name,
                "shard": shard,
                "records": record_count,
                "bytes": size,
                "sha256": checksum.hexdigest(),
            }

    def _info_record(self, stem: str) -> bytes:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": warc_format.record_id(self.date, stem),
            "WARC-Date": self.date,
            "Content-Type": "application/warc-fields",
        }
        return warc_format.build_gzip_record(
            fields, b"software: millrace\r\nformat: WARC File Format 1.1\r\n"
        )

    def _page_record(self, row: dict, occurrence: int) -> bytes:
        original = row["original"]
        is_revisit = original is not None and (row["payload"] is None or occurrence > 0)
        fields = {
            "WARC-Type": REVISIT if is_revisit else RESPONSE,
            "WARC-Record-ID": warc_format.record_id(
                self.date, row["id"], row["url"], row["digest"], occurrence
            ),
            "WARC-Date": self.date,
            "WARC-Target-URI": warc_format.target_uri(row["url"]),
            "WARC-Payload-Digest": f"sha256:{row['digest']}",
            "Page-ID": row["id"],
            "Content-Type": "application/http; msgtype=response",
        }
        if not is_revisit:
            return warc_format.build_gzip_record(
                fields, warc_format.build_http_header(row["size"]) + row["payload"]
            )
        fields |= {
            "WARC-Profile": warc_format.REVISIT_PROFILE,
            "WARC-Refers-To": warc_format.record_id(
                self.date, original["id"], original["url"], row["digest"], 0
            ),
            "WARC-Refers-To-Target-URI": warc_format.target_uri(original["url"]),
            "WARC-Refers-To-Date": self.date,
        }
        return warc_format.build_gzip_record(
            fields, warc_format.build_http_header(row["size"])
        )


def _find_original_pages(index_df: DataFrame, min_bytes: int) -> DataFrame:
    """Select the page to store in full for each duplicated payload of at least ``min_bytes``."""
    page = struct(coalesce("id", lit(MAX_LONG)).alias("rank"), "id", "url")
    by_digest = index_df.where(col("size") >= min_bytes).groupBy("digest")
    return (
        by_digest.agg(*alias_columns(original=F.min(page), copies=F.count("*")))
        .where(col("copies") > 1)
        .drop("copies")
    )


def _range_shard_id(index_df: DataFrame, shards: int) -> Column:
    """Compute each row's shard id by binary search over range splitters sampled deterministically from the rows."""
    hashed_df = index_df.select(
        "id",
        *alias_columns(
            draw=xxhash64(*_SORT_COLUMNS), url=left("url", lit(SPLITTER_CHARACTERS))
        ),
    )
    sample_df = hashed_df.orderBy("draw").limit(shards * SAMPLES_PER_SHARD)
    keys_df = sample_df.select(
        sort_array(collect_list(struct("url", "id"))).alias("keys")
    )
    step = greatest(ceil(F.size("keys") / shards), lit(1))
    splitters_json = keys_df.select(
        to_json(F.filter("keys", lambda _, i: (i > 0) & (i % step == 0)))
    ).first()[0]
    splitters = from_json(lit(splitters_json), "array<struct<url: string, id: long>>")
    key = struct("url", "id")

    def binary_search_step(position: Column, stride: Column) -> Column:
        return when(
            get(splitters, position + stride - 1) <= key, position + stride
        ).otherwise(position)

    return aggregate(
        lit([1 << bit for bit in reversed(range(shards.bit_length()))]),
        lit(0),
        binary_search_step,
    )


def _read_archive_file(
    root_uri: str, file_name: str, expected_count: int
) -> Iterator[dict]:
    fs, folder = FileSystem.from_uri(root_uri)
    with fs.open_input_stream(f"{folder}/{file_name}", compression="gzip") as file:
        record_count = 0
        for fields, block in warc_format.records(io.BufferedReader(file, 1 << 20)):
            if fields["WARC-Type"] in (RESPONSE, REVISIT):
                record_count += 1
                yield {"file": file_name, **_parse_page_record(fields, block)}
    if record_count != expected_count:
        raise SourceError(
            f"{file_name} has {record_count} records, but its manifest lists {expected_count}"
        )


def _parse_page_record(fields: dict[str, str], block: bytes) -> dict:
    payload = (
        warc_format.http_payload(block) if fields["WARC-Type"] == RESPONSE else None
    )
    if (
        payload is not None
        and warc_format.digest(payload) != fields["WARC-Payload-Digest"]
    ):
        raise SourceError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "refers_to": fields.get("WARC-Refers-To"),
        "payload": payload,
    }
