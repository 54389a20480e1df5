"""Queries that run each corpus operator on a full table from a data directory, replacing large outputs with digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2, size

from millrace.llm import (
    bpe,
    exact_dedup,
    near_dedup,
    packing,
    quality,
    sharding,
    suffix_dedup,
    top_k,
    url_filter,
    warc,
)
from millrace.llm.columns import alias_columns, to_utf8_bytes
from millrace.llm.tables import load
from millrace.llm.url_filter import ALLOW, BLOCK, UrlRule
from millrace.sources.scratch import materialize, create_scratch_folder

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
SHARDS = 40
# Vectors whose id is a multiple of this value are used as search queries.
QUERY_STRIDE = 50


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on repeated substrings of 100 bytes or more, and a digest of the remaining text."""
    marked = suffix_dedup.mark_repeats(_load_texts(spark, data_dir), length=100)
    return marked.select(
        "doc_id",
        *alias_columns(
            n_bytes=octet_length(to_utf8_bytes("text")).cast("long"),
            n_removed=suffix_dedup.removed_bytes("repeats"),
            n_spans=size("repeats").cast("long"),
            kept_sha256=sha2(suffix_dedup.remaining_bytes("text", "repeats"), 256),
        ),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL for crawling by explicit rule, falling back to path templates learned from junk pages."""
    pages = load(spark, data_dir, "pages")
    tree = url_filter.TemplateTree.fit(url_filter.label_by_content(pages))
    return url_filter.classify_urls(
        pages.select("page_id", "url"), tree, URL_RULES
    ).drop("url")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return an index of the records."""
    archive_dir = create_scratch_folder(spark, "archives")
    warc.write_archives(load(spark, data_dir, "pages"), archive_dir)
    return warc.index_records(warc.read_archives(spark, archive_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's sequence and offset."""
    chunks = packing.pack_documents(
        _load_texts(spark, data_dir),
        bpe.BytePairCode.load().encode,
        capacity=2048,
        end_id=0,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard assignment if the shard count grew by one."""
    text_bytes = to_utf8_bytes("text")
    metadata_columns = alias_columns(
        size=octet_length(text_bytes).cast("long") + 16,
        text_crc32=crc32(text_bytes),
        law=lit("key"),
    )
    records = materialize(
        _load_texts(spark, data_dir).select("doc_id", *metadata_columns)
    )
    sharded = sharding.assign_shards(
        records, "doc_id", SHARDS, tie_breakers=["text_crc32"]
    )
    return sharded.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", SHARDS + 1)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document in its exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(_load_texts(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    decoded = bpe.round_trip(_load_texts(spark, data_dir), bpe.BytePairCode.load())
    digests = alias_columns(
        ids_sha256=sha2("token_ids", 256), decoded_sha256=sha2("text", 256)
    )
    return decoded.select(
        "doc_id", bpe.token_count("token_ids").alias("n_tokens"), *digests
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five vectors by inner product for each query, excluding the query itself."""
    vectors = load(spark, data_dir, "embeddings").withColumn(
        "embedding", top_k.quantize("embedding", 256)
    )
    return top_k.top_k(vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, k=5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the documents and return each document's score and ``kept`` flag."""
    docs = _load_texts(spark, data_dir)
    return quality.score_quality(docs, quality.QualityModel.fit(docs)).drop("text")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using three-word shingles and a Jaccard threshold of 0.85."""
    return near_dedup.find_near_duplicates(
        _load_texts(spark, data_dir),
        near_dedup.SimilarityConfig(shingle_size=3, threshold=0.85),
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents").select("doc_id", "text")
