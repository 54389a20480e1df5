"""Run one corpus operator on Parquet input. Without --save, a command prints the first rows of its result."""

import argparse
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace import cli
from millrace.functions.times import utc_midnight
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


def learn_urls(spark: SparkSession, pages: str, model: str) -> None:
    """Fit URL path templates using the is_junk column, or labels derived from the page HTML if it is missing."""
    df = spark.read.parquet(pages)
    url_filter.TemplateTree.fit(
        df if "is_junk" in df.columns else url_filter.label_by_content(df)
    ).save(model)


def judge_urls(
    spark: SparkSession, urls: str, model: str, purity: float = 0.8
) -> DataFrame:
    """Classify each URL as allowed or blocked using saved path templates."""
    return url_filter.classify_urls(
        spark.read.parquet(urls),
        url_filter.TemplateTree.load(spark, model),
        purity=purity,
    )


def write_warc(
    spark: SparkSession,
    pages: str,
    archives: str,
    crawled: date,
    file_bytes: int = 10**9,
) -> DataFrame:
    """Write pages to WARC archives and return the manifest."""
    df = spark.read.parquet(pages)
    return warc.write_archives(
        df, archives, crawled_at=utc_midnight(crawled), file_bytes=file_bytes
    )


def read_warc(spark: SparkSession, archives: str) -> DataFrame:
    """Read and verify the records of committed WARC archives."""
    return warc.read_archives(spark, archives)


def filter_quality(
    spark: SparkSession,
    docs: str,
    model: str,
    train: bool = False,
    threshold: float = 0.5,
) -> DataFrame:
    """Filter documents with a saved quality model. With --train, fit and save the model first."""
    df = spark.read.parquet(docs)
    if train:
        quality.QualityModel.fit(df).save(spark, model)
    return quality.drop_low_quality(
        df, quality.QualityModel.load(spark, model), threshold=threshold
    )


def drop_copies(spark: SparkSession, docs: str) -> DataFrame:
    """Drop exact duplicates, keeping one document per group."""
    return exact_dedup.drop_exact_duplicates(spark.read.parquet(docs))


def drop_near_copies(
    spark: SparkSession, docs: str, shingle_size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping one document per cluster."""
    return near_dedup.drop_near_duplicates(
        spark.read.parquet(docs), near_dedup.SimilarityConfig(shingle_size, threshold)
    )


def cut_repeats(spark: SparkSession, docs: str, length: int = 100) -> DataFrame:
    """Remove repeated substrings of at least --length bytes, keeping the first occurrence."""
    return suffix_dedup.remove_repeats(spark.read.parquet(docs), length=length)


def encode(spark: SparkSession, docs: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenize each document and add its token ids."""
    return bpe.encode(spark.read.parquet(docs), bpe.BytePairCode.load(tokenizer))


def decode(spark: SparkSession, tokens: str, tokenizer: str | None = None) -> DataFrame:
    """Decode each row's token ids and add the resulting text."""
    return bpe.decode(spark.read.parquet(tokens), bpe.BytePairCode.load(tokenizer))


def pack(
    spark: SparkSession,
    docs: str,
    end_id: int,
    capacity: int = 2048,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    tokenize = bpe.BytePairCode.load(tokenizer).encode
    chunks = packing.pack_documents(
        spark.read.parquet(docs), tokenize, capacity=capacity, end_id=end_id
    )
    return packing.assemble_sequences(chunks)


def shard(spark: SparkSession, source: str, key: str, shards: int, output: str) -> None:
    """Write rows into stable shards by a key column."""
    sharding.write_shards(
        sharding.assign_shards(spark.read.parquet(source), key, shards), output
    )


def search(
    spark: SparkSession, queries: str, vectors: str, k: int = 5, scale: int = 256
) -> DataFrame:
    """Find each query's top-k vectors by inner product, after rounding components down to multiples of 1/scale."""
    quantized = top_k.quantize("embedding", scale)
    return top_k.top_k(
        *(
            spark.read.parquet(path).withColumn("embedding", quantized)
            for path in (queries, vectors)
        ),
        k
    )


COMMANDS = [
    learn_urls,
    judge_urls,
    write_warc,
    read_warc,
    filter_quality,
    drop_copies,
    drop_near_copies,
    cut_repeats,
    encode,
    decode,
    pack,
    shard,
    search,
]


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m millrace.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        cli.add_subcommand(subparsers, command)
    return cli.main(argv, parser)
