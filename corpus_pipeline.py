"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages but the last preserve their input columns. The first stage drops null and blank texts, the
second drops duplicate rows, and empty input yields empty output. See the operator modules for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from millrace.llm import bpe, exact_dedup, near_dedup, packing, quality, suffix_dedup
from millrace.llm.tables import load
from millrace.sources.scratch import Scratch, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the weakly supervised quality classifier on the documents and drop those it rejects."""
    return quality.drop_low_quality(docs, quality.QualityModel.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near duplicates at 80% five-word shingle similarity and keep the smallest id per cluster."""
    return near_dedup.drop_near_duplicates(
        docs, near_dedup.SimilarityConfig(shingle_size=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage of 100 bytes or more, and drop documents left empty."""
    return suffix_dedup.remove_repeats(docs, length=100).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with token ids and positions, for ``packing.assemble_sequences`` to concatenate."""
    return packing.pack_documents(
        docs, bpe.BytePairCode.load().encode, capacity=2048, end_id=0
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory, materializing each result as Parquet."""
    docs = load(spark, sf_dir, "documents")
    *cleaning_stages, (_, pack) = STAGES
    with Scratch() as scratch:
        previous_outputs = []
        for _, stage in cleaning_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return materialize(pack(spark, docs, sf_dir))
