"""The corpus tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.tables import read_parquet, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from a data directory. Single-precision vectors are widened to double."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])
