"""The input tables and their declared schemas."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.errors import SourceError
from millrace.sources.storage import Location

# Record envelope shared by all logs. ``seq`` is the arrival order and ``ts`` is the producer's event time.
RECORD_SCHEMA = "seq bigint, ts timestamp, record_key string, record_value string"
CLICK_REQUEST_SCHEMA = "request_id bigint, ts timestamp, user_id string"
COUNT_LOOKUP_SCHEMA = "lookup_id bigint, ts timestamp, by_user boolean, user_id string"
BLOCKED_TERM_SCHEMA = "term_rank bigint, term string"
COMMIT_POINT_SCHEMA = "commit_id bigint, weather_seq bigint, click_seq bigint"
ARCHIVE_SCHEMA = "log_offset bigint, topic string, shard bigint, ts timestamp, key_bytes binary, value_bytes binary"

SCHEMAS = {
    "text_input": RECORD_SCHEMA,
    "blocked_terms": BLOCKED_TERM_SCHEMA,
    "weather_lines": RECORD_SCHEMA,
    "reading_json": RECORD_SCHEMA,
    "average_updates": RECORD_SCHEMA,
    "click_requests": CLICK_REQUEST_SCHEMA,
    "click_log": RECORD_SCHEMA,
    "count_updates": RECORD_SCHEMA,
    "count_lookups": COUNT_LOOKUP_SCHEMA,
    "log_archive": ARCHIVE_SCHEMA,
    "commit_points": COMMIT_POINT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``. It may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory with the given schema, after validating that its columns exist."""
    validate_source(spark, path, schema)
    return spark.read.schema(schema).parquet(str(path))


def validate_source(spark: SparkSession, path: str, schema: str | None) -> None:
    """Raise ``SourceError`` if the path does not exist or the Parquet data lacks a column of the schema.

    Spark would otherwise silently fill missing columns with nulls. A directory with no files yet is
    treated as an empty source.
    """
    if not Location(spark, path).exists():
        raise SourceError(f"{path} does not exist")
    if schema is None:
        return
    try:
        actual_columns = spark.read.parquet(str(path)).columns
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    missing_columns = [
        name for name in StructType.fromDDL(schema).names if name not in actual_columns
    ]
    if missing_columns:
        raise SourceError(f"{path} lacks the columns {', '.join(missing_columns)}")
