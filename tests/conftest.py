import pytest
from pyspark.sql import SparkSession

from millrace.session import SETTINGS
from millrace.sources.tables import SCHEMAS
from tests.odd_tables import odd_tables
from tests.support import add_parquet_file

# The suite runs thousands of tiny jobs, so codegen and class loading cost more than processing rows.
FAST_STARTUP_SETTINGS = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a time zone far from UTC to expose results that depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS | FAST_STARTUP_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables().items():
        add_parquet_file(data_dir / f"{name}.parquet", rows[1::2], SCHEMAS[name])
        add_parquet_file(data_dir / f"{name}.parquet", rows[::2], SCHEMAS[name])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        add_parquet_file(data_dir / f"{name}.parquet", [], schema)
    return str(data_dir)
