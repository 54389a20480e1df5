"""Helpers for building small test inputs and comparing results against DuckDB or plain Python."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from millrace.sources.tables import RECORD_SCHEMA, SCHEMAS
from millrace.sql import load_statement

START = datetime(2025, 6, 2, tzinfo=timezone.utc)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def timestamp_at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = RECORD_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema))


def make_log_rows(pairs: Iterable[tuple]) -> list[tuple]:
    """Build log records from ``(key, value)`` pairs, with timestamps one second apart."""
    return [
        (seq, timestamp_at(seq), key, value) for seq, (key, value) in enumerate(pairs)
    ]


def make_log_from_values(
    spark: SparkSession, values: Iterable[str | None]
) -> DataFrame:
    return make_df(spark, make_log_rows(("key", value) for value in values))


def add_parquet_file(
    directory: Path | str, rows: Iterable[Sequence], schema: str = RECORD_SCHEMA
) -> None:
    """Atomically add a Parquet file to a directory."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), directory / ".arriving")
    (directory / ".arriving").rename(
        directory / f"part-{len(list(directory.iterdir())):04d}.parquet"
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a canonical order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _normalize_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual_rows = collect_rows(result)
    expected_rows = _normalize_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert got == want or (
            len(got) == len(want) and all(map(_values_match, got, want))
        ), f"{got!r} is not {want!r}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, data_dir: Path | str, query_name: str
) -> None:
    expected = run_sql(data_dir, load_statement(query_name))
    assert result.columns == expected.column_names
    assert_rows(result, collect_rows(expected))


def _normalize_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[list, list]:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]

    utc_rows = (
        tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in row)
        for row in rows
    )
    return sorted(utc_rows, key=sort_key)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
