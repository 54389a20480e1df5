"""Small test corpora and assertion helpers. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.llm.tables import SCHEMAS
from millrace.sql import load_statement
from tests.support import assert_rows, make_df, collect_rows

# Names that could collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = """
    row id doc variant digest key rank winner copies place score wins set_id repeats position slice start
    number segment segments branch labelled junk words payload size draw original _salt _position
""".split() + ["a.b", "with space"]

_SYLLABLES = "ka lo mi ru ten va shi po ne dar il os um bre ga".split()
_FUNCTION_WORDS = "the of and to a in is that".split()


def words(num_words: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_prose(num_words: int, seed: object) -> str:
    rng = random.Random(str(seed))
    mixed_words = [
        rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else word
        for word in words(num_words, seed)
    ]
    return " ".join(
        " ".join(mixed_words[start : start + 11]).capitalize() + "."
        for start in range(0, num_words, 11)
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string").repartition(partitions)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"mine: {name}") for name in COLLIDING_COLUMNS})


def assert_colliding_columns_preserved(
    result: pa.Table, exclude: Sequence[str] = ()
) -> None:
    assert len(set(result.column_names)) == len(result.column_names)
    for name in set(COLLIDING_COLUMNS) - set(exclude):
        assert set(result[name].to_pylist()) == {f"mine: {name}"}


def assert_no_python_udfs(result: DataFrame, capsys) -> None:
    result.explain()
    assert not re.search("EvalPython|InPandas|InArrow", capsys.readouterr().out)


def assert_matches_sql(
    result: DataFrame, data_dir: Path | str, query_name: str
) -> None:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_statement(query_name)).to_arrow_table()
    actual = result.toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_rows(actual, collect_rows(expected))
