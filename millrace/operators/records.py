"""Generic operators on key-value records."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, inline, lit, max_by, struct, when


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them.

    Catalyst inlines a projected expression into every filter that it pushes down. Wrapping it in a
    generator prevents this, while filters on the other columns are still pushed down to the scan.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns), inline(array(values))
    )


def route(
    records: DataFrame, branches: Mapping[str, Column], default: str
) -> DataFrame:
    """Set each record's ``topic`` to the first matching branch, or ``default`` if none match."""
    topics = (when(condition, topic) for topic, condition in branches.items())
    return records.withColumn("topic", coalesce(*topics, lit(default)))


def rekey(records: DataFrame, key: Column) -> DataFrame:
    """Replace each record's key. No shuffle occurs until an aggregation requires one."""
    return records.withColumn("record_key", key)


def latest(rows: DataFrame, keys: Sequence[str], by: Column | str) -> DataFrame:
    """Return the row with the greatest ``by`` for each key.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest_rows = rows.groupBy(*keys).agg(max_by(struct(*value_cols), by).alias("_row"))
    return latest_rows.select(*keys, "_row.*").select(*rows.columns)


def collect_distinct_values(rows: DataFrame, column: Column | str) -> list:
    """Collect the distinct values of a low-cardinality column, such as a date."""
    return [row[0] for row in rows.select(column).distinct().collect()]


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
