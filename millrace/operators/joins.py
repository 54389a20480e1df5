"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from millrace.operators.ordered import KeyOrder
from millrace.session import get_shuffle_partitions
from millrace.sources.scratch import stored_bytes

MAX_BROADCAST_BYTES = 10 << 20
# Salts are hash-partitioned. With only one per partition, some partitions would get several and others none.
SALTS_PER_PARTITION = 4


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join to a materialized lookup table with one or a few rows per key.

    The table is broadcast if it is small on disk. Otherwise hot keys are salted, and only their
    matching lookup rows are replicated. Adaptive query execution (AQE) would not split a skewed
    join that is followed by an aggregation on the same key.
    """
    if stored_bytes(table) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(table), list(keys), how)
    num_salts = SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    is_hot_key = KeyOrder(rows, keys, by=[]).is_busy
    salted_rows = rows.withColumn(
        "_salt", when(is_hot_key, pmod(_salt_hash(rows), num_salts)).otherwise(0)
    )
    salted_lookup = table.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0)))
    )
    return salted_rows.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def _salt_hash(rows: DataFrame) -> Column:
    """Hash each row together with its partition ID.

    This spreads duplicate rows from different partitions and is stable across task retries, regardless of row order.
    """
    escaped_names = (
        field.name.replace("`", "``")
        for field in rows.schema
        if _is_hashable_type(field.dataType)
    )
    return F.hash(spark_partition_id(), *(f"`{name}`" for name in escaped_names))


def _is_hashable_type(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_is_hashable_type(field.dataType) for field in kind)
    if isinstance(kind, ArrayType):
        return _is_hashable_type(kind.elementType)
    return not isinstance(kind, MapType | VariantType)
