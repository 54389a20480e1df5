"""Shared column expressions and helpers for the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    is_valid_utf8,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

MAX_LONG = (1 << 63) - 1


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII input uses ``lower``, which is equivalent and several times faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii & is_valid_utf8(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def document_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Return the composite key ``(doc, variant)`` that identifies and orders documents with null or duplicate ids too.

    Null ids sort last, and a text hash breaks ties between different texts with the same id.
    """
    return {
        "doc": coalesce(col(id_column).cast("long"), lit(MAX_LONG)),
        "variant": xxhash64(text_or_empty(text_column)),
    }


def alias_columns(**columns: Column) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def nest_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with the added temporary columns."""
    return rows.select(struct("*").alias("row"), *alias_columns(**temp_columns))


def unnest_columns(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Reverse ``nest_columns`` and add the result columns, replacing any input column with the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): column.alias(name) for name, column in result_columns.items()
    }
    return rows.select(*columns.values())
