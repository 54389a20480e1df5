"""String expressions shared across the applications."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    collate,
    encode,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    shiftright,
    split,
)

# Padding is U+0000 to U+0020 (control characters and space). Other Unicode spaces are preserved.
PADDING = "".join(map(chr, range(0x21)))

# Matches any whitespace run except a single space, which needs no replacement.
_IRREGULAR_SPACE = r"\s(?:\s+|(?<! ))"


def strip_padding(text: Column) -> Column:
    """Remove padding from both ends. Spark's ``trim`` would leave tabs and line breaks."""
    return btrim(text, lit(PADDING))


def upper(text: Column) -> Column:
    """Uppercase with full Unicode mapping (ß becomes SS). The collation avoids depending on the JVM locale."""
    return collate(F.upper(collate(text, "UNICODE")), "UTF8_BINARY")


def clean(text: Column) -> Column:
    """Strip padding, collapse whitespace and uppercase the text, treating null as an empty string."""
    stripped = strip_padding(coalesce(text, lit("")))
    return upper(regexp_replace(stripped, _IRREGULAR_SPACE, " "))


def words(cleaned_text: Column) -> Column:
    """Split cleaned text into words on spaces. Punctuation stays attached."""
    return split(cleaned_text, " ")


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    return shiftright(octet_length(encode(text, "UTF-16BE")), 1)


def exceeds_utf16_length(text: Column, max_length: int) -> Column:
    """Check whether the text is longer than ``max_length`` UTF-16 code units.

    The UTF-8 byte length is an upper bound, so most rows short-circuit without re-encoding.
    """
    return (octet_length(text) > max_length) & (utf16_length(text) > max_length)


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal ill-formed subpart with one U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def is_invalid_utf8(data: Column) -> Column:
    """Check whether the bytes are invalid UTF-8. Returns false for null."""
    return data.isNotNull() & ~is_valid_utf8(data.cast("string"))
