"""Numeric parsing and checks for NaN and infinity."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, when

_DECIMAL = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_HEXADECIMAL = r"0[xX](?:\p{XDigit}++\.?+\p{XDigit}*+|\.\p{XDigit}++)[pP][+-]?\d++"
_NUMBER = rf"\A[\x00-\x20]*+[+-]?(?:(?:{_DECIMAL}|{_HEXADECIMAL})[dDfF]?|NaN|Infinity)[\x00-\x20]*+\z"


def parse_number(text: Column) -> Column:
    """Parse a floating-point literal as a double, returning null for invalid input.

    Accepts padding, a sign, exponents, ``0x1.8p5``, a ``d`` or ``f`` suffix, ``NaN`` and ``Infinity``.
    A plain cast would also accept ``inf`` and ``nan``, and throws internally on every invalid value.
    """
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_count(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint, returning null for any other input."""
    return when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("bigint"))


def is_finite(value: Column) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def is_above(value: Column, threshold: float) -> Column:
    """Check that the value exceeds the threshold, excluding NaN, which Spark orders above all numbers."""
    return (value > threshold) & ~isnan(value)
