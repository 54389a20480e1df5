"""Transformations that normalise, validate and route text messages. All support batch and streaming."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from millrace.functions.strings import clean, exceeds_utf16_length
from millrace.operators.records import evaluate_once, route

INPUT_TOPIC = "text-input"
CLEAN_TOPIC = "text-clean"
DEAD_LETTER_TOPIC = "text-dead-letter"
# Placeholder that replaces the value of every rejected message.
REJECTION_NOTICE = "Message rejeté"
FORBIDDEN_PREFIX = "forbidden:"


@dataclass(frozen=True)
class ValidationRules:
    """Validation rules for cleaned messages. Forbidden words are upper case and match as substrings."""

    max_length: int = 100
    forbidden_words: tuple[str, ...] = ("HACK", "SPAM", "XXX")

    @property
    def reasons(self) -> list[str]:
        """All possible rejection reasons, in evaluation order."""
        return [
            "empty",
            "too_long",
            *(FORBIDDEN_PREFIX + word for word in self.forbidden_words),
        ]

    def reason(self, text: Column) -> Column:
        """Return the first rejection reason that applies to the cleaned text, or null if it is valid."""
        reason = when(text == "", "empty").when(
            exceeds_utf16_length(text, self.max_length), "too_long"
        )
        for word in self.forbidden_words:
            reason = reason.when(text.contains(word), FORBIDDEN_PREFIX + word)
        return reason

    def has_forbidden_word(self, text: Column) -> Column:
        return reduce(or_, map(text.contains, self.forbidden_words), lit(False))


DEFAULT_RULES = ValidationRules()


def normalize(records: DataFrame) -> DataFrame:
    """Add ``clean_text`` by trimming the value, collapsing whitespace and converting to upper case."""
    return evaluate_once(records, clean_text=clean(col("record_value")))


def validate(records: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> DataFrame:
    """Add ``clean_text`` and ``reason``, which is null for a valid message."""
    return evaluate_once(normalize(records), reason=rules.reason(col("clean_text")))


def filter_forbidden(validated_df: DataFrame) -> DataFrame:
    """Return the messages that were rejected for containing a forbidden word."""
    return validated_df.filter(col("reason").startswith(FORBIDDEN_PREFIX))


def to_output_records(validated_df: DataFrame) -> DataFrame:
    """Build output records: cleaned text for valid messages, and a dead-letter notice for rejected ones."""
    is_valid = col("reason").isNull()
    routed_df = route(validated_df, {CLEAN_TOPIC: is_valid}, default=DEAD_LETTER_TOPIC)
    value = when(is_valid, col("clean_text")).otherwise(REJECTION_NOTICE)
    return routed_df.withColumn("record_value", value).drop("clean_text")
