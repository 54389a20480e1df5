"""Tests for the text cleaner's validation rules and batch jobs. All messages are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, desc, lit

from millrace.operators import messages
from millrace.operators.messages import ValidationRules
from millrace.operators.records import route
from millrace.plans.text.outcomes import sample_rejections
from millrace.plans.text.redrive import redrive, route_to_tables
from millrace.plans.text.term_list import validate_against_blocklist
from millrace.sources.saved_table import read_table
from millrace.sources.tables import BLOCKED_TERM_SCHEMA, load
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    collect_rows,
    make_log_from_values,
)

CASES = [
    ("  hello   world ", "HELLO WORLD", None),
    ("\tline one\r\nline two\n", "LINE ONE LINE TWO", None),
    ("\x01a\x01b\x00", "A\x01B", None),
    ("\xa0", "\xa0", None),
    (None, "", "empty"),
    (" \t ", "", "empty"),
    ("a" * 100, "A" * 100, None),
    ("a" * 101, "A" * 101, "too_long"),
    ("a" + " " * 200 + "b", "A B", None),
    ("ß" * 51, "S" * 102, "too_long"),
    ("\U0001f600" * 50, "\U0001f600" * 50, None),
    ("\U0001f600" * 51, "\U0001f600" * 51, "too_long"),
    ("my shack", "MY SHACK", "forbidden:HACK"),
    ("spam and hack", "SPAM AND HACK", "forbidden:HACK"),
    ("Spam", "SPAM", "forbidden:SPAM"),
    ("xxxl", "XXXL", "forbidden:XXX"),
    ("h a c k", "H A C K", None),
    ("spam" + "a" * 97, "SPAM" + "A" * 97, "too_long"),
]


def test_validate_returns_clean_text_and_rejection_reason(spark):
    validated_df = messages.validate(
        make_log_from_values(spark, [value for value, _, _ in CASES])
    )
    assert_rows(validated_df.select("record_value", "clean_text", "reason"), CASES)


def test_dead_letters_preserve_key_and_replace_text(spark):
    validated_df = messages.validate(
        make_log_from_values(spark, ["spam", "eggs", "toast"]),
        ValidationRules(4, ("EGG",)),
    )
    assert_rows(
        messages.to_output_records(validated_df).select(
            "topic", "record_key", "record_value"
        ),
        [
            ("text-clean", "key", "SPAM"),
            *[("text-dead-letter", "key", "Message rejeté")] * 2,
        ],
    )


def test_route_uses_first_matching_branch(spark):
    value = col("record_value")
    branches = {"a": value.contains("a"), "b": value.contains("b")}
    routed_df = route(
        make_log_from_values(spark, ["ab", "b", "c", None]), branches, default="rest"
    )
    assert_rows(
        routed_df.select(value, "topic"),
        [("ab", "a"), ("b", "b"), ("c", "rest"), (None, "rest")],
    )


def test_large_blocklist_gives_same_validation_results(spark, odd_dir):
    unmatched_terms_df = spark.range(1000, 61_000).select(
        -col("id"), concat(lit("spam"), "id")
    )
    records_df = load(spark, odd_dir, "text_input")
    terms_df = load(spark, odd_dir, "blocked_terms")
    terms_df = (
        terms_df.filter("term_rank % 2 = 0")
        .union(unmatched_terms_df)
        .union(terms_df.filter("term_rank % 2 != 0"))
    )
    assert_matches_sql(
        validate_against_blocklist(records_df, terms_df),
        odd_dir,
        "validate_with_term_list",
    )


def test_overlapping_terms_resolve_to_lowest_rank(spark):
    terms_df = make_df(
        spark,
        [(9, "ab"), (5, "abc"), (2, "cd"), (7, "AB"), (1, "\U0001f600x")],
        BLOCKED_TERM_SCHEMA,
    )
    records_df = make_log_from_values(
        spark, ["abcd", "abc", "ab", "spam", "a\U0001f600x"]
    )
    assert_rows(
        validate_against_blocklist(records_df, terms_df).drop("reason"),
        [
            (0, 2, "CD"),
            (1, 5, "ABC"),
            (2, 7, "AB"),
            (3, None, None),
            (4, 1, "\U0001f600X"),
        ],
    )


def test_redrive_is_idempotent_and_keeps_dead_letters_without_source_record(
    spark, tmp_path
):
    records_df = make_log_from_values(spark, ["ok", "longer", "spam spam", "expired"])
    route_to_tables(records_df, tmp_path, ValidationRules(max_length=4))
    for _ in range(2):
        redrive(records_df.filter("seq < 3"), tmp_path, ValidationRules(max_length=20))
    assert_rows(
        read_table(spark, tmp_path).select("seq", "topic", "redriven"),
        [
            (0, "text-clean", False),
            (1, "text-clean", True),
            *((seq, "text-dead-letter", False) for seq in (2, 3)),
        ],
    )


def test_rejection_sample_is_stratified_uniform_and_deterministic(spark):
    values = ["fine", " spam", None, "hack"] * 300 + ["xxx"] * 7
    validated_df = messages.validate(make_log_from_values(spark, values))
    sample = collect_rows(sample_rejections(validated_df))
    assert Counter((reason, population) for _, reason, _, _, population in sample) == {
        ("empty", 300): 50,
        ("forbidden:HACK", 300): 50,
        ("forbidden:SPAM", 300): 50,
        ("forbidden:XXX", 7): 7,
    }
    assert all(values[seq] == value for seq, _, _, value, _ in sample)
    assert sum(seq < 600 for seq, *_ in sample) == pytest.approx(75, abs=20)
    assert (
        collect_rows(
            sample_rejections(validated_df.orderBy(desc("seq")).repartition(3))
        )
        == sample
    )
