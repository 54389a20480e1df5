"""Tests for column expressions against a plain Python reference. All malformed text and bytes are synthetic."""

import itertools
from datetime import date, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from millrace.functions import numbers, strings, times
from tests import brute_force
from tests.support import assert_rows, make_df

TEXTS = st.none() | st.text(
    " \t\n\x0b\x0c\r\x00\x1f\x85\xa0\u2003\u200baZßŉﬁıİéσςя\U0001f600\U00010428",
    max_size=12,
)


def spellings(tokens, max_tokens):
    empty = tokens[0][:0]
    return [
        empty.join(parts)
        for size in range(max_tokens + 1)
        for parts in itertools.product(tokens, repeat=size)
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXTS, min_size=40, max_size=80))
def test_clean_and_utf16_length_match_reference(spark, values):
    cleaned = strings.clean(col("value"))
    result_df = make_df(spark, [(value,) for value in values], "value string").select(
        "value",
        cleaned,
        strings.clean(cleaned),
        strings.utf16_length(cleaned),
        strings.exceeds_utf16_length(cleaned, 4),
    )
    texts = [brute_force.clean(value) for value in values]
    utf16_lengths = [len(text.encode("utf-16-be")) // 2 for text in texts]
    assert_rows(
        result_df,
        zip(
            values,
            texts,
            texts,
            utf16_lengths,
            [length > 4 for length in utf16_lengths],
        ),
    )


def test_clean_ignores_locale_and_returns_default_string_type(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class("tr"))
    try:
        cleaned_df = make_df(spark, [("idée",)], "value string").select(
            strings.clean(col("value")).alias("text")
        )
        assert_rows(cleaned_df, [("IDÉE",)])
    finally:
        locale_class.setDefault(original_locale)
    assert cleaned_df.schema["text"].dataType == StringType()


def test_parse_number_matches_reference_for_all_short_token_sequences(spark):
    texts = spellings(["1", "0x", ".", "e", "p", "-", "f", " ", "A"], 5)
    texts += ["NaN", "-NaN", "+Infinity", "Infinityd", "nan", "inf"]
    texts += ["1_0", "４２", "1e999", "0x1p9999", "0.1f", "\t5\x00"]
    df = make_df(spark, [(text,) for text in texts], "text string")
    result_df = df.select("text", numbers.parse_number(col("text")))
    assert_rows(result_df, [(text, brute_force.number(text)) for text in texts])


def test_parse_count_accepts_only_ascii_digits(spark):
    cases = [("0", 0), ("007", 7), ("9" * 18, 10**18 - 1)]
    cases += [
        (text, None)
        for text in (None, "", "1" * 19, " 5", "5\n", "+5", "-5", "5.0", "٣")
    ]
    df = make_df(spark, [case[:1] for case in cases], "text string")
    assert_rows(df.select("text", numbers.parse_count(col("text"))), cases)


def test_invalid_utf8_decodes_to_one_replacement_character_per_maximal_subpart(spark):
    samples = spellings(
        [
            bytes([byte])
            for byte in b"A\x80\x90\xa0\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xff"
        ],
        4,
    )
    data_col = col("data")
    result_df = make_df(
        spark, [(sample,) for sample in [*samples, None]], "data binary"
    ).select(data_col, strings.decode_utf8(data_col), strings.is_invalid_utf8(data_col))
    decoded = [(sample, sample.decode(errors="replace")) for sample in samples]
    assert_rows(
        result_df,
        [(raw, text, text.encode() != raw) for raw, text in decoded]
        + [(None, None, False)],
    )


def test_dates_and_hours_use_utc_at_and_before_epoch(spark):
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    timestamps_df = make_df(
        spark, [(epoch,), (epoch - timedelta(microseconds=1),)], "ts timestamp"
    )
    assert_rows(
        timestamps_df.select(times.utc_date("ts"), times.utc_hour_start("ts")),
        [(date(1970, 1, 1), epoch), (date(1969, 12, 31), epoch - timedelta(hours=1))],
    )
