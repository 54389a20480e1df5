import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from millrace.llm import bpe
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    generate_prose,
    with_colliding_columns,
)
from tests.support import assert_rows

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u3000'stmdael1²!_é漢😀\0",
    "  ",
    "'re",
    "'ve",
    "'ll",
    "'S",
    "<|endoftext|>",
    "<|endof",
]


def pack_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def encode_with_reference(tokenizer, text: str | None) -> bytes:
    return pack_ids(tokenizer.encode(text or "", add_special_tokens=False).ids)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5), max_size=12).map(
            "".join
        ),
        max_size=5,
    )
)
def test_encode_matches_reference_and_round_trips(code, tokenizer, texts):
    encoded = code.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        encode_with_reference(tokenizer, text) for text in texts
    ]
    assert code.decode(encoded).to_pylist() == texts


def test_tokens_do_not_span_text_boundaries(code, tokenizer):
    texts = ["it'", "s ", "a <|endof", "text|>", "we'l", "l", " ", " x"]
    assert code.encode(pa.array(texts)).to_pylist() == [
        encode_with_reference(tokenizer, text) for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 255) | st.integers(50_250, 50_260), max_size=12))
def test_decode_matches_reference_for_invalid_utf8_and_unknown_ids(
    code, tokenizer, token_ids
):
    assert code.decode(pa.array([pack_ids(token_ids)])).to_pylist() == [
        tokenizer.decode(token_ids, skip_special_tokens=False)
    ]


def test_edge_case_rows_round_trip_on_spark(spark, code, tokenizer):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=20_000))
    texts = [
        None,
        "",
        "same",
        "same",
        "a" * 1_000_001,
        " " * 999,
        long_word,
        generate_prose(50_000, 1),
    ]
    docs = with_colliding_columns(
        documents(spark, [(None, text) for text in texts])
    ).withColumn("token_ids", lit(1))
    result = bpe.decode(bpe.encode(docs, code), code, output="decoded").toArrow()
    expected = [
        (text, encode_with_reference(tokenizer, text), text or "") for text in texts
    ]
    assert_rows(result.select(["text", "token_ids", "decoded"]), expected)
    assert_colliding_columns_preserved(result)
    round_trip_result = bpe.round_trip(docs, code).toArrow()
    assert_rows(
        round_trip_result.select(["token_ids", "text"]), [row[1:] for row in expected]
    )
    assert_colliding_columns_preserved(round_trip_result)


def test_invalid_utf8_is_replaced_and_null_ids_decode_to_empty_string(spark, code):
    df = spark.range(1).select(
        lit(b"a\xff").cast("string").alias("text"),
        lit(None).cast("binary").alias("none"),
    )
    decoded = bpe.decode(
        bpe.decode(bpe.encode(df, code), code), code, ids_column="none", output="empty"
    )
    assert_rows(decoded.select("text", "empty"), [("a\ufffd", "")])


def test_pair_keys_are_sorted_and_non_byte_level_tokenizers_are_rejected(
    code, tokenizer_dir
):
    assert (np.diff(code.pair_keys) > 0).all()
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCode.load(str(tokenizer_dir / "word_bpe_49k.json"))
