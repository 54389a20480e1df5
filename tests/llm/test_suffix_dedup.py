import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import suffix_dedup
from millrace.llm.batches import flatten_bytes
from millrace.llm.multikey import multikey_quicksort, common_prefix_lengths
from millrace.llm.suffix_dedup import mark_repeats, remove_repeats
from millrace.llm.suffixes import SPAN_DTYPE, WindowLayout, Suffixes
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    generate_prose,
    with_colliding_columns,
)
from tests.support import assert_rows


def brute_force_repeated_spans(
    texts: list[bytes], length: int
) -> list[list[tuple[int, int]]]:
    seen, spans = set(), []
    for text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if text[start : start + length] in seen:
                mask[start : start + length] = b"x" * length
            seen.add(text[start : start + length])
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans


def assert_matches_brute_force(spark, texts: list[str | None], **options) -> None:
    marked = (
        mark_repeats(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    expected = brute_force_repeated_spans(
        [(text or "").encode() for text in texts], options.get("length", 100)
    )
    assert [[tuple(span) for span in row.repeats] for row in marked] == expected


@given(st.lists(st.text("\0ab", max_size=24), max_size=60))
def test_multikey_quicksort_is_a_stable_sort(texts):
    rows = [text.encode().ljust(24, b"\xff") for text in texts]
    strings = np.frombuffer(b"".join(rows), np.uint8).reshape(-1, 24)
    assert multikey_quicksort(strings).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


def test_common_prefix_lengths():
    strings = np.frombuffer(b"abcdabcdabxdbbbb", np.uint8).reshape(-1, 4)
    assert common_prefix_lengths(strings).tolist() == [0, 4, 2, 0]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("\0ab", min_size=12, max_size=90), min_size=1, max_size=8),
    st.integers(1, 12),
    st.data(),
)
def test_single_bucket_repeated_windows_match_brute_force(texts, length, data):
    layout = WindowLayout(length, data.draw(st.integers(1, length)))
    origins = np.array([(doc_id, 0, 0, 0) for doc_id in range(len(texts))], SPAN_DTYPE)
    suffixes, duplicate_spans = Suffixes.at_anchors(
        layout, *flatten_bytes(pa.array(texts)), origins
    ).without_copies()
    masks = [bytearray(len(text)) for text in texts]
    for doc_id, _, start, end in np.concatenate(
        [duplicate_spans, suffixes.spans_of(suffixes.repeated_windows())]
    ).tolist():
        masks[doc_id][start:end] = b"x" * (end - start)
    actual = [[match.span() for match in re.finditer(b"x+", mask)] for mask in masks]
    assert actual == brute_force_repeated_spans(
        [text.encode() for text in texts], length
    )


def test_boundary_length_passages_and_edge_cases_match_brute_force(spark):
    passage = generate_prose(60, "passage")
    long_text = generate_prose(30_000, "long")
    texts = [
        None,
        "",
        "a" * 99,
        "b" * 100,
        "c" * 101,
        "é" * 300,
        "d" * 70_000,
        long_text,
        long_text[::-1],
        "ab " * 200,
    ]
    texts += [
        f"{size}<{passage[:size]}>{size}" for size in (99, 99, 100, 100, 101, 250)
    ]
    texts += [long_text[65_400:65_700], long_text + long_text[:150], passage, passage]
    assert_matches_brute_force(spark, texts)


def test_frequent_line_is_compared_across_buckets_and_waves(spark, monkeypatch):
    layouts = []
    original_run = suffix_dedup._DistributedSuffixSort.run
    monkeypatch.setattr(
        suffix_dedup._DistributedSuffixSort,
        "run",
        lambda self, *args: layouts.append(self.layout) or original_run(self, *args),
    )
    rng = random.Random(0)
    line = generate_prose(12, "line")
    texts = [
        f"{generate_prose(5, rng.randrange(40))} {line} {generate_prose(5, -rng.randrange(40))}"
        for _ in range(900)
    ]
    assert_matches_brute_force(spark, texts, bucket_bytes=8_000, max_buckets=32)
    assert layouts == [WindowLayout(100, 24), WindowLayout(100, 100)]


def test_multi_bucket_ranges_are_split_within_tasks(spark, monkeypatch):
    splitters = []
    original_sort_wave = suffix_dedup._DistributedSuffixSort._sort_wave
    monkeypatch.setattr(
        suffix_dedup._DistributedSuffixSort,
        "_sort_wave",
        lambda *args: splitters.append(args[2]) or original_sort_wave(*args),
    )
    rng = random.Random(0)
    line = generate_prose(12, "line")
    texts = [
        f"{generate_prose(60, seed)} {line} {generate_prose(25, -rng.randrange(200))}"
        for seed in range(600)
    ]
    assert_matches_brute_force(
        spark, [*texts, *texts[:50], None, "ab " * 900], bucket_bytes=12_000, fan_out=8
    )
    assert len(splitters[0]) > 5 * 8


def test_hot_prefix_is_distributed_evenly_across_buckets():
    origins = np.array([(doc_id, 7, 0, 0) for doc_id in range(900)], SPAN_DTYPE)
    suffixes = Suffixes.at_anchors(
        WindowLayout(3, 3), *flatten_bytes(pa.array(["hot"] * 900)), origins
    )
    buckets = suffix_dedup._assign_buckets(
        suffixes, np.array([b"cat", b"hot", b"hot", b"hot", b"pot"])
    )
    assert np.bincount(buckets).tolist() == pytest.approx([0, 0, 300, 300, 300], abs=20)


def test_remove_repeats_handles_null_and_duplicate_ids_and_colliding_columns(spark):
    shared = generate_prose(30, "shared")
    unshared = generate_prose(30, "own")
    rows = [
        (5, f"é{shared}é"),
        (None, f"1 {shared} 1"),
        (7, f"2 ©{shared}è 2"),
        (8, shared),
        (9, unshared),
        (9, unshared),
    ]
    result = remove_repeats(
        with_colliding_columns(documents(spark, [*rows, (10, None), (11, "")]))
    ).toArrow()
    expected = [
        rows[0],
        (None, "1  1"),
        (7, "2  2"),
        (9, unshared),
        (9, unshared),
        (10, None),
        (11, ""),
    ]
    assert_rows(result.select(["doc_id", "text"]), expected)
    assert result.column_names[:2] == ["doc_id", "text"]
    assert_colliding_columns_preserved(result)


def test_keeps_one_occurrence_of_passage_across_texts_with_same_id(spark):
    shared = generate_prose(30, "shared")
    marked = mark_repeats(documents(spark, [(1, f"a{shared}a"), (1, f"b{shared}b")]))
    assert sorted(len(row.repeats) for row in marked.collect()) == [0, 1]


def test_rejects_invalid_length(spark):
    with pytest.raises(ValueError, match="length"):
        mark_repeats(documents(spark, []), length=0)
