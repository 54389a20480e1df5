import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from millrace.llm import set_links
from millrace.llm.chosen_path import Forest
from millrace.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from millrace.llm.shingles import shingle_sets, sketch
from millrace.sources.scratch import Scratch
from millrace.sources.shipping import distribute_library
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    generate_prose,
    with_colliding_columns,
    words,
)
from tests.support import assert_rows


def shingles_of(text: str | None, size: int) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, 1))
        if tokens
    }


def brute_force_near_duplicates(
    texts: list[str | None], config: SimilarityConfig
) -> list[tuple]:
    sets, labels = [shingles_of(text, config.shingle_size) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= Fraction(str(config.threshold)) * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def assert_matches_brute_force(
    spark, texts: list[str | None], config: SimilarityConfig
) -> None:
    assert_rows(
        find_near_duplicates(documents(spark, enumerate(texts)), config),
        brute_force_near_duplicates(texts, config),
    )


def apply_random_edits(original: list[str], num_edits: int, seed: int) -> list[str]:
    positions = random.Random(seed).sample(range(len(original)), num_edits)
    return [
        f"edit{seed}x{i}" if i in positions else word for i, word in enumerate(original)
    ]


@given(
    st.lists(st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=25), min_size=2, max_size=5),
    st.integers(1, 5),
)
def test_shingle_set_sizes_and_overlaps_match_reference(texts, size):
    hashed = list(shingle_sets(pa.array(texts), size))
    reference = [shingles_of(text, size) for text in texts]
    assert list(map(len, hashed)) == list(map(len, reference))
    assert len(np.intersect1d(*hashed[:2])) == len(reference[0] & reference[1])


def test_threshold_pairs_chains_and_edge_cases_match_brute_force(spark):
    texts = [
        None,
        "",
        " \n",
        "",
        "One",
        "one",
        "one two",
        "ONE\ttwo ",
        "Été",
        "été",
        "x y " * 50,
        "x y x y",
    ]
    for seed in range(40):
        tokens = [f"w{seed}x{i}" for i in range(102)]
        texts += [" ".join(tokens), " ".join(tokens[: 86 + seed % 2])]
    chain_tokens = words(400, "chain")
    long_tokens = words(120_000, "long")
    texts += [" ".join(chain_tokens[start : start + 102]) for start in range(0, 280, 7)]
    texts += [" ".join(long_tokens), " ".join(apply_random_edits(long_tokens, 5, 0))]
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(
        spark, texts, SimilarityConfig(shingle_size=3, threshold=0.85)
    )


def test_large_cluster_with_outliers_matches_brute_force(spark):
    original, texts = words(150, "family"), []
    for seed in range(150):
        variant = apply_random_edits(original, seed % 7, seed)
        texts += [
            " ".join(variant),
            " ".join(apply_random_edits(variant, 1, 1000 + seed)),
            generate_prose(40, seed),
        ]
    assert_matches_brute_force(
        spark, texts, SimilarityConfig(leaf_size=8, block_bytes=60_000)
    )


def test_long_chain_is_verified_per_leaf(spark, monkeypatch):
    monkeypatch.setattr(set_links, "MAX_OPEN_BLOCKS", 2)
    calls = []
    original_links = set_links.CandidateVerifier.links
    monkeypatch.setattr(
        set_links.CandidateVerifier,
        "links",
        lambda *args: calls.append(1) or original_links(*args),
    )
    chain_tokens = words(3200, "chain")
    texts = [
        " ".join(chain_tokens[start : start + 104])
        for start in range(0, 3000, 6)
        if start % 600 != 300
    ]
    assert_matches_brute_force(spark, texts, SimilarityConfig(block_bytes=50_000))
    assert len(calls) == 2


def test_forest_meets_target_recall_at_threshold(spark):
    token_lists = [[f"w{pair}x{i}" for i in range(50)] for pair in range(2000)]
    texts = [" ".join(tokens[:size]) for tokens in token_lists for size in (50, 40)]
    distribute_library(spark)
    sketches_df = documents(spark, enumerate(texts)).select(
        col("doc_id").alias("set_id"), sketch("text", 1).alias("sketch")
    )
    with Scratch() as scratch:
        forest = Forest.for_recall(0.8, 0.9, 250)
        leaves = forest.leaves(
            scratch.materialize(sketches_df.select("set_id", "sketch.*")), scratch
        )
        assert 0.9 <= leaves.select("set_id").distinct().count() / len(texts) < 1


def test_drop_handles_null_and_duplicate_ids_and_colliding_columns(spark):
    first, second, third = (generate_prose(80, seed) for seed in range(3))
    expected = [
        (3, first),
        (5, second),
        (None, third),
        (6, None),
        (6, None),
        (7, ""),
        (3, "same id, other text"),
    ]
    duplicates = [(None, first), (4, first + " More."), (5, second), (None, third)]
    result = drop_near_duplicates(
        with_colliding_columns(documents(spark, expected + duplicates))
    ).toArrow()
    assert_rows(result.select(["doc_id", "text"]), expected)
    assert_colliding_columns_preserved(result)


@pytest.mark.parametrize(("threshold", "recall"), [(0.1, 0.9), (1.1, 0.9), (0.8, 1.0)])
def test_rejects_invalid_threshold_or_recall(threshold, recall):
    with pytest.raises(ValueError, match="threshold"):
        Forest.for_recall(threshold, recall, 250)
