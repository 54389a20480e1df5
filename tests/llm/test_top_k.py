import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import top_k as search
from millrace.llm.columns import MAX_LONG
from millrace.llm.top_k import quantize, top_k
from tests.llm.support import with_colliding_columns
from tests.support import assert_rows


def make_vectors_df(spark, rows, element_type="long"):
    return with_colliding_columns(
        spark.createDataFrame(
            list(rows), f"vec_id long, embedding array<{element_type}>"
        )
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        sort_keys = [
            (-max(-MAX_LONG, min(score, MAX_LONG)), vec_id)
            for score, vec_id in scores
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(sort_keys)[:k], 1)
        )


@pytest.mark.parametrize(
    ("width", "magnitude"), [(37, 100), (3, 1), (8, 2**28), (8, 2**31)]
)
def test_matches_brute_force_across_multiple_tiles(spark, width, magnitude):
    rng = random.Random(width)
    vectors = [
        [rng.randint(-magnitude, magnitude) for _ in range(width)] for _ in range(900)
    ]
    rows = [
        (vec_id, vectors[0 if vec_id % 3 == 0 else vec_id]) for vec_id in range(900)
    ]
    result = top_k(
        make_vectors_df(spark, rows[::2]),
        make_vectors_df(spark, rows),
        5,
        block_rows=400,
    )
    assert_rows(result, brute_force_top_k(rows[::2], rows, 5))


def test_handles_nulls_duplicates_and_empty_inputs(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [-1, -1, 5]), (4, [-1, -1, 5])]
    df = make_vectors_df(
        spark, [*valid_rows, (None, [9, 9]), (5, None), (6, [9, None])]
    )
    assert_rows(top_k(df, df, 9), brute_force_top_k(valid_rows[:-1], valid_rows, 9))
    assert_rows(
        top_k(df.filter("vec_id = 1"), df, 1, skip_own_id=False), [(1, 1, 1, 5)]
    )
    assert top_k(df, df.limit(0), 1).isEmpty() and top_k(df.limit(0), df, 1).isEmpty()


def test_variable_length_vectors_match_brute_force(spark):
    rng = random.Random(0)
    lengths = [5000, 3000, *(rng.choice([0, 1, 2, 7, 8, 60]) for _ in range(200))]
    rows = [
        (vec_id, [rng.randint(-3, 3) for _ in range(length)])
        for vec_id, length in enumerate(lengths)
    ]
    result = top_k(
        make_vectors_df(spark, rows),
        make_vectors_df(spark, rows),
        5,
        block_components=4000,
    )
    assert_rows(result, brute_force_top_k(rows, rows, 5))


def test_high_dimensional_vectors_increase_block_count(spark):
    df = make_vectors_df(
        spark, [(vec_id, [1] * 1000) for vec_id in range(20)]
    ).withColumnRenamed("embedding", "vector")
    assert search._blocks(df, block_rows=100, block_components=4000) == 5


def test_length_bucketing_avoids_padding_to_longest_vector():
    tile = pa.table({"vector": [[1] * 100_000, *[[1] * 4] * 1000]})
    for bucket_pair in product(search._bucket_by_length(tile), repeat=2):
        matrices = search._to_dimension_major(
            *(bucket["vector"].combine_chunks() for bucket in bucket_pair)
        )
        assert max(matrix.size for matrix in matrices) <= 100_000


def test_pruning_drops_exactly_the_pairs_below_threshold():
    rng = np.random.default_rng(0)
    queries, candidates = (
        rng.integers(-99, 99, (32, count)) // np.arange(1, 33)[:, None]
        for count in (10, 500)
    )
    all_scores = queries.T @ candidates
    thresholds = np.sort(all_scores)[:, -5] - 0.5
    query_indices, candidate_indices, scores = search._prune_and_score(
        queries, candidates, thresholds
    )
    assert np.array_equal(
        [query_indices, candidate_indices], np.nonzero(all_scores > thresholds[:, None])
    )
    assert np.array_equal(scores, all_scores[query_indices, candidate_indices])


def test_quantization(spark):
    df = make_vectors_df(
        spark, [(1, [0.5, -0.001, 1e300, math.nan, -math.inf, None])], "double"
    )
    assert df.select(quantize("embedding")).first()[0] == [
        128,
        -1,
        MAX_LONG,
        None,
        None,
        None,
    ]
    with pytest.raises(ValueError, match="quantize"):
        top_k(df, df, 1)
