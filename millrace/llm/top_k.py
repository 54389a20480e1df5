"""Exact top-k inner-product search by columnar branch and bound (after de Vries et al., SIGMOD 2002).

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is one bounded task, so
neither side is broadcast or collected. A task stores its candidates in dimension-major order and
accumulates scores a few dimensions at a time. By Cauchy-Schwarz, the remaining dimensions add at most the
product of their norms; a candidate whose upper bound cannot reach the query's k-th best score is pruned.
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from millrace.llm.columns import MAX_LONG, alias_columns
from millrace.sources.shipping import distribute_library

# Approximate limits on the number of vectors and of total vector components per block.
BLOCK_ROWS = 8192
BLOCK_COMPONENTS = 1 << 21
# Number of blocks the dimensions are split into. Upper bounds are checked after each block.
DIMENSION_BLOCKS = 8
QUERY_BATCH_SIZE = 128
# While more than this fraction of pairs is unpruned, a dense matrix product is cheaper than gathering them.
COMPACTION_THRESHOLD = 0.1


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``, clamped to 64 bits. Non-finite values become null."""
    return transform(
        vector, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    block_rows: int = BLOCK_ROWS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, the id column and ``score``.

    Vectors must hold integers, as produced by ``quantize``. Scores are exact within the 64-bit range
    and clamped outside it. Ties are broken by ascending id, and ranks start at 1.

    Rows with a null id, vector or component are dropped. Shorter vectors are treated as zero-padded.
    Duplicate candidates are ranked separately; queries are deduplicated by id, keeping the greatest
    vector. Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    distribute_library(queries.sparkSession)
    query_df, candidate_df = (
        _select_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    query_blocks, candidate_blocks = (
        _blocks(df, block_rows, block_components) for df in (query_df, candidate_df)
    )
    query_df = query_df.groupBy("id").agg(F.max("vector").alias("vector"))
    candidate_df = candidate_df.groupBy("id", "vector").agg(
        least(count("*"), lit(k)).alias("copies")
    )

    def assign_tiles(
        df: DataFrame,
        block_column: str,
        num_blocks: int,
        other_column: str,
        num_other_blocks: int,
    ) -> DataFrame:
        bucketed_df = df.withColumn(
            block_column, pmod(F.hash("id", "vector"), num_blocks)
        )
        return bucketed_df.withColumn(
            other_column, explode(sequence(lit(0), lit(num_other_blocks - 1)))
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        is_query = tile["copies"].is_null().to_numpy()
        bucket_pairs = product(
            _bucket_by_length(tile.filter(is_query)),
            _bucket_by_length(tile.filter(~is_query).sort_by("id")),
        )
        matches = [
            top_pairs
            for bucket_pair in bucket_pairs
            for top_pairs in _search(*bucket_pair, k, skip_own_id)
        ]
        return pa.table(
            list(np.hstack([np.zeros((3, 0), np.int64), *matches])),
            ["query_id", "id", "score"],
        )

    tiles_df = assign_tiles(
        query_df, "query_block", query_blocks, "block", candidate_blocks
    ).unionByName(
        assign_tiles(
            candidate_df, "block", candidate_blocks, "query_block", query_blocks
        ),
        allowMissingColumns=True,
    )
    matches_df = tiles_df.groupBy("query_block", "block").applyInArrow(
        search_tile, "query_id long, id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    top_k_df = matches_df.withColumn("rank", rank).filter(col("rank") <= k)
    return top_k_df.select("query_id", "rank", col("id").alias(id_column), "score")


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        *alias_columns(id=col(id_column).cast("long"), vector=col(vector_column))
    )
    if not dict(vectors_df.dtypes)["vector"].endswith("int>"):
        raise ValueError("Vectors must hold integers; quantize them first")
    is_valid = col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    return vectors_df.filter(is_valid).withColumn(
        "vector", col("vector").cast("array<long>")
    )


def _blocks(vectors_df: DataFrame, block_rows: int, block_components: int) -> int:
    num_rows, num_components = vectors_df.select(
        count("*"), F.sum(size("vector"))
    ).first()
    return max(
        1,
        math.ceil(num_rows / block_rows),
        math.ceil((num_components or 0) / block_components),
    )


def _bucket_by_length(table: pa.Table) -> list[pa.Table]:
    """Bucket vectors with lengths within a factor of two, so that padding at most doubles their size."""
    _, exponents = np.frexp(pc.list_value_length(table["vector"]).to_numpy())
    return [table.filter(exponents == exponent) for exponent in np.unique(exponents)]


def _search(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> Iterator[np.ndarray]:
    """Yield the top-k pairs for each batch of queries, as an array with rows (query id, candidate id, score)."""
    candidates = candidates.take(
        np.repeat(np.arange(len(candidates)), candidates["copies"].to_numpy())
    )
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    query_matrix, candidate_matrix = _to_dimension_major(
        queries["vector"].combine_chunks(), candidates["vector"].combine_chunks()
    )
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        excluded_ids = query_ids[batch] if skip_own_id else None
        query_idx, candidate_idx, scores = _find_top_pairs(
            query_matrix[:, batch], candidate_matrix, candidate_ids, excluded_ids, k
        )
        yield np.stack(
            [query_ids[batch][query_idx], candidate_ids[candidate_idx], scores]
        )


def _to_dimension_major(*vector_arrays: pa.ListArray) -> list[np.ndarray]:
    """Convert each input to a matrix with one row per dimension, highest-energy dimensions first.

    Uses the fastest dtype that keeps scores exact. Dimensions in only one input cannot affect scores and are dropped.
    """
    vector_lengths = [vectors.value_lengths().to_numpy() for vectors in vector_arrays]
    num_dims = int(min(lengths.max(initial=1) for lengths in vector_lengths))
    matrices = [
        np.zeros((len(vectors), num_dims), np.int64) for vectors in vector_arrays
    ]
    for matrix, vectors, lengths in zip(matrices, vector_arrays, vector_lengths):
        matrix[np.arange(num_dims) < lengths[:, None]] = (
            pc.list_slice(vectors, 0, num_dims).flatten().to_numpy()
        )
    squares = [np.square(matrix, dtype=float) for matrix in matrices]
    dim_order = np.argsort(-math.prod(square.sum(axis=0) for square in squares))
    score_bound = math.sqrt(
        math.prod(square.sum(axis=1).max(initial=0) for square in squares)
    )
    dtype = (
        float if score_bound < 2**52 else np.int64 if score_bound < 2**62 else object
    )
    return [matrix.T[dim_order].astype(dtype) for matrix in matrices]


def _find_top_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    ids: np.ndarray,
    excluded_ids: np.ndarray | None,
    k: int,
) -> np.ndarray:
    """Return the top-k pairs per query, as an array with rows (query index, candidate index, score).

    Candidates are scanned in chunks of increasing size, each pruned using the results so far. They are
    sorted by id, so a later candidate loses ties and must strictly exceed the k-th score.
    """
    top_pairs = np.zeros((3, 0), np.int64)
    thresholds = np.full(queries.shape[1], -np.inf)
    start = 0
    while start < len(ids):
        end = 2 * start + 16 * k
        query_idx, candidate_idx, scores = _prune_and_score(
            queries, candidates[:, start:end], thresholds
        )
        pairs = np.stack(
            [
                query_idx,
                candidate_idx + start,
                np.clip(scores, -MAX_LONG, MAX_LONG).astype(np.int64),
            ]
        )
        top_pairs = np.hstack(
            [
                top_pairs,
                (
                    pairs
                    if excluded_ids is None
                    else pairs[:, excluded_ids[query_idx] != ids[pairs[1]]]
                ),
            ]
        )
        top_pairs = top_pairs[
            :, np.lexsort((top_pairs[1], -top_pairs[2], top_pairs[0]))
        ]
        rank = (
            np.arange(top_pairs.shape[1])
            - np.searchsorted(top_pairs[0], top_pairs[0])
            + 1
        )
        thresholds[top_pairs[0, rank == k]] = top_pairs[2, rank == k] + 1.0
        top_pairs, start = top_pairs[:, rank <= k], end
    return top_pairs


def _prune_and_score(
    queries: np.ndarray, candidates: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Prune pairs whose upper bound is below ``thresholds``; return query indices, candidate indices and scores of the rest."""
    step = math.ceil(len(queries) / DIMENSION_BLOCKS)
    query_norms = _suffix_norms(queries)
    candidate_norms = _suffix_norms(candidates)
    thresholds = (
        thresholds - 1e-9 * query_norms[0] * candidate_norms[0].max()
    )  # Bounds have rounding error; scores are exact

    scores = np.zeros((queries.shape[1], candidates.shape[1]), candidates.dtype)
    dim = 0
    is_active = np.ones(scores.shape, bool)
    while (
        dim < len(queries)
        and np.count_nonzero(is_active) > COMPACTION_THRESHOLD * is_active.size
    ):
        block = slice(dim, dim + step)
        dim = min(dim + step, len(queries))
        scores += queries[block].T @ candidates[block]
        is_active = (
            scores + np.outer(query_norms[dim], candidate_norms[dim])
            >= thresholds[:, None]
        )

    (query_idx, candidate_idx), pair_scores = np.nonzero(is_active), scores[is_active]
    while dim < len(queries):
        block = slice(dim, dim + step)
        dim = min(dim + step, len(queries))
        pair_scores = pair_scores + (
            queries[block, query_idx] * candidates[block, candidate_idx]
        ).sum(axis=0)
        is_active = (
            pair_scores
            + query_norms[dim, query_idx] * candidate_norms[dim, candidate_idx]
            >= thresholds[query_idx]
        )
        query_idx = query_idx[is_active]
        candidate_idx = candidate_idx[is_active]
        pair_scores = pair_scores[is_active]
    return query_idx, candidate_idx, pair_scores


def _suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Return a matrix whose row ``d`` holds each vector's L2 norm over dimensions ``d`` and above."""
    squares = np.vstack([np.square(vectors.astype(float)), np.zeros(vectors.shape[1])])
    return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])
