"""Chosen Path candidate generation for set similarity joins (Christiani, Pagh and Sivertsen, ICDE 2018).

The root of each tree contains all sets. A node samples a few MinHash signature positions and partitions
its members by their tokens at those positions, so similar sets tend to share a child. A node becomes a
leaf once it is small, and its members are then compared pairwise. It also becomes a leaf once splitting
no longer reduces the work, which indicates that its members are already similar. Independent trees are
built in parallel, with each Spark job processing one level of every tree.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from millrace.llm.batches import flatten_bytes, sizes_to_offsets
from millrace.llm.columns import alias_columns
from millrace.llm.shingles import SIGNATURE_TOKEN_DTYPE, SIGNATURE_TOKENS
from millrace.operators.records import union
from millrace.sources.scratch import Scratch

# The branching factor is chosen so that a pair at the threshold is expected to share this many child nodes.
SURVIVING_BRANCHES = 1.5
MAX_DEPTH = 4


@dataclass(frozen=True)
class Forest:
    """Chosen Path tree parameters. ``min_agreement`` is how many tokens two signatures in a leaf must share."""

    trees: int
    tokens_per_branch: int
    branches: int
    min_agreement: int
    leaf_size: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, leaf_size: int) -> "Forest":
        """Return the smallest forest that finds a pair at the similarity threshold with probability ``recall``.

        The bound holds even if the pair stays in large nodes down to the maximum depth, and accounts for
        signatures underestimating the true set similarity. More similar pairs have higher recall.
        """
        if not 0.3 <= threshold <= 1 or not 0 < recall < 1:
            raise ValueError(
                "The threshold must be from 0.3 to 1, and the recall between 0 and 1"
            )
        tokens_per_branch = max(k for k in (1, 2, 3, 4) if threshold**k >= 0.3)
        num_branches = math.ceil(SURVIVING_BRANCHES / threshold**tokens_per_branch)
        match_counts = np.arange(SIGNATURE_TOKENS + 1)
        binomial_coeffs = np.array(
            [float(math.comb(SIGNATURE_TOKENS, k)) for k in match_counts]
        )
        match_pmf = (
            binomial_coeffs
            * threshold**match_counts
            * (1 - threshold) ** (SIGNATURE_TOKENS - match_counts)
        )
        min_agreement = int(np.searchsorted(np.cumsum(match_pmf), (1 - recall) / 100))

        branch_recall = (match_counts / SIGNATURE_TOKENS) ** tokens_per_branch * (
            match_counts >= min_agreement
        )
        tree_recall = branch_recall
        for _ in range(MAX_DEPTH - 1):
            tree_recall = branch_recall * (1 - (1 - tree_recall) ** num_branches)
        num_trees = next(
            n for n in count(1) if match_pmf @ (1 - tree_recall) ** n <= 1 - recall
        )
        return cls(num_trees, tokens_per_branch, num_branches, min_agreement, leaf_size)

    def leaves(self, sets: DataFrame, scratch: Scratch) -> DataFrame:
        """Return ``(node, size, set_id)`` for all multi-member leaves, given materialized ``(set_id, signature)``.

        Only ids are shuffled by node. Node sizes are computed with partial aggregation and joined back.
        The join is materialized immediately so that adaptive query execution can split skewed nodes.
        """
        sets = sets.select("set_id", "signature")
        frontier = sets.withColumns(
            {"node": lit(0).cast("long"), "size": lit(sets.count() * self.branches)}
        )
        reduces_work = col("size") * self.branches <= col("parent_size")
        leaves = []
        for depth in range(1, MAX_DEPTH + 1):
            selection = explode(
                sequence(lit(1), lit(self.trees if depth == 1 else self.branches))
            )
            members = frontier.withColumn("selection", selection).select(
                "set_id", *alias_columns(node=self._child(), parent_size=col("size"))
            )
            node_sizes = (
                members.groupBy("node")
                .agg(F.count("*").alias("size"))
                .filter(col("size") > 1)
            )
            level = scratch.materialize(
                members.join(scratch.materialize(node_sizes), "node")
            )
            should_split = (
                (col("size") > self.leaf_size) & reduces_work & lit(depth < MAX_DEPTH)
            )
            leaves.append(level.filter(~should_split).select("node", "size", "set_id"))
            if level.filter(should_split).isEmpty():
                break
            frontier = level.filter(should_split).join(sets, "set_id")
        return union(leaves)

    def candidate_links(
        self, leaves: DataFrame, sets: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return edges ``(a, b)`` connecting all candidate pairs in each leaf, with at most one edge per member."""
        is_small = col("size") <= self.leaf_size
        id_lists = (
            leaves.filter(is_small)
            .groupBy("node")
            .agg(sort_array(collect_list("set_id")).alias("roster"))
        )
        members = (
            id_lists.groupBy("roster")
            .agg(F.min("node").alias("node"))
            .select("node", explode("roster").alias("set_id"))
            .join(sets, "set_id")
        )
        nodes = members.groupBy("node").agg(
            sort_array(collect_list(struct("set_id", "signature"))).alias("sets")
        )
        edges = nodes.select("sets").mapInArrow(
            self._compare_signatures, "a long, b long"
        )
        large_leaves = leaves.filter(~is_small)
        if large_leaves.isEmpty():
            return edges
        representatives = scratch.materialize(
            large_leaves.groupBy("node").agg(F.min("set_id").alias("a"))
        )
        return edges.union(
            large_leaves.join(representatives, "node").select("a", "set_id")
        )

    def _child(self) -> Column:
        def sample_token(sample_index: int) -> Column:
            pos = pmod(
                xxhash64("node", "selection", lit(sample_index)), SIGNATURE_TOKENS
            ).cast("int")
            return substring(
                "signature",
                pos * SIGNATURE_TOKEN_DTYPE.itemsize + 1,
                SIGNATURE_TOKEN_DTYPE.itemsize,
            )

        return xxhash64(
            "node", "selection", *map(sample_token, range(self.tokens_per_branch))
        )

    def _compare_signatures(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["sets"].flatten()
            ids = members.field("set_id").to_numpy()
            signatures = (
                flatten_bytes(members.field("signature"))[0]
                .view(SIGNATURE_TOKEN_DTYPE)
                .reshape(-1, SIGNATURE_TOKENS)
            )
            representatives = np.arange(len(ids))
            for start, end in pairwise(
                sizes_to_offsets(batch["sets"].value_lengths().to_numpy()).tolist()
            ):
                node_signatures = signatures[start:end]
                match_counts = (
                    (node_signatures[:, None] == node_signatures)
                    .view(np.uint8)
                    .sum(axis=2, dtype=np.uint8)
                )
                representatives[start:end] = start + _component_labels(
                    match_counts >= self.min_agreement
                )
            has_edge = ids[representatives] != ids
            yield pa.record_batch(
                {"a": ids[representatives][has_edge], "b": ids[has_edge]}
            )


def _component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a small adjacency matrix with the lowest index in its connected component."""
    labels = None
    new_labels = adjacency.argmax(axis=1)
    while new_labels.any() and not np.array_equal(labels, new_labels):
        labels = new_labels
        new_labels = np.where(adjacency, new_labels[new_labels], len(new_labels)).min(
            axis=1
        )
    return new_labels
