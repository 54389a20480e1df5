"""Verify similarity edges on full shingle sets, within candidate groups of any size.

Pairs are never enumerated. Texts are partitioned into *tiles* of bounded size, where each is compared
with all others at once, and only edges that merge two components are emitted. Most groups fit in a
single tile. Larger groups take two steps:

1. Split the group into blocks and compare each block with the group's most central member, the pivot.
   This resolves any number of near-duplicates of the pivot in linear time.
2. Compare the members not yet connected to the pivot with every block, so no edge is missed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from millrace.llm.batches import sizes_to_offsets
from millrace.llm.columns import alias_columns
from millrace.llm.shingles import shingle_sets
from millrace.operators.joins import lookup_join
from millrace.operators.records import union
from millrace.sources.scratch import Scratch

# Per-text overhead in bytes when sizing blocks. Also bounds the number of texts per block.
TEXT_OVERHEAD = 512
# A group with more blocks of unresolved members than this is verified per leaf if that compares fewer pairs.
MAX_OPEN_BLOCKS = 32


@dataclass(frozen=True)
class CandidateVerifier:
    shingle_size: int
    threshold: Fraction
    block_bytes: int

    def links(
        self,
        groups: DataFrame,
        texts: DataFrame,
        leaves: DataFrame | None,
        scratch: Scratch,
    ) -> DataFrame:
        """Return edges ``(a, b)`` with the same connected components as the similar pairs within each group.

        ``groups`` has ``(group, set_id)`` and ``texts`` has ``(set_id, text, bytes, centrality)``.
        ``leaves`` are smaller, overlapping groups that cover every candidate pair, and a set's centrality
        is the total size of its leaves. They are the fallback for a group with many members far from its
        pivot, such as a long chain of edits.
        """
        members = groups.join(texts.drop("text"), "set_id").withColumn(
            "label", col("set_id")
        )
        pivot = max_by("set_id", struct("centrality", -col("set_id")))
        agg_exprs = alias_columns(size=count("*"), blocks=self._blocks(), pivot=pivot)
        group_stats = scratch.materialize(members.groupBy("group").agg(*agg_exprs))
        tile_ids = when(
            col("set_id") == col("pivot"), _block_indices("blocks")
        ).otherwise(array(_own("blocks")))
        assignments = lookup_join(members, group_stats, ["group"]).withColumn(
            "tile", explode(tile_ids)
        )
        initial_edges = scratch.materialize(
            self._compare(assignments.withColumn("probes", lit(True)), texts)
        )
        edge_dfs = [initial_edges]

        is_split = col("blocks") > 1
        if not group_stats.filter(is_split).isEmpty():
            new_labels = initial_edges.select(
                "group", *alias_columns(set_id=col("a"), reached=col("b"))
            )
            split_members = (
                lookup_join(members, group_stats, ["group"])
                .filter(is_split)
                .join(new_labels, ["group", "set_id"], "left")
            )
            labelled = scratch.materialize(
                split_members.withColumn("label", coalesce("reached", "label"))
            )
            edge_dfs += self._links_of_unsettled(labelled, texts, leaves, scratch)
        return union(edge_dfs).select("a", "b")

    def _links_of_unsettled(
        self,
        members: DataFrame,
        texts: DataFrame,
        leaves: DataFrame | None,
        scratch: Scratch,
    ) -> list[DataFrame]:
        is_unresolved = col("label") != col("pivot")
        use_leaves = (self._blocks() > MAX_OPEN_BLOCKS) & (
            avg("centrality") < F.max("size")
        )
        agg_exprs = alias_columns(open_blocks=self._blocks(), sprawls=use_leaves)
        group_stats = scratch.materialize(
            members.filter(is_unresolved).groupBy("group").agg(*agg_exprs)
        )
        members = lookup_join(members, group_stats, ["group"])
        edge_dfs = []
        if leaves is not None and not group_stats.filter("sprawls").isEmpty():
            leaf_groups = scratch.materialize(
                leaves.join(members.filter("sprawls").select("set_id"), "set_id")
            )
            members = members.filter("NOT sprawls")
            edge_dfs = [self.links(leaf_groups, texts, None, scratch)]

        probe_side = members.filter(is_unresolved).withColumn(
            "block", explode(_block_indices("blocks"))
        )
        probe_side = probe_side.withColumns(
            {"open_block": _own("open_blocks"), "probes": lit(True)}
        )
        build_side = members.withColumn(
            "open_block", explode(_block_indices("open_blocks"))
        )
        build_side = build_side.withColumns(
            {"block": _own("blocks"), "probes": lit(False)}
        )
        assignments = probe_side.unionByName(build_side).withColumn(
            "tile", col("open_block") * col("blocks") + col("block")
        )
        return [*edge_dfs, self._compare(assignments, texts)]

    def _blocks(self) -> Column:
        return least(
            ceil(F.sum(col("bytes") + TEXT_OVERHEAD) / self.block_bytes), count("*")
        )

    def _compare(self, assignments: DataFrame, texts: DataFrame) -> DataFrame:
        """Return ``(group, a, b)`` for each component ``a`` merged into ``b`` in a tile, preferring the pivot as ``b``."""
        member = struct(
            (col("label") != col("pivot")).alias("is_open"), "label", "probes", "text"
        )
        with_text = assignments.join(texts.select("set_id", "text"), "set_id")
        tiles = with_text.groupBy("group", "tile").agg(
            sort_array(collect_list(member)).alias("seats")
        )
        return tiles.mapInArrow(self._compare_tiles, "group long, a long, b long")

    def _compare_tiles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["seats"].flatten()
            counts = batch["seats"].value_lengths().to_numpy()
            labels = members.field("label").to_numpy()
            probes = members.field("probes").to_numpy(zero_copy_only=False)
            sets = shingle_sets(members.field("text"), self.shingle_size)
            new_labels = labels.copy()
            for start, end in pairwise(sizes_to_offsets(counts).tolist()):
                self._join_classes(
                    list(islice(sets, end - start)),
                    probes[start:end],
                    new_labels[start:end],
                )
            changed = labels != new_labels
            group_ids = np.repeat(batch["group"].to_numpy(), counts)
            yield pa.record_batch(
                {
                    "group": group_ids[changed],
                    "a": labels[changed],
                    "b": new_labels[changed],
                }
            )

    def _join_classes(
        self, sets: list[np.ndarray], probes: np.ndarray, labels: np.ndarray
    ) -> None:
        """Compare each probe set with all sets by Jaccard similarity. Merged components take their first row's label."""
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = sizes_to_offsets(sizes)
        shingles = pa.array(np.concatenate(sets)).dictionary_encode()
        shingle_ids = shingles.indices.to_numpy().astype(np.intp)
        for probe in np.flatnonzero(probes):
            if (labels == labels[0]).all():
                return
            in_probe = np.zeros(len(shingles.dictionary), np.int32)
            in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = 1
            intersection_sizes = np.add.reduceat(
                in_probe[shingle_ids], offsets[:-1], dtype=np.int32
            ).astype(np.int64)
            union_sizes = sizes + sizes[probe] - intersection_sizes
            is_similar = (
                intersection_sizes * self.threshold.denominator
                >= union_sizes * self.threshold.numerator
            )
            merge_mask = np.isin(labels, labels[is_similar])
            labels[merge_mask] = labels[merge_mask.argmax()]


def _own(blocks: str) -> Column:
    return pmod(xxhash64("set_id"), col(blocks))


def _block_indices(blocks: str) -> Column:
    return sequence(lit(0).cast("long"), col(blocks) - 1)
