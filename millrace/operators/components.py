"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from millrace.operators.joins import lookup_join
from millrace.sources.scratch import Scratch, materialize

# The first steps rank nodes by ID, so a star graph centred on its smallest node contracts in one step.
STEPS_IN_NODE_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges ``(a, b)`` and return a materialized ``(node, component)``.

    Each component is labelled with one of its nodes. Self-loops are ignored.

    Each step merges every node into its neighbour with the lowest random priority, shrinking the
    graph by a constant factor. A chain of any length therefore takes O(log n) steps, each cheaper
    than the last. Every step is written to shared storage to truncate the lineage.
    """
    with Scratch() as scratch:
        edges = scratch.materialize(_normalize_edges(edges))
        mappings = []
        while not mappings or not edges.isEmpty():
            mappings.append(
                scratch.materialize(_min_neighbor_labels(edges, step=len(mappings)))
            )
            contracted = scratch.materialize(
                _normalize_edges(
                    _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
                )
            )
            scratch.release(edges)
            edges = contracted

        labels = mappings.pop()
        for mapping in reversed(mappings):
            labels = _relabel(mapping, "component", labels)
        return materialize(labels.select("node", "component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _min_neighbor_labels(edges: DataFrame, step: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        node_hash = (
            lit(0) if step < STEPS_IN_NODE_ORDER else xxhash64(lit(step), node_col)
        )
        return struct(node_hash.alias("draw"), col(node_col).alias("node"))

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(priority("a"), priority("b")).alias("lowest"),
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["node"].alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unmatched nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    labeled_df = lookup_join(df, lookup, [column], "left")
    return labeled_df.withColumn(column, coalesce("_label", column)).drop("_label")
