"""Near-duplicate clustering using a chosen-path similarity join on MinHash signatures.

Two documents match if the Jaccard similarity of their shingle sets meets the threshold, and clusters are
the connected components of those matches. Identical sets are deduplicated first, so they add no later cost.
``chosen_path`` then generates candidates, and ``set_links`` verifies every match against the full sets.

Words are split on ASCII whitespace, with A-Z lowercased; texts may have any length. A text shorter than
the shingle size yields one shingle. A null, empty or blank text yields none and never matches.
Null ids sort last. Empty input produces an empty result.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from millrace.llm.batches import limit_arrow_batch_size
from millrace.llm.chosen_path import Forest
from millrace.llm.columns import (
    unnest_columns,
    document_key,
    nest_columns,
    alias_columns,
)
from millrace.llm.set_links import CandidateVerifier
from millrace.llm.shingles import sketch
from millrace.operators.components import connected_components
from millrace.operators.joins import lookup_join
from millrace.sources.scratch import Scratch, materialize
from millrace.sources.shipping import distribute_library

_KEY_COLUMNS = ["doc", "variant"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and tuning parameters for the similarity join.

    ``recall`` is the minimum probability of finding a pair exactly at the threshold; there are no false
    positives. Nodes with up to ``leaf_size`` documents are compared exhaustively, and each task verifies
    about two blocks of ``block_bytes`` of text at a time.
    """

    shingle_size: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    leaf_size: int = 250
    block_bytes: int = 1 << 20


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each cluster is identified by its smallest id, and ``kept`` flags the document with that id. Rows with
    the same id and text are treated as one document and get the same result. Other columns are ignored.
    """
    with limit_arrow_batch_size(docs.sparkSession), Scratch() as scratch:
        sketches = materialize(_compute_sketches(docs, config, id_column, text_column))
        clusters = materialize(
            _find_duplicate_clusters(
                _select_keyed_texts(docs, id_column, text_column),
                sketches,
                config,
                scratch,
            )
        )
    canonical_doc = coalesce("winner", "document")
    return lookup_join(sketches, clusters, ["digest"], "left").select(
        col("document.id").alias(id_column),
        "n_shingles",
        *alias_columns(
            component_id=canonical_doc["id"], kept=canonical_doc == col("document")
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Keep exactly one row per cluster, one with the smallest id, with all columns unchanged."""
    with limit_arrow_batch_size(docs.sparkSession), Scratch() as scratch:
        sketches = scratch.materialize(
            _compute_sketches(docs, config, id_column, text_column)
        )
        clusters = scratch.materialize(
            _find_duplicate_clusters(
                _select_keyed_texts(docs, id_column, text_column),
                sketches,
                config,
                scratch,
            )
        )
        members = lookup_join(sketches, clusters, ["digest"]).withColumn(
            "wins", col("winner") == col("document")
        )
        keep_flags = materialize(
            members.select("document.doc", "document.variant", "wins").distinct()
        )
    flagged = lookup_join(
        nest_columns(docs, **document_key(id_column, text_column)),
        keep_flags,
        _KEY_COLUMNS,
        "left",
    )
    return unnest_columns(
        flagged.filter(col("wins").isNull()).unionByName(
            flagged.filter("wins").dropDuplicates(_KEY_COLUMNS)
        )
    )


def _select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        *alias_columns(
            **document_key(id_column, text_column),
            id=col(id_column),
            text=col(text_column),
        )
    )


def _compute_sketches(
    docs: DataFrame, config: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    if config.shingle_size < 1:
        raise ValueError("A shingle has at least one word")
    distribute_library(docs.sparkSession)
    columns = alias_columns(
        document=struct(*_KEY_COLUMNS, "id"), sketch=sketch("text", config.shingle_size)
    )
    return (
        _select_keyed_texts(docs, id_column, text_column)
        .select(*columns)
        .select("document", "sketch.*")
    )


def _find_duplicate_clusters(
    texts: DataFrame, sketches: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return ``(digest, winner)`` for each shingle set whose cluster has more than one row."""
    by_digest = sketches.filter(col("n_shingles") > 0).groupBy("digest")
    distinct_sets = by_digest.agg(
        *alias_columns(
            document=F.min("document"), rows=count("*"), signature=first("signature")
        )
    )
    shingle_sets = scratch.materialize(
        distinct_sets.withColumn("set_id", monotonically_increasing_id())
    )
    components = connected_components(
        _find_verified_edges(texts, shingle_sets, config, scratch)
    ).toDF("set_id", "component")

    clustered_sets = shingle_sets.join(components, "set_id", "left").filter(
        (col("rows") > 1) | col("component").isNotNull()
    )
    cluster_id = coalesce("component", "set_id").alias("class")
    members = scratch.materialize(
        clustered_sets.select("digest", "document", cluster_id)
    )
    canonical_docs = scratch.materialize(
        members.groupBy("class").agg(F.min("document").alias("winner"))
    )
    return lookup_join(members, canonical_docs, ["class"]).select("digest", "winner")


def _find_verified_edges(
    texts: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return verified edges between sets. Candidates are grouped first to shuffle each text once, not once per tree."""
    forest = Forest.for_recall(config.threshold, config.recall, config.leaf_size)
    leaves = forest.leaves(shingle_sets, scratch)
    groups = connected_components(
        forest.candidate_links(leaves, shingle_sets, scratch)
    ).toDF("set_id", "group")

    centrality = leaves.groupBy("set_id").agg(F.sum("size").alias("centrality"))
    candidate_sets = shingle_sets.join(groups, "set_id").join(centrality, "set_id")
    candidate_sets = scratch.materialize(
        candidate_sets.select(
            "document.doc", "document.variant", "set_id", "centrality"
        )
    )
    candidate_texts = (
        lookup_join(texts, candidate_sets, _KEY_COLUMNS)
        .select("set_id", "text", "centrality")
        .dropDuplicates(["set_id"])
    )
    candidates = scratch.materialize(
        candidate_texts.withColumn("bytes", octet_length("text"))
    )

    threshold = Fraction(config.threshold).limit_denominator()
    verifier = CandidateVerifier(config.shingle_size, threshold, config.block_bytes)
    return verifier.links(
        groups, candidates, leaves.select(col("node").alias("group"), "set_id"), scratch
    )
