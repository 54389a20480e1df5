"""Skew-aware exact deduplication that keeps very frequent texts out of the shuffle. No Python runs on executors.

A Misra-Gries summary finds every digest that accounts for more than ``1 / (counters + 1)`` of the rows.
These heavy hitters are counted exactly and their canonical rows are broadcast, so their duplicates are
resolved map-side. No other digest is frequent enough to skew a regular shuffle.

Texts are duplicates if they are identical after lowercasing A-Z; null is treated as empty. Exactly one
row per group is kept, one with the largest id. Null ids rank lowest. Texts may have any length, and
empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    lower,
    monotonically_increasing_id,
    nth_value,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from millrace.llm.columns import (
    ascii_lower,
    unnest_columns,
    nest_columns,
    alias_columns,
    text_or_empty,
)
from millrace.sources.scratch import Scratch, materialize

DEFAULT_COUNTERS = 4096
# Rows per counter that each partial summary covers before the summaries are merged.
ROWS_PER_COUNTER = 256


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    The texts are read once and never shuffled. Other columns are ignored.
    """
    digests = materialize(_compute_digests(docs, id_column, text_column))
    joined = digests.join(
        broadcast(_find_heavy_hitters(digests, counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    skewed_rows = joined.filter(col("winner").isNotNull())
    non_skewed_rows = joined.filter(col("winner").isNull()).withColumns(
        {
            "winner": F.max("rank").over(digest_window),
            "copies": count("*").over(digest_window),
        }
    )
    return skewed_rows.unionByName(non_skewed_rows).select(
        col("rank.id").alias(id_column),
        *alias_columns(
            keep_id=col("winner.id"),
            group_size=col("copies"),
            kept=col("rank.row") == col("winner.row"),
            text_sha256=lower(F.hex("digest")),
        ),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return the deduplicated rows with all columns unchanged."""
    with Scratch() as scratch:
        heavy_hitters = _find_heavy_hitters(
            scratch.materialize(_compute_digests(docs, id_column, text_column)),
            counters,
        )
    nested = nest_columns(
        docs,
        id=col(id_column),
        digest=_text_digest(text_column),
        variant=xxhash64(text_column),
    )
    joined = nested.join(broadcast(heavy_hitters), "digest", "left")
    candidates = joined.filter(
        col("winner").isNull() | col("id").eqNullSafe(col("winner.id"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(desc("id"), "variant")
    )
    return unnest_columns(
        candidates.withColumn("place", row_number).filter(col("place") == 1)
    )


def misra_gries(rows: DataFrame, item: Column, counters: int) -> DataFrame:
    """Return up to ``counters`` values of ``item``, including all with a frequency above ``1 / (counters + 1)``.

    Uses the mergeable variant (Agarwal et al., PODS 2012). Each bounded batch of rows is summarized by
    decrementing its counts until at most ``counters`` remain positive. The partial summaries are then
    summed and truncated to the same size.
    """
    batch_id = floor(monotonically_increasing_id() / (counters * ROWS_PER_COUNTER))
    counts = (
        rows.select(*alias_columns(run=batch_id, item=item))
        .groupBy("run", "item")
        .count()
    )
    count_window = Window.partitionBy("run").orderBy(desc("count"))
    unbounded_window = count_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = coalesce(
        nth_value("count", counters + 1).over(unbounded_window), lit(0)
    )
    summaries = counts.select("item", (col("count") - decrement).alias("count")).filter(
        col("count") > 0
    )
    merged = summaries.groupBy("item").agg(F.sum("count").alias("count"))
    return merged.orderBy(desc("count"), "item").limit(counters).select("item")


def _text_digest(text_column: str) -> Column:
    return unhex(sha2(ascii_lower(text_or_empty(text_column)), 256))


def _compute_digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return each row's digest and ``rank`` sort key. The tie-breaking row number is stable once materialized."""
    rank = struct(*alias_columns(id=col(id_column), row=monotonically_increasing_id()))
    return docs.select(*alias_columns(digest=_text_digest(text_column), rank=rank))


def _find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``(digest, winner, copies)`` for at most ``counters`` heavy hitters, verified by exact count."""
    digest_hash = xxhash64("digest")
    candidates = digests.join(
        broadcast(misra_gries(digests, digest_hash, counters)),
        digest_hash == col("item"),
        "left_semi",
    )
    exact_counts = candidates.groupBy("digest").agg(
        *alias_columns(winner=F.max("rank"), copies=count("*"))
    )
    return materialize(
        exact_counts.filter(col("copies") > max(1, digests.count() // (counters + 1)))
    )
