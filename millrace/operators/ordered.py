"""Skew-resistant running aggregates over ordered rows per key.

``Window.partitionBy(key)`` sends all rows of a key to one task, which fails when a key holds a
third of the log. ``KeyOrder`` samples the rows and splits each hot key's history into slices of
about equal size. A scan then runs one window per key and slice, and combines it with the aggregate
of the preceding slices. Other keys use a single slice with no overhead. The rows are shuffled once,
as for a plain window. Sampling only balances the load: results do not depend on slice boundaries.
"""

import json
import uuid
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    from_json,
    get,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from millrace.operators.records import evaluate_once, latest
from millrace.session import get_shuffle_partitions

# Use several slices per shuffle partition, and more if they would otherwise be too large.
SLICES_PER_PARTITION = 4
ROWS_PER_SLICE = 5_000_000
SAMPLES_PER_SLICE = 20
# Caps the sample size, boundary count and broadcast of slice totals, regardless of input size.
MAX_SLICES = 16_000
# JSON defaults to millisecond precision, which would prevent splitting rows within one millisecond.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True, eq=False)
class RunningAggregate(ABC):
    """An aggregate of ``value`` over a key's rows up to the current one. Null values are skipped.

    ``exclusive`` excludes the current row; ``reverse`` runs from the key's last row backwards.
    """

    value: Column
    exclusive: bool = False
    reverse: bool = False

    @abstractmethod
    def in_order(self, value: Column) -> Column:
        """Aggregate rows that arrive in scan order."""

    def in_any_order(self, value: Column, position: Column) -> Column:
        """Compute the same aggregate over unordered rows."""
        return self.in_order(value)

    @abstractmethod
    def combine(self, prefix: Column, current: Column) -> Column:
        """Merge the aggregate of the preceding slices with that of the current slice."""


class RunningSum(RunningAggregate):
    """Cumulative sum, or 0 if there are no non-null values."""

    def in_order(self, value: Column) -> Column:
        return F.sum(value)

    def combine(self, prefix: Column, current: Column) -> Column:
        return coalesce(prefix, lit(0)) + coalesce(current, lit(0))


class RunningMax(RunningAggregate):
    """Cumulative maximum, or null if there are no non-null values."""

    def in_order(self, value: Column) -> Column:
        return F.max(value)

    def combine(self, prefix: Column, current: Column) -> Column:
        return greatest(prefix, current)


class RunningLast(RunningAggregate):
    """Last non-null value in scan order, or null if there is none."""

    def in_order(self, value: Column) -> Column:
        return last(value, ignorenulls=True)

    def in_any_order(self, value: Column, position: Column) -> Column:
        last_by = min_by if self.reverse else max_by
        return last_by(value, when(value.isNotNull(), position))

    def combine(self, prefix: Column, current: Column) -> Column:
        return coalesce(current, prefix)


def _window_spec(
    keys: Sequence[str], by: Sequence[str], reverse: bool, exclusive: bool
) -> WindowSpec:
    direction = desc if reverse else asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, by))
    return window.rowsBetween(
        Window.unboundedPreceding, -1 if exclusive else Window.currentRow
    )


class KeyOrder:
    """An ordering on ``by`` within each group of ``keys``. With no keys, the ordering is global.

    The constructor reads the key and sort columns of ``rows`` twice, to count and to sample. Any
    cheaper DataFrame with a similar distribution works, such as the log before decoding.
    Passing ``row_count`` skips the count, and passing ``boundaries`` skips both reads.
    ``is_busy`` is true for the rows of hot keys, which are split into slices.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        by: Sequence[str],
        boundaries: list[dict] | None = None,
        row_count: int | None = None,
    ):
        self._keys, self._by = list(keys), list(by)
        self._slice = f"_slice_{uuid.uuid4().hex[:8]}"
        self._position = _position(keys, by)
        self._position_type = (
            rows.select(self._position).schema[0].dataType.toNullable()
        )
        self._cuts = (
            _hot_key_boundaries(rows, [self._position], row_count)[0]
            if boundaries is None
            else boundaries
        )
        self.is_busy = _key_hash(keys).isin(
            sorted({boundary["key_hash"] for boundary in self._cuts})
        )

    def scan(
        self,
        rows: DataFrame,
        totals_from: DataFrame | None = None,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add the named running aggregates. The order of tied rows is nondeterministic.

        The result includes a slice column, which lets a second scan avoid another shuffle.

        Hot-key rows are recomputed to get the slice totals, unless ``totals_from`` provides
        sliced rows with the same totals, such as the output of ``peaks``.
        """
        if self._slice not in rows.columns:
            rows = self._with_slices(rows)
        return self._scan(
            rows,
            rows.filter(self.is_busy) if totals_from is None else totals_from,
            aggregates,
        )

    def peaks(self, rows: DataFrame, by: Column) -> DataFrame:
        """Return the row with the greatest ``by`` per hot-key slice, as a local table bounded by ``MAX_SLICES``."""
        max_rows = latest(
            self._with_slices(rows.filter(self.is_busy)), [*self._keys, self._slice], by
        )
        return rows.sparkSession.createDataFrame(
            max_rows.toArrow(), max_rows.schema
        ).coalesce(1)

    @classmethod
    def number(
        cls, rows: DataFrame, by: Sequence[str], **keys: Sequence[str]
    ) -> DataFrame:
        """Add a 1-based row number for each named grouping, ordered by the ``by`` columns.

        All groupings share one count, one sample, and one aggregation of the slice sizes.
        Only hot keys are sliced, so the sizes are collected into a local table bounded by ``MAX_SLICES``.
        """
        all_boundaries = _hot_key_boundaries(
            rows, [_position(key_cols, by) for key_cols in keys.values()]
        )
        orders = {
            name: cls(rows, key_cols, by, bounds)
            for (name, key_cols), bounds in zip(keys.items(), all_boundaries)
        }
        sliced = reduce(lambda df, order: order._with_slices(df), orders.values(), rows)
        slices = {
            name: when(order.is_busy, struct(*order._keys, order._slice))
            for name, order in orders.items()
        }
        counts = (
            sliced.withColumns(slices)
            .groupingSets([[name] for name in keys], *keys)
            .count()
        )
        sizes = rows.sparkSession.createDataFrame(
            counts.toArrow(), counts.schema
        ).coalesce(1)
        numbered = sliced.withColumn("_rows", lit(1))
        for name, order in orders.items():
            slice_sizes = sizes.filter(col(name).isNotNull()).select(
                f"{name}.*", col("count").alias("_rows")
            )
            numbered = order._scan(
                numbered, slice_sizes, {name: RunningSum(col("_rows"))}
            )
        return numbered.select(*rows.columns, *keys)

    def _scan(
        self,
        rows: DataFrame,
        hot_key_rows: DataFrame,
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        """Compute running aggregates. ``hot_key_rows`` may be any DataFrame with the hot keys' slice totals."""
        partition_cols = [*self._keys, self._slice]
        scanned = rows.withColumns(
            {
                name: spec.in_order(spec.value).over(
                    _window_spec(partition_cols, self._by, spec.reverse, spec.exclusive)
                )
                for name, spec in aggregates.items()
            }
        )
        if not self._cuts:
            return scanned.withColumns(
                {
                    name: spec.combine(lit(None), col(name))
                    for name, spec in aggregates.items()
                }
            )
        join_condition = [
            col(name).eqNullSafe(col("_carried")[name]) for name in partition_cols
        ]
        joined = scanned.join(
            broadcast(self._carried(hot_key_rows, aggregates)), join_condition, "left"
        )
        return joined.withColumns(
            {
                name: spec.combine(col("_carried")[name], col(name))
                for name, spec in aggregates.items()
            }
        ).drop("_carried")

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        """Add a slice index: the number of boundaries at or before a hot-key row, or null for other keys.

        Uses a binary search with one projection per step, which supports codegen where a lambda would not.
        Each step's boundaries are a single JSON literal, which Catalyst constant-folds to an array.
        """
        initial_cols = {
            "_position": self._position.cast(self._position_type),
            self._slice: lit(0),
        }
        rows = evaluate_once(
            rows,
            **{
                name: when(self.is_busy, column)
                for name, column in initial_cols.items()
            },
        )
        index = col(self._slice) * 2
        for bit in reversed(range(len(self._cuts).bit_length())):
            stride = 1 << bit
            boundaries = from_json(
                lit(json.dumps(self._cuts[stride - 1 :: stride])),
                ArrayType(self._position_type),
            )
            in_upper_half = get(boundaries, index) <= col("_position")
            rows = rows.withColumn(
                self._slice, index + when(in_upper_half, 1).otherwise(0)
            )
        return rows.drop("_position")

    def _carried(
        self, hot_key_rows: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Aggregate the slices preceding each slice. Returns at most one row per boundary plus one per hot key."""
        position = col(self._by[0]) if len(self._by) == 1 else struct(*self._by)
        totals = hot_key_rows.groupBy(*self._keys, self._slice).agg(
            *(
                spec.in_any_order(spec.value, position).alias(name)
                for name, spec in aggregates.items()
            )
        )
        prefix_aggregates = (
            spec.in_order(col(name))
            .over(_window_spec(self._keys, [self._slice], spec.reverse, True))
            .alias(name)
            for name, spec in aggregates.items()
        )
        return totals.select(
            struct(*self._keys, self._slice, *prefix_aggregates).alias("_carried")
        )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Build a ``KeyOrder`` and add running aggregates. ``rows`` should be cheap to read several times."""
    return (
        KeyOrder(rows, keys, by)
        .scan(rows, **aggregates)
        .select(*rows.columns, *aggregates)
    )


def _sample(rows: DataFrame, row_count: int | None) -> DataFrame:
    count = rows.count() if row_count is None else row_count
    num_slices = min(
        max(
            get_shuffle_partitions(rows.sparkSession) * SLICES_PER_PARTITION,
            count // ROWS_PER_SLICE,
        ),
        MAX_SLICES,
    )
    return rows.sample(min(1.0, num_slices * SAMPLES_PER_SLICE / max(count, 1)), seed=0)


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


def _position(keys: Sequence[str], by: Sequence[str]) -> Column:
    return struct(_key_hash(keys).alias("key_hash"), *by)


def _hot_key_boundaries(
    rows: DataFrame, sort_keys: Sequence[Column], row_count: int | None = None
) -> list[list[dict]]:
    """For each sort key, pick evenly spaced boundaries from a shared sample, keeping keys that span several."""

    def boundaries_as_json(sort_key: Column) -> Column:
        sorted_sample = sort_array(collect_list(sort_key))
        return to_json(
            F.filter(
                sorted_sample, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
            ),
            _TIMESTAMP_FORMAT_OPTIONS,
        )

    def keep_hot_keys(boundaries: list[dict]) -> list[dict]:
        boundaries_per_key = Counter(boundary["key_hash"] for boundary in boundaries)
        return [
            boundary
            for boundary in boundaries
            if boundaries_per_key[boundary["key_hash"]] > 1
        ]

    return [
        keep_hot_keys(json.loads(encoded))
        for encoded in _sample(rows, row_count)
        .select(*map(boundaries_as_json, sort_keys))
        .first()
    ]
