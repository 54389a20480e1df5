"""Sums over a trailing time window, computed in linear time and without subtraction."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, unix_micros, when

from millrace.functions.times import micros, period_number
from millrace.operators.ordered import KeyOrder, RunningSum


def compute_trailing_sums(
    events: DataFrame, keys: Sequence[str], duration: timedelta, **measures: Column
) -> DataFrame:
    """Return one row per key and distinct ``ts``, with each measure summed over ``(ts - duration, ts]``.

    A measure is an aggregate over events with the same timestamp, such as ``count("*")``.

    A range frame is recomputed in full for every row, and subtracting running sums loses precision
    next to a very large value. Instead, time is bucketed into periods of length ``duration``, and each
    row is copied into the next period. A trailing window is then the start of one period plus the end
    of the previous one: a forward running sum over the originals plus a reverse one over the copies.
    """

    def copy_to_next_period(df: DataFrame) -> DataFrame:
        duplicated = df.withColumn("_own", explode(lit([True, False])))
        return duplicated.withColumns(
            {
                "_period": period_number("ts", duration)
                + when(col("_own"), 0).otherwise(1),
                "_offset": pmod(unix_micros("ts"), lit(micros(duration))),
            }
        )

    is_original = col("_own")
    per_timestamp = events.groupBy(*keys, "ts").agg(
        *(column.alias(name) for name, column in measures.items())
    )
    order = KeyOrder(
        copy_to_next_period(events), [*keys, "_period"], ["_offset", "_own"]
    )
    scanned = order.scan(
        copy_to_next_period(per_timestamp),
        **{
            f"_start_{name}": RunningSum(when(is_original, col(name)))
            for name in measures
        },
        **{
            f"_end_{name}": RunningSum(when(~is_original, col(name)), reverse=True)
            for name in measures
        },
    )
    totals = (
        (col(f"_end_{name}") + col(f"_start_{name}")).alias(name) for name in measures
    )
    return scanned.filter(is_original).select(*keys, "ts", *totals)
