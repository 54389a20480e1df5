"""Incremental per-user sessionization, including late clicks that merge two sessions.

Spark's session windows require a watermark, which would drop late clicks, and process all of a user's
clicks in one task. This job instead pre-aggregates clicks into time spans map-side and keeps each user's
sessions in keyed state. The session count is bounded by elapsed time, not click volume. Calling a stateful
Python function costs far more than merging a user's spans, so users are hashed into buckets that share one
call and one state row. A batch reads only its own users' buckets and writes only the sessions that change.
"""

from collections.abc import Iterable, Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, timestamp_micros, unix_micros, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from millrace.errors import StateUnreadable
from millrace.functions.times import micros, period_number, utc_date
from millrace.operators import clicks
from millrace.sources.logs import Log, open_log
from millrace.sources.saved_table import KeyedTable, read_table
from millrace.sources.scratch import cached
from millrace.sources.shipping import distribute_library
from millrace.sources.storage import Location
from millrace.streaming.combine import combine_in_tasks
from millrace.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    Job,
    TriggerInterval,
    run_to_completion,
    start,
)

SESSION_GAP = timedelta(minutes=30)
USER_BUCKETS = 1 << 14
_SPAN_COLUMNS = ["first", "last", "clicks"]
# Column indices of a bucket's span array. A user is encoded as an index into the bucket's list of names.
_COLUMN_INDICES = _USER, _FIRST, _LAST, _CLICKS = range(4)


def compute_session_updates(
    user_clicks: DataFrame, gap: timedelta, buckets: int = USER_BUCKETS
) -> DataFrame:
    """Emit each micro-batch's new and updated sessions, plus tombstones (0 clicks) for superseded ones."""

    def update_bucket(
        _: tuple[int], span_batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        user_names, session_bytes = state.get if state.exists else ([], b"")
        index_by_name = {name: index for index, name in enumerate(user_names)}
        previous_sessions = np.frombuffer(session_bytes, "<i8").reshape(
            -1, len(_COLUMN_INDICES)
        )
        new_spans = previous_sessions[:0]
        for pdf in span_batches:
            user_indices = [
                index_by_name.setdefault(name, len(index_by_name))
                for name in pdf["user_name"].tolist()
            ]
            batch_spans = np.column_stack(
                [
                    np.array(user_indices, np.int64),
                    *(pdf[name].to_numpy() for name in _SPAN_COLUMNS),
                ]
            )
            new_spans = _merge_spans(np.vstack([new_spans, batch_spans]), micros(gap))[
                0
            ]
        sessions, session_indices = _merge_spans(
            np.vstack([previous_sessions, new_spans]), micros(gap)
        )
        user_names = list(index_by_name)
        state.update((user_names, sessions.astype("<i8").tobytes()))

        previous_indices, new_indices = np.split(
            session_indices, [len(previous_sessions)]
        )
        superseded = previous_sessions[
            previous_sessions[:, _LAST] != sessions[previous_indices, _LAST]
        ]
        superseded[:, _CLICKS] = 0
        user_indices, *values = np.vstack(
            [sessions[np.unique(new_indices)], superseded]
        ).T
        yield pd.DataFrame(
            {
                "user_name": np.array(user_names, object)[user_indices],
                **dict(zip(_SPAN_COLUMNS, values)),
            }
        )

    # A user's clicks within the same gap-length period always belong to the same session.
    ts_micros = unix_micros("ts")
    span_columns = {
        "period": period_number("ts", gap),
        "first": ts_micros,
        "last": ts_micros,
        "clicks": lit(1).cast("long"),
    }
    spans = combine_in_tasks(
        user_clicks.withColumns(span_columns),
        ["user_name", "period"],
        first="min",
        last="max",
        clicks="sum",
    ).drop("period")
    distribute_library(user_clicks.sparkSession)
    by_bucket = spans.withColumn(
        "bucket", pmod(xxhash64("user_name"), buckets)
    ).groupBy("bucket")
    changes = by_bucket.applyInPandasWithState(
        update_bucket,
        spans.schema,
        "names array<string>, sessions binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    timestamp_columns = (
        timestamp_micros(name).alias(f"{name}_ts") for name in ("first", "last")
    )
    return changes.select("user_name", *timestamp_columns, "clicks").withColumn(
        "last_date", utc_date("last_ts")
    )


def start_click_sessions(
    spark: SparkSession,
    source: Log | str,
    output: str,
    checkpoint: str,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
    gap: timedelta = SESSION_GAP,
    buckets: int = USER_BUCKETS,
) -> Job:
    """Maintain a table of sessions, partitioned by the date of their last click.

    Size ``buckets`` at one per few hundred users. The count is fixed in the checkpoint on the first start.
    """
    table = KeyedTable(
        spark, output, ["user_name", "last_ts"], partition_by="last_date"
    )

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        with cached(changes):
            table.upsert(
                changes.where("clicks > 0"),
                batch_id,
                deletes=changes.where("clicks = 0"),
            )

    user_clicks = clicks.user_clicks(open_log(spark, source).stream())
    changes = compute_session_updates(
        user_clicks,
        gap,
        _load_or_init_bucket_count(Location(spark, checkpoint), buckets),
    )
    return start("click-sessions", changes, write_batch, [table], checkpoint, every)


def _load_or_init_bucket_count(checkpoint: Location, requested_buckets: int) -> int:
    """Return the checkpoint's bucket count, saving ``requested_buckets`` on the first start.

    Changing the count would hash users to buckets that do not hold their sessions.
    """
    if requested_buckets < 1:
        raise ValueError("Sessions need at least one bucket")
    bucket_count_file = checkpoint / "user-buckets"
    if not bucket_count_file.exists():
        if (checkpoint / "offsets").exists():
            raise StateUnreadable(
                f"{checkpoint} holds no buckets of sessions; start with a new checkpoint and output"
            )
        bucket_count_file.publish_text(str(requested_buckets))
    return int(bucket_count_file.read_text())


def _merge_spans(spans: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge each user's spans that overlap or are at most ``gap`` apart.

    Returns the merged spans and, for each input span, its row index in the result. Starts and ends are
    sorted independently, since a gap can only occur where as many spans have ended as have started.
    """
    order = np.lexsort((spans[:, _FIRST], spans[:, _USER]))
    users, starts, ends, span_counts = spans[order].T
    ends = ends[np.lexsort((ends, users))]
    is_boundary = (users[1:] != users[:-1]) | (starts[1:] - ends[:-1] > gap)
    is_start = np.append(True, is_boundary)
    is_end = np.append(is_boundary, True)
    session_indices = np.empty_like(order)
    session_indices[order] = np.cumsum(is_start) - 1
    session_counts = np.add.reduceat(span_counts, np.flatnonzero(is_start))
    return (
        np.column_stack(
            [users[is_start], starts[is_start], ends[is_end], session_counts]
        ),
        session_indices,
    )


def stream_click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the full click stream per user, ending a session after more than 30 minutes of inactivity."""
    run = run_to_completion(start_click_sessions, spark, data_dir, "click_log")
    return read_table(spark, run.output).drop("last_date")
