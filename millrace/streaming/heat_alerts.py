"""Raise an alert when a station exceeds the heat threshold, and clear it when the station cools.

A stateful Python function would process all of a station's readings in one task. This job instead uses
running aggregates both to filter stale readings and to detect transitions, which spreads a high-volume
station across tasks. The state is each station's latest non-stale reading.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
)

from millrace.errors import OutOfOrder
from millrace.operators.ordered import KeyOrder, RunningLast, RunningMax
from millrace.operators.readings import (
    HOT_THRESHOLD_C,
    has_finite_temperature,
    convert_to_fahrenheit,
    is_hot,
    parse_lines,
)
from millrace.sources.logs import FileLog, Log, open_log
from millrace.sources.saved_table import KeyedTable
from millrace.sources.scratch import cached
from millrace.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    Job,
    TriggerInterval,
    run_to_completion,
    start,
)

ALERT_SCHEMA = (
    "seq bigint, station string, ts timestamp, temperature double, alert string"
)


def detect_alerts(
    history: DataFrame,
    threshold_c: float = HOT_THRESHOLD_C,
    row_count: int | None = None,
) -> DataFrame:
    """Return the new readings at which a station transitions between cool (its initial state) and hot.

    Readings with ``is_new`` false sort first and only initialize the state. A reading is ignored as
    stale unless its timestamp is later than those of all the station's preceding readings.
    Passing ``row_count`` avoids an extra pass over ``history``.
    """
    order = KeyOrder(history, ["station"], ["is_new", "seq"], row_count=row_count)
    # Later slices only need each slice's most recent reading: it has the slice's maximum timestamp, and
    # is the slice's last non-stale reading if there is one.
    latest_per_slice = order.peaks(history, _recency_key())
    previous_max_ts = col("newest")
    is_hot_reading = is_hot(threshold_c)

    def drop_stale(readings: DataFrame) -> DataFrame:
        with_max_ts = order.scan(
            readings,
            totals_from=latest_per_slice,
            newest=RunningMax(col("ts"), exclusive=True),
        )
        return with_max_ts.filter(
            previous_max_ts.isNull() | (col("ts") > previous_max_ts)
        )

    with_previous_state = order.scan(
        drop_stale(history),
        totals_from=drop_stale(latest_per_slice),
        was_hot=RunningLast(is_hot_reading, exclusive=True),
    )
    transitions = with_previous_state.filter(
        is_hot_reading != coalesce("was_hot", lit(False))
    )
    alerts = transitions.filter("is_new").withColumn(
        "alert", when(is_hot_reading, "raised").otherwise("cleared")
    )
    return convert_to_fahrenheit(alerts).select(
        "seq", "station", "ts", "temperature", "alert"
    )


def start_heat_alerts(
    spark: SparkSession,
    source: Log | str,
    output: str,
    checkpoint: str,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
    threshold_c: float = HOT_THRESHOLD_C,
) -> Job:
    """Append raised and cleared alerts to a log.

    A station's readings must arrive in ``seq`` order across batches, since alerts cannot be retracted.
    An out-of-order batch fails the job with ``OutOfOrder`` before anything is written.
    """
    sink = FileLog(spark, output)
    state_table = KeyedTable(spark, f"{checkpoint}/stations", ["station"])
    finite_readings = parse_lines(open_log(spark, source).stream()).filter(
        has_finite_temperature()
    )
    readings = finite_readings.select("station", "seq", "ts", "temperature")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if state_table.has_batch(batch_id):
            return
        history = batch.withColumn("is_new", lit(True))
        if state_table.exists():
            previous_state = state_table.read(
                matching=batch.select("station").distinct()
            )
            history = history.unionByName(
                previous_state.withColumn("is_new", lit(False))
            )
        with cached(history), cached(_next_state(history)) as state:
            row_count, out_of_order_station = state.agg(
                F.sum("rows"), F.min(when(col("goes_back"), col("station")))
            ).first()
            if out_of_order_station is not None:
                raise OutOfOrder(
                    f"Batch {batch_id} goes back in the readings of station {out_of_order_station!r}"
                )
            # Write alerts first: after a crash between the two writes, the old state reproduces the same alerts.
            sink.append(detect_alerts(history, threshold_c, row_count or 0), batch_id)
            state_table.upsert(state.drop("goes_back", "rows"), batch_id)

    return start("heat-alerts", readings, write_batch, [sink], checkpoint, every)


def _recency_key() -> Column:
    """Build a sort key that is highest for the first reading with the maximum timestamp.

    If all timestamps are null, no reading is stale and the last one ranks highest.
    """
    is_new = col("is_new")
    seq = col("seq")
    ts = col("ts")
    reverse_arrival_order = struct(~is_new, seq.isNull(), bitwise_not(seq))
    return struct(ts, when(ts.isNotNull(), reverse_arrival_order), is_new, seq)


def _next_state(history: DataFrame) -> DataFrame:
    """Return each station's maximum ``seq`` and latest non-stale reading (the first with its maximum timestamp)."""
    is_new, seq = col("is_new"), col("seq")
    station_state = history.groupBy("station").agg(
        F.max(seq).alias("seq"),
        max_by(
            struct("ts", "temperature"), struct("ts", ~is_new, bitwise_not(seq))
        ).alias("fresh"),
        (F.min(when(is_new, seq)) < F.max(when(~is_new, seq))).alias("goes_back"),
        count("*").alias("rows"),
    )
    return station_state.select("station", "seq", "fresh.*", "goes_back", "rows")


def stream_heat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alerts raised when a station exceeds 30 °C and cleared when it cools again."""
    run = run_to_completion(start_heat_alerts, spark, data_dir, "weather_lines")
    return FileLog(spark, run.output).read(ALERT_SCHEMA).drop("batch_id")
