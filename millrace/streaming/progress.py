"""Progress reports for each micro-batch, logged immediately and stored with the job's checkpoint.

Counts are observed during the pass that writes the outputs, so they need no second read. They are for
monitoring only: a crash just after a batch loses its report, and a recomputed stage is counted twice.
Exact totals are therefore kept in a job's state or its ``RunningTotalsStore``, never summed from these reports.
"""

import json
import logging
import threading
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, left, lit, when
from pyspark.sql.streaming import StreamingQueryListener

from millrace.sources.storage import Location

logger = logging.getLogger(__name__)

RECEIVED_METRIC = "received"
REPORT_SCHEMA = (
    "batch_id bigint, started_at timestamp, duration_ms bigint, broker_backlog bigint, "
    "state_rows bigint, state_bytes bigint, counts map<string,bigint>, faulty_example string"
)
MAX_SAMPLE_CHARS = 200
_OBSERVATION_NAME = "flow"


def observe_flow(
    records: DataFrame,
    conditions: Mapping[str, Column],
    is_faulty: Column | None = None,
) -> DataFrame:
    """Observe the total record count and the count matching each named condition, leaving the records unchanged.

    If any record in the batch matches ``is_faulty``, the report also includes a truncated sample value.
    """
    truncated_value = left("record_value", lit(MAX_SAMPLE_CHARS))
    sample_metrics = (
        []
        if is_faulty is None
        else [F.max(when(is_faulty, truncated_value)).alias("faulty_example")]
    )
    return records.observe(_OBSERVATION_NAME, *flow_counts(conditions), *sample_metrics)


def flow_counts(conditions: Mapping[str, Column]) -> list[Column]:
    return [
        count("*").alias(RECEIVED_METRIC),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    ]


def read_reports(spark: SparkSession, checkpoint: str, batches: int = 20) -> DataFrame:
    """Read the reports of a job's most recent batches. Safe to call while the job is running."""
    report_dir = _report_folder(spark, checkpoint)
    return spark.read.schema(REPORT_SCHEMA).json(
        [f"{report_dir}/{name}" for name in report_dir.glob("*.json", last=batches)]
    )


def build_flow_metrics(
    spark: SparkSession, totals: Mapping[str, int], metrics: Iterable[str]
) -> DataFrame:
    """Build a ``(metric, records)`` DataFrame, using 0 for metrics missing from ``totals``."""
    names = [RECEIVED_METRIC, *metrics]
    return spark.createDataFrame(
        pa.table({"metric": names, "records": [totals.get(name, 0) for name in names]})
    )


def to_report(progress: dict) -> dict:
    """Convert a Spark progress event to a dict matching ``REPORT_SCHEMA``."""
    counts = dict(progress.get("observedMetrics", {}).get(_OBSERVATION_NAME, {}))
    operators = progress["stateOperators"]
    return {
        "batch_id": progress["batchId"],
        "started_at": progress["timestamp"],
        "duration_ms": progress["durationMs"]["triggerExecution"],
        "faulty_example": counts.pop("faulty_example", None),
        "broker_backlog": sum(map(_offset_lag, progress["sources"])),
        "state_rows": sum(operator["numRowsTotal"] for operator in operators),
        "state_bytes": sum(operator["memoryUsedBytes"] for operator in operators),
        "counts": counts,
    }


def _offset_lag(source: dict) -> int:
    """Return the source's consumer lag in records after this batch. Offsets are keyed by topic, then partition."""
    latest_offsets = source.get("latestOffset") or {}
    end_offsets = source.get("endOffset") or {}
    return sum(
        offset - end_offsets.get(topic, {}).get(partition, 0)
        for topic, offsets in latest_offsets.items()
        if isinstance(offsets, dict)
        for partition, offset in offsets.items()
    )


class Reporter(StreamingQueryListener):
    """Listener that logs and saves progress reports for the named query until it terminates."""

    def __init__(self, spark: SparkSession, query_name: str, checkpoint: str):
        self._query_name = query_name
        self._folder = _report_folder(spark, checkpoint)
        self._run_id = None
        self.finished = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self._query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event) -> None:
        # Skip progress events from an idle query, which carry the ID of a batch that has not run yet.
        if (
            event.progress.runId == self._run_id
            and "addBatch" in event.progress.durationMs
        ):
            report = to_report(json.loads(event.progress.json))
            logger.info("%s: %s", self._query_name, json.dumps(report))
            (self._folder / f"{report['batch_id']:012d}.json").publish_text(
                json.dumps(report)
            )

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run_id:
            self.finished.set()


def _report_folder(spark: SparkSession, checkpoint: str) -> Location:
    return Location(spark, checkpoint) / "reports"
