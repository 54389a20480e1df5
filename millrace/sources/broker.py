"""Logs backed by Kafka topics. Requires Spark's ``spark-sql-kafka-0-10`` connector."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, shiftleft

from millrace.errors import SourceError
from millrace.functions.strings import decode_utf8
from millrace.sources.tables import RECORD_SCHEMA

SCHEME = "kafka://"
OFFSET_BITS = 48


class BrokerTopic:
    """A Kafka topic with UTF-8 keys and values. ``options`` are passed to the connector.

    Delivery is at-least-once: a batch that is retried after a crash is published again. Each update
    carries the full value for its key, so consumers can apply duplicates idempotently.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        topic: str,
        options: Mapping[str, str] | None = None,
    ):
        if not servers or not topic:
            raise SourceError(f"A topic's address is {SCHEME}host:port/topic")
        self._spark = spark
        base_options = {"kafka.bootstrap.servers": servers, **(options or {})}
        self.read_options = {
            "subscribe": topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "true",
            **base_options,
        }
        self.write_options = {"topic": topic, "kafka.acks": "all", **base_options}

    def stream(self, schema: str = RECORD_SCHEMA) -> DataFrame:
        """Stream records with their ``partition`` and a ``seq`` that is unique across partitions.

        ``seq`` packs the partition into the high bits and the offset into the low bits, so
        ``(ts, seq)`` sorts by timestamp, partition and offset.
        A non-default schema, such as the click request schema, is parsed from JSON record values.
        """
        records = self._subscribe().select(
            (
                shiftleft(col("partition").cast("bigint"), OFFSET_BITS) + col("offset")
            ).alias("seq"),
            col("timestamp").alias("ts"),
            decode_utf8(col("key")).alias("record_key"),
            decode_utf8(col("value")).alias("record_value"),
            "partition",
        )
        if schema == RECORD_SCHEMA:
            return records
        parsed_value = from_json("record_value", schema, {"mode": "FAILFAST"})
        return (
            records.filter(col("record_value").isNotNull())
            .select(parsed_value.alias("row"))
            .select("row.*")
        )

    def append(self, records: DataFrame, batch_id: int) -> None:
        key, value = (
            col(name).cast("binary") for name in ("record_key", "record_value")
        )
        self._send(records.select(key.alias("key"), value.alias("value")))

    def has_batch(self, batch_id: int) -> bool:
        """Always return False, because Kafka topics do not track batch IDs."""
        return False

    def create(self) -> None:
        """Do nothing, because topics are provisioned by the Kafka administrator."""

    def _subscribe(self) -> DataFrame:
        return (
            self._spark.readStream.format("kafka").options(**self.read_options).load()
        )

    def _send(self, messages: DataFrame) -> None:
        messages.write.format("kafka").options(**self.write_options).save()
