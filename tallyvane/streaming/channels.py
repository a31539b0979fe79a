"""Message channels backed by a Kafka topic or, as a substitute, a Parquet directory.

Both expose ``message_id``, ``arrived_at``, ``topic_partition``, ``message_key`` and
``message_value``, and new consumers start from the earliest message.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from tallyvane.sources import folders
from tallyvane.sources.parquet_files import append_batch_idempotently
from tallyvane.sources.tables import SCHEMAS

# Offsets are only unique within a partition, so message IDs encode the partition in the low bits.
_PARTITION_BITS = 16


@dataclass(frozen=True)
class FolderChannel:
    """A channel backed by Parquet files in a shared directory."""

    path: str

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Publish messages. With a ``batch_id``, delivery is exactly-once across retries."""
        append_batch_idempotently(messages, self.path, batch_id or uuid4().hex)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the messages as a stream."""
        folders.make_folder(spark, self.path)
        return spark.readStream.schema(SCHEMAS["weather_messages"]).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch."""
        folders.make_folder(spark, self.path)
        return spark.read.schema(SCHEMAS["weather_messages"]).parquet(self.path)


@dataclass(frozen=True)
class KafkaChannel:
    """A Kafka-backed channel. Requires the ``spark-sql-kafka`` connector on the classpath.

    ``options`` are passed to the connector: credentials, ``maxOffsetsPerTrigger`` to limit batch
    size, or ``startingOffsets`` and ``failOnDataLoss`` for a consumer that may skip messages.
    """

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Publish messages at least once. The connector cannot deduplicate a retried batch."""
        to_kafka_records(messages).write.format("kafka").save(**self.sink_options())

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the messages as a stream."""
        records = spark.readStream.format("kafka").load(**self.source_options(spark))
        return from_kafka_records(records)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages retained by the topic as a batch."""
        return from_kafka_records(
            spark.read.format("kafka").load(**self.source_options(spark))
        )

    def sink_options(self) -> dict[str, str]:
        """Return the connector options for writing."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }

    def source_options(self, spark: SparkSession) -> dict[str, str]:
        """Return the connector options for reading."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            # A high-volume city creates a hot topic partition; split it across several tasks.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }


Channel = FolderChannel | KafkaChannel


def resolve_channel(address: str) -> Channel:
    """Return the channel for a directory path or a ``kafka://SERVERS/TOPIC?OPTION=VALUE`` URL."""
    parts = urlsplit(address)
    if parts.scheme != "kafka":
        return FolderChannel(address)
    return KafkaChannel(
        parts.netloc, parts.path.lstrip("/"), dict(parse_qsl(parts.query))
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the ``key`` and ``value`` columns expected by the Kafka sink."""
    return messages.select(
        col("message_key").alias("key"), col("message_value").alias("value")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        col("timestamp").alias("arrived_at"),
        col("partition").alias("topic_partition"),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("message_value"),
    )
