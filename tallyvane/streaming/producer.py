"""Publish valid API responses as messages and quarantine invalid ones."""

from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyvane.operators.skew import repartition_small_input
from tallyvane.plans.weather.responses import (
    OBSERVATION_FIELDS,
    POSITION_FIELDS,
    get_valid_observations,
    get_rejected_responses,
    validate_responses,
)
from tallyvane.scratch import cached, scratch_path
from tallyvane.sources import folders
from tallyvane.sources.parquet_files import append_batch_idempotently
from tallyvane.sources.tables import read_table
from tallyvane.streaming.channels import Channel, FolderChannel
from tallyvane.streaming.messages import MESSAGE_TYPES, encode_messages, parse_messages
from tallyvane.streaming.running import start

# Position fields are required because messages include the coordinates reported by the API.
_REQUIRED_FIELDS = (*OBSERVATION_FIELDS, *POSITION_FIELDS)


def publish_responses(
    responses: DataFrame, channel: Channel, root: str, batch_id: str | None = None
) -> None:
    """Publish responses, parsing each once; unusable ones go to ``<root>/rejected_responses``.

    A ``batch`` that has a name among those of ``root`` is not added twice to either folder.
    """
    root_uri = folders.uri(responses.sparkSession, root)
    batch_name = (
        uuid5(NAMESPACE_URL, f"{root_uri}#{batch_id}") if batch_id else uuid4()
    ).hex
    with cached(validate_responses(responses, _REQUIRED_FIELDS)) as validated:
        append_batch_idempotently(
            get_rejected_responses(validated), f"{root}/rejected_responses", batch_name
        )
        channel.publish(encode_messages(get_valid_observations(validated)), batch_name)


def start_producer(
    responses: DataFrame,
    channel: Channel,
    root: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls :func:`publish_responses` on each micro-batch."""
    writer = responses.writeStream.foreachBatch(
        lambda batch_df, batch_id: publish_responses(
            batch_df, channel, root, f"stream-{batch_id}"
        )
    )
    return start(writer, f"{root}/checkpoints/producer", trigger_interval)


def weather_message_producer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all responses to a folder channel, then read back and return the messages."""
    output_dir = output_dir or scratch_path(spark, "producer")
    channel = FolderChannel(f"{output_dir}/messages")
    responses = repartition_small_input(
        read_table(spark, data_dir, "weather_responses")
    )
    publish_responses(responses, channel, output_dir, data_dir)
    published = parse_messages(channel.read(spark)).withColumnRenamed(
        "message_id", "request_id"
    )
    return published.select("request_id", "message_key", *MESSAGE_TYPES)
