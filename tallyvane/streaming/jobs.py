"""End-to-end streaming jobs that run to completion over recorded input tables.

Jobs that accept ``starts`` split their input into batches beginning at those arrival times and
replay them in order, restarting the query between batches.
"""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyvane.operators.periods import split_by_period
from tallyvane.operators.skew import repartition_small_input
from tallyvane.plans.weather.analytics import city_statistics
from tallyvane.scratch import scratch_path
from tallyvane.sources.tables import read_table, stream_table
from tallyvane.streaming.channels import Channel, FolderChannel
from tallyvane.streaming.consumer import ROW_INTERVAL, WeatherConsumer
from tallyvane.streaming.messages import ALL_FIELDS
from tallyvane.streaming.producer import start_producer
from tallyvane.streaming.running import await_all, replay

RESTART_AT = (datetime(2025, 4, 14, 19, tzinfo=UTC),)
BATCH_STARTS = (
    datetime(2025, 4, 14, 18, tzinfo=UTC),
    datetime(2025, 4, 14, 20, tzinfo=UTC),
)


def run_producer_and_consumer(
    responses: DataFrame, channel: Channel, consumer: WeatherConsumer
) -> None:
    """Stream responses through ``channel`` into the consumer's raw table.

    In live mode, both queries run concurrently until one is stopped or fails. Otherwise the
    producer finishes first, so all messages are available when the consumer starts.
    """
    trigger_interval = ROW_INTERVAL if consumer.live else None
    producer_query = start_producer(responses, channel, consumer.root, trigger_interval)
    if not consumer.live:
        await_all(producer_query)
    await_all(producer_query, consumer.store_raw(channel.subscribe(consumer.spark)))


def weather_stream_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish API responses, consume them into the raw table and return per-city statistics."""
    consumer = _create_consumer(spark, output_dir)
    responses = stream_table(spark, data_dir, "weather_responses")
    run_producer_and_consumer(
        responses, FolderChannel(f"{consumer.root}/messages"), consumer
    )
    return city_statistics(consumer.raw.read())


def weather_stream_consumer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the standard consumer over all messages at once and return the closed windows."""
    consumer = _create_consumer(spark, output_dir)
    await_all(*consumer.start_all(stream_table(spark, data_dir, "weather_messages")))
    return consumer.read("windows").drop("processed_at")


def stream_decode_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode each message into typed columns with an ``is_valid`` flag."""
    consumer = _create_consumer(spark, output_dir)
    await_all(consumer.monitor(stream_table(spark, data_dir, "weather_messages")))
    return consumer.read("monitor").select("message_id", *ALL_FIELDS, "is_valid")


def stream_temperature_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 2.0,
) -> DataFrame:
    """Return messages over ``threshold`` standard deviations from their city's historical mean."""
    consumer = _create_consumer(spark, output_dir)
    messages = stream_table(spark, data_dir, "weather_messages")
    history = read_table(spark, data_dir, "weather_readings")
    await_all(consumer.raise_alerts(messages, history, threshold))
    return consumer.read("alerts")


def stream_raw_store_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    starts: Sequence[datetime] = RESTART_AT,
) -> DataFrame:
    """Load and return the raw table, deduplicated by city and event time across restarts."""
    consumer = _create_consumer(spark, output_dir)
    for messages in _replay_messages(consumer, data_dir, starts):
        await_all(consumer.store_raw(messages))
    return consumer.raw.read()


def stream_late_data_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    starts: Sequence[datetime] = BATCH_STARTS,
) -> DataFrame:
    """Return the closed windows, excluding late data that arrived after each window closed."""
    consumer = _create_consumer(spark, output_dir)
    for messages in _replay_messages(consumer, data_dir, starts):
        await_all(consumer.store_windows(messages))
    return consumer.read("windows").drop("processed_at")


def stream_daily_weather_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    starts: Sequence[datetime] = BATCH_STARTS,
) -> DataFrame:
    """Upsert daily aggregates as new observations arrive and return the daily table."""
    consumer = _create_consumer(spark, output_dir)
    for messages in _replay_messages(consumer, data_dir, starts):
        await_all(consumer.store_raw(messages, roll_up=True))
    return consumer.daily.read().drop("humidity_total", "humidity_count")


def stream_current_conditions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    starts: Sequence[datetime] = BATCH_STARTS,
) -> DataFrame:
    """Maintain and return the table of the latest observation per city."""
    consumer = _create_consumer(spark, output_dir)
    for messages in _replay_messages(consumer, data_dir, starts):
        await_all(consumer.keep_current(messages))
    return consumer.current.read().drop("arrived_at")


def _create_consumer(spark: SparkSession, output_dir: str | None) -> WeatherConsumer:
    return WeatherConsumer(spark, output_dir or scratch_path(spark, "consumer"))


def _replay_messages(
    consumer: WeatherConsumer, data_dir: str, starts: Sequence[datetime]
) -> Iterator[DataFrame]:
    messages = read_table(consumer.spark, data_dir, "weather_messages")
    batches = [
        repartition_small_input(df)
        for df in split_by_period(messages, "arrived_at", starts)
    ]
    return replay(batches, f"{consumer.root}/inbox")
