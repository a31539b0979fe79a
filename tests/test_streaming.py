"""Tests for streaming across restarts, replays and failures, using synthetic messages."""

import json
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tallyvane.sources import folders
from tallyvane.sources.tables import SCHEMAS
from tallyvane.streaming import channels, jobs, producer, sql, totals
from tallyvane.streaming import consumer as consuming
from tallyvane.streaming.channels import FolderChannel, resolve_channel
from tallyvane.streaming.consumer import WeatherConsumer
from tallyvane.streaming.messages import ALL_FIELDS
from tallyvane.streaming.running import await_all
from tests.comparing import as_tuples, assert_matches_sql, assert_rows
from tests.datasets import (
    NOON,
    body,
    make_message,
    message_value,
    make_reading,
    make_response,
)

MINUTE = timedelta(minutes=1)


@pytest.fixture
def channel(tmp_path) -> FolderChannel:
    return FolderChannel(f"{tmp_path}/channel")


@pytest.fixture
def consumer(spark, tmp_path) -> WeatherConsumer:
    return WeatherConsumer(spark, f"{tmp_path}/consumer")


@pytest.fixture
def send(spark, frame, channel):
    """Provide a helper that publishes values with increasing IDs and returns the channel stream."""
    message_ids = iter(range(1000))

    def publish(*values):
        rows = [make_message(next(message_ids), value) for value in values]
        channel.publish(frame(rows, SCHEMAS["weather_messages"]))
        return channel.subscribe(spark)

    return publish


def at_minute(minute: int, **overrides) -> str:
    return message_value(NOON + minute * MINUTE, **overrides)


def counts_by_window_end(consumer: WeatherConsumer) -> list[tuple[int, int]]:
    windows = as_tuples(consumer.read("windows").select("window_end", "record_count"))
    return sorted(((end - NOON) // MINUTE, count) for end, count in windows)


def test_raw_table_keeps_first_message_per_key_across_restart(spark, any_dir):
    raw_df = jobs.stream_raw_store_restart(spark, any_dir)
    assert raw_df.filter(col("processed_at").isNull()).isEmpty()
    assert_matches_sql(raw_df.drop("processed_at"), any_dir, sql.RAW_OBSERVATIONS)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.stream_raw_store_restart, sql.RAW_OBSERVATIONS),
        (jobs.stream_late_data_windows, sql.CLOSED_WINDOWS_WITHOUT_LATE_MESSAGES),
        (jobs.stream_daily_weather_upsert, sql.STREAMED_DAYS),
        (jobs.stream_current_conditions, sql.CURRENT_CONDITIONS),
        (totals.stream_live_totals, sql.LIVE_TOTALS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_replay_resumes_after_interruption_in_second_batch(
    spark, small_dir, tmp_path, monkeypatch, job, statement
):
    def fail_on_second_batch(session, source, target):
        if "/inbox/_batches/1/" in source:
            monkeypatch.undo()
            raise InterruptedError
        return original_move(session, source, target)

    original_move = folders.move
    monkeypatch.setattr(folders, "move", fail_on_second_batch)
    with pytest.raises(InterruptedError):
        job(spark, small_dir, str(tmp_path))
    resumed_df = job(spark, small_dir, str(tmp_path))
    assert_matches_sql(resumed_df.drop("processed_at"), small_dir, statement)


def test_windows_use_rocksdb_state_store_and_set_processed_at(consumer, send):
    query = consumer.store_windows(send(at_minute(0), at_minute(30)))
    await_all(query)
    assert "rocksdbPutCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert consumer.read("windows").filter(col("processed_at").isNotNull()).count() == 5


def test_backlog_is_written_in_chunks_and_deduplicated_by_first_arrival(
    spark, frame, channel, consumer, monkeypatch
):
    monkeypatch.setattr(consuming, "SLICE_MESSAGES", 4)
    rows = [
        make_message(n, at_minute(n // 5, temp=float(n)), NOON + n * MINUTE)
        for n in range(12)
    ]
    channel.publish(frame(rows[::-1], SCHEMAS["weather_messages"]))
    await_all(consumer.store_raw(channel.subscribe(spark)))
    raw_df = consumer.raw.history().select("temp", "load_version")
    assert_rows(raw_df, [(0.0, 0), (5.0, 1), (10.0, 2)])


def test_late_message_is_stored_but_counted_only_in_open_windows(consumer, send):
    closed_windows_by_batch = {
        (0, 13): [(1, 1), (2, 1), (3, 1)],
        (1, 40): [(4, 2), (5, 2), (6, 1), *((end, 1) for end in range(14, 19))],
        (2, 60): [(end, 1) for end in range(41, 46)],
    }
    expected_windows = []
    for minutes, newly_closed in closed_windows_by_batch.items():
        await_all(*consumer.start_all(send(*map(at_minute, minutes), "[]")))
        expected_windows += newly_closed
        assert counts_by_window_end(consumer) == expected_windows
    assert consumer.raw.read().count() == 6
    assert_rows(consumer.quarantine.read().select("message_value"), [("[]",)] * 3)
    assert_rows(consumer.read("monitor").select("message_id"), [(n,) for n in range(9)])


def test_invalid_messages_are_quarantined_with_reason(consumer, send):
    reasons = {
        "{": "malformed",
        at_minute(0, city=7): "no_city",
        at_minute(0, utc_timestamp="2025-02-30 10:00:00"): "no_utc_time",
        at_minute(0, local_timestamp=None): "no_local_time",
    }
    await_all(consumer.store_raw(send(*reasons, at_minute(0))))
    assert_rows(
        consumer.quarantine.read().select("message_value", "reason"), reasons.items()
    )
    assert consumer.raw.read().count() == 1


def test_partially_failed_batch_raises_and_completes_on_replay(
    consumer, send, monkeypatch
):
    def raise_write_error(*_):
        raise OSError("made-up write failure")

    stream = send(
        at_minute(0, temp=1.0), at_minute(0, temp=2.0), at_minute(1, temp=3.0), "{"
    )
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patched.setattr(consuming, "catch_up_days", raise_write_error)
        await_all(consumer.store_raw(stream, roll_up=True))
    await_all(consumer.store_raw(stream, roll_up=True))
    assert_rows(consumer.raw.read().select("temp"), [(1.0,), (3.0,)])
    assert_rows(consumer.daily.read().select("max_temp", "observations"), [(3.0, 2)])
    assert consumer.quarantine.read().count() == 1


def test_current_conditions_ignore_stale_updates(consumer, send):
    await_all(consumer.keep_current(send(at_minute(5), at_minute(5, temp=None))))
    await_all(consumer.keep_current(send(at_minute(4), at_minute(0, city="Bex"))))
    current_df = consumer.current.read().select("city", "message_id", "temp")
    assert_rows(current_df, [("Alba", 1, None), ("Bex", 3, 20.0)])
    assert_rows(consumer.current.changes(0, 1)[1].select("city"), [("Bex",)])


@pytest.mark.usefixtures("cluster_like")
def test_alerts_resume_without_duplicates(consumer, frame, send):
    readings = [
        make_reading(n, "Alba", NOON, temp) for n, temp in enumerate((19.0, 20.0, 21.0))
    ]
    history_df = frame(readings, SCHEMAS["weather_readings"])
    for temps in ((22.0, 23.0), (17.5, None)):
        await_all(
            consumer.raise_alerts(
                send(*(at_minute(0, temp=t) for t in temps)), history_df
            )
        )
    assert_rows(
        consumer.read("alerts").select("message_id", "temp_zscore"),
        [(1, 3.0), (2, -2.5)],
    )


def test_echo_prints_untruncated_values(consumer, send, capsys):
    await_all(consumer.echo(send(at_minute(0, city="Long" * 30))))
    assert "Long" * 30 in capsys.readouterr().out


def test_live_consumer_processes_new_messages(spark, send, tmp_path, monkeypatch):
    for interval in ("ROW_INTERVAL", "WINDOW_INTERVAL"):
        monkeypatch.setattr(consuming, interval, "200 milliseconds")
    live_consumer = WeatherConsumer(spark, f"{tmp_path}/live", live=True)
    queries = live_consumer.start_all(send(at_minute(0)))
    try:
        queries[0].processAllAvailable()
        send(at_minute(20))
        deadline = time.monotonic() + 120
        while (
            live_consumer.raw.read().count(),
            live_consumer.read("windows").count(),
        ) != (2, 5):
            assert time.monotonic() < deadline and all(
                query.isActive for query in queries
            )
            time.sleep(0.5)
    finally:
        for query in queries:
            query.stop()


def test_producer_and_consumer_resume_together(
    spark, frame, channel, consumer, tmp_path
):
    batches = [
        [make_response(1, body(1.0)), make_response(2, body(coord=None))],
        [make_response(3, body(2.0)), make_response(4, body(3.0, at=NOON + MINUTE))],
    ]
    for rows in batches:
        responses_df = frame(rows, SCHEMAS["weather_responses"])
        responses_df.write.mode("append").parquet(f"{tmp_path}/answers")
        stream = spark.readStream.schema(responses_df.schema).parquet(
            f"{tmp_path}/answers"
        )
        jobs.run_producer_and_consumer(stream, channel, consumer)
    assert_rows(channel.read(spark).select("message_id"), [(1,), (3,), (4,)])
    assert_rows(consumer.raw.read().select("temp"), [(1.0,), (3.0,)])
    rejected_df = spark.read.parquet(f"{consumer.root}/rejected_responses")
    assert_rows(rejected_df.select("request_id", "field"), [(2, "coord.lat")])


def test_message_is_keyed_by_city_and_has_expected_fields(
    spark, frame, channel, tmp_path
):
    responses_df = frame(
        [make_response(1, body(), city="Zoë")], SCHEMAS["weather_responses"]
    )
    producer.publish_responses(responses_df, channel, f"{tmp_path}/producer")
    ((key, value),) = as_tuples(channels.to_kafka_records(channel.read(spark)))
    assert key == json.loads(value)["city"] == "Zoë"
    assert tuple(json.loads(value)) == ALL_FIELDS


def test_kafka_message_ids_are_unique_across_partitions(frame):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    rows = [
        ("Zoë".encode(), b"{}", partition, offset, NOON)
        for offset in (0, 1)
        for partition in (0, 1)
    ]
    messages_df = channels.from_kafka_records(frame(rows, schema))
    assert messages_df.dtypes == frame([], SCHEMAS["weather_messages"]).dtypes
    ids = [row[0] for row in as_tuples(messages_df.filter(col("message_key") == "Zoë"))]
    assert ids == sorted(set(ids)) and len(ids) == 4


def test_resolve_channel_parses_connector_options_from_uri(spark):
    assert resolve_channel("s3a://bucket/messages") == FolderChannel(
        "s3a://bucket/messages"
    )
    topic = resolve_channel(
        "kafka://one.test:9092,two.test:9092/weather?startingOffsets=latest"
    )
    assert (
        topic.sink_options()["kafka.bootstrap.servers"] == "one.test:9092,two.test:9092"
    )
    source_options = topic.source_options(spark)
    assert (source_options["subscribe"], source_options["startingOffsets"]) == (
        "weather",
        "latest",
    )


def test_totals_are_published_after_each_batch(spark, small_dir, tmp_path):
    totals.stream_live_totals(spark, small_dir, str(tmp_path))
    totals_df = spark.read.parquet(f"{tmp_path}/totals").orderBy("load_version")
    counts = [row.row_count for row in totals_df.collect()]
    assert len(counts) == 3 and counts == sorted(set(counts))
