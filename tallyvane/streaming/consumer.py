"""Consumers of the observation stream.

Each sink is a query with its own checkpoint, so it can stop and resume independently. File sinks
are exactly-once through Spark's commit log. Writes to keyed tables are idempotent, so a replayed
batch has no effect.

A sink consumes either raw messages or :meth:`WeatherConsumer.decoded`, which lets several sinks
share a single read and parse of the channel.
"""

import math
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    floor,
    least,
    lit,
    percentile_approx,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyvane.functions.times import utc_date
from tallyvane.operators.keyed import first_per_key, latest_per_key
from tallyvane.operators.outliers import baselines, filter_by_zscore
from tallyvane.operators.periods import split_by_period
from tallyvane.operators.reshaping import conform_to_schema
from tallyvane.operators.skew import lookup_join
from tallyvane.plans.weather.analytics import observation_statistics
from tallyvane.plans.weather.store import catch_up_days, daily_table
from tallyvane.scratch import cached, materialize
from tallyvane.session import session_settings, run_concurrently
from tallyvane.sources import folders
from tallyvane.sources.parquet_files import append_batch_idempotently
from tallyvane.sources.tables import SCHEMAS
from tallyvane.sources.versioned import AppendTable, KeyedTable
from tallyvane.streaming.messages import (
    ARRIVAL_ORDER,
    MESSAGE_TYPES,
    decode_messages,
    validate_messages,
    get_valid_messages,
)
from tallyvane.streaming.running import await_all, start

STREAM_KEY = ("city", "utc_timestamp")

# Sliding window duration, slide interval and allowed lateness.
WINDOW_LENGTH = "5 minutes"
WINDOW_SLIDE = "1 minute"
WATERMARK_DELAY = "10 minutes"

# Trigger intervals for writing rows and finalized windows in live mode.
ROW_INTERVAL = "30 seconds"
WINDOW_INTERVAL = "1 minute"

# A backlog is written in slices of about this many messages, each cached while it is processed.
SLICE_MESSAGES = 20_000_000

# Window state grows with the number of cities and the backlog, so keep it on disk, not on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STORED_FIELDS = [
    name for name in MESSAGE_TYPES if name not in ("dt", "timezone_offset")
]
_RAW_SCHEMA = """
    city string, utc_timestamp timestamp, lat double, lon double, temp double, humidity int,
    weather_desc string, country string, local_timestamp timestamp_ntz, processed_at timestamp"""
_CURRENT_SCHEMA = """
    city string, message_id bigint, utc_timestamp timestamp, country string, temp double,
    humidity int, weather_desc string, arrived_at timestamp"""
_FILE_OUTPUT_SCHEMAS = {
    "windows": """
        window_start timestamp, window_end timestamp, city string, country string, avg_temp double,
        avg_humidity double, max_temp double, min_temp double, record_count bigint,
        last_updated timestamp, processed_at timestamp""",
    "monitor": f"""
        {SCHEMAS["weather_messages"]}, city string, country string, lat double, lon double,
        temp double, humidity int, weather_desc string, utc_timestamp timestamp,
        local_timestamp timestamp_ntz, dt bigint, timezone_offset int, is_object boolean,
        is_valid boolean, reason string""",
    "alerts": """
        message_id bigint, city string, utc_timestamp timestamp, temp double, mean_temp double,
        std_temp double, temp_zscore double""",
}


def sliding_city_stats(messages: DataFrame) -> DataFrame:
    """Compute statistics per sliding window, city and country.

    On a stream, a late message still counts towards any of its windows that remain open. Messages
    are partially aggregated before the shuffle, and state holds one row per open window and city.
    """
    # Spark's watermark starts at the Unix epoch and would drop older events even in the first
    # batch. Shift pre-epoch events to 1970 for windowing, then shift their windows back.
    pre_epoch_offset = least(floor(unix_seconds("utc_timestamp") / 60) * 60, lit(0))

    def add_seconds(column: str, seconds: Column) -> Column:
        return timestamp_seconds(unix_seconds(column) + seconds)

    return (
        get_valid_messages(messages, ["country", "temp", "humidity"])
        .withColumn("shift", pre_epoch_offset)
        .withColumn("event_time", add_seconds("utc_timestamp", -col("shift")))
        .withWatermark("event_time", WATERMARK_DELAY)
        .groupBy(
            window("event_time", WINDOW_LENGTH, WINDOW_SLIDE),
            "shift",
            "city",
            "country",
        )
        .agg(*observation_statistics())
        .withColumn("window_start", add_seconds("window.start", col("shift")))
        .withColumn("window_end", add_seconds("window.end", col("shift")))
        .drop("window", "shift")
    )


def split_by_arrival_time(messages: DataFrame, size: int) -> list[DataFrame]:
    """Split a batch by arrival time into slices of about ``size`` messages, earliest first."""
    num_slices = math.ceil(messages.count() / size)
    if num_slices <= 1:
        return [messages]
    quantiles = [i / num_slices for i in range(1, num_slices)]
    bounds = messages.agg(
        percentile_approx(unix_micros("arrived_at"), quantiles)
    ).first()[0]
    epoch = datetime.fromtimestamp(0, UTC)
    start_times = [
        epoch + timedelta(microseconds=bound) for bound in sorted(set(bounds or []))
    ]
    return split_by_period(messages, "arrived_at", start_times)


class WeatherConsumer:
    """Writes the observation stream to sinks under one root directory.

    A ``live`` consumer runs until stopped; otherwise it processes the available data and exits.
    """

    def __init__(self, spark: SparkSession, root: str, live: bool = False) -> None:
        self.spark = spark
        self.root = root
        self.live = live
        self.raw = AppendTable(
            spark, f"{root}/raw", _RAW_SCHEMA, utc_date(col("utc_timestamp"))
        )
        self.quarantine = AppendTable(
            spark,
            f"{root}/quarantine",
            f"{SCHEMAS['weather_messages']}, reason string",
            utc_date(col("arrived_at")),
        )
        self.daily = daily_table(spark, f"{root}/daily")
        self.current = KeyedTable(
            spark, f"{root}/current", _CURRENT_SCHEMA, keys=["city"]
        )

    def start_all(
        self, messages: DataFrame, roll_up: bool = False
    ) -> list[StreamingQuery]:
        """Start the standard queries: the monitor, then the raw and window sinks that it feeds."""
        monitor = self.monitor(messages)
        if not self.live:
            await_all(monitor)
        decoded = self.decoded()
        return [monitor, self.store_raw(decoded, roll_up), self.store_windows(decoded)]

    def monitor(self, messages: DataFrame) -> StreamingQuery:
        """Append every message, with its raw and decoded columns, to ``monitor``."""
        return self._append_to_files(
            validate_messages(messages), "monitor", ROW_INTERVAL
        )

    def decoded(self) -> DataFrame:
        """Read the committed output of :meth:`monitor` as a stream for downstream sinks."""
        reader = self.spark.readStream.schema(_FILE_OUTPUT_SCHEMAS["monitor"])
        return reader.parquet(f"{self.root}/monitor")

    def store_raw(self, messages: DataFrame, roll_up: bool = False) -> StreamingQuery:
        """Write to ``raw`` and ``quarantine``; with ``roll_up``, also update ``daily``.

        Messages are deduplicated against the stored table instead of streaming state, so they may
        arrive arbitrarily late and no state accumulates.
        """

        def process_batch(batch: DataFrame, _: int) -> None:
            for batch_slice in split_by_arrival_time(batch, SLICE_MESSAGES):
                self.store_batch(batch_slice)
            if roll_up:
                catch_up_days(self.daily, self.raw)

        self.raw.create_if_absent()
        self.quarantine.create_if_absent()
        return self._start(
            messages.writeStream.foreachBatch(process_batch), "raw", ROW_INTERVAL
        )

    def store_batch(self, messages: DataFrame) -> None:
        """Append the first message per new city and timestamp, and quarantine invalid messages."""
        is_valid = col("reason").isNull()
        with cached(validate_messages(messages)) as validated:
            observations = validated.filter(is_valid).select(
                *_STORED_FIELDS, *ARRIVAL_ORDER
            )
            deduped = first_per_key(observations, STREAM_KEY, ARRIVAL_ORDER)
            timestamped = deduped.withColumn("processed_at", current_timestamp())
            run_concurrently(
                self.spark,
                lambda: self.quarantine.append_unseen(
                    validated.filter(~is_valid), ["message_id"]
                ),
                lambda: self.raw.append_unseen(timestamped, STREAM_KEY),
            )

    def store_windows(self, messages: DataFrame) -> StreamingQuery:
        """Append each window to ``windows`` once, when the watermark passes its end."""
        stats = sliding_city_stats(messages).withColumn(
            "processed_at", current_timestamp()
        )
        with session_settings(self.spark, _STATE_STORE_SETTINGS):
            return self._append_to_files(stats, "windows", WINDOW_INTERVAL)

    def echo(self, messages: DataFrame, rows: int = 20) -> StreamingQuery:
        """Print the first ``rows`` decoded messages of each batch, untruncated, for inspection.

        Avoids Spark's console sink, which would collect each entire batch on the driver.
        """
        writer = decode_messages(messages).select(*MESSAGE_TYPES).writeStream
        console_writer = writer.foreachBatch(
            lambda batch, _: batch.show(rows, truncate=False)
        )
        return self._start(console_writer, "echo", ROW_INTERVAL)

    def raise_alerts(
        self, messages: DataFrame, history: DataFrame, threshold: float = 2.0
    ) -> StreamingQuery:
        """Append temperature outliers, by z-score against each city's ``history``, to ``alerts``.

        The baselines are computed once. If they are too large to broadcast, the skewed city keys
        in each batch are salted.
        """
        city_baselines = materialize(baselines(history, ["city"], "temp"), "baselines")

        def write_alerts(batch: DataFrame, batch_id: int) -> None:
            alerts = filter_by_zscore(
                lookup_join(batch, city_baselines, ["city"]), "temp", threshold
            )
            append_batch_idempotently(
                conform_to_schema(alerts, _FILE_OUTPUT_SCHEMAS["alerts"]),
                path,
                str(batch_id),
            )

        path = f"{self.root}/alerts"
        folders.make_folder(self.spark, path)
        writer = get_valid_messages(messages, ["temp"]).writeStream.foreachBatch(
            write_alerts
        )
        return self._start(writer, "alerts", ROW_INTERVAL)

    def keep_current(self, messages: DataFrame) -> StreamingQuery:
        """Upsert each city's latest observation into ``current``; late data never rolls it back."""

        def upsert_batch(batch: DataFrame, _: int) -> None:
            version = self.current.next_version()
            existing = self.current.read()
            candidates = existing.withColumn("is_stored", lit(True)).unionByName(
                batch.withColumn("is_stored", lit(False))
            )
            order_columns = ["utc_timestamp", *ARRIVAL_ORDER, "is_stored"]
            latest = latest_per_key(candidates, ["city"], order_columns)
            self.current.upsert(latest.filter(~col("is_stored")), version)

        observations = get_valid_messages(
            messages, ["country", "temp", "humidity", "weather_desc"]
        )
        return self._start(
            observations.writeStream.foreachBatch(upsert_batch), "current", ROW_INTERVAL
        )

    def read(self, output: str) -> DataFrame:
        """Read the rows committed to ``windows``, ``monitor`` or ``alerts``."""
        return self.spark.read.schema(_FILE_OUTPUT_SCHEMAS[output]).parquet(
            f"{self.root}/{output}"
        )

    def _append_to_files(
        self, rows: DataFrame, output: str, interval: str
    ) -> StreamingQuery:
        path = f"{self.root}/{output}"
        folders.make_folder(self.spark, path)
        writer = conform_to_schema(rows, _FILE_OUTPUT_SCHEMAS[output]).writeStream
        return self._start(
            writer.format("parquet").option("path", path), output, interval
        )

    def _start(
        self, writer: DataStreamWriter, output: str, interval: str
    ) -> StreamingQuery:
        return start(
            writer, f"{self.root}/checkpoints/{output}", interval if self.live else None
        )
