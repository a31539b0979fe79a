"""Poll the weather API for every listed city in repeated rounds.

Each round saves its numbered requests and then processes them in chunks. Each chunk is stored,
and optionally published, before the next begins. An interrupted poll therefore resumes mid-round
and repeats at most the chunk that was in progress.
"""

import logging
import math
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from tallyvane.functions.times import utc_date
from tallyvane.operators.keyed import all_not_null
from tallyvane.operators.ordering import assign_ids
from tallyvane.plans.weather.etl import run_etl
from tallyvane.plans.weather.places import export_city_list
from tallyvane.plans.weather.store import WeatherStore
from tallyvane.sources import folders
from tallyvane.sources.tables import SCHEMAS
from tallyvane.sources.versioned import AppendTable
from tallyvane.sources.web import Fetcher, fetch_responses
from tallyvane.streaming.channels import Channel
from tallyvane.streaming.producer import publish_responses

log = logging.getLogger(__name__)

# The default chunk size is the number of requests the rate limit allows in this many seconds.
_CHUNK_SECONDS = 30

_REQUEST_METADATA_COLUMNS = (
    "request_id",
    "poll_round",
    "round_started_at",
    "place_id",
    "city",
)


def response_table(spark: SparkSession, poll_dir: str) -> AppendTable:
    """Return the table of responses and errors in ``poll_dir``, with one version per chunk."""
    schema = f"""{SCHEMAS["weather_responses"]},
        error string, place_id bigint, poll_round int, round_started_at timestamp"""
    return AppendTable(
        spark, f"{poll_dir}/responses", schema, utc_date(col("round_started_at"))
    )


def in_metric_units(cities: DataFrame, poll_round: int) -> DataFrame:
    """Request metric units (degrees Celsius) in every round."""
    return cities.withColumn("units", lit("metric"))


@dataclass(frozen=True)
class Poller:
    """Rate-limited poller for the weather API.

    ``fetch`` receives each city's ``lat`` and ``lon`` plus the columns that ``parameters`` adds
    for the round, which must include ``units``. See :func:`fetch_responses` for rate limiting.
    """

    fetch: Fetcher
    calls_per_second: float = 1.0
    round_pause_seconds: float = 300.0
    workers: int = 8
    retries: int = 0
    chunk_calls: int | None = None
    parameters: Callable[[DataFrame, int], DataFrame] = in_metric_units

    def poll(
        self,
        cities: DataFrame,
        poll_dir: str,
        last_round: int | None = None,
        store_dir: str | None = None,
        channel: Channel | None = None,
    ) -> AppendTable:
        """Poll the city list until ``last_round`` completes, or for one more round by default.

        Every entry gets a row in the returned table, including duplicates. Entries without
        coordinates are recorded but not requested. Valid responses are published to ``channel``
        after each chunk and loaded into the weather tables at ``store_dir`` after each round.
        """
        spark = cities.sparkSession
        output_table = response_table(spark, poll_dir)
        marker_dir = f"{poll_dir}/_finished_rounds"

        def publish(new_responses: DataFrame) -> None:
            publish_responses(
                new_responses,
                channel,
                poll_dir,
                f"poll-{output_table.latest_version()}",
            )

        def load(new_responses: DataFrame) -> None:
            # Use the round's start time so responses are ordered by request ID, not worker timing.
            run_etl(
                new_responses.withColumn("requested_at", col("round_started_at")),
                store_dir,
            )

        def publish_pending() -> None:
            if channel:
                output_table.hand_over("channel", publish)

        first_round = max(map(int, folders.names_in(spark, marker_dir)), default=0) + 1
        for poll_round in range(
            first_round, (first_round if last_round is None else last_round) + 1
        ):
            time.sleep(self.round_pause_seconds if poll_round > first_round else 0)
            publish_pending()
            requests = self._list_calls(
                cities, poll_round, output_table, f"{poll_dir}/calls/{poll_round}"
            )
            self._make_calls(requests, output_table, publish_pending)
            if store_dir:
                output_table.hand_over("store", load)
            folders.make_marker(spark, f"{marker_dir}/{poll_round}")
        return output_table

    def _list_calls(
        self, cities: DataFrame, poll_round: int, output_table: AppendTable, path: str
    ) -> DataFrame:
        def write_requests(staging_path: str) -> None:
            places = cities.select(col("id").alias("place_id"), "city", "lat", "lon")
            requests = self.parameters(places, poll_round)
            order_cols = [
                "place_id",
                *requests.drop(*places.columns).columns,
                "city",
                "lat",
                "lon",
            ]
            requests_with_ids = assign_ids(
                requests, order_cols, "request_id", output_table.next_id("request_id")
            )
            round_metadata = {
                "poll_round": lit(poll_round),
                "round_started_at": current_timestamp(),
            }
            requests_with_ids.withColumns(round_metadata).write.parquet(staging_path)

        folders.write_once(cities.sparkSession, path, write_requests)
        return cities.sparkSession.read.parquet(path)

    def _make_calls(
        self,
        requests: DataFrame,
        output_table: AppendTable,
        after_chunk: Callable[[], None],
    ) -> None:
        chunk_size = self.chunk_calls or math.ceil(
            self.calls_per_second * _CHUNK_SECONDS
        )
        last_id = requests.agg(F.max("request_id")).first()[0] or 0
        version = output_table.next_version()
        next_chunk_at = time.monotonic()
        for first_id in range(
            output_table.next_id("request_id"), last_id + 1, chunk_size
        ):
            time.sleep(max(next_chunk_at - time.monotonic(), 0))
            next_chunk_at = time.monotonic() + chunk_size / self.calls_per_second
            chunk = requests.filter(
                col("request_id").between(first_id, first_id + chunk_size - 1)
            )
            output_table.append(self._call(chunk), version)
            version += 1
            log.info(
                "Stored the calls up to %d of %d",
                min(first_id + chunk_size - 1, last_id),
                last_id,
            )
            after_chunk()

    def _call(self, requests: DataFrame) -> DataFrame:
        has_coordinates = all_not_null(["lat", "lon"])
        param_cols = requests.drop(*_REQUEST_METADATA_COLUMNS).columns
        limits = self.calls_per_second, self.workers, self.retries
        responses = fetch_responses(
            requests.filter(has_coordinates), param_cols, self.fetch, *limits
        )
        skipped_df = requests.filter(~has_coordinates).withColumns(
            {"requested_at": current_timestamp(), "error": lit("NoCoordinates")}
        )
        return responses.unionByName(skipped_df, allowMissingColumns=True)


def poll_country(
    spark: SparkSession,
    gazetteer_path: str,
    poller: Poller,
    output_dir: str,
    last_round: int | None = None,
    country: str = "IN",
) -> WeatherStore:
    """Run the full batch pipeline: export the city list, poll it and update the weather tables."""
    cities = export_city_list(spark, gazetteer_path, f"{output_dir}/city_list", country)
    store = WeatherStore(spark, f"{output_dir}/store")
    store.create_tables()
    poller.poll(cities, f"{output_dir}/polls", last_round, store_dir=store.root)
    return store
