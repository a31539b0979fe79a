"""Batch ETL job that loads API responses into the observation, daily and city tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc, lit, when

from tallyvane.operators.periods import split_by_period
from tallyvane.plans.weather.responses import (
    is_valid_response,
    get_valid_observations,
    validate_and_materialize,
)
from tallyvane.plans.weather.store import OBSERVATION_KEY, WeatherStore
from tallyvane.scratch import scratch_path
from tallyvane.sources import folders
from tallyvane.sources.generated import single_row_df
from tallyvane.sources.tables import read_table

RUN_STARTS = (datetime(2025, 4, 16, tzinfo=UTC), datetime(2025, 4, 17, tzinfo=UTC))
RUN_TIMESTAMP = datetime(2025, 9, 1, tzinfo=UTC)


def run_etl(responses: DataFrame, store_dir: str) -> WeatherStore:
    """Ingest a batch of responses and update the rollups. Intended to be called by a scheduler.

    The run is idempotent and safe to retry: responses that are already stored have no effect.
    """
    store = WeatherStore(responses.sparkSession, store_dir)
    store.create_tables()
    store.ingest(validate_and_materialize(responses))
    store.roll_up_days()
    store.roll_up_cities()
    return store


def run_and_publish(
    responses: DataFrame, store_dir: str, publish_dir: str, clock: datetime
) -> DataFrame:
    """Run the ETL job, publish its outputs and return a single-row summary.

    ``publish_dir`` must be unique per run. It receives this run's ``observations``, the sorted
    ``daily`` and ``cities`` tables, the ``summary`` and, even if the run fails, the status of its
    ``stages``. The summary's row counts come from the published files. Until the summary is
    written, calling this again resumes the run as a new ``attempt``.
    """
    spark = responses.sparkSession
    if folders.exists(spark, f"{publish_dir}/summary"):
        raise FileExistsError(f"A finished run has published to {publish_dir}.")

    def publish(df: DataFrame, name: str) -> DataFrame:
        folders.write_once(spark, f"{publish_dir}/{name}", df.write.parquet)
        return spark.read.schema(df.schema).parquet(f"{publish_dir}/{name}")

    store = WeatherStore(spark, store_dir)
    attempt, first_version = _begin_attempt(store, publish_dir)
    statuses: dict[str, str] = {}
    try:
        with _stage("create_tables", statuses):
            store.create_tables()
        with _stage("ingest", statuses):
            validated_df = validate_and_materialize(responses)
            inserted_df = store.ingest(validated_df)
            if attempt > 1:
                recent_df = store.observations.read(after=first_version - 1)
                current_run_df = recent_df.join(
                    get_valid_observations(validated_df),
                    list(OBSERVATION_KEY),
                    "left_semi",
                )
                inserted_df = current_run_df.select(recent_df.columns)
            observations = publish(inserted_df, "observations")
        with _stage("daily_rollup", statuses):
            store.roll_up_days()
            sorted_daily_df = store.daily_rows().orderBy("city", desc("date"))
            daily_df = publish(sorted_daily_df, "daily")
        with _stage("city_rollup", statuses):
            store.roll_up_cities(stamp=clock)
            cities = publish(store.city_rows().orderBy("city"), "cities")
    finally:
        status_dfs = [
            single_row_df(
                spark,
                {
                    "executed_at": clock,
                    "attempt": attempt,
                    "stage": name,
                    "status": status,
                },
            )
            for name, status in statuses.items()
        ]
        reduce(DataFrame.union, status_dfs).write.parquet(
            f"{publish_dir}/stages", mode="append"
        )

    summary = _summarise_run(
        validated_df,
        clock,
        stored_observations=observations,
        daily_records=daily_df,
        city_records=cities,
    )
    return publish(summary, "summary")


def weather_etl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the job on all responses and return the stored city table."""
    responses = read_table(spark, data_dir, "weather_responses")
    store = run_etl(responses, output_dir or scratch_path(spark, "weather"))
    return store.city_rows().drop("last_updated")


def weather_etl_scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_starts: Sequence[datetime] = RUN_STARTS,
) -> DataFrame:
    """Backfill a store: import the archive, then run once per period; return the daily table."""
    store = WeatherStore(spark, output_dir or scratch_path(spark, "weather"))
    if store.observations.latest_version() is None:
        store.import_history(read_table(spark, data_dir, "weather_readings"))
    responses = read_table(spark, data_dir, "weather_responses")
    for batch in split_by_period(responses, "requested_at", run_starts):
        run_etl(batch, store.root)
    return store.daily_rows()


def weather_etl_run_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: datetime = RUN_TIMESTAMP,
) -> DataFrame:
    """Run the job, publish its datasets and summarise its requests, row counts and status."""
    output_dir = output_dir or scratch_path(spark, "weather")
    responses = read_table(spark, data_dir, "weather_responses")
    return run_and_publish(
        responses, output_dir, f"{output_dir}/runs/{clock:%Y%m%dT%H%M%S}", clock
    )


def weather_insert_new_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the observations missing from the raw archive and return them with their IDs."""
    store = WeatherStore(spark, output_dir or scratch_path(spark, "weather"))
    if store.observations.latest_version() is None:
        store.observations.create(read_table(spark, data_dir, "weather_readings"))
    return store.ingest(
        validate_and_materialize(read_table(spark, data_dir, "weather_responses"))
    )


def _begin_attempt(store: WeatherStore, publish_dir: str) -> tuple[int, int]:
    """Record an attempt; return its number and the run's earliest possible observations version."""
    spark = store.observations.spark
    attempts_dir = f"{publish_dir}/_attempts"
    prior_versions = [
        int(name.partition("-")[2]) for name in folders.names_in(spark, attempts_dir)
    ]
    version = store.observations.next_version()
    folders.make_marker(spark, f"{attempts_dir}/{len(prior_versions) + 1}-{version}")
    return len(prior_versions) + 1, min([*prior_versions, version])


def _summarise_run(
    validated_df: DataFrame, clock: datetime, **published_dfs: DataFrame
) -> DataFrame:
    fetch_counts = validated_df.agg(
        count_if(is_valid_response()).alias("successful_fetches"),
        count("reason").alias("failed_fetches"),
    )
    status = when(col("failed_fetches") == 0, "SUCCESS").otherwise("PARTIAL_SUCCESS")
    row_counts = [
        df.agg(count("*")).scalar().alias(name) for name, df in published_dfs.items()
    ]
    return fetch_counts.select(
        lit(clock).alias("executed_at"), "*", *row_counts, status.alias("status")
    )


@contextmanager
def _stage(name: str, statuses: dict[str, str]) -> Iterator[None]:
    statuses[name] = "FAILED"
    yield
    statuses[name] = "SUCCESS"
