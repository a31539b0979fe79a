"""Persisted weather tables and the stages that update them incrementally.

The daily table records the observation version it was built from, and the city table records the
daily table's version. Each stage processes only newer source versions, so a job can be interrupted
at any point and the next run resumes without data loss or duplicates.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyvane.functions.times import utc_date
from tallyvane.operators.keyed import first_per_key, upsert
from tallyvane.operators.ordering import assign_ids
from tallyvane.operators.skew import materialize_unless_small
from tallyvane.plans.weather import rollups
from tallyvane.plans.weather.responses import (
    ARRIVAL_ORDER,
    get_valid_observations,
    get_rejected_responses,
)
from tallyvane.session import run_concurrently
from tallyvane.sources.tables import SCHEMAS
from tallyvane.sources.versioned import AppendTable, KeyedTable

log = logging.getLogger(__name__)

OBSERVATION_KEY = ("city", "utc_timestamp", "local_timestamp")

_QUARANTINE_SCHEMA = """
    request_id bigint, requested_at timestamp, city string, reason string, field string,
    body string"""
_CITY_SCHEMA = (
    f"{rollups.CITY_SCHEMA}, last_updated timestamp, totals {rollups.CITY_TOTALS_TYPE}"
)


def daily_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the daily summary table at ``path``, partitioned by date."""
    return KeyedTable(
        spark, path, rollups.DAY_SUMMARY_SCHEMA, col("date"), keys=rollups.DAY_KEY
    )


def catch_up_days(daily: KeyedTable, observations: AppendTable) -> None:
    """Upsert the daily summaries affected by loads not yet applied to ``daily``.

    Reads only the new observations and the existing summaries for their dates, and writes only the
    affected cities, so the cost does not grow with the history, even for late-arriving data.
    """
    processed_version = daily.latest_version()
    source_version = observations.latest_version()
    if processed_version == source_version:
        return
    new_observations = observations.read(as_of=source_version, after=processed_version)
    summaries = rollups.summarise_days(new_observations)
    if processed_version is not None:
        affected_dates = daily.days_of(
            new_observations.select(rollups.local_date().alias("date"))
        )
        existing_df = daily.read(affected_dates).join(
            summaries, list(rollups.DAY_KEY), "left_semi"
        )
        summaries = summaries.unionByName(existing_df.drop("avg_humidity"))
    daily.upsert(rollups.merge_day_summaries(summaries), source_version)


class WeatherStore:
    """The observation, quarantine, daily and city tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self.observations = AppendTable(
            spark,
            f"{root}/observations",
            SCHEMAS["weather_readings"],
            rollups.local_date(),
        )
        self.quarantine = AppendTable(
            spark,
            f"{root}/quarantine",
            _QUARANTINE_SCHEMA,
            utc_date(col("requested_at")),
        )
        self.daily = daily_table(spark, f"{root}/daily")
        self.cities = KeyedTable(spark, f"{root}/cities", _CITY_SCHEMA, keys=["city"])

    def daily_rows(self) -> DataFrame:
        """Return the daily table without the running totals used for incremental updates."""
        return self.daily.read().select(
            *rollups.DAY_KEY, *rollups.DAY_MEASURES, "country"
        )

    def city_rows(self) -> DataFrame:
        """Return the city table without the running totals used for incremental updates."""
        return self.cities.read().drop("totals")

    def create_tables(self) -> None:
        """Create any tables that do not exist yet."""
        for table in (self.observations, self.quarantine, self.daily, self.cities):
            table.create_if_absent()

    def import_history(self, readings: DataFrame) -> None:
        """Initialize the observation table from an archive, keeping the lowest ID per key."""
        self.observations.create(
            first_per_key(readings, OBSERVATION_KEY, ["reading_id"])
        )

    def ingest(self, responses: DataFrame) -> DataFrame:
        """Quarantine rejected responses, append new observations and return the appended rows.

        ``responses`` must already have been through validation. Deduplication keeps the earliest
        arrival per key, and existing rows never change. New rows get sequential IDs in arrival
        order, starting after the maximum existing ID.
        """
        previous_version = self.observations.latest_version()
        run_concurrently(
            responses.sparkSession,
            lambda: self.quarantine.append_unseen(
                get_rejected_responses(responses), ["request_id"]
            ),
            lambda: self._append_observations(get_valid_observations(responses)),
        )
        log.info(
            "Ingested responses; unusable ones are listed in %s", self.quarantine.path
        )
        return self.observations.read(after=previous_version)

    def roll_up_days(self) -> None:
        """Incrementally update the daily table from the observations."""
        catch_up_days(self.daily, self.observations)

    def roll_up_cities(self, stamp: datetime | None = None) -> None:
        """Incrementally update the city table, writing only cities whose daily summaries changed.

        For an existing city, only the three averages and their running totals are updated. If
        ``stamp`` is given, the whole row is replaced and ``last_updated`` is set to that timestamp.
        """
        processed_version = self.cities.latest_version()
        source_version = self.daily.latest_version()
        if processed_version == source_version:
            return
        retracted_df, added_df = self.daily.changes(processed_version, source_version)
        existing_df = self.cities.read().join(added_df, "city", "left_semi")
        rollup_df = rollups.update_city_rollup(existing_df, retracted_df, added_df)
        updates_df = rollup_df.withColumn("last_updated", lit(stamp).cast("timestamp"))
        update_cols = [*rollups.CITY_MEASURES, "totals"] if stamp is None else None
        self.cities.upsert(
            upsert(existing_df, updates_df, ["city"], update_cols), source_version
        )

    def _append_observations(self, valid_df: DataFrame) -> None:
        version = self.observations.next_version()
        deduped_df = first_per_key(valid_df, OBSERVATION_KEY, ARRIVAL_ORDER)
        new_df = materialize_unless_small(
            self.observations.unseen(deduped_df, OBSERVATION_KEY), "unseen"
        )
        first_id = self.observations.next_id("reading_id")
        self.observations.append(
            assign_ids(new_df, ARRIVAL_ORDER, "reading_id", first_id), version
        )
