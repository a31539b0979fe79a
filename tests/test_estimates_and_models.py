"""Test jobs with no SQL equivalent against brute force, error bounds and holdout accuracy."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyvane.plans.passengers import survival
from tallyvane.plans.people.identity import people_duplicate_groups
from tallyvane.plans.rentals import films
from tallyvane.plans.rentals.sql import CUSTOMERS_PER_CATEGORY_AND_MONTH
from tallyvane.plans.text import corpus
from tallyvane.plans.text.sql import WORD_COUNTS
from tallyvane.plans.upkeep.compression import codec_storage_report
from tallyvane.plans.upkeep.integrity import table_profile
from tallyvane.plans.weather import models, reports
from tallyvane.plans.weather.rollups import local_date
from tallyvane.plans.weather.sql import ARCHIVE_CITIES, DAILY_TRENDS
from tallyvane.sources.tables import read_table
from tests import brute_force
from tests.comparing import as_tuples, assert_rows, run_sql
from tests.datasets import NOON, make_reading


def query(data_dir: str, sql: str) -> list[tuple]:
    return as_tuples(run_sql(data_dir, sql))


def test_iterative_outlier_removal_matches_brute_force(spark, any_dir):
    temperatures = query(any_dir, "SELECT city, temp FROM weather_readings")
    baselines_df = reports.iterative_temperature_outlier_removal(spark, any_dir)
    assert_rows(baselines_df, brute_force.peel(temperatures))


def test_duplicate_groups_match_brute_force(spark, any_dir):
    people = query(any_dir, "SELECT person_id, email, phone FROM people")
    records = [
        (person_id, email and email.lower(), phone)
        for person_id, email, phone in people
    ]
    assert_rows(
        people_duplicate_groups(spark, any_dir), brute_force.find_linked_groups(records)
    )


def test_table_profile_matches_brute_force(spark, any_dir):
    columns = run_sql(any_dir, "FROM weather_readings").to_pydict()
    expected = [
        (name, *brute_force.compute_summary_stats(values))
        for name, values in columns.items()
    ]
    assert_rows(table_profile(spark, any_dir).drop("data_type"), expected)


def test_every_codec_preserves_row_count_and_time_range(spark, any_dir):
    stats_sql = (
        "SELECT count(*), min(utc_timestamp), max(utc_timestamp) FROM weather_readings"
    )
    report_df = codec_storage_report(spark, any_dir).select(
        "total_rows", "min_ts", "max_ts"
    )
    assert_rows(report_df, query(any_dir, stats_sql) * 4)


def test_approx_quartile_rank_error_is_within_one_percent(spark, any_dir):
    temps_by_city = brute_force.group_values_by_key(
        query(any_dir, "SELECT city, temp FROM weather_readings")
    )
    estimates = as_tuples(reports.approx_city_temperature_quartiles(spark, any_dir))
    assert sorted(row[0] for row in estimates) == sorted(temps_by_city)
    for city, count, min_temp, *quartiles, max_temp in estimates:
        values = np.array(temps_by_city[city])
        assert (count, min_temp, max_temp) == (len(values), values.min(), values.max())
        for q, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert estimate in values
            assert (values < estimate).sum() <= (q + 0.01) * count + 1
            assert (values <= estimate).sum() >= (q - 0.01) * count - 1


def test_approx_customer_counts_are_within_five_percent(spark, any_dir):
    exact = sorted(query(any_dir, CUSTOMERS_PER_CATEGORY_AND_MONTH))
    estimates = sorted(
        as_tuples(films.approx_customers_per_category_month(spark, any_dir))
    )
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in exact], rel=0.05
    )


def test_approx_frequent_words_has_full_recall_and_bounded_error(spark, any_dir):
    exact = dict(query(any_dir, WORD_COUNTS))
    total = sum(exact.values())
    estimates = dict(as_tuples(corpus.approx_frequent_words(spark, any_dir)))
    assert {word for word, count in exact.items() if count >= 0.001 * total} <= set(
        estimates
    )
    for word, estimate in estimates.items():
        assert (
            exact[word] >= 0.0009 * total
            and abs(estimate - exact[word]) <= 0.0001 * total
        )


def test_forecast_covers_every_holdout_day_with_previous_day_data(spark, any_dir):
    expected_sql = f"""
        SELECT city, date, max_temp - change, max_temp, true FROM ({DAILY_TRENDS})
        WHERE date >= '{models.FORECAST_FROM}' AND change IS NOT NULL"""
    forecast_df = models.next_day_temperature_forecast(spark, any_dir)
    is_finite = F.abs("predicted_max") < float("inf")
    assert_rows(
        forecast_df.withColumn("predicted_max", is_finite), query(any_dir, expected_sql)
    )


def test_forecast_beats_persistence_baseline(spark, sample_dir):
    daily_errors = models.forecast_error_by_day(spark, sample_dir).toPandas()
    model_rmse, baseline_rmse = (
        np.sqrt(np.average(daily_errors[name] ** 2, weights=daily_errors["forecasts"]))
        for name in ("model_rmse", "repeat_rmse")
    )
    assert daily_errors["forecasts"].sum() >= 400 and model_rmse <= 0.98 * baseline_rmse


def test_forecast_is_deterministic_and_has_no_target_leakage(spark, small_dir):
    day = models.FORECAST_FROM + timedelta(days=2)
    readings_df = read_table(spark, small_dir, "weather_readings")
    shifted_temp = col("temp") + when(local_date() >= day, 50).otherwise(0)

    def predict(df):
        forecast_df = models.forecast_highs(df, models.FORECAST_FROM).where(
            col("date") <= day
        )
        return sorted(as_tuples(forecast_df.drop("actual_max")))

    assert predict(readings_df) == predict(
        readings_df.withColumn("temp", shifted_temp).repartition(5)
    )


def test_climate_clusters_are_compact_and_converged(spark, sample_dir):
    cities = (
        models.city_climate_clusters(spark, sample_dir).toPandas().set_index("city")
    )
    labels = cities.pop("cluster").to_numpy()
    points = ((cities - cities.mean()) / cities.std()).to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_every_city_with_complete_features_is_clustered(spark, any_dir):
    expected_sql = f"""
        SELECT * EXCLUDE (country), true FROM ({ARCHIVE_CITIES})
        WHERE avg_max_temp + avg_humidity IS NOT NULL"""
    cities_df = models.city_climate_clusters(spark, any_dir)
    in_range = col("cluster").between(0, 4)
    assert_rows(cities_df.withColumn("cluster", in_range), query(any_dir, expected_sql))


@pytest.mark.parametrize("temps", [[5.0], [5.0, 5.0], [5.0, 5.0, 9.0]])
def test_small_input_yields_one_cluster_per_distinct_climate(spark, tables, temps):
    readings = [
        make_reading(n, f"City {n}", NOON, temp) for n, temp in enumerate(temps)
    ]
    cities = models.city_climate_clusters(
        spark, tables(weather_readings=readings)
    ).collect()
    assert len(cities) == len(temps) and len({row.cluster for row in cities}) == len(
        set(temps)
    )


def test_every_passenger_is_scored_once_using_only_features(spark, any_dir):
    passengers = query(
        any_dir, "SELECT DISTINCT * EXCLUDE (name) FROM passengers ORDER BY 1"
    )
    scored = as_tuples(
        survival.passenger_survival_model(spark, any_dir).orderBy("passenger_id")
    )
    assert [row[:2] for row in scored] == [row[:2] for row in passengers]
    probability_by_features = {}
    for passenger, (_, _, probability) in zip(passengers, scored):
        assert 0 <= probability <= 1
        assert (
            probability_by_features.setdefault(passenger[2:], probability)
            == probability
        )


def test_survival_model_beats_constant_baseline_on_holdout(spark, sample_dir):
    metrics = survival.passenger_survival_quality(spark, sample_dir).first()
    assert metrics.passengers > 200
    assert metrics.brier_score <= 0.8 * metrics.constant_brier_score


def test_survival_model_trained_on_single_class_predicts_that_class(spark, tables):
    data_dir = tables(passengers=[(n, 1, *[None] * 8) for n in range(20)])
    probabilities_df = survival.passenger_survival_model(spark, data_dir).select(
        "probability"
    )
    assert_rows(probabilities_df, [(1.0,)] * 20)
