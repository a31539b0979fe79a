"""Tests for the batch ETL across reruns, interruptions and late data, using synthetic responses."""

import json
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest

from tallyvane.plans.weather import etl, lake, merges, places, responses, rollups
from tallyvane.plans.weather.store import WeatherStore
from tallyvane.sources import folders
from tallyvane.sources.tables import SCHEMAS
from tests.comparing import as_tuples, assert_rows, read_part_files
from tests.datasets import NOON, body, make_reading, make_response

DAY = timedelta(days=1)


@pytest.fixture
def answers(frame):
    return lambda *rows: frame(rows, SCHEMAS["weather_responses"])


@pytest.fixture
def first_batch(answers):
    """Three dry observations on day 1, a humid one on day 2, a duplicate and a malformed body."""
    dry_rows = [
        make_response(n, body(10.0 * n, 10, NOON + timedelta(minutes=n)))
        for n in (1, 2, 3)
    ]
    duplicate = make_response(5, body(99.0, 99, NOON + DAY))
    return answers(
        *dry_rows,
        make_response(4, body(40.0, 50, NOON + DAY)),
        duplicate,
        make_response(6, "{"),
    )


def list_store_files(store_dir: Path) -> set[Path]:
    return {*store_dir.rglob("*.parquet"), *store_dir.rglob("_loads/*")}


def stop(*_, **__):
    raise InterruptedError


def test_etl_weights_days_equally_and_is_idempotent(first_batch, tmp_path):
    store = etl.run_etl(first_batch, str(tmp_path))
    assert_rows(store.city_rows(), [("Alba", 35.0, 25.0, 30.0, "IN", None)])
    assert_rows(
        store.quarantine.read().select("request_id", "reason"), [(6, "malformed")]
    )
    files_before_rerun = list_store_files(tmp_path)
    etl.run_etl(first_batch, str(tmp_path))
    assert list_store_files(tmp_path) == files_before_rerun


@pytest.mark.parametrize("stage", ["roll_up_days", "roll_up_cities"])
def test_run_interrupted_between_stages_completes_on_retry(
    first_batch, tmp_path, monkeypatch, stage
):
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(WeatherStore, stage, stop)
        etl.run_etl(first_batch, str(tmp_path))
    store = etl.run_etl(first_batch, str(tmp_path))
    assert_rows(
        store.observations.read().select("reading_id"), [(1,), (2,), (3,), (4,)]
    )
    assert_rows(store.daily.read().select("observations"), [(3,), (1,)])
    assert_rows(store.city_rows(), [("Alba", 35.0, 25.0, 30.0, "IN", None)])
    assert store.quarantine.read().count() == 1


def test_late_observation_updates_only_its_daily_partition(
    answers, first_batch, tmp_path
):
    etl.run_etl(first_batch, str(tmp_path))
    late_row = make_response(
        7, body(273.15, 50, country="NP"), units="standard", requested_at=NOON + DAY
    )
    store = etl.run_etl(answers(late_row), str(tmp_path))
    daily_df = store.daily.read().select("date", *rollups.DAY_MEASURES, "country")
    updated_row = (date(2025, 4, 14), 30.0, 0.0, 20.0, "NP")
    assert_rows(daily_df, [updated_row, (date(2025, 4, 15), 40.0, 40.0, 50.0, "IN")])
    assert [df.count() for df in store.daily.changes(0, 1)] == [1, 1]
    assert [path.parent.name[-10:] for path in tmp_path.glob("daily/*/*=1")] == [
        "2025-04-14"
    ]
    assert_rows(store.city_rows(), [("Alba", 35.0, 20.0, 35.0, "IN", None)])


def test_unchanged_cities_are_not_rewritten(answers, first_batch, tmp_path):
    etl.run_etl(first_batch, str(tmp_path))
    store = etl.run_etl(answers(make_response(7, body(), city="Bex")), str(tmp_path))
    load_dirs = [
        *tmp_path.glob("daily/*/load_version=1"),
        tmp_path / "cities/load_version=1",
    ]
    assert [row["city"] for path in load_dirs for row in read_part_files(path)] == [
        "Bex",
        "Bex",
    ]
    assert_rows(store.city_rows().select("city"), [("Alba",), ("Bex",)])


def test_incremental_city_rollup_matches_full_recompute(spark, awkward_dir, tmp_path):
    daily_df = etl.weather_etl_scheduled_runs(spark, awkward_dir, str(tmp_path))
    columns = ["city", *rollups.CITY_MEASURES]
    incremental_df = WeatherStore(spark, str(tmp_path)).city_rows().select(columns)
    assert_rows(
        incremental_df, as_tuples(rollups.city_rollup(daily_df).select(columns))
    )


def test_city_rollup_catches_up_after_missed_runs(answers, tmp_path, monkeypatch):
    def make_batch(n, country):
        return answers(
            make_response(
                n, body(10.0 * n, 10 * n, NOON + timedelta(minutes=n), country)
            )
        )

    etl.run_etl(make_batch(1, "IN"), str(tmp_path))
    with monkeypatch.context() as patched:
        patched.setattr(WeatherStore, "roll_up_cities", lambda _: None)
        etl.run_etl(make_batch(2, "NP"), str(tmp_path))
        store = etl.run_etl(make_batch(3, "BD"), str(tmp_path))
    store.roll_up_cities(stamp=NOON)
    assert_rows(store.city_rows(), [("Alba", 30.0, 10.0, 20.0, "NP", NOON)])


def test_published_run_is_sorted_timestamped_and_never_overwritten(
    answers, first_batch, tmp_path
):
    batch_df = answers(make_response(9, body(), city="Bex")).union(first_batch)
    summary_df = etl.run_and_publish(
        batch_df, f"{tmp_path}/store", f"{tmp_path}/run", NOON
    )
    assert_rows(summary_df, [(NOON, 6, 1, 5, 3, 2, "PARTIAL_SUCCESS")])
    days = [
        (row["city"], row["date"].day)
        for row in read_part_files(tmp_path / "run/daily")
    ]
    assert days == [("Alba", 15), ("Alba", 14), ("Bex", 14)]
    cities = [
        (row["city"], row["last_updated"])
        for row in read_part_files(tmp_path / "run/cities")
    ]
    assert cities == [("Alba", NOON), ("Bex", NOON)]
    assert {row["status"] for row in read_part_files(tmp_path / "run/stages")} == {
        "SUCCESS"
    }
    with pytest.raises(FileExistsError):
        etl.run_and_publish(batch_df, f"{tmp_path}/store", f"{tmp_path}/run", NOON)


def test_failed_stage_is_recorded(first_batch, tmp_path, monkeypatch):
    monkeypatch.setattr(WeatherStore, "ingest", stop)
    with pytest.raises(InterruptedError):
        etl.run_and_publish(first_batch, f"{tmp_path}/store", f"{tmp_path}/run", NOON)
    statuses = {
        row["stage"]: row["status"] for row in read_part_files(tmp_path / "run/stages")
    }
    assert statuses == {"create_tables": "SUCCESS", "ingest": "FAILED"}


@pytest.mark.parametrize("published", [0, 1, 3])
def test_interrupted_publish_completes_on_retry(
    answers, first_batch, tmp_path, stopping, published
):
    etl.run_etl(answers(make_response(9, body(), city="Bex")), f"{tmp_path}/store")
    run_job = partial(
        etl.run_and_publish, first_batch, f"{tmp_path}/store", f"{tmp_path}/run", NOON
    )
    with stopping(folders, "write_once", after=published):
        run_job()
    assert_rows(run_job(), [(NOON, 5, 1, 4, 3, 2, "PARTIAL_SUCCESS")])
    observations = read_part_files(tmp_path / "run/observations")
    assert sorted(row["reading_id"] for row in observations) == [2, 3, 4, 5]


def test_new_readings_continue_id_sequence_and_are_inserted_once(
    spark, tables, tmp_path
):
    data_dir = tables(
        weather_readings=[make_reading(70, "Alba", NOON, 1.0, offset=5.5)] * 2,
        weather_responses=[
            make_response(1, body()),
            make_response(2, body(at=NOON + DAY)),
        ],
    )
    inserted_df = etl.weather_insert_new_readings(spark, data_dir, str(tmp_path))
    assert_rows(inserted_df.select("reading_id", "utc_timestamp"), [(71, NOON + DAY)])
    assert etl.weather_insert_new_readings(spark, data_dir, str(tmp_path)).isEmpty()
    observations_df = WeatherStore(spark, str(tmp_path)).observations.read()
    assert_rows(
        observations_df.select("reading_id", "temp"), [(70, 1.0), (70, 1.0), (71, 20.0)]
    )


def test_every_response_is_either_valid_or_quarantined(spark, awkward_dir, tmp_path):
    responses.weather_response_quarantine(spark, awkward_dir, str(tmp_path))
    output_rows = read_part_files(tmp_path / "usable") + read_part_files(
        tmp_path / "quarantine"
    )
    input_df = spark.read.parquet(f"{awkward_dir}/weather_responses.parquet")
    assert_rows(
        input_df.select("request_id"), [(row["request_id"],) for row in output_rows]
    )


def test_replaying_daily_merge_leaves_measures_unchanged(spark, frame, tmp_path):
    existing_df, new_df = (
        frame(
            [make_reading(n, "Alba", NOON, 10.0 * n, 10 * n)],
            SCHEMAS["weather_readings"],
        )
        for n in (1, 2)
    )
    daily_table = merges.merged_days_table(spark, str(tmp_path))
    for action in ("inserted", "replaced"):
        merges.recompute_affected_days(daily_table, existing_df.union(new_df), new_df)
        assert_rows(
            daily_table.read(), [("Alba", NOON.date(), 20.0, 10.0, 15.0, "IN", action)]
        )


def test_lake_load_fails_on_unparseable_timestamp(spark, tmp_path):
    header = "reading_id,city,lat,lon,temp,humidity,weather,utc_timestamp,country,local_timestamp"
    (tmp_path / "export.csv").write_text(f"{header}\n1,Alba,,,1.0,2,,14/04/2025,,\n")
    with pytest.raises(Exception, match="Unreadable utc_timestamp: 14/04/2025"):
        lake.daily_means(lake.read_hourly_export(spark, str(tmp_path))).collect()


def test_city_list_export_writes_once_and_rejects_malformed_gazetteer(spark, tmp_path):
    entries = [
        {
            "id": 1,
            "name": 'Alba, "old"',
            "country": "IN",
            "coord": {"lon": 70, "lat": 10.5},
        },
        {"id": 2, "name": "Bex", "country": "in", "coord": None},
    ]
    gazetteer_path = tmp_path / "places.json"
    output_dir = tmp_path / "cities"
    gazetteer_path.write_text(json.dumps(entries)[:-9])
    with pytest.raises(Exception, match="places.json"):
        places.export_city_list(spark, str(gazetteer_path), str(output_dir))
    assert not output_dir.exists()
    for content in (json.dumps(entries), "[]"):
        gazetteer_path.write_text(content)
        cities_df = places.export_city_list(spark, str(gazetteer_path), str(output_dir))
        assert_rows(cities_df, [('Alba, "old"', 1, 70.0, 10.5, "IN")])


def test_partially_written_city_list_is_not_treated_as_complete(
    spark, tmp_path, stopping
):
    (tmp_path / "places.json").write_text(
        '[{"id": 1, "name": "Alba", "country": "IN"}]'
    )
    export = partial(places.export_city_list, spark, f"{tmp_path}/places.json")
    with stopping(folders, "move"):
        export(f"{tmp_path}/cities")
    assert export(f"{tmp_path}/cities").count() == 1
    (tmp_path / "foreign/_temporary").mkdir(parents=True)
    with pytest.raises(RuntimeError, match="never finished"):
        export(f"{tmp_path}/foreign")
