"""End-to-end CLI tests using synthetic input files and a mocked web service."""

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.types import StructType

from tallyvane import cli
from tallyvane.plans.rentals import loans, spend
from tallyvane.plans.weather import etl, lake
from tallyvane.plans.weather.store import WeatherStore
from tallyvane.registry import parse_arguments
from tallyvane.sources.tables import SCHEMAS
from tallyvane.streaming.consumer import WeatherConsumer
from tests.comparing import assert_rows, read_part_files
from tests.datasets import body, make_response


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, replacing ``@`` with ``tmp_path``."""
    return lambda cmd, *args: cli.main(
        [*cmd.replace("@", str(tmp_path)).split(), *args], spark
    )


def test_list_shows_job_parameters_and_descriptions(run, capsys):
    run("list")
    stdout = capsys.readouterr().out
    assert "temperature_anomalies(threshold): Readings more than" in stdout
    assert "read_table" not in stdout


def test_run_applies_parameters_and_writes_output(run, small_dir, tmp_path):
    run(
        "run top_films_by_rentals --set n=2 --format csv --output @/top --data",
        small_dir,
    )
    assert [row["position"] for row in read_part_files(tmp_path / "top")] == ["1", "2"]


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("run nothing", "no job named nothing"),
        ("run payment_histogram --set buckets=3", "no parameter buckets"),
        ("run films_above_category_average --set per_film=maybe", "true or false"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, line, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(f"{line} --data @")


@pytest.mark.parametrize(
    ("job", "assignment", "value"),
    [
        (loans.rental_month_year_matrix, "years=2024,2025", [2024, 2025]),
        (loans.rental_period_overlaps, "start=2025-01-02", date(2025, 1, 2)),
        (spend.films_above_category_average, "per_film=false", False),
        (etl.weather_etl, "output_dir=a=b", "a=b"),
        (
            etl.weather_etl_run_summary,
            "clock=2025-01-02T00:00Z",
            datetime(2025, 1, 2, tzinfo=UTC),
        ),
    ],
)
def test_parse_arguments_converts_to_declared_types(job, assignment, value):
    assert list(parse_arguments(job, [assignment]).values()) == [value]


def test_pipeline_from_gazetteer_to_batch_and_streaming_tables(
    spark, run, tmp_path, monkeypatch
):
    payload = body(temp=21.5)
    monkeypatch.setenv(cli.API_KEY_ENV_VAR, "made-up-key")
    monkeypatch.setattr(
        cli,
        "HttpFetcher",
        lambda _, params: lambda _: (200 if params["appid"] else 401, payload),
    )
    city = {"id": 1, "name": "Alba", "country": "NP", "coord": {"lon": 1.0, "lat": 2.0}}
    (tmp_path / "places.json").write_text(json.dumps([city]))
    run("city-list --gazetteer @/places.json --country NP --output @/cities")
    run(
        "poll --cities @/cities --url https://example.test --output @ --store @/db --channel @/bus"
    )
    run("consume --channel @/bus --output @/stream")
    consumer = WeatherConsumer(spark, f"{tmp_path}/stream")
    for daily_table in (WeatherStore(spark, f"{tmp_path}/db").daily, consumer.daily):
        assert_rows(daily_table.read().select("city", "max_temp"), [("Alba", 21.5)])
    assert_rows(consumer.current.read().select("city", "temp"), [("Alba", 21.5)])


def test_saved_responses_are_loaded_and_published(spark, frame, run, tmp_path):
    frame([make_response(1, body())], SCHEMAS["weather_responses"]).write.parquet(
        f"{tmp_path}/answers"
    )
    run("etl --responses @/answers --store @/db --publish @/run")
    assert read_part_files(tmp_path / "run/summary")[0]["status"] == "SUCCESS"
    run("produce --responses @/answers --channel @/bus --output @/producer")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/bus").select("message_key"), [("Alba",)]
    )


def test_compact_merges_files_for_completed_days(spark, frame, run, tmp_path):
    for n in (1, 2):
        responses_df = frame(
            [make_response(n, body(), city=str(n))], SCHEMAS["weather_responses"]
        )
        store = etl.run_etl(responses_df, str(tmp_path))
    run("compact --store @ --before 2025-04-15")
    assert len(store.observations.read().inputFiles()) == 1
    assert store.observations.next_id("reading_id") == 3


def test_lake_append_creates_one_version_per_export(spark, run, tmp_path):
    header = "reading_id,city,lat,lon,temp,humidity,weather,utc_timestamp,country,local_timestamp"
    for day in (1, 2):
        ts = f"2025-01-0{day} 10:00:00"
        (tmp_path / f"{day}.csv").write_text(
            f"{header}\n1,Alba,,,1.005,7,,{ts},,{ts}\n"
        )
        run(f"lake-append --csv @/{day}.csv --one-line-rows --table @/lake")
    expected = [("Alba", date(2025, 1, day), 1.01, 7.0, 1, day - 1) for day in (1, 2)]
    assert_rows(lake.lake_table(spark, f"{tmp_path}/lake").history(), expected)


def test_person_files_are_cleaned_loaded_and_summarised(spark, run, tmp_path, capsys):
    headers = {
        name: ",".join(StructType.fromDDL(ddl).names) for name, ddl in SCHEMAS.items()
    }
    (tmp_path / "ship.csv").write_text(
        f"{headers['passengers']}\n1,,,,,61,,,5,S\n2,,,,,61,,,0,S\n"
    )
    run("clean-passengers --csv @/ship.csv --output @/clean")
    assert [row["age_group"] for row in read_part_files(tmp_path / "clean")] == [
        "Senior"
    ]

    (tmp_path / "people.csv").write_text(
        f"{headers['people']}\n1,Ada,,,,,1990-02-28,,,\n"
    )
    run("load-people --csv @/people.csv --database registry --location @/registry")
    stdout = capsys.readouterr().out
    assert "1 rows of 10 columns" in stdout and "Ada" in stdout
    assert_rows(
        spark.table("registry.people").select("date_of_birth"), [(date(1990, 2, 28),)]
    )

    (tmp_path / "users.json").write_text('[{"id": 1, "name": "Ada", "phone": "0"}]')
    run("summarise-users --users @/users.json --output @/users")
    assert_rows(
        spark.read.text(f"{tmp_path}/users"), [('{"id":1,"name":"Ada","email":null}',)]
    )


def test_query_csv_and_search_logs(spark, run, tmp_path, capsys):
    (tmp_path / "files").mkdir()
    (tmp_path / "files/ages.csv").write_text("name,age\nAda,30\nBo,12\n")
    run("query-csv --csv @/files --sql", "SELECT sum(age) AS years FROM {csv}")
    assert "|42" in capsys.readouterr().out
    run("search-logs --logs @/files --marker Bo --output @/found")
    assert_rows(spark.read.text(f"{tmp_path}/found"), [("ages:Bo,12",)])
