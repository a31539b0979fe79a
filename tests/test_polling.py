"""Tests for polling across restarts and rounds, using a fake service and synthetic responses."""

import json
import math
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest

from tallyvane.plans.weather import polling
from tallyvane.plans.weather.polling import Poller, response_table, poll_country
from tallyvane.plans.weather.store import WeatherStore
from tallyvane.sources import folders
from tallyvane.streaming.channels import FolderChannel
from tests.comparing import as_tuples, assert_rows
from tests.datasets import body

CITY_SCHEMA = "id bigint, city string, lat double, lon double"


@pytest.fixture
def service(tmp_path):
    """Fake API that logs each call and returns latitude as temperature, timing out if lat < 0."""
    call_log = tmp_path / "calls.txt"
    bodies = {float(n): body(temp=float(n)) for n in range(9)}

    def fetch(request):
        with call_log.open("a") as log_file:
            log_file.write(f"{request['lat']}\n")
        if request["lat"] < 0:
            raise TimeoutError
        return 200, bodies[request["lat"]]

    return fetch


@pytest.fixture
def calls(tmp_path):
    return lambda: Counter(map(float, (tmp_path / "calls.txt").read_text().split()))


def test_poll_stores_all_responses_and_runs_batch_etl(spark, frame, service, tmp_path):
    rows = [(2, "Alba", 1.0, 2.0), (1, "Alba", 5.0, 2.0), (3, "Bex", -1.0, 2.0)]
    cities_df = frame([*rows, (4, "Cole", None, 2.0)], CITY_SCHEMA)
    failures = [(3, None, "TimeoutError"), (4, None, "NoCoordinates")]
    expected = [(1, 200, None), (2, 200, None), *failures]
    for poll_round in (1, 2):
        responses = Poller(service, 100).poll(
            cities_df, str(tmp_path), store_dir=f"{tmp_path}/db"
        )
        round_df = responses.read().filter(f"poll_round = {poll_round}")
        assert_rows(
            round_df.select("request_id", "place_id", "http_status", "error"),
            [(4 * (poll_round - 1) + outcome[0], *outcome) for outcome in expected],
        )
    city_rollup_df = WeatherStore(spark, f"{tmp_path}/db").city_rows()
    assert_rows(city_rollup_df.select("city", "avg_max_temp"), [("Alba", 5.0)])


# Interrupt just before and just after the second chunk is published. Each chunk writes two markers:
# one when it is stored and one after it is published.
@pytest.mark.parametrize(
    "stop", [(FolderChannel, "publish", 1), (folders, "make_marker", 3)]
)
def test_interrupted_round_resumes_without_duplicate_requests_or_messages(
    spark, frame, service, calls, tmp_path, stopping, stop
):
    cities_df = frame([(n, "Alba", float(n), 2.0) for n in range(5)], CITY_SCHEMA)
    poller = Poller(service, math.inf, round_pause_seconds=0, workers=2, chunk_calls=2)
    channel = FolderChannel(f"{tmp_path}/bus")
    with stopping(*stop):
        poller.poll(cities_df, str(tmp_path), 2, channel=channel)
    assert response_table(spark, str(tmp_path)).read().count() == calls().total() == 4
    assert channel.read(spark).count() >= 2

    poller.poll(cities_df, str(tmp_path), 2, channel=channel)
    assert calls() == {float(n): 2 for n in range(5)}
    message_ids = [
        row.message_id for row in channel.read(spark).orderBy("arrived_at").collect()
    ]
    assert sorted(message_ids[:5]) + sorted(message_ids[5:]) == list(range(1, 11))


def test_rate_limits_across_chunks_and_pauses_between_rounds(
    frame, service, tmp_path, monkeypatch
):
    cities_df = frame([(n, "Alba", float(n), 2.0) for n in range(2)], CITY_SCHEMA)
    pauses, sleep = [], polling.time.sleep
    monkeypatch.setattr(
        polling.time, "sleep", lambda s: pauses.append(s) if s > 9 else sleep(s)
    )
    poller = Poller(service, calls_per_second=0.4, workers=1, chunk_calls=1)
    responses_df = (
        poller.poll(cities_df, str(tmp_path), last_round=2).read().orderBy("request_id")
    )
    request_times = [row[0] for row in as_tuples(responses_df.select("requested_at"))]
    assert pauses == [300]
    assert [later - earlier for earlier, later in pairwise(request_times)][
        -1
    ] >= timedelta(seconds=2)


def test_poll_country_resumes_and_rerun_makes_no_requests(
    spark, service, calls, tmp_path, stopping
):
    entries = [
        {
            "id": n,
            "name": name,
            "country": country,
            "coord": {"lon": 1.0, "lat": float(n)},
        }
        for n, (name, country) in enumerate(
            [("Alba", "IN"), ("Bex", "NP"), ("Cole", "IN")]
        )
    ]
    (tmp_path / "places.json").write_text(json.dumps(entries))
    args = (
        spark,
        f"{tmp_path}/places.json",
        Poller(service, 1000, 0),
        f"{tmp_path}/out",
        2,
    )
    with stopping(WeatherStore, "roll_up_cities"):
        poll_country(*args)
    for _ in range(2):
        city_rollup_df = poll_country(*args).city_rows().select("city", "avg_max_temp")
        assert_rows(city_rollup_df, [("Alba", 0.0), ("Cole", 2.0)])
        assert calls() == {0.0: 2, 2.0: 2}
