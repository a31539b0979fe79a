"""Tests for source round trips and error handling, using synthetic keys, URLs and corrupt files."""

import atexit
import io
import json
import time
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, raise_error, rand, when

from tallyvane import scratch
from tallyvane.plans.upkeep.compression import compare_compression
from tallyvane.session import session_settings
from tallyvane.sources import folders, versioned, web
from tallyvane.sources.catalog import NamedTable, ensure_database, load_tables
from tallyvane.sources.csv_files import query_csv, read_csv, write_csv
from tallyvane.sources.generated import time_spine
from tallyvane.sources.json_files import (
    read_json_arrays,
    read_keyed_json,
    write_json_lines,
)
from tallyvane.sources.versioned import AppendTable, KeyedTable, SnapshotTable
from tests.comparing import as_tuples, assert_rows, read_part_files
from tests.datasets import EDGE_CASE_STRINGS

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
DATE_SCHEMA = "id int, day date"

EDGE_CASE_CELLS = st.none() | st.text('a",\\\r\n\t #\0é', max_size=6)


def make_failing_dataframe(df):
    """Return a DataFrame that raises an error when its rows are evaluated."""
    return df.repartition(2).filter(raise_error(rand().cast("string")).isNull())


@pytest.mark.parametrize("separator", [",", ";"])
def test_csv_round_trip_preserves_values(spark, frame, tmp_path, separator):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123_456)
    rows = [
        (
            text,
            0.1 + 0.2,
            Decimal("-0.50"),
            timestamp,
            timestamp.replace(tzinfo=UTC),
            text,
        )
        for text in EDGE_CASE_STRINGS
    ] + [(None,) * 6]
    schema = (
        "a string, b double, c decimal(9,2), d timestamp_ntz, e timestamp, f string"
    )
    write_csv(frame(rows, schema), f"{tmp_path}/out", separator)
    assert_rows(read_csv(spark, f"{tmp_path}/out", schema, separator), rows)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(EDGE_CASE_CELLS, EDGE_CASE_CELLS), min_size=100))
def test_csv_round_trip_preserves_arbitrary_text(spark, frame, rows):
    path = scratch.scratch_path(spark, "csv")
    write_csv(frame(rows, "a string, b string"), path)
    assert_rows(read_csv(spark, path, "a string, b string"), rows)


def test_query_csv_infers_schema_of_external_file(spark, tmp_path):
    (tmp_path / "ages.csv").write_bytes(b"Name,Age\r\nAda,30\r\nBo,12\r\n")
    adults_df = query_csv(spark, str(tmp_path), "SELECT Name FROM {csv} WHERE Age > 18")
    assert_rows(adults_df, [("Ada",)])


def test_csv_with_single_line_rows_is_splittable(spark, tmp_path):
    (tmp_path / "ids.csv").write_text("id\n" + "".join(f"{n}\n" for n in range(2000)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        ids_df = read_csv(spark, str(tmp_path), "id int", one_line_rows=True)
        assert ids_df.rdd.getNumPartitions() > 4
        assert_rows(ids_df, [(n,) for n in range(2000)])


@pytest.mark.parametrize("content", ["name,age\nAda,old\n", "age,name\n1,2\n"])
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match="bad.csv"):
        read_csv(spark, str(tmp_path), "name string, age int").collect()


def test_write_json_lines_includes_all_fields(frame, tmp_path):
    rows = list(enumerate(EDGE_CASE_STRINGS))
    assert_rows(
        write_json_lines(frame(rows, "id int, name string"), f"{tmp_path}/out"), rows
    )
    part_files = tmp_path.glob("out/*.json")
    lines = [line for part in part_files for line in part.read_bytes().splitlines()]
    assert all(list(json.loads(line)) == ["id", "name"] for line in lines)


def test_read_keyed_json_returns_one_row_per_key(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{\n"u1": {"name": "Ada", "age": 3},\n"u2": {"age": null}}'
    )
    (tmp_path / "b.json").write_text("{}")
    schema = "name string, age int"
    users_df = read_keyed_json(spark, str(tmp_path), schema)
    assert_rows(users_df, [("u1", "Ada", 3), ("u2", None, None)])
    assert_rows(
        read_keyed_json(spark, str(tmp_path), schema, key="u1"), [("u1", "Ada", 3)]
    )


@pytest.mark.parametrize(
    ("read", "content"),
    [
        (read_json_arrays, '[{"age": 1}, {"age"'),
        (read_json_arrays, '[{"age": "old"}]'),
        (read_keyed_json, '{"u1": {"age": 1}, "u2": {"ag'),
        (read_keyed_json, '{"u1": {"age": "old"}}'),
        (read_keyed_json, '{"u1": {"age": 1}} {"u2": {"age": 2}}'),
        (read_keyed_json, "[1]"),
    ],
)
def test_missing_or_malformed_json_error_includes_filename(
    spark, tmp_path, read, content
):
    with pytest.raises(AnalysisException, match="absent.json"):
        read(spark, f"{tmp_path}/absent.json", "age int")
    (tmp_path / "broken.json").write_text(content)
    with pytest.raises(Exception, match="broken.json"):
        read(spark, str(tmp_path), "age int").collect()


def test_append_table_preserves_versions_and_schema(spark, frame, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/a table", "id bigint, day date")
    table.create(frame([(1, MONDAY)], "id bigint, day date"))
    table.append(frame([("2025-01-07", 2)], "day string, id int"))
    assert_rows(table.read(as_of=0), [(1, MONDAY)])
    assert_rows(table.history(), [(1, MONDAY, 0), (2, TUESDAY, 1)])
    assert table.next_id("id") == 3
    with pytest.raises(FileExistsError):
        table.create(table.read())
    with pytest.raises(ValueError, match="no version 2"):
        table.read(as_of=2)


def test_uncommitted_load_is_not_visible(spark, frame, tmp_path, stopping):
    table = AppendTable(spark, str(tmp_path), "id int")
    with stopping(folders, "move"):
        table.append(frame([(1,)], "id int"))
    assert table.latest_version() is None and table.read().isEmpty()
    table.append(frame([(2,)], "id int"))
    assert_rows(table.history(), [(2, 0)])


def test_append_fails_if_concurrent_writer_commits_first(
    spark, frame, tmp_path, monkeypatch
):
    slow_writer, fast_writer = (
        AppendTable(spark, str(tmp_path), "id int") for _ in range(2)
    )

    def write_after_concurrent_append(writer, path):
        monkeypatch.undo()
        fast_writer.append(frame([(2,)], "id int"))
        writer.parquet(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_append)
    with pytest.raises(RuntimeError, match="Another job"):
        slow_writer.append(frame([(1,)], "id int"))
    assert_rows(slow_writer.read(), [(2,)])


def test_loads_are_redelivered_until_consumer_succeeds(spark, frame, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id int")
    batches = []
    table.append(frame([(1,)], "id int"))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.hand_over("copier", lambda df: make_failing_dataframe(df).collect())
    for new_id in (2, 3):
        table.append(frame([(new_id,)], "id int"))
        for _ in range(2):
            table.hand_over("copier", lambda df: batches.append(sorted(as_tuples(df))))
    assert batches == [[(1,), (2,)], [(3,)]]


def test_append_unseen_prunes_partitions_and_skips_existing_keys(
    spark, frame, tmp_path
):
    schema = "id int, day date"
    table = AppendTable(spark, str(tmp_path), schema, col("day"))
    table.append(frame([(1, MONDAY), (2, TUESDAY)], schema))
    batch_df = frame([(2, TUESDAY), (3, TUESDAY)], schema)
    assert all(
        str(TUESDAY) in path for path in table.unseen(batch_df, ["id"]).inputFiles()
    )
    for _ in range(2):
        table.append_unseen(batch_df, ["id"])
    assert_rows(table.history(), [(1, MONDAY, 0), (2, TUESDAY, 0), (3, TUESDAY, 1)])
    assert table.latest_version() == 1


def test_append_splits_only_skewed_partitions_across_tasks(spark, tmp_path):
    day = when(col("id") % 1000 == 0, MONDAY).otherwise(TUESDAY)
    skewed_df = spark.range(100_000, numPartitions=8).withColumn("day", day)
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        AppendTable(spark, str(tmp_path), "id bigint, day date", col("day")).append(
            skewed_df
        )
    small, skewed = (
        list(tmp_path.glob(f"*={day}/*/*.parquet")) for day in (MONDAY, TUESDAY)
    )
    assert len(small) == 1 and len(skewed) > 3


def test_snapshot_overwrites_only_matching_partitions(spark, frame, tmp_path):
    schema = "id int, day date"
    table = SnapshotTable(spark, str(tmp_path), schema, col("day"))
    table.replace(frame([(1, MONDAY), (2, TUESDAY)], schema))
    table.replace(frame([(3, TUESDAY)], schema), version=10)
    table.replace(frame([(4, TUESDAY)], schema), version=10)
    assert_rows(table.read(), [(1, MONDAY), (3, TUESDAY)])
    (superseded,) = table.superseded_folders()
    assert superseded.endswith(f"{TUESDAY}/load_version=0")


def test_load_interrupted_between_partitions_is_fully_visible(
    spark, frame, tmp_path, stopping
):
    rows = [(1, MONDAY), (2, TUESDAY)]
    with stopping(folders, "move", after=2):
        AppendTable(spark, str(tmp_path), DATE_SCHEMA, col("day")).append(
            frame(rows, DATE_SCHEMA)
        )
    assert_rows(AppendTable(spark, str(tmp_path), DATE_SCHEMA, col("day")).read(), rows)


@pytest.mark.parametrize("racing_at", ["check", "rename"])
def test_only_one_concurrent_commit_succeeds(
    spark, frame, tmp_path, monkeypatch, racing_at
):
    slow_writer, fast_writer = (
        AppendTable(spark, str(tmp_path), "id int") for _ in range(2)
    )
    move, resolve = folders.move, folders._resolve

    def with_conflict(operation):
        def wrapper(*args):
            monkeypatch.undo()
            fast_writer.append(frame([(2,)], "id int"))
            return operation(*args)

        return wrapper

    def racing_resolve(session, path):
        fs, hadoop_path = resolve(session, path)
        methods = {
            name: getattr(fs, name)
            for name in "create exists listStatus mkdirs".split()
        }
        return SimpleNamespace(**methods, rename=with_conflict(fs.rename)), hadoop_path

    patch = (
        ("move", with_conflict(move))
        if racing_at == "check"
        else ("_resolve", racing_resolve)
    )
    monkeypatch.setattr(folders, *patch)
    with pytest.raises(RuntimeError, match="Another job"):
        slow_writer.append(frame([(1,)], "id int"))
    assert_rows(slow_writer.read(), [(2,)])


def test_partition_read_listing_count_is_independent_of_history(
    spark, frame, tmp_path, monkeypatch
):
    AppendTable(spark, str(tmp_path), DATE_SCHEMA, col("day")).append(
        frame([(1, MONDAY)], DATE_SCHEMA)
    )
    calls, names_in = [], folders.names_in
    monkeypatch.setattr(
        folders, "names_in", lambda *args: calls.append(args) or names_in(*args)
    )
    listing_counts = []
    for num_loads in (3, 3000):
        for version in range(1, num_loads + 1):
            partition = f"partition_day={TUESDAY + timedelta(version // 100)}"
            for folder in (
                f"_loads/{version}/{partition}",
                f"{partition}/load_version={version}",
            ):
                (tmp_path / folder).mkdir(parents=True, exist_ok=True)
        calls.clear()
        table = AppendTable(spark, str(tmp_path), DATE_SCHEMA, col("day"))
        assert_rows(table.read(days=[str(MONDAY)]), [(1, MONDAY)])
        listing_counts.append(len(calls))
    assert listing_counts == [3, 3]


def test_keyed_table_upserts_changed_keys_and_compacts_revisions(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "_MAX_REVISIONS", 2)
    schema = f"{DATE_SCHEMA}, value int"
    table = KeyedTable(spark, str(tmp_path), schema, col("day"), keys=["id", "day"])
    unchanged_rows = [(2, MONDAY, 0), (1, TUESDAY, 0)]
    table.upsert(frame([(1, MONDAY, 0), *unchanged_rows], schema), 0)
    for previous_version, version in pairwise([0, 3, 4, 9]):
        table.upsert(frame([(1, MONDAY, version)], schema), version)
        assert_rows(table.read(), [(1, MONDAY, version), *unchanged_rows])
        changes = [as_tuples(df) for df in table.changes(previous_version, version)]
        assert changes == [[(1, MONDAY, previous_version)], [(1, MONDAY, version)]]
    assert len(table.superseded_folders()) == 3
    assert (
        len(read_part_files(tmp_path / f"partition_day={MONDAY}/load_version=9")) == 1
    )
    with pytest.raises(RuntimeError, match="Another job"):
        table.upsert(frame(unchanged_rows, schema), 9)


def test_compaction_preserves_rows_and_versions_across_failures_and_reruns(
    spark, frame, tmp_path, stopping, monkeypatch
):
    table = AppendTable(spark, str(tmp_path), DATE_SCHEMA, col("day"))
    wednesday = date(2025, 1, 8)
    stage = AppendTable._stage
    rows = [(n, day, n) for n in range(3) for day in [MONDAY, TUESDAY, wednesday] * 2]
    for version in range(3):
        table.append(frame([row[:2] for row in rows if row[2] == version], DATE_SCHEMA))

    def check_history_and_count_files() -> list[int]:
        assert_rows(table.history(), rows)
        return [row.files for row in table.files_per_day().orderBy("day").collect()]

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="differ"):
        patched.setattr(
            AppendTable, "_stage", lambda t, df, *args: stage(t, df.distinct(), *args)
        )
        table.compact(wednesday, 2**20)
    assert check_history_and_count_files() == [3, 3, 3]
    with stopping(folders, "move", after=1):
        table.compact(wednesday, 2**20)
    assert sorted(check_history_and_count_files()) == [1, 3, 3]
    table.compact(wednesday, 2**20)
    assert (
        check_history_and_count_files() == [1, 1, 3]
        and len(table.superseded_folders()) == 6
    )
    files_before_rerun = set(tmp_path.rglob("*.parquet"))
    table.compact(wednesday, 2**20)
    assert set(tmp_path.rglob("*.parquet")) == files_before_rerun
    assert_rows(table.history(as_of=1, after=0), [row for row in rows if row[2] == 1])
    table.append(frame([(3, MONDAY)], DATE_SCHEMA))
    rows.append((3, MONDAY, 3))
    assert check_history_and_count_files() == [2, 1, 3]


def test_named_table_is_unchanged_after_failed_replace(spark, frame):
    database = ensure_database(spark)
    table = NamedTable(spark, database, "numbers")
    table.replace(frame([(1,)], "id int"))
    table.replace(table.read().withColumn("id", col("id") + 1))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(make_failing_dataframe(table.read()))
    assert_rows(table.read(), [(2,)])
    table.replace(frame([("other", "shape")], "a string, b string"))
    row_counts = {name: df.count() for name, df in load_tables(spark, database).items()}
    assert row_counts == {"numbers": 1}


def test_only_scratch_databases_are_dropped_from_metastore_at_exit(
    spark, tmp_path, monkeypatch
):
    exit_hooks = []
    hive_conf = {**spark.conf.getAll, "spark.sql.catalogImplementation": "hive"}
    with monkeypatch.context() as patched:
        patched.setattr(atexit, "register", exit_hooks.append)
        patched.setattr(spark.conf, "get", hive_conf.get)
        databases = [
            ensure_database(spark),
            ensure_database(spark, "lasting", str(tmp_path)),
        ]
    for hook in exit_hooks:
        hook()
    assert [spark.catalog.databaseExists(name) for name in databases] == [False, True]


def test_replace_rejects_managed_table(spark, frame):
    database = ensure_database(spark)
    frame([(1,)], "id int").write.saveAsTable(f"{database}.owned")
    with pytest.raises(ValueError, match="not an external table"):
        NamedTable(spark, database, "owned").replace(frame([("x",)], "name string"))


def test_compression_reduces_size_of_regular_time_series(spark, tmp_path):
    start = datetime(2024, 1, 1)
    report_df = compare_compression(
        time_spine(spark, 100_000, start), "id", "ts", str(tmp_path)
    )
    rows = report_df.collect()
    assert [rows[0].table_name, rows[-1].table_name] == ["dt_doubledelta", "dt_none"]
    for row in rows:
        part_files = sorted((tmp_path / row.table_name).glob("*.parquet"))
        assert row[1:4] == (100_000, start, start + timedelta(seconds=99_999))
        assert row.bytes_on_disk == sum(part.stat().st_size for part in part_files)
        assert pq.read_table(part_files)["id"].to_pylist() == list(range(100_000))
        ts_columns = [
            pq.read_metadata(part).row_group(0).column(1) for part in part_files
        ]
        delta_encoded = {
            "DELTA_BINARY_PACKED" in column.encodings for column in ts_columns
        }
        assert delta_encoded == {row.table_name == "dt_doubledelta"}


def test_fetch_responses_enforces_rate_limit_and_returns_errors_as_rows(spark):
    def fetch(request):
        if request["id"] == 3:
            raise ConnectionError("https://example.test/?key=made-up")
        return 200, f"answer {request['id']}"

    responses_df = web.fetch_responses(
        spark.range(12), ["id"], fetch, calls_per_second=20, workers=2
    )
    rows = sorted(as_tuples(responses_df))
    assert rows[2][2:] == (200, "answer 2", None)
    assert rows[3][2:] == (None, None, "ConnectionError")
    timestamps = sorted(row[1] for row in rows)
    assert len(timestamps) == 12 and timestamps[-1] - timestamps[0] >= timedelta(
        seconds=0.49
    )


def test_retries_only_transient_failures_with_backoff(frame):
    attempts_by_script = {}

    def fetch(request):
        attempts = attempts_by_script.setdefault(request["script"], [])
        attempts.append(time.monotonic())
        return int(request["script"].split()[len(attempts) - 1]), str(
            attempts[-1] - attempts[0]
        )

    final_status = {
        "200 500": 200,
        "401 200": 401,
        "429 hang-up 200": 200,
        "502 502 503 200": 503,
    }
    requests_df = frame([(script,) for script in final_status], "script string")
    responses_df = web.fetch_responses(
        requests_df, ["script"], fetch, 1000, 1, retries=2, backoff_seconds=0.05
    )
    responses_by_script = {row.script: row for row in responses_df.collect()}
    assert {
        script: row.http_status for script, row in responses_by_script.items()
    } == final_status
    assert float(responses_by_script["429 hang-up 200"].body) >= 0.05 + 0.1


def test_directory_listing_handles_special_characters(spark, tmp_path):
    assert (
        folders.names_in(spark, str(tmp_path))
        == folders.names_in(spark, f"{tmp_path}/no")
        == []
    )
    names = ["a, b", "line\nbreak", "50%25", "Zoë"]
    for name in names:
        (tmp_path / name).touch()
    assert sorted(folders.names_in(spark, str(tmp_path))) == sorted(names)


def test_http_fetcher_returns_http_errors_as_responses(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "Too many", {}, io.BytesIO(url.encode()))

    monkeypatch.setattr(web, "urlopen", raise_http_error)
    fetch = web.HttpFetcher("https://example.test/now", {"key": "made up"})
    assert fetch({"lat": 1.5}) == (429, "https://example.test/now?lat=1.5&key=made+up")
    assert "made up" not in repr(fetch)


def test_scratch_files_are_written_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    files = [Path(urlparse(path).path) for path in materialized_df.inputFiles()]
    assert files and all(
        file.is_relative_to(urlparse(checkpoint_dir).path) for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "runs_in_one_process", lambda _: False)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(spark, "anything")
