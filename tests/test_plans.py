"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tallyvane.operators import keyed, ordering, skew
from tallyvane.plans.passengers import reports as passenger_reports
from tallyvane.plans.people import reports as people_reports
from tallyvane.plans.rentals import customers, films, loans, payments, stores
from tallyvane.plans.text import corpus
from tallyvane.plans.weather import reports as weather_reports
from tallyvane.plans.weather import responses, series
from tallyvane.registry import discover_table_jobs
from tallyvane.scratch import materialize
from tallyvane.session import session_settings
from tallyvane.sources.tables import read_table
from tallyvane.streaming.messages import validate_messages, get_valid_messages
from tests.comparing import as_tuples, assert_rows

REPORT_MODULES = {
    module.__name__
    for module in (corpus, customers, films, loans, payments, series, stores)
    + (passenger_reports, people_reports, weather_reports)
}
REPORTS = {
    name: job
    for name, job in discover_table_jobs().items()
    if job.__module__ in REPORT_MODULES
}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def steps(df: DataFrame, operator_name: str) -> int:
    return len(
        re.findall(rf"^\(\d+\) {operator_name}\b", get_query_plan(df), re.MULTILINE)
    )


@pytest.fixture
def too_large_to_broadcast(spark):
    """Yield a materialized DataFrame above a broadcast threshold that only small inputs fit."""
    df = spark.range(50_000).select(
        xxhash64("id").alias("id"), (col("id") % 3).alias("key")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        yield materialize(df, "facts")


@pytest.fixture
def losing_tasks(spark) -> DataFrame:
    """Return sequential IDs from 0. Each task's first attempt fails after emitting its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    return spark.range(3000, numPartitions=4).mapInArrow(
        fail_first_attempt, "id bigint"
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_row_at_a_time_udfs(spark, small_dir, name):
    plan = get_query_plan(REPORTS[name](spark, small_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


@pytest.mark.parametrize(
    ("job", "pushed", "unread"),
    [
        (series.city_temperature_trend, "EqualTo(city,Velmarapur)", "humidity"),
        (
            loans.rental_period_overlaps,
            "LessThan(rental_date,2025-08-24",
            "last_update",
        ),
        (passenger_reports.passengers_over_40_by_sex, "GreaterThan(age,40.0)", "fare"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, job, pushed, unread
):
    plan = get_query_plan(job(spark, small_dir))
    assert pushed in re.search("PushedFilters: .*", plan)[0]
    assert unread not in re.search("ReadSchema: .*", plan)[0]


def test_top_cities_scans_once_and_limits_rows_before_shuffle(spark, small_dir):
    top_cities_df = weather_reports.top_cities_by_metric(spark, small_dir)
    assert steps(top_cities_df, "Scan parquet") == 1
    assert "row_number(), 10, Partial" in get_query_plan(top_cities_df)


def test_json_is_parsed_once_when_filtering_multiple_fields(spark, small_dir):
    messages_df = validate_messages(read_table(spark, small_dir, "weather_messages"))
    filtered_df = get_valid_messages(messages_df, ["temp"]).filter(col("temp") > 20)
    assert get_query_plan(filtered_df).count("from_json") == 1
    assert (
        get_query_plan(responses.weather_lookup_quality_check(spark, small_dir)).count(
            "from_json"
        )
        == 1
    )


def test_join_with_small_summary_does_not_shuffle_facts(too_large_to_broadcast):
    facts_df = too_large_to_broadcast
    joined_df = skew.summary_join(facts_df, facts_df.groupBy("key").count(), ["key"])
    assert steps(joined_df, "Exchange") == 0 and joined_df.count() == 50_000


@pytest.mark.parametrize(("value", "sliced"), [("key", False), ("id", True)])
def test_only_high_cardinality_values_are_sliced(too_large_to_broadcast, value, sliced):
    df = too_large_to_broadcast.withColumn("group", lit("all"))
    counts_df = ordering.cumulative_counts(df, ["group"], value)
    assert ("_slice" in get_query_plan(counts_df)) == sliced
    expected, running_count = [], 0
    for distinct_row, count in sorted(Counter(as_tuples(df.select(value))).items()):
        expected.append(("all", *distinct_row, count, running_count, 50_000))
        running_count += count
    assert_rows(counts_df, expected)


def test_large_unskewed_lookup_join_is_not_broadcast_or_salted(too_large_to_broadcast):
    facts_df = too_large_to_broadcast
    joined_df = skew.lookup_join(facts_df, facts_df.select("id"), ["id"])
    assert steps(joined_df, "BroadcastExchange") == 0 and "_salt" not in get_query_plan(
        joined_df
    )


def test_small_batch_filters_existing_keys_before_shuffle(
    spark, too_large_to_broadcast
):
    batch_df = spark.range(49_999, 50_001).select(
        col("id").alias("n"), xxhash64("id").alias("id")
    )
    new_rows_df = keyed.filter_new_rows(too_large_to_broadcast, batch_df, ["id"])
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(new_rows_df)
    assert_rows(new_rows_df.select("n"), [(50_000,)])


@pytest.mark.usefixtures("cluster_like")
def test_ids_and_salted_joins_are_correct_after_task_retries(spark, losing_tasks):
    numbered_df = ordering.assign_ids(losing_tasks, ["id"], "number", start=0)
    assert_rows(numbered_df, [(n, n) for n in range(3000)])
    facts_df = losing_tasks.withColumn("key", col("id") % 2)
    joined_df = skew.lookup_join(facts_df, spark.range(2).toDF("key"), ["key"])
    assert_rows(joined_df, [(n % 2, n) for n in range(3000)])
