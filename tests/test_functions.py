"""Edge-case tests for column expressions. Email addresses and malformed strings are synthetic."""

import re
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, try_element_at

from tallyvane.functions import json_values, numbers, strings, times
from tallyvane.operators.date_ranges import parse_range
from tallyvane.operators.json_fields import JsonField, with_json_fields
from tallyvane.plans.passengers.cleaning import age_group
from tests.comparing import as_tuples


@pytest.fixture(scope="module")
def check(frame):
    """Return a helper that checks a column function against ``{input: expected}`` cases."""

    def assert_cases(column_fn, data_type, cases):
        df = frame([(value,) for value in cases], f"value {data_type}")
        results = [row[0] for row in as_tuples(df.select(column_fn(col("value"))))]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_parse_date_requires_valid_date_in_exact_format(check):
    invalid = (
        "2023-02-29",
        "2024-2-9",
        " 2024-02-29",
        "2024-02-29\n",
        "2024",
        "٢٠٢٤-02-29",
        "",
    )
    check(
        times.parse_date,
        "string",
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_parse_wall_clock_requires_valid_timestamp_in_exact_format(check):
    invalid = (
        "2025-03-09T02:30:00",
        "2025-03-09 24:00:00",
        "2025-03-09 02:30:60",
        "2025-03-09",
    )
    valid = {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)}
    check(times.parse_wall_clock, "string", {**valid, **dict.fromkeys(invalid)})


def test_timestamp_conversions_ignore_session_time_zone(check):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 250)
    instant = dst_gap_time.replace(tzinfo=UTC)
    check(times.utc_instant, "timestamp_ntz", {dst_gap_time: instant, None: None})
    check(times.wall_clock, "timestamp", {instant: dst_gap_time})
    check(times.utc_date, "timestamp", {instant: date(2025, 3, 9)})
    check(
        times.format_wall_clock, "timestamp_ntz", {dst_gap_time: "2025-03-09 02:30:00"}
    )
    negative_offset_cases = {instant: datetime(2025, 3, 8, 23, 0, 0, 250)}
    check(
        lambda value: times.wall_clock(value, -12_600),
        "timestamp",
        negative_offset_cases,
    )


def test_utc_date_and_hour_round_down_before_and_after_epoch(check):
    timestamps = [
        datetime(*fields, tzinfo=UTC)
        for fields in (
            (1969, 12, 31, 23, 59, 59, 999_999),
            (1970, 1, 1),
            (9998, 12, 31, 23, 59),
        )
    ]
    check(times.utc_date, "timestamp", {ts: ts.date() for ts in timestamps})
    check(
        times.utc_hour, "timestamp", {None: None, **{ts: ts.hour for ts in timestamps}}
    )


def test_time_of_day_changes_at_0600_and_1800(check):
    labels = {(5, 59): "Night", (6, 0): "Day", (17, 59): "Day", (18, 0): "Night"}
    cases = {
        datetime(2025, 1, 1, *hour_minute): label
        for hour_minute, label in labels.items()
    }
    check(times.time_of_day, "timestamp_ntz", {**cases, None: None})


@pytest.mark.parametrize(
    ("as_of", "age"), [(date(2023, 2, 28), 22), (date(2023, 3, 1), 23)]
)
def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(check, as_of, age):
    check(lambda dob: times.age_in_years(dob, as_of), "date", {date(2000, 2, 29): age})


def test_age_groups_use_unrounded_age(check):
    cases = {
        17.9: "Child",
        18.0: "Adult",
        60.0: "Adult",
        60.5: "Senior",
        None: "Unknown",
    }
    check(age_group, "double", cases)


def test_ratios_round_half_away_from_zero(check):
    totals = {"2.010": 1.01, "-2.010": -1.01, "2.009": 1.0, "-0.001": 0.0}
    cases = {Decimal(total): mean for total, mean in totals.items()}
    check(lambda total: numbers.rounded_ratio(total, lit(2), 2), "decimal(9,3)", cases)
    check(lambda total: numbers.rounded_ratio(total, lit(0), 2), "int", {1: None})


def test_readable_size_uses_largest_applicable_unit(check):
    sizes = {
        0: "0.00 B",
        1023: "1023.00 B",
        1536: "1.50 KiB",
        2**20: "1.00 MiB",
        None: None,
    }
    check(numbers.readable_size, "bigint", {**sizes, 2**50: "1024.00 TiB"})


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("a@. \né", max_size=8), min_size=100, max_size=200))
def test_linear_time_email_regex_matches_naive_regex(check, texts):
    naive_regex = re.compile(r"\S+@\S+\.\S+", re.ASCII)
    check(
        strings.is_email,
        "string",
        {text: bool(naive_regex.fullmatch(text)) for text in texts},
    )


def test_is_email_avoids_catastrophic_backtracking(check):
    check(
        strings.is_email,
        "string",
        {"@." * 200_000 + " ": False, "a@b.c": True, None: None},
    )


def test_words_keep_empty_strings_and_tokens_split_punctuation(check):
    check(strings.words, "string", {" A.b  c,\nd": ["", "Ab", "", "c,\nd"], "": [""]})
    check(
        strings.tokens,
        "string",
        {"don't 🌦..": ["don", "'", "t", "🌦", ".", "."], " ": []},
    )


def test_parse_key_values_keeps_first_value_for_duplicate_key(check):
    cases = {
        '"a"=>"1, b=>2", "b"=>NULL, "a"=>"3"': [("a", "1, b=>2"), ("b", None)],
        "": [],
        '"a"=>1': None,
        '"a"=>"1","b"=>"2"': None,
    }
    check(strings.parse_key_values, "string", cases)


@pytest.mark.parametrize("key", ["a", "", ", ", ".", "\\E", 'a"=>"", "a'])
def test_extract_value_by_key_matches_map_lookup(frame, key):
    pairs = [
        f'"{k}"=>{v}'
        for k in ("a", "", ", ", "\\E")
        for v in ('""', '"=>"', "NULL", "1")
    ]
    texts = [
        None,
        "",
        *pairs,
        *(f"{first}, {second}" for first in pairs for second in pairs),
    ]
    text_col = col("text")
    comparison_df = frame([(value,) for value in texts], "text string").select(
        strings.extract_value_by_key(text_col, key),
        try_element_at(strings.parse_key_values(text_col), lit(key)),
    )
    assert all(
        extracted == from_map for extracted, from_map in as_tuples(comparison_df)
    )


def test_parse_range_returns_half_open_interval(check):
    def date_range(start, end):
        return {
            "from_date": date(2025, 8, start),
            "to_date": end and date(2025, 8, end),
        }

    cases = {
        "[2025-08-02,2025-08-05)": date_range(2, 5),
        "(2025-08-02, 2025-08-05]": date_range(3, 6),
        "[2025-08-02,)": date_range(2, None),
        "[2025-08-02,2025-13-01)": None,
        "2025-08-02": None,
    }
    check(parse_range, "string", cases)


def test_has_key_is_true_for_key_with_null_value(check):
    present = ('{"k": null}', '{"k": {"deep": []}}')
    absent = (
        '{"K": 1}',
        '{"a": {"k": 1}}',
        '[{"k": 1}]',
        '{"k": 1',
        '{"k": 1} x',
        "",
        None,
    )
    cases = {**dict.fromkeys(present, True), **dict.fromkeys(absent, False)}
    check(lambda text: json_values.has_key(text, "k"), "string", cases)


def test_json_fields_are_validated_independently_and_strictly(frame):
    invalid_payloads = (
        '{"n": 1,}',
        '{"n": 01}',
        '{"x": NaN}',
        '{"n": 1 /* note */}',
        '{"s": "raw\nbreak"}',
        '{"n": 1}],"other":[2',
        '{"n": 1},{"_checksum": 0}]}',
        '{"unread": {"a": tru}, "n": 1}',
        "null",
        "",
    )
    cases = {
        '{"n": 1, "x": 2, "s": "3", "list": [{"a": true}]}': (True, 1, 2.0, "3", True),
        '{"n": 1.0, "x": "NaN", "s": "ok", "list": [7, {"a": true}]}': (
            (True, None, None, "ok", None)
        ),
        '{"n": 2147483648, "x": 1e2, "s": 1e999}': (True, None, 100.0, None, None),
        '{"n": "", "s": {"a": 1}, "_checksum": "own"}': (True, None, None, None, None),
        '{"s": -1.5e-3}': (True, None, None, None, None),
        '{"s": false}': (True, None, None, None, None),
        '{"s": "\\u00e9", "rejected": 1}': (True, None, None, "é", None),
        **dict.fromkeys(invalid_payloads, (False, None, None, None, None)),
    }
    schema = [
        JsonField("n", "int", "n"),
        JsonField("x", "double", "x"),
        JsonField("s", "string", "s"),
        JsonField("a", "boolean", "list[0].a"),
    ]
    parsed_df = with_json_fields(
        frame([(text,) for text in cases], "text string"), "text", schema
    )
    assert {row[0]: row[1:] for row in as_tuples(parsed_df)} == cases
