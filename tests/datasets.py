"""Test data builders. All names, addresses and malformed strings are synthetic."""

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyvane.sources.tables import SCHEMAS

TABLE_NAMES = (*SCHEMAS, "events", "documents", "customer", "orders")

# IDs starting at this value are unused in the sample tables and exceed the 32-bit range.
LARGE_ID = 20_000_000_000

NOON = datetime(2025, 4, 14, 12, tzinfo=UTC)

EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    " padded ",
    'a "quoted", part',
    '"',
    '""',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nends\r\n",
    "back\\slash\\",
    "\\N",
    "null",
    "#hash",
    "tab\there",
    "Zoë 東京 🌦",
    "﻿mark",
    "￮",
    "x" * 40_000,
)


def to_arrow_table(rows: Sequence[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(to_arrow_table(rows, to_arrow_schema(schema)), schema)


def write_tables(
    source_dir: str,
    output_dir: Path,
    rows: Mapping[str, Sequence[Sequence]],
    keep_rows: bool = False,
) -> str:
    """Write each table with the given rows, using its schema from ``source_dir``."""
    for name in TABLE_NAMES:
        sample = pq.read_table(f"{source_dir}/{name}.parquet")
        new_rows = to_arrow_table(rows.get(name, []), sample.schema)
        table = pa.concat_tables([sample, new_rows]) if keep_rows else new_rows
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def body(temp=20.0, humidity=50, at=NOON, country="IN", **overrides) -> str:
    """Build a valid weather API response body, with optional overrides for top-level keys."""
    payload = {
        "coord": {"lon": 70.5, "lat": 10.25},
        "weather": [{"description": "haze"}],
        "main": {"temp": temp, "humidity": humidity},
        "dt": int(at.timestamp()),
        "sys": {"country": country},
        "timezone": 19_800,
    }
    return json.dumps({**payload, **overrides})


def make_response(
    request_id, payload, city="Alba", status=200, units="metric", requested_at=NOON
) -> tuple:
    return (request_id, requested_at, city, 10.0, 70.0, units, status, payload)


def make_reading(
    reading_id, city, at, temp, humidity=50, country="IN", weather="haze", offset=0
) -> tuple:
    local_ts = (at + timedelta(hours=offset)).replace(tzinfo=None)
    return (
        reading_id,
        city,
        10.0,
        70.0,
        temp,
        humidity,
        weather,
        at,
        country,
        local_ts,
    )


def message_value(at, city="Alba", **overrides) -> str:
    timestamp_str = at.replace(tzinfo=None).isoformat(sep=" ")
    fields = {
        "city": city,
        "country": "IN",
        "lat": 10.0,
        "lon": 70.0,
        "temp": 20.0,
        "humidity": 50,
        "weather_desc": "haze",
        "utc_timestamp": timestamp_str,
        "local_timestamp": timestamp_str,
        "dt": int(at.timestamp()),
        "timezone_offset": 0,
    }
    return json.dumps({**fields, **overrides})


def make_message(message_id, value, arrived_at=NOON) -> tuple:
    return (message_id, arrived_at, 0, "key", value)


def make_person(person_id, **values) -> tuple:
    columns = "first_name last_name sex email phone date_of_birth job_title salary preferences"
    return (person_id, *(values.get(name) for name in columns.split()))


def rental(rental_id, inventory_id, customer_id, start, end=None) -> tuple:
    return (rental_id, start, inventory_id, customer_id, end, start)


def payment(
    payment_id, customer_id, rental_id, amount, at=datetime(2025, 1, 6, 12)
) -> tuple:
    return (payment_id, customer_id, rental_id, Decimal(amount), at)


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Return edge-case rows that still satisfy each table's constraints, keyed by table name."""
    return {
        **_make_weather_edge_cases(),
        **_make_rental_edge_cases(),
        **_make_people_edge_cases(),
        **_make_shared_table_edge_cases(),
    }


def _make_weather_edge_cases() -> dict[str, list[tuple]]:
    # 02:30 on this date falls in the DST gap in New York, the test session's time zone.
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    evening = NOON + timedelta(hours=7)
    bodies = [
        *(body(temp=value) for value in ("21", None, True, [1], 1e2, -3)),
        *(body(humidity=value) for value in (50.5, 2**31, "50", {})),
        *(
            body(weather=value)
            for value in ([], {}, ["haze"], [{"description": 7}], None)
        ),
        body(weather=[{"description": ""}, 5], dt=1_744_000_000),
        *(body(dt=value) for value in (0, -1, 1_744_632_000_000, 2**70, "0")),
        body(country=""),
        body(country=5),
        body(at=dst_gap_ts, timezone=0),
        body(timezone=-43_200),
        body(coord=None, dt=1_744_000_001),
        *(
            body(visibility=value)
            for value in ('a "b"', None, [1, 2], {"z": 1, "a": 2}, False)
        ),
        body(main={"visibility": 1}),
        f" \n{body(dt=1_744_000_002)}\t\r\n",
        body() + " trailing",
        body() + body(),
        body() + "," + body(),
        body() + "]",
        f"[{body()}]",
        body().replace('"', "'"),
        "null",
        "{}",
    ]
    message_values = [
        *(
            message_value(evening, city=city)
            for city in (5, None, "", ["Alba"], "Zoë 🌦")
        ),
        *(
            message_value(evening, utc_timestamp=text)
            for text in (
                "2025-04-14 24:00:00",
                "2025-02-30 10:00:00",
                "2025-04-14 19:00:00\n",
                5,
            )
        ),
        message_value(evening, temp="warm", humidity=1.5, country=7, dt=2**40),
        message_value(evening, city="Bex", local_timestamp="2025-04-14T19:00:00"),
        message_value(evening, city="Stuck", temp=99.0),
        message_value(dst_gap_ts),
        message_value(datetime(1970, 1, 1, tzinfo=UTC)),
        message_value(datetime(1969, 12, 31, 23, 50, 30, tzinfo=UTC)),
        message_value(evening) + "}",
        '"text"',
    ]
    return {
        "places": [
            *(
                (LARGE_ID + n, text, "IN", None)
                for n, text in enumerate(EDGE_CASE_STRINGS)
            ),
            *[(LARGE_ID, "Stuck", "in", {"lon": 70.0, "lat": 10.0})] * 2,
            (LARGE_ID, "Alba", "IN ", {"lon": 70.0, "lat": 10.0}),
            (LARGE_ID + 1, "Alba", "IN", {"lon": 70.0, "lat": 10.0}),
        ],
        "weather_readings": [
            *[make_reading(LARGE_ID, "Alba", dst_gap_ts, 1.005)] * 1200,
            make_reading(LARGE_ID + 1, "Alba", dst_gap_ts, None, None, None, None),
            make_reading(LARGE_ID + 2, "Alba", NOON, 20.0, offset=5.5),
            make_reading(LARGE_ID + 3, "", NOON, -1.005),
            make_reading(LARGE_ID + 4, "🌦", NOON, -0.001, country="￮"),
            make_reading(LARGE_ID + 5, "￮", NOON, None, None, None, None),
            *(
                make_reading(LARGE_ID + 6 + n, "Stuck", NOON - timedelta(days=n), 0.1)
                for n in range(7)
            ),
            make_reading(
                LARGE_ID + 20, "Stuck", NOON - timedelta(days=400), 0.1, country=None
            ),
        ],
        "weather_responses": [
            *(make_response(LARGE_ID + n, text) for n, text in enumerate(bodies)),
            *(
                make_response(LARGE_ID + 100 + n, body(), city=text)
                for n, text in enumerate(EDGE_CASE_STRINGS)
            ),
            make_response(LARGE_ID + 200, body(temp=300.0), city="Bex", units="Metric"),
        ],
        "weather_messages": [
            *(
                make_message(LARGE_ID + n, value, evening)
                for n, value in enumerate(message_values)
            ),
            *(
                make_message(LARGE_ID + 100 + n, value)
                for n, value in enumerate(message_values)
            ),
        ],
    }


def _make_rental_edge_cases() -> dict[str, list[tuple]]:
    base_ts = datetime(2025, 3, 9, 2, 30, 0, 123_456)
    texts = [text for text in EDGE_CASE_STRINGS if text is not None]
    ids = [LARGE_ID + n for n in range(len(texts))]
    durations = (0, -3, 1, 8, 9, 64, 65, 512, 513, None)
    return {
        "films": [
            (
                film_id,
                title,
                None,
                Decimal(1),
                ["Action", None, "Action", title],
                base_ts,
            )
            for film_id, title in zip(ids, texts)
        ],
        "inventory": [(inventory_id, inventory_id, 1, base_ts) for inventory_id in ids],
        "rental_customers": [
            (customer_id, 1, text, text, None, base_ts)
            for customer_id, text in zip(ids, texts)
        ],
        "rentals": [
            *(
                rental(n, n, n, base_ts, base_ts + timedelta(days=1, microseconds=7))
                for n in ids
            ),
            *(
                rental(
                    LARGE_ID + 100 + n,
                    LARGE_ID,
                    LARGE_ID,
                    start := base_ts - timedelta(days=n * n % 900),
                    (
                        None
                        if (days := durations[n % 10]) is None
                        else start + timedelta(days=days)
                    ),
                )
                for n in range(400)
            ),
        ],
        "payments": [
            *(payment(n, n, n, "9999999999999.99", base_ts) for n in ids),
            *(
                payment(LARGE_ID + 100 + n, LARGE_ID + 1, LARGE_ID + 100, "0.00")
                for n in range(400)
            ),
            payment(LARGE_ID + 900, LARGE_ID + 2, None, "-0.01"),
        ],
    }


def _make_people_edge_cases() -> dict[str, list[tuple]]:
    birth_dates = (
        "1974-09-01",
        "1974-09-02",
        "2000-02-29",
        "2001-02-29",
        "1974-9-1",
        "0000-01-01",
    )
    birth_dates += (
        "1974-09-01 ",
        "1974-09-01\n",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
    )
    emails = ("@a.b", "a@.b", "a@b.", "@@a.b", "a@..b", "a@b.c\n", "é@ü.ç", "a @b.c")
    emails += (
        "A@EXAMPLE.ORG",
        "a@example.org",
        "a@example.org\n",
        "a@exampleXorg",
        "É@Ü.Ç",
    )
    preferences = (
        '"a"=>"x, theme=>y", "theme"=>"", "theme"=>"second"',
        '"theme"=>NULL, "theme"=>"second"',
        '"theme"=>"NULL"',
        '"a"=>"theme", "=>"=>"b"',
        '"theme"=>"dark", ',
        '"theme"=>"dark"\n',
        '"theme"=>"two\nlines"',
        ", ".join(f'"k{n}"=>"v"' for n in range(3000)) + ', "theme"=>"last"',
    )
    return {
        "people": [
            *(
                make_person(
                    LARGE_ID + n,
                    first_name=text,
                    last_name=text,
                    email=text,
                    job_title=text,
                )
                for n, text in enumerate(EDGE_CASE_STRINGS)
            ),
            *(
                make_person(LARGE_ID + 50 + n, preferences=text)
                for n, text in enumerate(EDGE_CASE_STRINGS)
            ),
            *(
                make_person(LARGE_ID + 100 + n, date_of_birth=text)
                for n, text in enumerate(birth_dates * 2)
            ),
            *(
                make_person(LARGE_ID + 200 + n, email=text)
                for n, text in enumerate(emails)
            ),
            *(
                make_person(LARGE_ID + 300 + n, preferences=text)
                for n, text in enumerate(preferences)
            ),
            *(
                make_person(
                    LARGE_ID + 400 + n,
                    first_name=("🌦", "￮", "A")[n % 3],
                    last_name="Z",
                    email="shared@example.net",
                    date_of_birth="1900-01-01",
                    salary=Decimal(0),
                )
                for n in range(200)
            ),
        ],
        "passengers": [
            *(
                (
                    LARGE_ID + n,
                    2,
                    0,
                    text,
                    text,
                    (17.9, 18.0, 60.0, 60.5)[n % 4],
                    0,
                    0,
                    100.5,
                    text,
                )
                for n, text in enumerate(EDGE_CASE_STRINGS)
            ),
            *[(LARGE_ID + 100, *[None] * 9)] * 2,
            *[
                (
                    LARGE_ID + 101,
                    1,
                    1,
                    "Copy",
                    "male",
                    40.0,
                    2**31 - 1,
                    2**31 - 1,
                    100.0,
                    "S",
                )
            ]
            * 100,
        ],
    }


def _make_shared_table_edge_cases() -> dict[str, list[tuple]]:
    event_ts = datetime(2024, 3, 10, 2, 30)
    whitespace_text = "a b c​d\x1ce\x85f᠎g é don't ... 1.5²"
    return {
        "events": [
            *(
                (LARGE_ID, event_ts, 1, "fatal_error", float(text), None)
                for text in ("nan", "inf", "-inf")
            ),
            *(
                (LARGE_ID, event_ts, 1, f"é{text}error", 1.0, None)
                for text in EDGE_CASE_STRINGS
            ),
            (LARGE_ID, None, None, "error", None, None),
            (LARGE_ID, datetime(2024, 1, 16), None, None, 2.0, None),
        ],
        "documents": [
            (LARGE_ID + n, text, None, None, None)
            for n, text in enumerate([*EDGE_CASE_STRINGS, whitespace_text])
        ],
        "customer": [
            (LARGE_ID, None, 1, 0.0, None),
            (LARGE_ID + 1, "No orders", 1, 0.0, None),
        ],
        "orders": [
            (LARGE_ID, LARGE_ID, "O", float("nan"), datetime(1995, 1, 1), None),
            (LARGE_ID + 1, LARGE_ID, "O", 5.0, None, None),
            (LARGE_ID + 2, None, "O", 5.0, datetime(1996, 1, 1), None),
        ],
    }
