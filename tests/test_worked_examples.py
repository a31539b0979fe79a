"""Test jobs on small synthetic datasets against manually calculated results."""

import gzip
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tallyvane.plans.passengers.reports import passenger_profile
from tallyvane.plans.people import identity
from tallyvane.plans.rentals import customers, database, films, loans, payments
from tallyvane.plans.text.logs import read_logs
from tallyvane.plans.upkeep.integrity import table_profile
from tallyvane.plans.weather import series
from tallyvane.sources.tables import SCHEMAS, read_table
from tallyvane.streaming.audits import message_delay_profile
from tests.comparing import as_tuples, assert_rows
from tests.datasets import (
    NOON,
    make_message,
    message_value,
    payment,
    make_person,
    make_reading,
    rental,
)

HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def make_may_datetime(day: int) -> datetime:
    return datetime(2025, 5, day, 12)


def test_outage_requires_at_least_six_full_hours_without_readings(spark, tables):
    hours = [0, 0.9, 6.5, 13.9]
    rows = [
        make_reading(n, "Alba", NOON + hour * HOUR, None)
        for n, hour in enumerate(hours)
    ]
    data_dir = tables(
        weather_readings=[*rows, make_reading(9, "Bex", NOON + 9 * HOUR, 1.0)]
    )
    assert_rows(
        series.city_outages(spark, data_dir),
        [("Alba", NOON + 7 * HOUR, NOON + 13 * HOUR, 6)],
    )


def test_stuck_sensor_period_ends_at_gap_or_value_change(spark, tables):
    temps_by_day = {
        0: [5, 5, 5],
        1: [5, None, 5, 5],
        2: [5, 6],
        3: [5, 5, 5],
        5: [5, 5, 5],
    }
    temps = [(day, temp) for day in temps_by_day for temp in temps_by_day[day]]
    rows = [
        make_reading(n, "Alba", NOON + day * DAY, temp)
        for n, (day, temp) in enumerate(temps)
    ]
    periods_df = series.stuck_sensor_periods(spark, tables(weather_readings=rows))
    assert_rows(periods_df, [("Alba", 5.0, NOON.date(), NOON.date() + DAY, 6)])


def test_delay_on_boundary_falls_in_lower_bucket(spark, tables):
    delays = [
        (-5, "Alba"),
        (0, "Bex"),
        (60, "Alba"),
        (61, "Alba"),
        (300, "Alba"),
        (86_401, "Bex"),
    ]
    rows = [
        make_message(
            n, message_value(NOON, city), NOON + timedelta(seconds=delay_seconds)
        )
        for n, (delay_seconds, city) in enumerate(delays)
    ]
    profile_df = message_delay_profile(
        spark, tables(weather_messages=[*rows, make_message(9, "{")])
    )
    assert_rows(
        profile_df, [(0, 2, 2), (1, 1, 1), (5, 2, 1), (None, 1, 1)], in_order=True
    )


def test_duplicate_payments_must_match_on_all_columns_except_id(spark, tables):
    duplicates = [payment(n, 1, None, "2.50", make_may_datetime(1)) for n in (7, 3, 5)]
    others = [
        payment(1, 1, None, "2.50", make_may_datetime(2)),
        payment(2, 2, None, "2.50", make_may_datetime(1)),
    ]
    duplicates_df = payments.duplicate_payments(
        spark, tables(payments=duplicates + others)
    )
    assert_rows(
        duplicates_df,
        [(1, None, Decimal("2.50"), make_may_datetime(1), 3, 3, Decimal("5.00"))],
    )


def test_open_loans_extend_to_max_table_date_for_known_stores(spark, tables):
    data_dir = tables(
        stores=[
            (store, "1 Road", "Alba", "Erin", make_may_datetime(1)) for store in (1, 2)
        ],
        inventory=[(10 * store, 1, store, make_may_datetime(1)) for store in (1, 2, 3)],
        rentals=[
            rental(1, 10, 1, make_may_datetime(1)),
            rental(2, 20, 1, make_may_datetime(2), make_may_datetime(3)),
            rental(3, 30, 1, make_may_datetime(4)),
        ],
    )
    expected = [
        (1, 1, 1),
        (1, 2, 1),
        (1, 3, 1),
        (1, 4, 1),
        (2, 2, 1),
        (2, 3, 0),
        (2, 4, 0),
    ]
    assert_rows(
        loans.store_open_loans_per_day(spark, data_dir),
        [
            (store, date(2025, 5, day), open_loans)
            for store, day, open_loans in expected
        ],
    )


def test_double_booked_pairs_for_skewed_copy_are_complete_and_spread_across_partitions(
    spark, tables
):
    data_dir = tables(
        rentals=[rental(n, 1, 1, make_may_datetime(1 + n % 28)) for n in range(3000)]
    )
    pairs_df = loans.double_booked_copies(spark, data_dir).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy("task").count().collect()
    ]
    assert (
        sum(partition_sizes) == 4_498_500
        and max(partition_sizes) <= sum(partition_sizes) / 4
    )


def test_ties_can_give_more_customers_than_the_rank_limit(spark, tables):
    amount_by_customer = dict(enumerate("98776"))
    data_dir = tables(
        stores=[(1, "1 Road", "Alba", "Erin", make_may_datetime(1))],
        rental_customers=[
            (n, 1, "Ada", "Lo", None, make_may_datetime(1)) for n in amount_by_customer
        ],
        rentals=[rental(n, 1, n, make_may_datetime(1)) for n in amount_by_customer],
        payments=[payment(n, n, n, amount) for n, amount in amount_by_customer.items()],
    )
    top_customers_df = customers.top_customers_per_country_export(spark, data_dir)
    assert_rows(
        top_customers_df.select("customer_id", "country_rank"),
        [(0, 1), (1, 2), (2, 3), (3, 3)],
    )


def test_films_are_paired_by_customer_overlap(spark, tables):
    film_customers = [
        (1, 1),
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
        (2, 3),
        (3, 3),
        (4, 4),
        (5, 1),
    ]
    data_dir = tables(
        films=[
            (film, "Film", None, Decimal(1), [], make_may_datetime(1))
            for film in range(1, 5)
        ],
        inventory=[(film, film, 1, make_may_datetime(1)) for film in range(1, 6)],
        rentals=[
            rental(n, film, customer, make_may_datetime(1))
            for n, (film, customer) in enumerate(film_customers)
        ],
    )
    assert_rows(
        films.films_rented_together(spark, data_dir),
        [
            (1, 1, 2, 2, 2 / 3),
            (2, 1, 1, 2, 2 / 3),
            (2, 2, 3, 1, 1 / 3),
            (3, 1, 2, 1, 1 / 3),
        ],
    )


def test_email_matching_is_case_insensitive_in_turkish_locale(spark, tables):
    data_dir = tables(
        people=[make_person(1, email="ÉRIK@x.org"), make_person(2, email="érik@x.org")]
    )
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert_rows(
            identity.load_users_with_unique_emails(spark, data_dir),
            [(1, "ÉRIK@x.org", 1)],
        )
        assert_rows(
            identity.people_duplicate_groups(spark, data_dir), [(1, 1, 2), (2, 1, 2)]
        )
    finally:
        locale.setDefault(original_locale)


def test_column_not_in_schema_is_stored_counted_and_profiled(
    spark, small_dir, tmp_path
):
    for name in SCHEMAS:
        extra_column_df = (
            read_table(spark, small_dir, name).limit(3).withColumn("floor", lit(2))
        )
        extra_column_df.write.parquet(f"{tmp_path}/{name}.parquet")
    data_dir = str(tmp_path)
    assert ("stores", 3, 6) in as_tuples(database.rental_database_load(spark, data_dir))
    for profile_df in (
        table_profile(spark, data_dir, "stores"),
        passenger_profile(spark, data_dir),
    ):
        assert "floor" in [row.column_name for row in profile_df.collect()]


def test_read_logs_keeps_dotted_names_distinct_and_never_silently_skips_logs(
    spark, tmp_path
):
    log_names = {
        "app.2025-01-01.log": "app.2025-01-01",
        "app.log.1": "app.log.1",
        "v1.2/a.log": "v1.2",
    }
    (tmp_path / "v1.2").mkdir()
    for path in [*log_names, "v1.2/_SUCCESS"]:
        (tmp_path / path).write_text(path)
    (tmp_path / "app.2025-01-02.log.gz").write_bytes(gzip.compress(b"packed"))
    expected = [
        *((log_name, path) for path, log_name in log_names.items()),
        ("app.2025-01-02", "packed"),
    ]
    assert_rows(read_logs(spark, str(tmp_path)), expected)
    (tmp_path / "v1.2/_boot.log").write_text("ERROR")
    with pytest.raises(ValueError, match="_boot.log"):
        read_logs(spark, str(tmp_path))
