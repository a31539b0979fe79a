"""Tests for the files and tables that jobs write. People, logs and addresses are synthetic."""

import gzip
import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyvane.plans.passengers import cleaning
from tallyvane.plans.people import identity
from tallyvane.plans.rentals import customers, database, films, spend
from tallyvane.plans.text import logs, tagging
from tallyvane.plans.upkeep.stored_tables import append_live_data
from tallyvane.sources.catalog import NamedTable, ensure_database
from tallyvane.sources.csv_files import write_csv
from tallyvane.sources.tables import read_table
from tests.comparing import as_tuples, assert_rows, read_part_files
from tests.datasets import payment, make_person, rental

JANUARY = datetime(2025, 1, 6)
MARCH = datetime(2025, 3, 3)


@pytest.fixture
def shop(tables) -> str:
    """Write rental tables: Ann Zed rents B twice (paying 3 and 4); Zoe Ash rents A and B once."""
    return tables(
        stores=[(1, "1 Test Road", "Alba", "Testland", JANUARY)],
        films=[
            (n, title, None, Decimal(1), ["Action"], JANUARY)
            for n, title in enumerate("BA")
        ],
        inventory=[(10, 0, 1, JANUARY), (11, 1, 1, JANUARY)],
        rental_customers=[
            (1, 1, "Ann", "Zed", None, JANUARY),
            (2, 1, "Zoe", "Ash", None, JANUARY),
        ],
        rentals=[
            rental(1, 10, 1, MARCH),
            rental(2, 10, 1, JANUARY),
            rental(3, 10, 2, MARCH),
            rental(4, 11, 2, MARCH),
        ],
        payments=[
            payment(1, 1, 1, 3),
            payment(2, 1, 2, 4),
            payment(3, 2, 3, 1),
            payment(4, 2, 4, 10),
        ],
    )


def test_spend_export_is_sorted_by_title_last_name_and_date(spark, shop, tmp_path):
    spend.customer_film_spend_export(spark, shop, f"{tmp_path}/spend")
    exported_rows = [
        (
            row["film_title"],
            row["customer_name"],
            row["rental_date"][:7],
            row["total_amount_paid"],
        )
        for row in read_part_files(tmp_path / "spend")
    ]
    assert exported_rows == [
        ("A", "Zoe Ash", "2025-03", "10.00"),
        ("B", "Zoe Ash", "2025-03", "1.00"),
        ("B", "Ann Zed", "2025-01", "7.00"),
        ("B", "Ann Zed", "2025-03", "7.00"),
    ]


def test_reports_use_existing_export_without_source_tables(spark, shop, tmp_path):
    export_dir = f"{tmp_path}/spend"
    missing_dir = f"{tmp_path}/absent"
    spend.customer_film_spend_export(spark, shop, export_dir)
    assert_rows(
        spend.top_films_by_revenue(spark, missing_dir, export_dir),
        [(1, "B", 15), (2, "A", 10)],
    )
    assert_rows(
        spend.revenue_buckets(spark, missing_dir, export_dir),
        [("$10 - $50", 2), ("< $10", 1)],
    )
    per_row_df = spend.films_above_category_average(spark, missing_dir, export_dir)
    assert_rows(per_row_df.select("film_title"), [("A",), ("B",)])
    per_film_df = spend.films_above_category_average(
        spark, missing_dir, export_dir, per_film=True
    )
    assert_rows(per_film_df.select("film_title"), [("B",)])


def test_film_revenue_counts_each_payment_once(spark, shop):
    assert_rows(films.film_revenue(spark, shop), [(0, "B", 3, 8), (1, "A", 1, 10)])


def test_top_customers_are_exported_in_order(spark, shop, tmp_path):
    customers.top_customers_per_country_export(spark, shop, f"{tmp_path}/best")
    assert read_part_files(tmp_path / "best") == [
        {"country": "Testland", "customer_name": "Zoe Ash", "total_payment": "11.00"},
        {"country": "Testland", "customer_name": "Ann Zed", "total_payment": "7.00"},
    ]


def test_database_reload_overwrites_tables(spark, shop):
    db_name = ensure_database(spark)
    first_load = as_tuples(database.rental_database_load(spark, shop, db_name))
    assert_rows(database.rental_database_load(spark, shop, db_name), first_load)


@pytest.mark.usefixtures("cluster_like")
def test_cleaned_passengers_are_written_sorted_by_fare(spark, awkward_dir, tmp_path):
    passengers_df = read_table(spark, awkward_dir, "passengers")
    write_csv(passengers_df, f"{tmp_path}/raw")
    cleaned_df = cleaning.clean_passenger_file(
        spark, f"{tmp_path}/raw", f"{tmp_path}/clean"
    )
    raw_rows = passengers_df.collect()
    complete_rows = [
        row for row in raw_rows if None not in (row.age, row.fare, row.embarked)
    ]
    assert_rows(
        cleaned_df.drop("age_group"), [row for row in complete_rows if row.fare > 0]
    )
    fares = [row["fare"] for row in read_part_files(tmp_path / "clean")]
    assert fares == sorted(fares)


def test_rejected_users_reference_accepted_user_with_same_email(spark, tables):
    emails = ("Ada@Example.test", "ada@example.test", None, None)
    data_dir = tables(
        people=[make_person(n, email=email) for n, email in enumerate(emails)]
    )
    db_name = ensure_database(spark)
    users_df = identity.load_users_with_unique_emails(spark, data_dir, db_name)
    assert_rows(users_df, [(0, "Ada@Example.test", 1), (2, None, 0), (3, None, 0)])
    assert_rows(
        NamedTable(spark, db_name, "rejected_users").read(),
        [(1, "ada@example.test", 0)],
    )


def test_append_defaults_missing_timestamp_and_preserves_explicit_null(spark, frame):
    db_name = ensure_database(spark)
    append_live_data(
        frame([(1, None)], "id bigint, created_at timestamp_ntz"), db_name, MARCH
    )
    stored_df = append_live_data(
        frame([(2, 0.5)], "id bigint, value double"), db_name, MARCH
    )
    assert_rows(stored_df, [(1, None, None), (2, 0.5, MARCH)])


def test_append_uses_current_time_by_default(spark, frame):
    db_name = ensure_database(spark)
    append_live_data(frame([(1,)], "id bigint"), db_name)
    first, second = (
        append_live_data(frame([(2,)], "id bigint"), db_name).orderBy("id").collect()
    )
    assert first.created_at < second.created_at


def test_error_lines_are_found_in_plain_nested_and_gzipped_logs(spark, tmp_path):
    log_dir = tmp_path / "all logs"
    (log_dir / "web.v2").mkdir(parents=True)
    (log_dir / "a+b c.log").write_text("INFO: error\nERROR: disk\nERROR: disk\n")
    (log_dir / "web.v2/part-1").write_text("FATAL_ERROR: down\n")
    (log_dir / "old.log.gz").write_bytes(gzip.compress(b"ERROR: once\n"))
    errors_df = logs.summarise_errors(spark, f"{log_dir}/", f"{tmp_path}/summary")
    expected = [("a+b c", "ERROR: disk")] * 2
    expected += [("old", "ERROR: once"), ("web.v2", "FATAL_ERROR: down")]
    assert_rows(errors_df, expected)
    assert_rows(
        spark.read.text(f"{tmp_path}/summary"), [(":".join(row),) for row in expected]
    )


def test_tagging_preserves_document_id_and_token_position(frame):
    def load_stub_tagger():
        return lambda texts: (
            [(word, word.upper()) for word in text.split()] for text in texts
        )

    documents_df = frame(
        [(1, "rain falls"), (2, ""), (3, None)], "doc_id bigint, text string"
    )
    tagged_df = tagging.tag_documents(documents_df, load_stub_tagger)
    assert_rows(tagged_df, [(1, 0, "rain", "RAIN"), (1, 1, "falls", "FALLS")])
