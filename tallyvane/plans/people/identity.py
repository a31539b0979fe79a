"""Deduplication and entity resolution for person records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif

from tallyvane.functions.strings import lower_case
from tallyvane.operators.components import find_connected_components
from tallyvane.operators.skew import summary_join
from tallyvane.scratch import materialize
from tallyvane.session import run_concurrently
from tallyvane.sources.catalog import NamedTable, ensure_database
from tallyvane.sources.tables import read_table


def deduplicate_by_email(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate users by case-insensitive email, keeping the lowest ``person_id``.

    Returns the accepted users with their count of ``rejected`` duplicates, and the rejected users
    with the ``kept_person_id`` of the retained record. Null emails are never treated as duplicates.
    """
    normalized = users.withColumn("_address", lower_case("email"))
    duplicate_emails = (
        normalized.groupBy("_address")
        .agg(
            F.min("person_id").alias("kept_person_id"),
            (count("*") - 1).alias("rejected"),
        )
        .filter(col("rejected") > 0)
    )
    joined = materialize(
        summary_join(normalized, duplicate_emails, ["_address"], "left"), "claims"
    )
    is_duplicate = coalesce(col("person_id") != col("kept_person_id"), lit(False))
    accepted = (
        joined.filter(~is_duplicate)
        .select(*users.columns, "rejected")
        .fillna({"rejected": 0})
    )
    return accepted, joined.filter(is_duplicate).select(
        *users.columns, "kept_person_id"
    )


def load_users_with_unique_emails(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load and return ``users``, deduplicated by email. Write duplicates to ``rejected_users``."""
    database = ensure_database(spark, database)
    people = read_table(spark, data_dir, "people").select("person_id", "email")
    accepted, rejected = deduplicate_by_email(people)
    users_table, rejected_table = (
        NamedTable(spark, database, name) for name in ("users", "rejected_users")
    )
    run_concurrently(
        spark,
        lambda: users_table.replace(accepted),
        lambda: rejected_table.replace(rejected),
    )
    return users_table.read()


def people_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records into connected components linked by email (case-insensitive) or phone."""
    match_keys = [
        nullif(column, lit("")) for column in (lower_case("email"), col("phone"))
    ]
    return find_connected_components(
        read_table(spark, data_dir, "people"), "person_id", match_keys
    )
