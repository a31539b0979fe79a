"""Data quality checks for the input tables: column profiling and constraint validation."""

from pyspark.sql import DataFrame, SparkSession

from tallyvane.operators.constraints import Constraints, find_violations
from tallyvane.operators.profiling import profile_columns
from tallyvane.plans.weather.store import OBSERVATION_KEY
from tallyvane.sources.tables import read_table, read_table_with_merged_schema

RULES = {
    "places": Constraints("place_id", primary_key=True, not_null=["name"]),
    "weather_readings": Constraints(
        "reading_id", primary_key=True, unique=OBSERVATION_KEY
    ),
    "rentals": Constraints(
        "rental_id",
        foreign_keys={"inventory_id": "inventory", "customer_id": "rental_customers"},
    ),
    "payments": Constraints(
        "payment_id",
        foreign_keys={"customer_id": "rental_customers", "rental_id": "rentals"},
    ),
    "inventory": Constraints(
        "inventory_id", foreign_keys={"film_id": "films", "store_id": "stores"}
    ),
    "rental_customers": Constraints("customer_id", foreign_keys={"store_id": "stores"}),
    "films": Constraints("film_id"),
    "stores": Constraints("store_id"),
}


def table_profile(
    spark: SparkSession, data_dir: str, table: str = "weather_readings"
) -> DataFrame:
    """Profile each column's nulls, min, max and exact quartiles to check a table before loading."""
    return profile_columns(read_table_with_merged_schema(spark, data_dir, table))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per table, violated constraint and row ID. Valid tables produce no rows."""
    return find_violations(
        {name: read_table(spark, data_dir, name) for name in RULES}, RULES
    )
