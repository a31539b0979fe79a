"""Aggregate statistics and row-level checks for the people registry."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc,
    col,
    collect_list,
    count,
    count_if,
    desc,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tallyvane.functions.strings import full_name, is_email, extract_value_by_key
from tallyvane.functions.times import age_in_years, parse_date
from tallyvane.operators.ordering import top_rows
from tallyvane.operators.skew import lookup_join
from tallyvane.sources.tables import read_table

AGES_AS_OF = date(2025, 9, 1)


def age(as_of: date = AGES_AS_OF) -> Column:
    """Return age in whole years, or null if the birth date is not a valid ``yyyy-MM-dd`` date."""
    return age_in_years(parse_date(col("date_of_birth")), as_of)


def people_older_than_50(
    spark: SparkSession, data_dir: str, as_of: date = AGES_AS_OF
) -> DataFrame:
    """Count all people, those older than 50 and those whose age is unknown."""
    ages = read_table(spark, data_dir, "people").select(age(as_of).alias("age"))
    return ages.agg(
        count("*").alias("total_people"),
        count_if(col("age") > 50).alias("older_than_50"),
        count_if(col("age").isNull()).alias("unknown_age"),
    )


def people_age_distribution(
    spark: SparkSession, data_dir: str, as_of: date = AGES_AS_OF
) -> DataFrame:
    """Count people by age, sorted by ascending count."""
    return (
        read_table(spark, data_dir, "people")
        .groupBy(age(as_of).alias("age"))
        .agg(count("*").alias("people_count"))
        .orderBy("people_count", "age")
    )


def people_by_job_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headcount and mean salary per job title."""
    # Averaging decimals would round to six places, so divide the exact sum by the count instead.
    mean_salary = try_divide(F.sum("salary").cast("double"), count("salary"))
    return (
        read_table(spark, data_dir, "people")
        .groupBy("job_title")
        .agg(count("*").alias("people_count"), mean_salary.alias("avg_salary"))
    )


def people_salary_extremes(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the full records of the ``n`` lowest-paid and ``n`` highest-paid people."""
    people_with_salary = read_table(spark, data_dir, "people").filter(
        col("salary").isNotNull()
    )

    def get_top_n(direction: str, sort_order: Column) -> DataFrame:
        ranked = top_rows(people_with_salary, [sort_order, "person_id"], n)
        return ranked.select(lit(direction).alias("direction"), "*")

    return get_top_n("ascending", asc("salary")).union(
        get_top_n("descending", desc("salary"))
    )


def shared_birthday_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``namesakes`` count per shared birth date and name, plus the date's total count.

    Names are never collected per date, so this scales to heavy skew such as a placeholder date.
    """
    name_counts = _names_by_birth_date(spark, data_dir)
    shared_dates = (
        name_counts.groupBy("dob")
        .agg(F.sum("namesakes").alias("people_count"))
        .filter(col("people_count") > 1)
    )
    return lookup_join(name_counts, shared_dates, ["dob"])


def shared_birthdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per birth date shared by multiple people, with a sorted array of their names.

    Duplicate names are shuffled as counts and only expanded in the final array. Each array is still
    a single value, so use :func:`shared_birthday_names` if a date may have millions of people.
    """
    non_null_entry = when(col("name").isNotNull(), struct("name", "namesakes"))
    repeated_names = transform(
        sort_array(collect_list(non_null_entry)),
        lambda entry: array_repeat(entry["name"], entry["namesakes"].cast("int")),
    )
    return (
        _names_by_birth_date(spark, data_dir)
        .groupBy("dob")
        .agg(
            F.sum("namesakes").alias("people_count"),
            flatten(repeated_names).alias("names"),
        )
        .filter(col("people_count") > 1)
    )


def email_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each person's email address passes a basic format check."""
    people = read_table(spark, data_dir, "people")
    return people.select("person_id", "email", is_email(col("email")).alias("is_email"))


def preference_lookup(
    spark: SparkSession, data_dir: str, key: str = "theme"
) -> DataFrame:
    """Extract the value of ``key`` from each person's key-value preferences as ``<key>_pref``."""
    preference = extract_value_by_key(col("preferences"), key)
    people = read_table(spark, data_dir, "people")
    return people.select("person_id", "email", preference.alias(f"{key}_pref"))


def _names_by_birth_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "people")
        .groupBy(
            parse_date(col("date_of_birth")).alias("dob"),
            full_name("first_name", "last_name").alias("name"),
        )
        .agg(count("*").alias("namesakes"))
        .filter(col("dob").isNotNull())
    )
