"""Column-level data profiling."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    stddev_samp,
    struct,
)
from pyspark.sql.types import (
    AtomicType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from tallyvane.functions.numbers import format_fixed_point
from tallyvane.functions.times import wall_clock
from tallyvane.operators.distributions import QUARTILES, nearest_quantile
from tallyvane.operators.ordering import cumulative_counts

_QUARTILE_NAMES = ("q25", "q50", "q75")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, counts, min and max.

    Numeric columns also get their mean, sample standard deviation and exact nearest-rank quartiles.
    Other atomic columns report their min and max as strings. No column is read more than twice.
    """
    # Aggregate string columns separately, since their min and max disable whole-stage codegen.
    string_fields = [
        field for field in df.schema if isinstance(field.dataType, StringType)
    ]
    other_fields = [field for field in df.schema if field not in string_fields]
    summary_dfs = [
        df.agg(array(*map(_column_stats, fields)).alias("columns")).select(
            inline("columns")
        )
        for fields in (other_fields, string_fields)
        if fields
    ]
    profile_df = reduce(DataFrame.union, summary_dfs)
    return profile_df.join(_compute_quartiles(df), "column_name", "left").select(
        "column_name",
        "data_type",
        "value_count",
        "null_count",
        "mean",
        "std",
        "min_value",
        *_QUARTILE_NAMES,
        "max_value",
        "min_text",
        "max_text",
    )


def column_ranges(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, ``null_count``, min and max per group and column in one pass.

    Min and max use the column's native ordering and are returned as strings, with floating-point
    values formatted to two decimal places.
    """

    def build_range_stats(field: StructField) -> Column:
        column = _quoted_column(field)
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(column.isNull()).alias("null_count"),
            _format_value(F.min(column), field).alias("min_value"),
            _format_value(F.max(column), field).alias("max_value"),
        )

    stats = array(
        *(
            build_range_stats(field)
            for field in df.schema
            if field.name not in group_cols
        )
    )
    return (
        df.groupBy(*group_cols)
        .agg(stats.alias("columns"))
        .select(*group_cols, inline("columns"))
    )


def _column_stats(field: StructField) -> Column:
    column = _quoted_column(field)
    is_numeric = isinstance(field.dataType, NumericType)
    has_text_stats = isinstance(field.dataType, AtomicType) and not is_numeric

    def aggregate_as_double(agg_func) -> Column:
        return (agg_func(column.cast("double")) if is_numeric else lit(None)).cast(
            "double"
        )

    def aggregate_as_string(agg_func) -> Column:
        return (
            _format_value(agg_func(column), field)
            if has_text_stats
            else lit(None).cast("string")
        )

    return struct(
        lit(field.name).alias("column_name"),
        lit(field.dataType.simpleString()).alias("data_type"),
        count(column).alias("value_count"),
        count_if(column.isNull()).alias("null_count"),
        aggregate_as_double(avg).alias("mean"),
        aggregate_as_double(stddev_samp).alias("std"),
        aggregate_as_double(F.min).alias("min_value"),
        aggregate_as_double(F.max).alias("max_value"),
        aggregate_as_string(F.min).alias("min_text"),
        aggregate_as_string(F.max).alias("max_text"),
    )


def _compute_quartiles(df: DataFrame) -> DataFrame:
    name_value_pairs = [
        struct(lit(field.name), _quoted_column(field).cast("double"))
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    ]
    pairs_array = array(*name_value_pairs).cast(
        "array<struct<column_name: string, value: double>>"
    )
    unpivoted_df = df.select(inline(pairs_array))
    counts_df = cumulative_counts(
        unpivoted_df, ["column_name"], "value", around=QUARTILES
    )
    return counts_df.groupBy("column_name").agg(
        *(
            nearest_quantile("value", q).alias(name)
            for name, q in zip(_QUARTILE_NAMES, QUARTILES)
        )
    )


def _format_value(value: Column, field: StructField) -> Column:
    """Format a value as a string, with floats to two decimal places and timestamps in UTC."""
    if isinstance(field.dataType, DoubleType | FloatType):
        return format_fixed_point(value)
    if isinstance(field.dataType, TimestampType):
        value = wall_clock(value)
    return value.cast("string")


def _quoted_column(field: StructField) -> Column:
    return col("`" + field.name.replace("`", "``") + "`")
