"""Detect and remove per-group outliers by z-score."""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    max_by,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from tallyvane.operators.keyed import all_not_null
from tallyvane.operators.skew import compact, lookup_join, summary_join
from tallyvane.scratch import materialize

# Relative tolerance for rounding error: a value this close to the threshold counts as equal to it.
_ROUNDING_TOLERANCE = 1e-10


def baselines(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``mean_<value_col>`` and sample ``std_<value_col>`` for each non-constant group."""
    return (
        df.groupBy(*keys)
        .agg(
            avg(value_col).alias(f"mean_{value_col}"),
            stddev_samp(value_col).alias(f"std_{value_col}"),
            (F.min(value_col) < F.max(value_col)).alias("_varies"),
        )
        .filter("_varies")
        .drop("_varies")
    )


def filter_by_zscore(
    joined_df: DataFrame, value_col: str, threshold: float
) -> DataFrame:
    """Add ``<value_col>_zscore`` and keep the rows where its absolute value exceeds ``threshold``.

    The rows must already be joined to their baselines.
    """
    zscore = try_divide(
        col(value_col) - col(f"mean_{value_col}"), col(f"std_{value_col}")
    )
    return joined_df.withColumn(f"{value_col}_zscore", zscore).filter(
        F.abs(f"{value_col}_zscore") > threshold
    )


def zscore_anomalies(
    df: DataFrame, keys: Sequence[str], value_col: str, threshold: float = 2.0
) -> DataFrame:
    """Return rows strictly more than ``threshold`` standard deviations from their group's mean."""
    joined_df = summary_join(df, baselines(df, keys, value_col), keys)
    projected_df = joined_df.select(
        *df.columns, f"mean_{value_col}", f"std_{value_col}"
    )
    return filter_by_zscore(projected_df, value_col, threshold)


def remove_outliers_iteratively(
    df: DataFrame, keys: Sequence[str], value_col: str, threshold: float = 3.0
) -> DataFrame:
    """Iteratively remove each group's outliers until none remain (sigma clipping).

    Returns the keys, the ``kept`` and ``removed`` counts, the number of ``passes`` that removed
    values, and the ``mean`` and ``std`` of the remaining values. A value exactly ``threshold``
    standard deviations from the mean is kept. Rows with a null key or value are ignored.

    Each pass runs on distributed counts of distinct values, and only groups that had outliers
    continue to the next pass.
    """
    if threshold < 1:
        raise ValueError("A threshold below 1 could remove every value of a group.")

    def checkpoint(intermediate_df: DataFrame) -> DataFrame:
        return compact(materialize(intermediate_df, "peeling"))

    def is_outlier(column: str) -> Column:
        limit = col("std") * (threshold * (1 + _ROUNDING_TOLERANCE))
        return coalesce(
            (limit > 0) & (F.abs(col(column) - col("mean")) > limit), lit(False)
        )

    non_null_df = df.filter(all_not_null([*keys, value_col]))
    counts_df = non_null_df.groupBy(
        *keys, col(value_col).cast("double").alias("value")
    ).count()
    has_outliers = is_outlier("least") | is_outlier("greatest")
    pass_stats_dfs = []
    for pass_index in count():
        counts_df = checkpoint(counts_df)
        moments_df = checkpoint(_compute_moments(counts_df, keys))
        pass_stats_dfs.append(moments_df.withColumn("passes", lit(pass_index)))
        if moments_df.filter(has_outliers).isEmpty():
            break
        joined_df = lookup_join(counts_df, moments_df.filter(has_outliers), keys)
        counts_df = joined_df.filter(~is_outlier("value")).select(counts_df.columns)
    return (
        reduce(DataFrame.unionByName, pass_stats_dfs)
        .groupBy(*keys)
        .agg(
            F.min("kept").alias("kept"),
            (F.max("kept") - F.min("kept")).alias("removed"),
            F.max("passes").alias("passes"),
            max_by("mean", "passes").alias("mean"),
            max_by("std", "passes").alias("std"),
        )
    )


def _compute_moments(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute group statistics, using two-pass variance to avoid catastrophic cancellation."""
    value, frequency = col("value"), col("count")
    min_value = F.min(value)
    max_value = F.max(value)
    row_count = F.sum(frequency)
    mean = when(min_value == max_value, min_value).otherwise(
        F.sum(value * frequency) / row_count
    )
    with_mean_df = summary_join(
        counts_df, counts_df.groupBy(*keys).agg(mean.alias("mean")), keys
    )
    sum_of_squares = F.sum(F.pow(value - col("mean"), 2) * frequency)
    return with_mean_df.groupBy(*keys, "mean").agg(
        row_count.alias("kept"),
        sqrt(try_divide(sum_of_squares, row_count - 1)).alias("std"),
        min_value.alias("least"),
        max_value.alias("greatest"),
    )
