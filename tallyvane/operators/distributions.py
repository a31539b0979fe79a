"""Exact quantiles and statistics for histograms, density curves and box plots.

All operators use counts per distinct value or per bin, so no group is held in memory.
"""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from tallyvane.functions.numbers import integer_divide
from tallyvane.operators.ordering import cumulative_counts
from tallyvane.operators.skew import lookup_join, materialize_unless_small

QUARTILES = (Decimal("0.25"), Decimal("0.5"), Decimal("0.75"))

# Box-plot fences lie this many interquartile ranges outside the box.
IQR_MULTIPLIER = Decimal("1.5")

# Beyond this many bandwidths a Gaussian kernel is exactly 0 in double precision.
_KERNEL_CUTOFF = 39

_MIN_CURVE_HEIGHT = 1e-12


def nearest_quantile(value_col: str, q: Decimal) -> Column:
    """Aggregate ``cumulative_counts`` to the value at position ``(n - 1) q``, rounded half up."""
    return _value_at(value_col, floor(_quantile_position(q) + Decimal("0.5")))


def linear_quantile(value_col: str, q: Decimal) -> Column:
    """Aggregate ``cumulative_counts`` to the value interpolated at position ``(n - 1) q``."""
    position = _quantile_position(q)
    lower = _value_at(value_col, floor(position))
    upper = _value_at(value_col, ceil(position))
    return lower + (upper - lower) * F.max(position % 1)


def box_stats(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``value_count``, exact quartiles, whiskers and the number of ``outliers`` per group.

    Whiskers are the most extreme values within the fences; outliers lie strictly outside them.
    """
    # Use a struct as a null-safe join key so that null groups also match.
    cumulative_df = cumulative_counts(df, group_cols, value_col).withColumn(
        "_group", struct(*group_cols)
    )
    counts_df = materialize_unless_small(cumulative_df, "placed-values")
    quartiles = [
        linear_quantile(value_col, q).alias(name)
        for name, q in zip(("q1", "median", "q3"), QUARTILES)
    ]
    quartiles_df = counts_df.groupBy("_group").agg(*quartiles)
    fence_offset = (col("q3") - col("q1")) * IQR_MULTIPLIER
    is_inlier = col(value_col).between(
        col("q1") - fence_offset, col("q3") + fence_offset
    )
    return (
        lookup_join(counts_df, quartiles_df, ["_group"])
        .groupBy(*group_cols)
        .agg(
            F.sum("copies").alias("value_count"),
            *(
                F.max(name).cast("double").alias(name)
                for name in ("q1", "median", "q3")
            ),
            F.min(when(is_inlier, col(value_col))).alias("lower_whisker"),
            F.max(when(is_inlier, col(value_col))).alias("upper_whisker"),
            F.sum(when(is_inlier, 0).otherwise(col("copies"))).alias("outliers"),
        )
    )


def histogram(df: DataFrame, value_col: str, bins: int = 20) -> DataFrame:
    """Return the 1-based ``bin``, edges and ``value_count`` of equal-width bins from min to max.

    Each bin includes its lower edge, and the last bin also includes its upper edge. Integers and
    decimals are binned in exact arithmetic. A constant column gets a range of 1 around its value.
    """
    values_df = df.select(col(value_col).alias("value")).filter(
        col("value").isNotNull()
    )
    is_exact = not isinstance(
        values_df.schema["value"].dataType, DoubleType | FloatType
    )
    min_value, max_value = values_df.agg(F.min("value"), F.max("value")).first()
    num_output_bins = 0 if min_value is None else bins
    if min_value == max_value:
        centre = min_value or 0
        half_width = Decimal("0.5") if is_exact else 0.5
        min_value, max_value = centre - half_width, centre + half_width
    scaled = (col("value") - _widened_literal(min_value)) * bins
    span = _widened_literal(max_value - min_value)
    bin_index = integer_divide(scaled, span) if is_exact else floor(scaled / span)
    counts_df = values_df.groupBy(least(bin_index, lit(bins - 1)).alias("id")).count()

    def get_bin_edge(edge_index: Column) -> Column:
        return (_widened_literal(min_value) * bins + span * edge_index).cast(
            "double"
        ) / bins

    return (
        df.sparkSession.range(num_output_bins, numPartitions=1)
        .join(counts_df, "id", "left")
        .select(
            (col("id") + 1).cast("int").alias("bin"),
            get_bin_edge(col("id")).alias("lower_edge"),
            get_bin_edge(col("id") + 1).alias("upper_edge"),
            coalesce("count", lit(0)).alias("value_count"),
        )
    )


def density_curve(
    df: DataFrame, value_col: str, num_points: int = 200, bins: int = 20
) -> DataFrame:
    """Compute a Gaussian kernel density estimate, scaled to overlay a histogram of ``bins`` bins.

    The density is evaluated at evenly spaced points, with the bandwidth set by Scott's rule. Each
    distinct value contributes only to the points within its kernel cutoff. Returns no rows if
    there are fewer than two distinct values.
    """
    values_df = df.select(col(value_col).cast("double").alias("value")).dropna()
    count, min_value, max_value, stddev = values_df.agg(
        F.count("*"), F.min("value"), F.max("value"), stddev_samp("value")
    ).first()
    point = col("id").cast("int").alias("point")
    if min_value == max_value:
        null_double = lit(None).cast("double")
        return df.sparkSession.range(0).select(
            point, null_double.alias("x"), null_double.alias("height")
        )

    bandwidth = stddev * count**-0.2
    step = (max_value - min_value) / (num_points - 1)
    x = when(col("id") == num_points - 1, max_value).otherwise(
        col("id") * step + min_value
    )
    grid_position = (col("value") - min_value) / step
    kernel_radius = _KERNEL_CUTOFF * bandwidth / step
    point_ids = sequence(
        greatest(floor(grid_position - kernel_radius), lit(0)),
        least(ceil(grid_position + kernel_radius), lit(num_points - 1)),
    )
    distance = (x - col("value")) / bandwidth
    weights_df = (
        values_df.groupBy("value")
        .count()
        .withColumn("id", explode(point_ids))
        .groupBy("id")
        .agg(F.sum(col("count") * exp(-distance * distance / 2)).alias("weight"))
    )
    height = col("weight") * (
        (max_value - min_value) / bins / (bandwidth * math.sqrt(2 * math.pi))
    )
    thresholded_height = when(height >= _MIN_CURVE_HEIGHT, height).otherwise(0.0)
    grid_df = df.sparkSession.range(num_points, numPartitions=1)
    return grid_df.join(weights_df, "id", "left").select(
        point, x.alias("x"), thresholded_height.alias("height")
    )


def _quantile_position(q: Decimal) -> Column:
    return (col("group_rows") - 1) * lit(q)


def _value_at(value_col: str, index: Column) -> Column:
    return F.max(when(col("rows_below") <= index, col(value_col)))


def _widened_literal(number: int | float | Decimal) -> Column:
    """Build a literal, widening integers to decimals to avoid overflow in multiplication."""
    return lit(Decimal(number) if isinstance(number, int) else number)
