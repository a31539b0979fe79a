"""Sort, number and rank rows without moving a large table or group into a single task.

Rows are range-partitioned into ordered slices. Each slice is numbered independently, and a small
table of slice totals supplies the offsets.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from tallyvane.operators.skew import fits_one_task, summary_join
from tallyvane.scratch import materialize

# Each slice's running total covers at most 2^16 distinct values.
_SLICE_SIZE_LOG2 = 16


def sort_with_salt(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort globally, salting with the partition ID so a hot sort key can span many partitions."""
    salted_df = rows.withColumn("_origin", spark_partition_id())
    return salted_df.orderBy(*order_by, "_origin").drop("_origin")


def assign_ids(
    rows: DataFrame, order_by: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive IDs beginning at ``start``, in the given order."""
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced_df = materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        ),
        "numbered",
    )
    # One row per shuffle partition, regardless of the data size.
    slice_stats_df = sliced_df.groupBy("_slice").agg(
        count("*").alias("size"), F.min("_serial").alias("first_serial")
    )
    preceding_rows = F.sum("size").over(Window.orderBy("_slice")) - col("size")
    offsets_df = slice_stats_df.select(
        "_slice", (preceding_rows - col("first_serial")).alias("_shift")
    )
    row_id = col("_serial") + col("_shift") + start
    return sliced_df.join(broadcast(offsets_df), "_slice").select(
        row_id.alias(name), *rows.columns
    )


def cumulative_counts(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    around: Sequence[Decimal] = (),
) -> DataFrame:
    """Compute cumulative counts, with one row per group and distinct non-null value.

    ``copies`` counts the rows with that value, ``rows_below`` those with a smaller value and
    ``group_rows`` all those with a non-null value. If ``around`` lists quantiles, values that are
    not needed to compute them may be omitted.

    Columns such as prices have low cardinality regardless of row count. The size of the counts is
    therefore checked first, and they are split into slices only if too large for one task.
    """
    non_null_df = rows.filter(col(value_col).isNotNull())
    counts_df = non_null_df.groupBy(*group_cols, value_col).agg(
        count("*").alias("copies")
    )
    if not fits_one_task(counts_df):
        counts_df = materialize(counts_df, "value-counts")
    if fits_one_task(counts_df):
        return _accumulate_by_group(counts_df, group_cols, value_col)
    return _accumulate_by_slice(counts_df, group_cols, value_col, around)


def rank_descending(
    rows: DataFrame, group_cols: Sequence[str], score_col: str, name: str
) -> DataFrame:
    """Rank rows by descending score within groups of any size.

    The rank is 1 plus the number of rows in the group with a higher score. Rows with a null group
    or score are dropped. ``rows`` is read twice.
    """
    rows_above = col("group_rows") - col("rows_below") - col("copies")
    ranks_df = cumulative_counts(rows, group_cols, score_col).select(
        *group_cols, score_col, (rows_above + 1).alias(name)
    )
    return summary_join(rows, ranks_df, [*group_cols, score_col]).select(
        *rows.columns, name
    )


def top_rows(rows: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a leading 1-based ``position`` column.

    Each task keeps its local top ``n``, and only the final ``n`` rows are numbered.
    """
    position = row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def _accumulate_by_group(
    counts_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    rows_below = F.sum("copies").over(group_window.orderBy(value_col)) - col("copies")
    group_total = F.sum("copies").over(group_window)
    return counts_df.withColumns({"rows_below": rows_below, "group_rows": group_total})


def _accumulate_by_slice(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    around: Sequence[Decimal],
) -> DataFrame:
    """Compute cumulative counts slice by slice.

    If ``around`` lists quantiles, slices containing none of them are pruned before reshuffling.
    """
    # Groups may interleave within a partition: sorting by the value alone is much cheaper.
    sorted_df = counts_df.repartitionByRange(
        *group_cols, value_col
    ).sortWithinPartitions(value_col)
    slice_id = shiftright(monotonically_increasing_id(), _SLICE_SIZE_LOG2)
    sliced_df = materialize(sorted_df.withColumn("_slice", slice_id), "sliced-counts")
    # Use a struct as a null-safe join key so that null groups also match.
    join_key = struct(*group_cols, "_slice")
    group_window = Window.partitionBy(*group_cols)
    slice_offset = F.sum("_size").over(group_window.orderBy("_slice")) - col("_size")
    group_total = F.sum("_size").over(group_window)
    slice_stats_df = (
        sliced_df.groupBy(*group_cols, "_slice")
        .agg(F.sum("copies").alias("_size"))
        .withColumns(
            {"_part": join_key, "_before": slice_offset, "group_rows": group_total}
        )
        .drop(*group_cols, "_slice")
    )
    if around:
        slice_stats_df = slice_stats_df.filter(
            reduce(or_, map(_slice_covers_quantile, around))
        )
    local_offset = F.sum("copies").over(
        Window.partitionBy("_part").orderBy(value_col)
    ) - col("copies")
    return summary_join(
        sliced_df.withColumn("_part", join_key), slice_stats_df, ["_part"]
    ).select(
        *group_cols,
        value_col,
        "copies",
        (col("_before") + local_offset).alias("rows_below"),
        "group_rows"
    )


def _slice_covers_quantile(q: Decimal) -> Column:
    """Check whether a slice has the row on either side of position ``(n - 1) q`` in its group."""
    position = (col("group_rows") - 1) * lit(q)
    return (position > col("_before") - 1) & (position < col("_before") + col("_size"))
