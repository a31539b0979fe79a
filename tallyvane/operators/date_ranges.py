"""Half-open date ranges ``[from_date, to_date)``.

A null ``to_date`` means the range is open-ended. Adjacent ranges do not overlap, and empty or
reversed ranges overlap nothing.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    regexp_extract,
    struct,
    unix_date,
    when,
)

from tallyvane.functions.times import parse_date
from tallyvane.operators.reshaping import expand_range
from tallyvane.operators.skew import many_to_many_join, summary_join

# Cell widths, in days, of the calendar grids used to bucket ranges.
_GRID_WIDTHS = (8, 64, 512)

# Single-cell fallback grid for ranges that are open-ended or longer than the widest cell.
_WHOLE_CALENDAR = 0

# Sentinel end day for open-ended ranges, later than any date.
_UNBOUNDED_END = 2**31 - 1

_RANGE_PATTERN = r"\A([\[(])\s*([0-9-]+)\s*,\s*([0-9-]*)\s*([\])])\z"


def parse_range(text: Column) -> Column:
    """Parse text such as ``[2025-08-20,2025-08-25)`` into a half-open range; null if malformed.

    Square brackets mark inclusive bounds and parentheses exclusive ones. The end date is optional.
    """
    left_bracket, start_str, end_str, right_bracket = (
        regexp_extract(text, _RANGE_PATTERN, n) for n in (1, 2, 3, 4)
    )
    start = date_add(parse_date(start_str), (left_bracket == "(").cast("int"))
    end = date_add(parse_date(end_str), (right_bracket == "]").cast("int"))
    is_valid = start.isNotNull() & (end.isNotNull() | (end_str == ""))
    return when(is_valid, struct(start.alias("from_date"), end.alias("to_date")))


def filter_overlapping(ranges_df: DataFrame, start: date, end: date) -> DataFrame:
    """Return the rows whose range overlaps ``[start, end)``."""
    if start >= end:
        return ranges_df.limit(0)
    # Simple comparisons with the two dates allow predicate pushdown to skip whole row groups.
    from_date = col("from_date")
    to_date = col("to_date")
    return ranges_df.filter(
        (from_date < end)
        & (to_date.isNull() | ((to_date > start) & (to_date > from_date)))
    )


def find_overlapping_pairs(
    ranges_df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Find each unique pair of rows with equal keys and overlapping ranges.

    Returns the keys, ``id_a < id_b``, ``overlap_from`` and ``overlap_to``.

    Two ranges overlap when the later start lies inside the other range. Each range is bucketed
    into the one or two cells it spans in the finest grid that fits it, and each start date is
    joined to its cell in every grid. Only rows that are close in time are compared, so the cost
    scales with the number of overlaps rather than quadratically with the rows per key. The join
    for a skewed cell is spread across many tasks.
    """
    start, end = col("from_date"), col("to_date")
    valid_df = _drop_empty_ranges(ranges_df)
    length_days = datediff(end, start)
    grid_width = coalesce(
        *(when(length_days <= width, width) for width in _GRID_WIDTHS),
        lit(_WHOLE_CALENDAR),
    )
    spanned_cells = array_distinct(array(_cell(start), _cell(date_sub(end, 1))))
    earlier_df = valid_df.withColumn("_grid", grid_width).select(
        *keys,
        "_grid",
        explode(spanned_cells).alias("_cell"),
        col(id_col).alias("earlier_id"),
        start.alias("earlier_from"),
        end.alias("earlier_to"),
    )
    later_df = valid_df.select(
        *keys,
        id_col,
        start,
        end,
        explode(lit([*_GRID_WIDTHS, _WHOLE_CALENDAR])).alias("_grid"),
    ).withColumn("_cell", _cell(start))

    starts_after = (col("earlier_from") < start) | (
        (col("earlier_from") == start) & (col("earlier_id") < col(id_col))
    )
    starts_inside = col("earlier_to").isNull() | (start < col("earlier_to"))
    return (
        many_to_many_join(later_df, earlier_df, [*keys, "_grid", "_cell"], col(id_col))
        .filter(starts_after & starts_inside)
        .select(
            *keys,
            least("earlier_id", id_col).alias("id_a"),
            greatest("earlier_id", id_col).alias("id_b"),
            start.alias("overlap_from"),
            least("earlier_to", end).alias("overlap_to"),
        )
    )


def count_overlaps(ranges_df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Count each non-empty range's ``overlaps`` with other ranges that have the same keys.

    The count is the number of ranges that start before it ends, minus those that have ended by
    its start, minus one for itself. No pairs are generated, so the cost is linear however many
    ranges overlap.
    """
    bounds_df = _explode_bounds(ranges_df, [*keys, id_col])
    totals_df = _running_totals(bounds_df, keys)
    signed_count = when(col("is_end") == 1, col("started_before")).otherwise(
        -col("ended")
    )
    joined_df = summary_join(bounds_df, totals_df, [*keys, "day"])
    return joined_df.groupBy(*keys, id_col).agg(
        (F.sum(signed_count) - 1).alias("overlaps")
    )


def daily_coverage(
    ranges_df: DataFrame, keys: Sequence[str], last_date: date | None
) -> DataFrame:
    """Count active ``ranges`` per key and ``date``, from the key's first start to ``last_date``."""
    last_day = unix_date(lit(last_date).cast("date"))
    totals_df = _running_totals(
        _explode_bounds(ranges_df, keys).filter(col("day") <= last_day), keys
    )
    next_change = lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    intervals_df = totals_df.withColumn("last_day", coalesce(next_change - 1, last_day))
    return expand_range(intervals_df, col("day"), col("last_day"), "step").select(
        *keys,
        date_from_unix_date("step").alias("date"),
        (col("started") - col("ended")).alias("ranges"),
    )


def _drop_empty_ranges(ranges_df: DataFrame) -> DataFrame:
    start, end = col("from_date"), col("to_date")
    return ranges_df.filter(start.isNotNull() & (end.isNull() | (start < end)))


def _explode_bounds(ranges_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode each non-empty range into a start row and an end row, each with its epoch ``day``."""
    epoch_days = array(
        unix_date("from_date"), coalesce(unix_date("to_date"), lit(_UNBOUNDED_END))
    )
    return _drop_empty_ranges(ranges_df).select(
        *columns, posexplode(epoch_days).alias("is_end", "day")
    )


def _running_totals(bounds_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count cumulative starts and ends by day. Each key's window has at most one row per day."""
    daily_df = bounds_df.groupBy(*keys, "day").agg(
        F.sum(1 - col("is_end")).alias("starts"), F.sum("is_end").alias("ends")
    )
    running_window = Window.partitionBy(*keys).orderBy("day")
    cumulative_starts = F.sum("starts").over(running_window)
    return daily_df.select(
        *keys,
        "day",
        cumulative_starts.alias("started"),
        (cumulative_starts - col("starts")).alias("started_before"),
        F.sum("ends").over(running_window).alias("ended"),
    )


def _cell(day: Column) -> Column:
    grid_width = col("_grid")
    return when(grid_width == _WHOLE_CALENDAR, 0).otherwise(
        floor(unix_date(day) / grid_width)
    )
