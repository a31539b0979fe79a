"""Split a table into consecutive periods for backfills and replays."""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyvane.functions.times import timestamp_ntz_literal


def split_by_period(
    df: DataFrame, time_col: str, period_starts: Sequence[date | datetime]
) -> list[DataFrame]:
    """Return one DataFrame per period, with each row in exactly one; null times go to the first.

    A new period begins at each of the ascending ``period_starts``. Pass timezone-aware datetimes
    for a ``TIMESTAMP`` column and naive ones for ``TIMESTAMP_NTZ``.
    """
    if not period_starts:
        return [df]
    time = col(time_col)
    boundaries = [_time_literal(start) for start in period_starts]
    bounded_filters = [
        (time >= lower) & (time < upper) for lower, upper in pairwise(boundaries)
    ]
    period_filters = [
        time.isNull() | (time < boundaries[0]),
        *bounded_filters,
        time >= boundaries[-1],
    ]
    return [df.filter(condition) for condition in period_filters]


def _time_literal(value: date | datetime) -> Column:
    is_naive = isinstance(value, datetime) and value.tzinfo is None
    return timestamp_ntz_literal(value) if is_naive else lit(value)
