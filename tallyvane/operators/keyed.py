"""Deduplicate and upsert rows by key."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    max_by,
    min_by,
    struct,
    when,
)

from tallyvane.operators.skew import fits_broadcast


def all_not_null(columns: Sequence[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this treats NaN as a value."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Partial aggregation leaves one row per key in each task before the shuffle, so hot keys do
    not cause skew.
    """
    return _deduplicate_by_key(
        df, keys, min_by(_non_key_struct(df, keys), struct(*order_by))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``; see :func:`first_per_key`."""
    return _deduplicate_by_key(
        df, keys, max_by(_non_key_struct(df, keys), struct(*order_by))
    )


def most_frequent(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's most frequent non-null value and its number of ``occurrences``.

    Ties resolve to the smallest value. Unlike the built-in ``mode``, this never holds all distinct
    values of a key in memory.
    """
    counts_df = df.groupBy(*keys, value_col).agg((-count(value_col)).alias("_rarity"))
    modes_df = first_per_key(counts_df, keys, ["_rarity", value_col])
    return modes_df.select(*keys, value_col, (-col("_rarity")).alias("occurrences"))


def filter_new_rows(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch_df`` whose key has no nulls and is absent from ``target_df``.

    If only the batch keys are small enough to broadcast, a map-side semi join filters the target
    keys first, so only those that also occur in the batch are shuffled.
    """
    keys = list(keys)
    target_keys_df = target_df.select(keys)
    batch_keys_df = batch_df.select(keys)
    if not fits_broadcast(target_keys_df) and fits_broadcast(batch_keys_df):
        target_keys_df = target_keys_df.join(
            broadcast(batch_keys_df), keys, "left_semi"
        )
    new_df = batch_df.filter(all_not_null(keys)).join(
        target_keys_df.distinct(), keys, "left_anti"
    )
    return new_df.select(batch_df.columns)


def upsert(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    update: Sequence[str] | None = None,
) -> DataFrame:
    """Merge ``batch_df`` into ``target_df``; both must have at most one row per key.

    Rows with new keys are inserted. Matched rows take the batch's values, including nulls, for the
    ``update`` columns, or are fully replaced if ``update`` is None. The added ``action`` column
    records the outcome: ``kept``, ``inserted``, ``updated`` or ``replaced``.
    """
    value_cols = [name for name in target_df.columns if name not in keys]
    old, new = col("_old"), col("_new")
    joined_df = target_df.select(*keys, struct(*value_cols).alias("_old")).join(
        batch_df.select(*keys, struct(*value_cols).alias("_new")),
        list(keys),
        "full_outer",
    )

    def merge_column(name: str) -> Column:
        if name in keys:
            return col(name)
        source = (
            coalesce(new, old)
            if update is None or name in update
            else coalesce(old, new)
        )
        return source[name].alias(name)

    action = (
        when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .otherwise("replaced" if update is None else "updated")
    )
    return joined_df.select(
        *map(merge_column, target_df.columns), action.alias("action")
    )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns on the rows that match ``condition``, leaving other rows unchanged."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in keys))


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    deduplicated_df = df.groupBy(*keys).agg(agg_expr.alias("_chosen"))
    return deduplicated_df.select(*keys, "_chosen.*").select(df.columns)
