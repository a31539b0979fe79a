"""Range-partition an ordered table into contiguous shards, minimising the largest shard size.

The minimum feasible capacity is found by binary search with a greedy feasibility check. The search
runs on a histogram of sizes by key range and allows a range with multiple groups to be split
anywhere, so it yields a lower bound. Spark then refines only the ranges around the split points,
until every split point falls between two groups. The result meets the lower bound, so it is optimal.
"""

import json
from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    struct,
    when,
)

from tallyvane.llm.documents import save
from tallyvane.operators.ordering import assign_ids

# A range containing a split point is divided into about 2^10 buckets, as are its neighbours within
# 256 rows. Each pass thus collects at most a few thousand ranges per shard, for any table size.
_FAN_OUT_BITS = 10
_MARGIN_ROWS = 256


class _KeyRange(NamedTuple):
    """Total size and row count for keys in [``low``, ``high``]; one group if ``low == high``."""

    low: int
    high: int
    size: int
    rows: int


def assign_shards(
    rows: DataFrame, key: Column, size: Column, order_by: Column, shards: int
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, the consecutive zero-based row index within it.

    Rows with the same integer ``key`` form a group and go to the same shard. Shards are ordered by
    key, so a text hash shuffles a corpus while an id preserves its order. Within a group, slots
    follow ``order_by``; large groups are numbered in parallel across tasks. The result minimises the
    maximum total ``size`` per shard over all contiguous partitionings.

    Null keys are treated as the smallest possible key, and null or negative sizes as zero. Duplicate
    rows each get their own slot. With fewer groups than shards, the trailing shards are empty. Empty
    input returns no rows. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if shards < 1:
        raise ValueError(f"shards must be positive, not {shards}.")
    keyed = rows.select(
        coalesce(key.cast("long"), lit(-(2**63))).alias("key"),
        order_by.alias("order"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        struct("*").alias("row"),
    )
    ranked = assign_ids(save(keyed, "keyed-rows"), ["key", "order"], "rank", start=0)
    ranges, splits = _find_minimax_boundaries(ranked, shards)
    row_offsets = [0, *accumulate(key_range.rows for key_range in ranges)]
    shard = _bisect_right([ranges[split].low for split in splits], col("key"))
    first_rank = _array_literal([0, *(row_offsets[split] for split in splits)])[
        col("shard")
    ]
    output_row = col("row").withField("shard", col("shard"))
    output_row = output_row.withField("slot", col("rank") - first_rank)
    return (
        ranked.withColumn("shard", shard)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _find_minimax_boundaries(
    keyed: DataFrame, shards: int
) -> tuple[list[_KeyRange], list[int]]:
    """Return key ranges covering the table, and the indices of those that start a new shard."""
    ranges = _summarise_ranges(keyed, lit(True))
    while True:
        size_offsets = [0, *accumulate(key_range.size for key_range in ranges)]
        positions = _find_min_capacity_boundaries(ranges, size_offsets, shards)
        straddling = [
            idx - 1
            for pos in positions
            if size_offsets[idx := bisect_left(size_offsets, pos)] != pos
        ]
        if not straddling:
            splits = [bisect_left(size_offsets, pos) for pos in positions]
            return ranges, _split_largest_shards(splits, size_offsets, shards)
        coarse_ranges = _find_nearby_splittable_ranges(ranges, straddling)
        ranges = sorted(
            set(ranges)
            .difference(coarse_ranges)
            .union(_split_ranges(keyed, coarse_ranges))
        )


def _find_min_capacity_boundaries(
    ranges: Sequence[_KeyRange], size_offsets: Sequence[int], shards: int
) -> list[int]:
    """Return the greedy split positions for the minimum capacity needing at most ``shards``."""

    def try_pack(capacity: int) -> list[int] | None:
        positions, pos = [], 0
        while pos + capacity < size_offsets[-1]:
            if len(positions) == shards - 1:
                return None
            pos += capacity
            idx = bisect_right(size_offsets, pos) - 1
            if ranges[idx].low == ranges[idx].high:
                pos = size_offsets[idx]
            positions.append(pos)
        return positions

    capacities = range(size_offsets[-1] + 1)
    return try_pack(
        bisect_left(
            capacities, True, key=lambda capacity: try_pack(capacity) is not None
        )
    )


def _split_largest_shards(
    splits: list[int], size_offsets: Sequence[int], shards: int
) -> list[int]:
    """Halve the largest splittable shards, since a skewed key can leave some shards unused."""
    while len(splits) < shards - 1:
        spans = pairwise([0, *splits, len(size_offsets) - 1])
        splittable = [(start, stop) for start, stop in spans if stop - start > 1]
        if not splittable:
            break
        start, stop = max(
            splittable, key=lambda span: size_offsets[span[1]] - size_offsets[span[0]]
        )
        midpoint = (size_offsets[start] + size_offsets[stop]) / 2
        insort(
            splits,
            min(
                (abs(size_offsets[idx] - midpoint), idx)
                for idx in range(start + 1, stop)
            )[1],
        )
    return splits


def _find_nearby_splittable_ranges(
    ranges: Sequence[_KeyRange], numbers: Sequence[int]
) -> list[_KeyRange]:
    """Find splittable ranges near the given indices, as moving one split shifts the later ones."""
    row_offsets = [0, *accumulate(key_range.rows for key_range in ranges)]
    nearby = set()
    for idx in numbers:
        start = bisect_left(row_offsets, row_offsets[idx] - _MARGIN_ROWS)
        stop = bisect_right(row_offsets, row_offsets[idx + 1] + _MARGIN_ROWS) - 1
        nearby.update(
            key_range
            for key_range in ranges[start:stop]
            if key_range.low < key_range.high
        )
    return sorted(nearby)


def _split_ranges(keyed: DataFrame, ranges: Sequence[_KeyRange]) -> list[_KeyRange]:
    shifts = [
        max((key_range.high - key_range.low).bit_length() - _FAN_OUT_BITS, 0)
        for key_range in ranges
    ]
    range_idx = _bisect_right([key_range.low for key_range in ranges], col("key")) - 1
    upper_bound = get(
        _array_literal([key_range.high for key_range in ranges]), "number"
    )
    bucket = call_function(
        "shiftright", col("key"), _array_literal(shifts)[col("number")]
    )
    rows_in_range = keyed.withColumn("number", range_idx).filter(
        col("key") <= upper_bound
    )
    return _summarise_ranges(rows_in_range, col("number"), bucket)


def _summarise_ranges(keyed: DataFrame, *group_cols: Column) -> list[_KeyRange]:
    stats = keyed.groupBy(*group_cols).agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    )
    return [_KeyRange(*row[len(group_cols) :]) for row in stats.collect()]


def _bisect_right(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the ``sorted_values`` less than or equal to ``value`` using binary search."""
    values_array = _array_literal(sorted_values)
    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(values_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(_array_literal(steps).cast("array<int>"), lit(0), advance)


def _array_literal(numbers: Sequence[int]) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return from_json(lit(json.dumps(numbers)), "array<bigint>")
