"""Bounded-memory sketches for counts that would otherwise shuffle every distinct value."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, spark_partition_id

# A frequent-items sketch with m counters has a maximum error of 3.5 / m of the total row count.
_ERROR_FACTOR = 3.5

# Sketches are merged in two stages so that no task receives one from every input partition.
_MERGE_GROUPS = 256


def frequent_items(
    df: DataFrame, item: Column, min_share: float, tolerance: float
) -> DataFrame:
    """Find the values that make up at least ``min_share`` of the rows, in a single pass.

    Returns ``item``, its count ``estimate`` and the ``total`` row count. Estimates are within
    ``tolerance * total`` of the true count. Items with a frequency below ``min_share - tolerance``
    are never returned, which bounds the result at ``1 / (min_share - tolerance)`` rows.
    """
    max_error = tolerance / 2
    max_items = math.ceil(1 / (min_share - tolerance))
    num_counters = max(math.ceil(_ERROR_FACTOR / max_error), max_items)
    partial_sketches = (
        df.select(
            item.alias("item"), (spark_partition_id() % _MERGE_GROUPS).alias("group")
        )
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(item, {num_counters})").alias("sketch"),
            count("*").alias("total"),
        )
    )
    # Group everything into a single group so that empty input yields no rows. A global aggregation
    # would fail with no sketches to merge.
    merged_sketch = partial_sketches.groupBy(col("group") >= 0).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_items = inline(expr(f"approx_top_k_estimate(sketch, {max_items})"))
    return merged_sketch.select(top_items.alias("item", "estimate"), "total").filter(
        col("estimate") >= col("total") * (min_share - max_error)
    )
