"""Skew-aware joins that keep partitions balanced when a few hot keys dominate the data."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyvane.operators.sketches import frequent_items
from tallyvane.scratch import materialize
from tallyvane.session import shuffle_partitions

# Join types in which the result for a fact row does not depend on the other fact rows.
_SALTABLE_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Minimum frequency of a hot key. This keeps the list of hot keys below 20,000 small rows.
_MIN_HOT_KEY_FRACTION = 1e-4

# Salt buckets hold about a quarter of a partition each, so hashing distributes them evenly.
_SALT_BUCKETS_PER_PARTITION = 4

# Salting limits for many-to-many joins: the minimum output row pairs per bucket, and the maximum
# buckets per partition.
_MIN_PAIRS_PER_BUCKET = 50_000
_PAIR_BUCKETS_PER_PARTITION = 16

# Minimum input size that justifies the overhead of a separate task.
_MIN_TASK_BYTES = 128 * 1024

# Adaptive query execution coalesces a shuffle of up to this size into one partition anyway.
_ONE_TASK_BYTES = 1024 * 1024


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for scans, but very large after a join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether ``rows`` is too small to benefit from multiple partitions."""
    return estimated_bytes(rows) <= _ONE_TASK_BYTES and fits_broadcast(rows)


def materialize_unless_small(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` for cheap size estimation and reuse, unless it can be broadcast."""
    return rows if fits_broadcast(rows) else materialize(rows, label)


def compact(rows: DataFrame) -> DataFrame:
    """Coalesce a materialized table to one partition if it is small, to avoid later shuffles."""
    return rows.coalesce(1) if estimated_bytes(rows) <= _ONE_TASK_BYTES else rows


def repartition_small_input(
    rows: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition an input smaller than one file split to parallelize expensive per-row work.

    Larger inputs are already read by many tasks and are returned unchanged. A streaming DataFrame
    has no size estimate, so pass a batch DataFrame of similar size as ``sized_like``.
    """
    size_bytes = estimated_bytes(rows if sized_like is None else sized_like)
    num_tasks = min(
        size_bytes // _MIN_TASK_BYTES, rows.sparkSession.sparkContext.defaultParallelism
    )
    if num_tasks < 2 or size_bytes > _get_sql_conf(rows).filesMaxPartitionBytes():
        return rows
    return rows.repartition(num_tasks)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``lookup`` table with few rows per key.

    Uses a plain join if either side is small enough to broadcast. Otherwise, detects hot keys in
    one pass over ``facts`` and salts only those keys.
    """
    if fits_broadcast(lookup) or fits_broadcast(facts):
        return facts.join(lookup, list(keys), how)
    return salted_join(facts, lookup, keys, find_hot_keys(facts, keys), how)


def summary_join(
    facts: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to an aggregated ``summary`` using :func:`lookup_join`.

    The optimizer assumes an aggregate is as large as its input, so the summary is materialized
    first. If its files are small enough to broadcast, the facts are not shuffled.
    """
    return lookup_join(facts, materialize_unless_small(summary, "summary"), keys, how)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_by: Column
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to balance the output partitions.

    A key with few input rows can still dominate the output, so keys are salted by output row count.
    At most 16 keys per partition can exceed the bucket size, which bounds the broadcast key list.
    """
    num_partitions = shuffle_partitions(left.sparkSession)
    tagged_keys = left.select(*keys, lit(1).alias("_left")).union(
        right.select(*keys, lit(0))
    )
    pair_count = F.sum("_left").cast("double") * F.sum(1 - col("_left"))
    key_sizes = tagged_keys.groupBy(*keys).agg(pair_count.alias("_pairs"))
    large_keys = materialize(
        key_sizes.filter(col("_pairs") > _MIN_PAIRS_PER_BUCKET), "pairs-per-key"
    )
    total_pairs = large_keys.agg(F.sum("_pairs")).first()[0]
    if not total_pairs:
        return left.join(right, list(keys))
    bucket_size = max(
        total_pairs / (num_partitions * _PAIR_BUCKETS_PER_PARTITION),
        _MIN_PAIRS_PER_BUCKET,
    )
    hot_keys = large_keys.filter(col("_pairs") > bucket_size).select(
        xxhash64(*keys).alias("_key_hash"),
        ceil(col("_pairs") / bucket_size).cast("int").alias("_pieces"),
    )
    # An explicit partition count holds even if the input is small enough to coalesce or broadcast.
    join_keys = [*keys, "_salt"]
    salted_left, replicated_right = (
        df.repartition(num_partitions, *join_keys)
        for df in _salt(left, right, keys, hot_keys, salt_by)
    )
    return salted_left.join(replicated_right.hint("merge"), join_keys).drop("_salt")


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys that would fill at least half a shuffle partition, with their salt bucket counts.

    Keys are identified by hash, which also handles null keys. A hash collision only causes a key
    to be salted unnecessarily.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    min_share = max(0.5 / num_partitions, _MIN_HOT_KEY_FRACTION)
    num_buckets = (
        col("estimate") / col("total") * num_partitions * _SALT_BUCKETS_PER_PARTITION
    )
    hot_keys = frequent_items(
        rows, xxhash64(*keys), min_share, tolerance=min_share / 2
    ).select(
        col("item").alias("_key_hash"), ceil(num_buckets).cast("int").alias("_pieces")
    )
    # Embed the small result as a literal so that both sides of a join see the same hot keys.
    records = [row.asDict() for row in hot_keys.collect()]
    if not records:
        return hot_keys.limit(0)
    hot_keys_literal = from_json(lit(json.dumps(records)), ArrayType(hot_keys.schema))
    return rows.sparkSession.tvf.inline(hot_keys_literal)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    how: str = "inner",
    salt_by: Column | None = None,
) -> DataFrame:
    """Join with facts salted and lookup rows replicated for each key from :func:`find_hot_keys`.

    Facts are salted by input partition ID unless ``salt_by`` is given. This default also separates
    duplicate rows and is deterministic across task retries.
    """
    if how not in _SALTABLE_JOIN_TYPES:
        raise ValueError(
            f"A {how} join cannot be salted; use one of {_SALTABLE_JOIN_TYPES}."
        )
    if hot_keys.isEmpty():
        return facts.join(lookup, list(keys), how)
    salted_facts, replicated_lookup = _salt(facts, lookup, keys, hot_keys, salt_by)
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _salt(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    salt_by: Column | None,
) -> tuple[DataFrame, DataFrame]:
    def add_bucket_count(df: DataFrame) -> DataFrame:
        fact_schema = facts.schema.toNullable()
        key_hash = xxhash64(
            *(col(key).try_cast(fact_schema[key].dataType) for key in keys)
        )
        joined = df.withColumn("_key_hash", key_hash).join(
            broadcast(hot_keys), "_key_hash", "left"
        )
        return joined.select(*df.columns, coalesce("_pieces", lit(1)).alias("_pieces"))

    salt_source = spark_partition_id() if salt_by is None else F.hash(salt_by)
    all_salts = explode(sequence(lit(0), col("_pieces") - 1))
    salted_facts = (
        add_bucket_count(facts)
        .withColumn("_salt", pmod(salt_source, "_pieces"))
        .drop("_pieces")
    )
    replicated_lookup = (
        add_bucket_count(lookup).withColumn("_salt", all_salts).drop("_pieces")
    )
    return salted_facts, replicated_lookup


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()
