"""Cluster 64-bit fingerprints into connected components by Hamming distance, in pure Spark SQL.

When split into b blocks, two fingerprints within distance k match on at least b - k blocks. Each
combination of b - k blocks is therefore a join key, whose values are called buckets (Manku et al.,
"Detecting Near-Duplicates for Web Crawling", 2007). Bucket sizes are not capped: skewed buckets are
split into tiles, and each pair of tiles to compare gets its own join key, called a cell.

Skew usually comes from one large group of near-duplicates. Once its rows are known to be connected
they are compared only with the bucket's other rows, so the cost is linear in the group size rather
than quadratic.
"""

from collections.abc import Callable, Sequence
from itertools import combinations, pairwise
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sign,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyvane.llm.documents import join_to_groups, save
from tallyvane.operators.components import component_roots

BITS = 64

# Shuffling and sorting one row costs about as much as this many comparisons inside a join.
_COMPARISONS_PER_ROW = 150

# Rows per tile for the all-pairs join, and for the candidate pass that finds one neighbour per row.
_JOIN_TILE_ROWS = 2048
_SCOUT_TILE_ROWS = 128

# Rows sampled per full tile to detect skewed buckets.
_SIZE_SAMPLE_ROWS = 32


def block_masks(max_distance: int, count: int) -> list[int]:
    """Return signed bit masks such that fingerprints within ``max_distance`` match on at least one.

    More blocks mean more masks but smaller buckets. The number of blocks is chosen to minimise the
    cost for ``count`` fingerprints and does not affect which pairs are found.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"max_distance must be between 0 and {BITS - 1}, not {max_distance}."
        )

    def estimate_cost(num_blocks: int) -> float:
        bucket_rows = count / 2 ** (BITS * (num_blocks - max_distance) / num_blocks)
        return comb(num_blocks, max_distance) * (_COMPARISONS_PER_ROW + bucket_rows)

    num_blocks = min(range(max_distance + 1, BITS + 1), key=estimate_cost)
    boundaries = (BITS * i // num_blocks for i in range(num_blocks + 1))
    single_block_masks = [
        (1 << high) - (1 << low) for low, high in pairwise(boundaries)
    ]
    masks = map(sum, combinations(single_block_masks, num_blocks - max_distance))
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def close_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each ``fingerprint`` within ``max_distance`` bits of another, possibly more than once.

    Uses semi joins, which stop at a row's first match and emit no pairs. Each row is compared
    within its own tiles first, and with the rest of a skewed bucket only if it is still unmatched.
    """

    def select_matched(cells: DataFrame) -> DataFrame:
        is_different = col("a.fingerprint") != col("b.fingerprint")
        return _self_join(cells, max_distance, is_different, "left_semi").select(
            "fingerprint"
        )

    masks = block_masks(max_distance, distinct_fingerprints.count())
    tiled = _assign_tiles(
        distinct_fingerprints.select("fingerprint"), masks, _JOIN_TILE_ROWS
    )
    matched = select_matched(tiled.select(*_tile_pair_cell(col("tile")), "fingerprint"))
    skewed = save(
        tiled.filter(col("tiles") > 1).select("fingerprint").distinct(), "crowded"
    )
    if skewed.isEmpty():
        return matched
    matched = save(matched.distinct(), "close-fingerprints")
    unmatched = save(
        skewed.join(matched, "fingerprint", "left_anti"), "lonely-fingerprints"
    )
    if unmatched.isEmpty():
        return matched
    # Matched rows need not be compared with each other, so they all share the null group.
    grouped = skewed.join(
        unmatched.withColumn("group", col("fingerprint")), "fingerprint", "left"
    )
    return matched.union(select_matched(_replicate_to_cells(grouped, masks)))


def cluster_fingerprints(
    nodes: DataFrame,
    max_distance: int,
    verify_pairs: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> DataFrame:
    """Return ``node``, ``fingerprint`` and ``group``, the smallest node in its connected component.

    Two nodes share an edge if their fingerprints are within ``max_distance`` bits and
    ``verify_pairs`` keeps their (``node``, ``parent``) row.

    A large group of near-duplicates has quadratically many edges, nearly all redundant. Each node
    is therefore first linked to a few candidate neighbours, which connects most of each group. The
    exhaustive search that follows only emits pairs that are still in different groups.
    """
    nodes = nodes.select("node", "fingerprint")
    masks = block_masks(max_distance, nodes.count())
    initial_edges = verify_pairs(_find_candidate_pairs(nodes, masks, max_distance))
    grouped = _merge_groups(nodes.withColumn("group", col("node")), initial_edges)
    cross_group_edges = verify_pairs(
        _find_cross_group_pairs(grouped, masks, max_distance)
    )
    return _merge_groups(
        grouped,
        cross_group_edges.select("node_group", "parent_group").toDF("node", "parent"),
    )


def _find_candidate_pairs(
    nodes: DataFrame, masks: Sequence[int], max_distance: int
) -> DataFrame:
    """Pair each node with the smallest node within ``max_distance`` in each of its tiles."""
    tiles = (
        _assign_tiles(nodes, masks, _SCOUT_TILE_ROWS)
        .groupBy("bucket", "tile")
        .agg(collect_list(struct("node", "fingerprint")).alias("members"))
        .filter(size("members") > 1)
    )

    def pair_with_min_neighbour(member: Column) -> Column:
        fingerprint = member["fingerprint"]
        neighbours = F.filter(
            "members",
            lambda other: _is_within_distance(
                fingerprint, other["fingerprint"], max_distance
            ),
        )
        return struct(
            member["node"].alias("node"), array_min(neighbours)["node"].alias("parent")
        )

    pairs = tiles.select(inline(transform("members", pair_with_min_neighbour)))
    return pairs.filter(col("node") != col("parent")).distinct()


def _find_cross_group_pairs(
    grouped: DataFrame, masks: Sequence[int], max_distance: int
) -> DataFrame:
    """Find all pairs of nodes within ``max_distance`` that belong to different groups.

    Fingerprints are deduplicated within each group before the search.
    """
    cells = _replicate_to_cells(
        save(grouped.select("fingerprint", "group").distinct(), "group-prints"), masks
    )
    cross_group_matches = _self_join(
        cells, max_distance, col("a.group") > col("b.group"), "inner"
    )
    pairs = cross_group_matches.select(
        struct("a.fingerprint", "a.group").alias("node_kind"),
        struct("b.fingerprint", "b.group").alias("parent_kind"),
    ).distinct()
    for endpoint in ("node", "parent"):
        endpoint_nodes = grouped.select(
            struct("fingerprint", "group").alias(f"{endpoint}_kind"),
            col("node").alias(endpoint),
            col("group").alias(f"{endpoint}_group"),
        )
        pairs = endpoint_nodes.join(pairs, f"{endpoint}_kind").drop(f"{endpoint}_kind")
    return pairs


def _merge_groups(grouped: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the groups connected by (``node``, ``parent``) edges."""
    roots = component_roots(edges).select(col("node").alias("group"), "parent")
    if roots.isEmpty():
        return grouped
    merged = grouped.join(roots, "group", "left")
    group = coalesce("parent", "group").alias("group")
    return save(merged.select("node", "fingerprint", group), "groups")


def _assign_buckets(rows: DataFrame, masks: Sequence[int]) -> DataFrame:
    """Replicate each row once per mask and add its ``bucket`` key."""
    keys = [xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks]
    return rows.select("*", explode(array(*keys)).alias("bucket"))


def _estimate_bucket_sizes(
    rows: DataFrame, masks: Sequence[int], tile_rows: int, *group_cols: str
) -> DataFrame:
    """Estimate the row count (``members``) per bucket, optionally broken down by ``group_cols``.

    The number of tiles does not affect which pairs are found, so a sampled estimate is enough.
    """
    fraction = min(_SIZE_SAMPLE_ROWS / tile_rows, 1.0)
    sample = _assign_buckets(rows.sample(fraction, seed=0), masks)
    return sample.groupBy("bucket", *group_cols).agg(
        (F.count("*") / fraction).alias("members")
    )


def _assign_tiles(rows: DataFrame, masks: Sequence[int], tile_rows: int) -> DataFrame:
    """Replicate each row per mask, adding its ``bucket``, ``tile`` and tile count (``tiles``)."""
    bucket_sizes = _estimate_bucket_sizes(rows, masks, tile_rows).withColumn(
        "tiles", ceil(col("members") / tile_rows)
    )
    bucketed = _assign_buckets(rows, masks)
    num_tiles = coalesce("tiles", lit(1))
    tile = pmod(xxhash64(*bucketed.columns), num_tiles)
    with_tile_counts = join_to_groups(
        bucketed, bucket_sizes.filter(col("tiles") > 1), ["bucket"], "left"
    )
    return with_tile_counts.withColumns({"tiles": num_tiles, "tile": tile})


def _replicate_to_cells(rows: DataFrame, masks: Sequence[int]) -> DataFrame:
    """Replicate each row to every cell needed to compare it with the other groups in its buckets.

    The largest ``group`` in a skewed bucket (``leader``) gets dedicated tiles, numbered after the
    ``mixed`` tiles holding the other rows. Leader tiles pair with mixed tiles but not each other.
    """
    bucket_size = F.sum("members")
    leader_size = F.max("members")
    tile_layouts = (
        _estimate_bucket_sizes(rows, masks, _JOIN_TILE_ROWS, "group")
        .groupBy("bucket")
        .agg(
            bucket_size.alias("members"),
            max_by("group", "members").alias("leader"),
            ceil(leader_size / _JOIN_TILE_ROWS).alias("led"),
            ceil((bucket_size - leader_size) / _JOIN_TILE_ROWS).alias("mixed"),
        )
        .filter(col("members") > _JOIN_TILE_ROWS)
    )
    num_mixed_tiles = greatest("mixed", lit(1))
    num_leader_tiles = coalesce("led", lit(0))
    is_leader = (num_leader_tiles > 0) & col("group").eqNullSafe(col("leader"))
    row_hash = xxhash64("bucket", *rows.columns)
    tile = when(
        is_leader, num_mixed_tiles + pmod(row_hash, num_leader_tiles)
    ).otherwise(pmod(row_hash, num_mixed_tiles))
    num_cells = when(is_leader, num_mixed_tiles).otherwise(
        num_mixed_tiles + num_leader_tiles
    )
    return (
        join_to_groups(_assign_buckets(rows, masks), tile_layouts, ["bucket"], "left")
        .withColumn("tile", tile)
        .withColumn("other", explode(sequence(lit(0), num_cells - 1)))
        .select(*_tile_pair_cell(col("other")), *rows.columns)
    )


def _tile_pair_cell(other_tile: Column) -> list[Column]:
    """Return the ``cell`` join key for a row's tile and ``other_tile``, and the row's ``side``.

    ``side`` is -1 for the lower tile, 1 for the higher, and 0 when a tile is paired with itself.
    """
    cell = xxhash64("bucket", least("tile", other_tile), greatest("tile", other_tile))
    return [
        cell.alias("cell"),
        sign(col("tile") - other_tile).cast("int").alias("side"),
    ]


def _self_join(
    cells: DataFrame, max_distance: int, condition: Column, how: str
) -> DataFrame:
    """Join rows within ``max_distance`` on opposite sides of a cell, aliased as ``a`` and ``b``."""
    is_match = (
        (col("a.cell") == col("b.cell"))
        & _is_within_distance(col("a.fingerprint"), col("b.fingerprint"), max_distance)
        & (col("a.side") + col("b.side") == 0)
    )
    # Size estimates ignore row replication, so force a sort-merge join to prevent a broadcast.
    return cells.alias("a").join(
        cells.alias("b").hint("merge"), is_match & condition, how
    )


def _is_within_distance(left: Column, right: Column, max_distance: int) -> Column:
    return bit_count(left.bitwiseXOR(right)) <= max_distance
