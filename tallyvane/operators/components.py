"""Connected components of rows linked transitively by shared values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tallyvane.operators.skew import compact, lookup_join, summary_join
from tallyvane.scratch import materialize


def find_connected_components(
    df: DataFrame, row_id: str, match_keys: Sequence[Column]
) -> DataFrame:
    """Return ``row_id``, ``group_id`` (the component's minimum id) and ``group_size`` per row.

    Two rows are connected if they match on any of the ``match_keys``; nulls never match.

    Each shared value is represented by its *anchor*, the minimum id of the rows that have it. Only
    rows with multiple anchors add edges, so even a heavily skewed value is a single graph node.
    """
    row_anchors = materialize(_find_anchors(df, row_id, match_keys), "anchors")
    min_anchor = array_min("anchors").alias("node")
    roots = component_roots(
        row_anchors.select(min_anchor, explode("anchors").alias("parent"))
    )
    row_roots = lookup_join(
        row_anchors.select(row_id, min_anchor), roots, ["node"], "left"
    )
    members = materialize(
        row_roots.select(row_id, coalesce("parent", "node").alias("group_id")),
        "members",
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return (
        df.select(row_id)
        .join(lookup_join(members, group_sizes, ["group_id"]), row_id, "left")
        .select(
            row_id,
            coalesce("group_id", row_id).alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given undirected (``node``, ``parent``) edges.

    Root nodes have no output row. Uses the alternating large-star/small-star algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and a
    chain of n nodes takes about log n iterations, each materialized to shared storage.
    """
    oriented_edges = edges.filter(col("node") != col("parent")).select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    edges = compact(materialize(oriented_edges.distinct(), "edges"))
    while not _is_star_forest(edges):
        edges = compact(materialize(_large_star(edges), "edges"))
        edges = compact(materialize(_small_star(edges), "edges"))
    return edges


def _find_anchors(
    df: DataFrame, row_id: str, match_keys: Sequence[Column]
) -> DataFrame:
    """Return the ``anchors`` of each row that shares a value, at most one per match key."""
    row_values = df.select(
        row_id, posexplode(array(*match_keys)).alias("link", "value")
    )
    row_values = row_values.filter(col("value").isNotNull())
    shared_values = (
        row_values.groupBy("link", "value")
        .agg(F.min(row_id).alias("anchor"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    matched = summary_join(row_values, shared_values, ["link", "value"])
    return matched.groupBy(row_id).agg(collect_set("anchor").alias("anchors"))


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _smallest_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, ["parent"], "left")
    return joined.select("node", coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that parent."""
    joined = lookup_join(edges, _smallest_parents(edges), ["node"])
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return joined.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has degree 1."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_child").alias("is_child")
    )
    return degrees.filter((col("is_child") == 1) & (col("degree") > 1)).isEmpty()
