"""Distributed connected components, computed with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.llm.corpus import stored
from macropanel.operators.skew import Lookup


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root `node` in `pairs_df` (`node`, `other`) to its component's minimum, `root`.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until the graph is a
    star forest. The edge count never grows, and even a chain of n nodes converges in about log2(n)
    iterations. No step collects a node's full adjacency list.
    """
    edges_df = _deduplicate_edges(pairs_df, F.col("node"), F.col("other"))
    while not _is_star_forest(edges_df):
        large_star_df = _build_parent_lookup(edges_df, "low").join(edges_df, "left")
        large_star_df = large_star_df.select(
            "high", F.coalesce("parent", "low").alias("low")
        )
        small_star_df = _build_parent_lookup(large_star_df, "high").join(large_star_df)
        child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
            F.col("low")
        )
        edges_df = _deduplicate_edges(small_star_df, child, F.col("parent"))
    return edges_df.select(F.col("high").alias("node"), F.col("low").alias("root"))


def leaders(groups_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Map each `node` to its `leader`, the minimum `first` among the groups in its component.

    Each group represents `copies` identical rows. A single-row group with no edges is its own
    leader and is omitted, so the result size scales only with the number of duplicates.
    """
    stars_df = find_connected_components(pairs_df)
    components_df = stars_df.unionByName(
        stars_df.select(F.col("root").alias("node"), "root").distinct()
    )
    joined_df = Lookup(components_df, ["node"]).join(
        groups_df.select("node", "first", "copies"), "left"
    )
    duplicates_df = joined_df.filter(F.col("root").isNotNull() | (F.col("copies") > 1))
    root = F.coalesce("root", "node").alias("root")
    members_df = stored(duplicates_df.select("node", "first", root), "members")
    leaders_df = stored(
        members_df.groupBy("root").agg(F.min("first").alias("leader")), "leaders"
    )
    return Lookup(leaders_df, ["root"]).join(members_df).select("node", "leader")


def _deduplicate_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return stored(df.filter(src != dst).select(*endpoints).distinct(), "edges")


def _build_parent_lookup(edges_df: DataFrame, join_key: str) -> Lookup:
    """Build a lookup on `join_key` from each node to the minimum of its smaller neighbours."""
    parents_df = edges_df.groupBy("high").agg(F.min("low").alias("parent"))
    return Lookup(
        stored(parents_df.withColumnRenamed("high", join_key), "parents"), [join_key]
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_unconverged = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
