"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators.joins import skew_safe_join
from gustline.sources.folders import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root `node` to its component's `root`, given edges between `a` and `b`.

    The root is the smallest node in the component. Each step aggregates minima instead of
    collecting adjacency lists, so high-degree nodes are safe, and long chains halve with each
    iteration. Every iteration is materialized to the shared folder.
    """
    edges_df = materialize(_orient_edges(pairs_df, "a", "b"))
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def _orient_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = F.greatest(src_col, dst_col).alias("node"), F.least(
        src_col, dst_col
    ).alias("root")
    return df.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    return skew_safe_join(edges_df, min_neighbours_df, ["root"], "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = skew_safe_join(edges_df, _min_neighbours(edges_df), ["node"])
    members_df = joined_df.select(
        F.explode(F.array("node", "root")).alias("member"), "least"
    )
    return _orient_edges(members_df, "member", "least")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = F.array(
        F.struct(F.col("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(
            F.col("root").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")
        ),
    )
    degrees_df = (
        edges_df.select(F.inline(endpoints))
        .groupBy("node")
        .agg((F.sum("up") + F.max("down")).alias("roles"))
    )
    return not degrees_df.filter("roles > 1").count()
