"""Distributed connected components over an edge list of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.runtime import stage


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``node, component_id`` for a two-column edge list, omitting each component's smallest node.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star centred on
    its smallest node, which converges quickly even on long chains. Each step is materialised to shared storage.
    Edges of high-degree nodes only go through aggregations, or joins whose skewed partitions AQE can split.
    """
    oriented_df = pairs_df.select(
        F.greatest(*pairs_df.columns).alias("high"),
        F.least(*pairs_df.columns).alias("low"),
    )
    edges_df = stage(oriented_df.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = stage(_small_star(stage(_large_star(edges_df))).distinct())
    return edges_df.toDF("node", "component_id")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("links")
    )
    return degrees_df.filter(
        (F.col("points_down") == 1) & (F.col("links") > 1)
    ).isEmpty()


def _get_min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    min_neighbours_df = edges_df.groupBy("high").agg(F.min("low").alias("least"))
    return stage(min_neighbours_df).withColumnRenamed("high", join_key)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges_df.join(_get_min_neighbours(edges_df, "low"), "low", "left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges_df.join(_get_min_neighbours(edges_df, "high"), "high")
        .select(source_node, "least")
        .toDF("high", "low")
    )
