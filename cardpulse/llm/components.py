"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.joins import join_salted, salt_bitmask
from cardpulse.sources.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to ``lowest``, the minimum node in its component. The minimum nodes themselves are omitted.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which turn each component into a star
    in a number of rounds that is polylogarithmic in its size. No task ever holds all neighbours of a node.
    """
    endpoints = src_col, dst_col
    edges = _materialize_edges(
        edges.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("neighbour")
        )
    )
    while not _has_converged(edges):
        edges = _materialize_edges(_small_star(_materialize_edges(_large_star(edges))))
    return edges.withColumnRenamed("neighbour", "lowest")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(F.col("node") != F.col("neighbour")).distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    nodes = edges.groupBy("node").agg(
        F.least(F.min("neighbour"), "node").alias("lowest"), salt_bitmask("neighbour")
    )
    return join_salted(edges, nodes, "node", "neighbour")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_to_larger = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        F.col("neighbour") > F.col("node")
    )
    return edges_to_larger.select(
        F.col("neighbour").alias("node"), F.col("lowest").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    src_node = F.when(F.col("neighbour") == F.col("lowest"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return _with_min_neighbour(edges).select(
        src_node.alias("node"), F.col("lowest").alias("neighbour")
    )


def _has_converged(edges: DataFrame) -> bool:
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("lowest"), F.count("*").alias("degree"))
    )
    return (
        nodes.filter((F.col("lowest") < F.col("node")) & (F.col("degree") > 1)).count()
        == 0
    )
