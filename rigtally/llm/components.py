"""Distributed connected components over an edge DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigtally.operators.joins import salted_join
from rigtally.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two columns of non-null nodes. In each iteration, a node selects its smallest
    neighbour as its parent. The edge to that parent is redirected to the grandparent, and its other
    edges are moved to the parents of their endpoints. This is algorithm A of Liu and Tarjan (2019):
    the edge count never grows, and the graph converges to stars in O(log^2 n) iterations. Every
    iteration is checkpointed.
    """
    edges = _canonicalize_edges(input_edges, *map(F.col, input_edges.columns))
    while True:
        endpoints = F.array(
            F.struct(F.col("high").alias("node"), F.col("low").alias("below")),
            F.struct(F.col("low").alias("node"), F.lit(None).alias("below")),
        )
        parents = materialize(
            edges.select(F.inline(endpoints))
            .groupBy("node")
            .agg(F.min("below").alias("parent"), F.count("*").alias("degree"))
            .filter(F.col("parent").isNotNull())
        )
        if not parents.filter(F.col("degree") > 1).count():
            return edges.toDF("node", "root")
        for endpoint in ("high", "low"):
            lookup = parents.select("node", "parent").toDF(
                endpoint, f"{endpoint}_parent"
            )
            edges = salted_join(
                edges, lookup, [endpoint], key_rows=parents.select("node", "degree")
            )
        is_parent_edge = F.col("low") == F.col("high_parent")
        edges = _canonicalize_edges(
            edges,
            F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent")),
            F.coalesce("low_parent", "low"),
        )


def _canonicalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return materialize(edges.filter(F.col("high") != F.col("low")).distinct())
