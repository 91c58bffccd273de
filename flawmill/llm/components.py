"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.operators.relational import salted_join
from flawmill.sources.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``root``) edges, map each non-root ``node`` to ``root``, the smallest node in its component.

    Converges in O(log^2 n) iterations for n nodes. No step increases the edge count, so the number of files per
    checkpoint is capped at the number of scan partitions of the materialized ``edges``.
    """
    num_partitions = max(edges.rdd.getNumPartitions(), 1)

    def normalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
        """Drop self-loops, orient edges from the larger node to the smaller, deduplicate and checkpoint."""
        endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
        return checkpoint(
            df.where(src != dst).select(*endpoints).distinct().coalesce(num_partitions)
        )

    edges = normalize_edges(edges, F.col("node"), F.col("root"))
    while not _is_star_forest(edges):
        large_star = salted_join(
            edges, _min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
        )
        edges = normalize_edges(large_star, F.col("node"), F.coalesce("least", "root"))
        small_star = salted_join(edges, _min_neighbours(edges), ["node"])
        relinked_node = F.when(
            F.col("root") == F.col("least"), F.col("node")
        ).otherwise(F.col("root"))
        edges = normalize_edges(small_star, relinked_node, F.col("least"))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("edges")
    )
    return (
        degrees.agg(
            F.count_if((F.col("is_upper") == 1) & (F.col("edges") > 1))
        ).first()[0]
        == 0
    )
