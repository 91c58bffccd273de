"""K-means clustering of embeddings into the cells that approximate search probes.

The cell count is the square root of the number of distinct embeddings, which balances the cost of selecting
cells against the cost of scanning them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.models.weights import MAX_BROADCAST_ELEMENTS
from flawmill.operators.relational import LookupTable, salted_join
from flawmill.operators.search.scorers import EuclideanScorer
from flawmill.operators.search.tiles import Tiling, search_tile
from flawmill.operators.sequences import with_position
from flawmill.sources.scratch import materialize


class Centroids:
    """Nearest-centroid lookup over a stored table of ``cell``, ``cell_size`` and ``centre``.

    Tables with at most ``broadcast_numbers`` vector elements are broadcast. Larger ones use a tiled top-k join.
    """

    def __init__(
        self, table: DataFrame, broadcast_numbers: int = MAX_BROADCAST_ELEMENTS
    ) -> None:
        self.table = table.select(
            "cell", "cell_size", F.col("centre").alias("embedding")
        )
        self.shared = None
        if (table.agg(F.sum(F.size("centre"))).first()[0] or 0) <= broadcast_numbers:
            self.shared = table.sparkSession.sparkContext.broadcast(
                self.table.toArrow()
            )

    def with_nearest(self, df: DataFrame, key: str, n: int) -> DataFrame:
        """Add ``nearest``: the ``cell`` and ``cell_size`` of the ``n`` centroids closest to ``embedding``, in order."""
        if self.shared is not None:
            return df.withColumn("nearest", self._nearest_in_place(n))
        queries = df.select(
            F.col(key).alias("request_id"), "embedding", F.lit(0).alias("scope")
        )
        centroids = self.table.withColumn("scope", F.lit(0))
        cell_key = ["cell", "cell_size"]
        matches = Tiling(queries, centroids, "scope", key=cell_key).best_matches(
            queries, centroids, EuclideanScorer, n
        )
        ranked_cells = F.sort_array(
            F.collect_list(F.struct("rank", F.struct(*cell_key).alias("cell")))
        )
        nearest = matches.groupBy(F.col("request_id").alias(key)).agg(
            ranked_cells["cell"].alias("nearest")
        )
        return df.join(nearest, key)

    def _nearest_in_place(self, n: int) -> Column:
        broadcast_centroids = self.shared

        def find_nearest_cells(embeddings):
            queries = pa.table(
                {"request_id": np.arange(len(embeddings)), "embedding": embeddings}
            )
            matches = search_tile(
                queries,
                broadcast_centroids.value,
                EuclideanScorer,
                n,
                ["cell", "cell_size"],
            )
            offsets = np.searchsorted(
                matches["request_id"], np.arange(len(embeddings) + 1)
            ).astype(np.int32)
            cells = [matches[name].combine_chunks() for name in ("cell", "cell_size")]
            return pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(cells, ["cell", "cell_size"])
            )

        return F.arrow_udf(
            find_nearest_cells, "array<struct<cell: int, cell_size: bigint>>"
        )("embedding")


def fit_cells(
    entries: DataFrame,
    broadcast_numbers: int = MAX_BROADCAST_ELEMENTS,
    max_misassigned_fraction: float = 0.05,
) -> tuple[DataFrame, DataFrame]:
    """Cluster the entries with k-means and return the assigned entries and the centroids.

    Each entry gets its ``cell``, ``cell_size`` and squared ``distance`` to the centroid. Embeddings must not be null.

    Iterates until at most ``max_misassigned_fraction`` of the entries are closer to another cell's centroid. Every
    iteration that reassigns an entry lowers the total distance, so the loop terminates. MLlib's k-means stops on
    centroid movement instead and cannot guarantee this bound.
    """
    distinct = materialize(
        entries.groupBy("embedding").count().withColumn("scope", F.lit(0))
    )
    points = materialize(
        with_position(distinct, ["scope"], [F.xxhash64("embedding"), "embedding"])
    )
    count, dimensions = points.agg(F.count("*"), F.max(F.size("embedding"))).first()
    k = math.isqrt(max(count, 1) - 1) + 1
    seed_columns = [
        (F.col("position") - 1).cast("int").alias("cell"),
        F.col("count").alias("cell_size"),
    ]
    centroids = points.where(F.col("position") <= k).select(
        *seed_columns, F.col("embedding").alias("centre")
    )

    points = points.select("position", "embedding", "count", F.lit(-1).alias("cell"))
    weighted_means_sql = ", ".join(
        f"sum(embedding[{i}] * count) / sum(count)" for i in range(dimensions or 1)
    )
    while True:
        reassigned = Centroids(centroids, broadcast_numbers).with_nearest(
            points, "position", 1
        )
        reassigned = materialize(
            reassigned.withColumn("nearest", F.col("nearest")[0]["cell"])
        )
        misassigned = F.sum(
            F.when(F.col("nearest") != F.col("cell"), F.col("count")).otherwise(0)
        ) / F.sum("count")
        if (reassigned.agg(misassigned).first()[0] or 0) <= max_misassigned_fraction:
            break
        points = reassigned.drop("cell").withColumnRenamed("nearest", "cell")
        centroid_aggs = F.sum("count").alias("cell_size"), F.expr(
            f"array({weighted_means_sql})"
        ).alias("centre")
        centroids = materialize(points.groupBy("cell").agg(*centroid_aggs))

    squared_diffs = F.zip_with("embedding", "centre", lambda x, c: (x - c) * (x - c))
    distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x).alias(
        "distance"
    )
    assignments = (
        LookupTable(centroids, ["cell"])
        .attach(points)
        .select("embedding", "cell", "cell_size", distance)
    )
    return salted_join(entries, assignments, ["embedding"], "inner"), centroids
