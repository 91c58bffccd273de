"""Approximate vector search across all catalogs: each query scans only its nearest k-means cells."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.operators.catalog.silver import WEAKNESS_KEY
from flawmill.operators.relational import LookupTable
from flawmill.operators.search.cells import Centroids
from flawmill.operators.search.scorers import CosineScorer, EuclideanScorer
from flawmill.operators.search.tiles import SCORE_PLACES, TILE_SIZE, Tiling, to_matrix
from flawmill.sources.scratch import materialize

# Number of sample queries run through exact search to calibrate the probe count.
CALIBRATION_QUERY_COUNT = 256

# Calibration scores a few queries against all entries; a cell has few entries and many queries.
_CALIBRATION_TILE = TILE_SIZE._replace(entries=2_048)
_CELL_TILE = TILE_SIZE._replace(questions=65_536)


def approximate_search(
    questions: DataFrame,
    entries: DataFrame,
    centroids: Centroids,
    k: int = 10,
    recall: float = 0.97,
    probes: int | None = None,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per query, with exact scores, at roughly the target ``recall``.

    ``questions`` must have a ``request_id`` and a non-null ``embedding``. ``entries`` and ``centroids`` come from
    ``fit_cells``. Calibrating the probe count for the target recall requires a full scan of the entries. Pass
    ``probes`` to skip calibration.
    """
    entries = entries.select(*WEAKNESS_KEY, "cell", "embedding")
    questions = questions.select("request_id", "embedding")
    probes = probes or _calibrate_probes(questions, entries, centroids, k, recall)

    # Probe additional cells if needed to reach at least k candidates.
    def should_probe(_: Column, position: Column) -> Column:
        sizes = F.slice("nearest.cell_size", 1, position)
        candidate_count = F.aggregate(
            sizes, F.lit(0).cast("long"), lambda acc, size: acc + size
        )
        return (position < probes) | (candidate_count < k)

    with_cells = centroids.with_nearest(questions, "request_id", max(probes, k))
    cells = F.filter("nearest", should_probe)["cell"]
    query_cells = materialize(with_cells).select(
        "request_id", F.explode(cells).alias("cell"), "embedding"
    )
    candidates = LookupTable(query_cells.select("cell").distinct(), ["cell"]).keep(
        entries
    )
    return Tiling(query_cells, entries, "cell", _CELL_TILE).best_matches(
        query_cells, candidates, CosineScorer, k
    )


def _calibrate_probes(
    questions: DataFrame,
    entries: DataFrame,
    centroids: Centroids,
    k: int,
    recall: float,
) -> int:
    """Estimate the number of cells to probe for the target ``recall``, using exact search on a query sample."""
    sample = (
        questions.orderBy(F.xxhash64("request_id"))
        .limit(CALIBRATION_QUERY_COUNT)
        .toArrow()
    )
    if not sample.num_rows:
        return 1
    sample = pa.table(
        {"request_id": np.arange(sample.num_rows), "embedding": sample["embedding"]}
    )
    queries = entries.sparkSession.createDataFrame(sample).withColumn("scope", F.lit(0))
    candidates = entries.withColumn("scope", F.lit(0))
    tiling = Tiling(
        queries, candidates, "scope", _CALIBRATION_TILE, [*WEAKNESS_KEY, "cell"]
    )
    hits = (
        tiling.best_matches(queries, candidates, CosineScorer, k)
        .join(centroids.table, "cell")
        .toArrow()
    )
    if not hits.num_rows:
        return 1
    vectors = to_matrix(sample["embedding"])
    query_ids = hits["request_id"].to_numpy()
    hit_centroids = to_matrix(hits["embedding"])
    thresholds = ((vectors[query_ids] - hit_centroids / 2) * hit_centroids).sum(
        axis=1
    ) - 10.0**-SCORE_PLACES

    def count_cells_within_threshold(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.empty((sample.num_rows, len(batch)))
            EuclideanScorer(batch)(sample, scores)
            counts = [
                (scores[query_id] >= threshold).sum()
                for query_id, threshold in zip(query_ids, thresholds)
            ]
            yield pa.record_batch(
                {"neighbour": np.arange(len(counts)), "cells": counts}
            )

    cell_ranks = (
        centroids.table.mapInArrow(
            count_cells_within_threshold, "neighbour long, cells long"
        )
        .groupBy("neighbour")
        .sum("cells")
    )
    return int(
        np.quantile([rank for _, rank in cell_ranks.collect()], recall, method="higher")
    )
