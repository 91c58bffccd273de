"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation.

Queries are partitioned into blocks and candidates into shards, both of bounded size. Each block-shard pair (a tile)
is processed in one task, which builds an inverted index of the shard and accumulates each term's weighted postings
into the dense score arrays of the queries containing that term. A partial sort selects the top ``k`` of each array,
and Spark merges the results. Only a shard's top scores are ever materialized as rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.functions.arrays import evaluate_once
from flawmill.llm.kernels import range_ids
from flawmill.llm.tasks import make_schema_caster, group_round_robin, stored, task_count
from flawmill.llm.texts import list_lengths, numbers
from flawmill.operators.relational import top_per_key

HIT_SCHEMA = "query_id long, variant long, vec_id long, score long"

# Target size of a query block or candidate shard, counted as weights plus rows.
TILE_WEIGHTS = 1 << 20

# Number of queries and candidates scored per batch, sized so that the score matrix fits in CPU cache.
QUERY_ROWS, CANDIDATE_ROWS = 64, 2048

LEAST_SCORE = -(2**63) + 1
GREATEST_SCORE = 2**63 - 1
NO_SCORE = LEAST_SCORE - 1


class Postings(NamedTuple):
    """Inverted index: ``rows[offsets[i]:offsets[i + 1]]`` contain ``terms[i]``; ``weights`` aligns with ``rows``."""

    ids: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    greatest_norm: float

    @classmethod
    def of(cls, vectors: pa.Table) -> Postings:
        terms, weights = (
            numbers(pc.list_flatten(vectors[name])) for name in ("terms", "weights")
        )
        rows = range_ids(list_lengths(vectors["terms"]))
        order = np.argsort(terms, kind="stable")
        unique_terms, starts = np.unique(terms[order], return_index=True)
        max_norm = np.sqrt(np.bincount(rows, weights.astype(float) ** 2).max(initial=0))
        offsets = np.append(starts, len(terms))
        return cls(
            numbers(vectors["vec_id"]),
            unique_terms,
            offsets,
            rows[order],
            weights[order],
            max_norm,
        )

    def at(self, place: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.offsets[place], self.offsets[place + 1])
        return self.rows[span], self.weights[span]


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize a dense vector to a sparse map from position to ``floor(scale * x)``, dropping zeros.

    The result is null if the vector is null, or if a component is null, not finite or too large for 64 bits.
    """
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    entries = F.transform(
        scaled,
        lambda x, position: F.struct(position.cast("long"), F.floor(x).alias("weight")),
    )
    is_valid = F.forall(scaled, lambda x: F.abs(x) < float(2**63))
    return F.when(
        is_valid,
        F.map_from_entries(F.filter(entries, lambda entry: entry["weight"] != 0)),
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    tile_weights: int = TILE_WEIGHTS,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``vector``, a map from integer terms to integer weights. Candidates with the
    query's own id are excluded. All others are ranked, scoring 0 if they share no term with the query. Ties are
    broken by ascending id. Scores that overflow 64 bits are clamped.

    Rows with a null id, vector or weight are dropped, and an empty input produces no rows. Duplicate candidates are
    ranked separately. Queries are deduplicated by id and vector. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    query_df = stored(_to_sparse_rows(queries).distinct())
    candidate_df = stored(_to_sparse_rows(candidates))
    num_blocks, min_shards = (
        max(1, -(-_weight_count(df) // tile_weights)) for df in (query_df, candidate_df)
    )
    num_shards = max(min_shards, -(-task_count(spark) // num_blocks))
    tasks = task_count(spark, max(num_blocks, num_shards))

    # Hash the file name and row index rather than the values, so that duplicate rows spread across shards.
    shard = F.pmod(
        F.xxhash64("_metadata.file_name", "_metadata.row_index"), F.lit(num_shards)
    )
    block = F.pmod(F.xxhash64("vec_id", "terms", "weights"), F.lit(num_blocks))
    query_tiles = query_df.withColumns(
        {"variant": F.xxhash64("terms", "weights")}
    ).select(
        "*",
        F.explode(
            F.sequence(block * num_shards, block * num_shards + num_shards - 1)
        ).alias("tile"),
    )
    candidate_tiles = candidate_df.select(
        "*",
        F.explode(
            F.sequence(shard, shard + (num_blocks - 1) * num_shards, F.lit(num_shards))
        ).alias("tile"),
    )
    cast_to_schema = make_schema_caster(HIT_SCHEMA)
    tiles = group_round_robin(query_tiles, "tile", tasks).cogroup(
        group_round_robin(candidate_tiles, "tile", tasks)
    )
    hits = tiles.applyInArrow(
        lambda left, right: cast_to_schema(_search_tile(left, right, k)), HIT_SCHEMA
    )
    top_hits = top_per_key(
        hits, ["query_id", "variant"], [F.desc("score"), "vec_id"], k
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _to_sparse_rows(rows: DataFrame) -> DataFrame:
    sparse_df = rows.select(
        F.col("vec_id").cast("long"), evaluate_once(F.col("vector")).alias("vector")
    ).select(
        "vec_id",
        F.map_keys("vector").cast("array<long>").alias("terms"),
        F.map_values("vector").cast("array<long>").alias("weights"),
    )
    return sparse_df.where(
        F.col("vec_id").isNotNull()
        & F.forall("weights", lambda weight: weight.isNotNull())
    )


def _weight_count(rows: DataFrame) -> int:
    return rows.agg(F.sum(F.size("terms") + 1)).first()[0] or 0


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    ordered = candidates.sort_by("vec_id")
    segments = [
        Postings.of(ordered.slice(start, CANDIDATE_ROWS))
        for start in range(0, len(ordered), CANDIDATE_ROWS)
    ]
    hits = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(queries), QUERY_ROWS):
        query_batch = Postings.of(queries.slice(start, QUERY_ROWS))
        ids = scores = np.zeros((len(query_batch.ids), 0), np.int64)
        for segment in segments:
            partial = _compute_scores(query_batch, segment)
            ids, scores = np.hstack(
                [ids, np.broadcast_to(segment.ids, partial.shape)]
            ), np.hstack([scores, partial])
            is_top_k = _top_k_mask(scores, k)
            ids, scores = (
                values[is_top_k].reshape(len(values), -1) for values in (ids, scores)
            )
        has_score = scores != NO_SCORE
        hits.append(
            np.stack(
                [start + np.nonzero(has_score)[0], ids[has_score], scores[has_score]]
            )
        )
    query_rows, ids, scores = np.hstack(hits)
    keys = queries.select(["vec_id", "variant"]).take(query_rows)
    return pa.table(
        {
            "query_id": keys["vec_id"],
            "variant": keys["variant"],
            "vec_id": ids,
            "score": scores,
        }
    )


def _compute_scores(queries: Postings, candidates: Postings) -> np.ndarray:
    """Return the query-by-candidate matrix of inner products, with self-matches set to ``NO_SCORE``."""
    fits_int64 = queries.greatest_norm * candidates.greatest_norm < 2.0**62
    scores = np.zeros(
        (len(queries.ids), len(candidates.ids)), np.int64 if fits_int64 else object
    )
    _, query_indices, candidate_indices = np.intersect1d(
        queries.terms, candidates.terms, True, return_indices=True
    )
    for query_term, candidate_term in zip(
        query_indices.tolist(), candidate_indices.tolist()
    ):
        (query_rows, query_weights), (candidate_rows, weights) = queries.at(
            query_term
        ), candidates.at(candidate_term)
        query_weights = query_weights.astype(scores.dtype)[:, None]
        if 8 * len(candidate_rows) < len(candidates.ids):
            scores[np.ix_(query_rows, candidate_rows)] += query_weights * weights
        else:
            # Scatter a long posting list into a dense array once, rather than once per query.
            dense_weights = np.zeros(len(candidates.ids), np.int64)
            dense_weights[candidate_rows] = weights
            scores[query_rows] += query_weights * dense_weights
    scores = (
        scores
        if fits_int64
        else scores.clip(LEAST_SCORE, GREATEST_SCORE).astype(np.int64)
    )
    scores[queries.ids[:, None] == candidates.ids] = NO_SCORE
    return scores


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the top ``k`` scores per row, or all if there are fewer. Ties are broken left to right."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = scores == threshold
    return is_above | (
        is_tied & (is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True))
    )
