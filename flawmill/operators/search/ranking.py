"""Exact vector, keyword and hybrid search, and lookup by CWE ID.

Each row of ``questions`` is a query with a unique ``request_id``, a ``query_text`` and the ``catalog_id`` to
search. A search returns hits: ``request_id``, ``rank``, ``catalog_id``, ``weakness_id`` and ``score``. A ``where``
predicate may reference any index column and is applied before ranking.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.functions.text import extract_cwe_id, null_to_empty, words
from flawmill.models.encoder import TextEncoder
from flawmill.operators.catalog.silver import WEAKNESS_KEY
from flawmill.operators.relational import (
    balanced_join,
    compute_per_distinct_value,
    union_by_name,
    top_per_key,
)
from flawmill.operators.search.scorers import CosineScorer, BM25Scorer
from flawmill.operators.search.tiles import SCORE_PLACES, TILE_SIZE, TileSize, Tiling

# Reciprocal rank fusion (Cormack et al., 2009): the rank offset and the length of each input ranking.
FUSION_OFFSET, FUSION_DEPTH = 60, 50


def vector_search(
    questions: DataFrame,
    index: DataFrame,
    encoder: TextEncoder,
    k: int = 10,
    where: Column | None = None,
    tile: TileSize = TILE_SIZE,
) -> DataFrame:
    """Return the top ``k`` entries per query by cosine similarity."""
    entries = _apply_filter(index, where)
    return _search_distinct_queries(
        questions,
        lambda queries: find_nearest_entries(
            queries, questions, entries, encoder, k, tile
        ),
    )


def find_nearest_entries(
    queries: DataFrame,
    questions: DataFrame,
    entries: DataFrame,
    encoder: TextEncoder,
    k: int,
    tile: TileSize = TILE_SIZE,
) -> DataFrame:
    """Return vector search hits for ``queries``, the deduplicated ``questions``."""
    embedded = encoder(queries, "query_text", ["request_id"])
    return (
        Tiling(questions, entries, "catalog_id", tile)
        .rankings(embedded, entries, [CosineScorer], k)
        .drop("scorer")
    )


def compute_per_distinct_query(
    questions: DataFrame, compute: Callable[[DataFrame], DataFrame], how: str = "inner"
) -> DataFrame:
    """Run ``compute`` on distinct (``catalog_id``, ``query_text``) pairs and replace both columns with its output.

    Each pair is assigned its own ``request_id``, which ``compute`` must preserve in its result.
    """

    def compute_by_digest(distinct_pairs: DataFrame) -> DataFrame:
        queries = distinct_pairs.dropna().withColumnRenamed("digest", "request_id")
        return compute(queries).withColumnRenamed("request_id", "digest")

    return compute_per_distinct_value(
        questions, ["catalog_id", "query_text"], compute_by_digest, how
    )


def keyword_search(
    questions: DataFrame,
    index: DataFrame,
    k: int = 10,
    where: Column | None = None,
    tile: TileSize = TILE_SIZE,
) -> DataFrame:
    """Return the top ``k`` entries per query by BM25 score, among those matching at least one query term.

    Term statistics are computed over the catalog's full index, regardless of ``where``.
    """
    unfiltered = Tiling(questions, index, "catalog_id", tile)
    entries, tiling = _plan_keyword_tiles(questions, index, unfiltered, where, tile)

    def search(queries: DataFrame) -> DataFrame:
        return tiling.rankings(
            _with_query_terms(queries, index, unfiltered), entries, [BM25Scorer], k
        ).drop("scorer")

    return _search_distinct_queries(questions, search)


def hybrid_search(
    questions: DataFrame,
    index: DataFrame,
    encoder: TextEncoder,
    k: int = 5,
    where: Column | None = None,
    tile: TileSize = TILE_SIZE,
) -> DataFrame:
    """Return the top ``k`` entries per query by reciprocal rank fusion of vector and keyword search."""
    unfiltered = Tiling(questions, index, "catalog_id", tile)
    entries, tiling = _plan_keyword_tiles(questions, index, unfiltered, where, tile)

    def search(queries: DataFrame) -> DataFrame:
        prepared = encoder(
            _with_query_terms(queries, index, unfiltered), "query_text", ["request_id"]
        )
        shortlist = partial(_select_fusion_candidates, k=k)
        rankings = tiling.rankings(
            prepared, entries, [CosineScorer, BM25Scorer], FUSION_DEPTH, shortlist
        )
        # Repartition by query so that the fusion and the final ranking share one shuffle.
        fused = (
            rankings.repartition("request_id")
            .groupBy("request_id", *WEAKNESS_KEY)
            .agg(F.sum(1 / (FUSION_OFFSET + F.col("rank"))).alias("score"))
        )
        return top_per_key(
            fused,
            ["request_id"],
            [F.round("score", SCORE_PLACES).desc(), "weakness_id"],
            k,
        )

    return _search_distinct_queries(questions, search)


def filtered_search(
    questions: DataFrame,
    index: DataFrame,
    silver: DataFrame,
    encoder: TextEncoder,
    where: Column,
    k: int = 10,
) -> DataFrame:
    """Run :func:`vector_search` over the weaknesses whose silver row matches ``where``."""
    return vector_search(
        questions,
        index.join(silver.where(where), WEAKNESS_KEY, "left_semi"),
        encoder,
        k,
    )


def routed_search(
    questions: DataFrame, index: DataFrame, encoder: TextEncoder, k: int = 10
) -> DataFrame:
    """Route queries that cite a CWE ID to a direct lookup, and all others to :func:`hybrid_search`.

    ``search_mode`` records the route. An ID missing from the index returns no hits, since any other result would
    answer a different question.
    """
    cited_id = extract_cwe_id("query_text")
    id_queries = questions.select(
        "request_id", "catalog_id", cited_id.alias("weakness_id")
    )
    id_hits = balanced_join(
        id_queries.dropna(), index.select(*WEAKNESS_KEY), WEAKNESS_KEY, "left_semi"
    )
    not_deprecated = ~null_to_empty("title").contains("DEPRECATED")
    hybrid_hits = hybrid_search(
        questions.where(cited_id.isNull()), index, encoder, k, not_deprecated
    )
    return union_by_name(
        hybrid_hits.withColumn("search_mode", F.lit("hybrid")),
        id_hits.withColumns({"search_mode": F.lit("id"), "rank": F.lit(1)}),
    )


def with_columns(
    hits: DataFrame, weaknesses: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join weakness ``columns`` onto the hits. Done after ranking, so that only the top hits carry their text."""
    return balanced_join(
        hits,
        weaknesses.select(*WEAKNESS_KEY, *columns),
        WEAKNESS_KEY,
        "inner",
        costly=True,
    )


def evaluate_retrieval(
    cases: DataFrame, index: DataFrame, encoder: TextEncoder
) -> DataFrame:
    """Compute vector search hits@1, hits@10 and MRR per catalog against each case's expected ``weakness_id``."""
    rank = F.col("rank")
    return (
        cases.join(
            vector_search(cases, index, encoder, 10),
            ["request_id", *WEAKNESS_KEY],
            "left",
        )
        .groupBy("catalog_id")
        .agg(
            F.count("*").alias("cases"),
            F.count_if(rank == 1).alias("hits_at_1"),
            F.count(rank).alias("hits_at_10"),
            F.avg(F.coalesce(1 / rank, F.lit(0.0))).alias("mean_reciprocal_rank"),
        )
    )


def _search_distinct_queries(
    questions: DataFrame, search: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Search each distinct query once per catalog and join its hits back to every matching request."""
    return compute_per_distinct_query(
        questions.select("request_id", "catalog_id", "query_text").dropna(), search
    )


def _plan_keyword_tiles(
    questions: DataFrame,
    index: DataFrame,
    unfiltered: Tiling,
    where: Column | None,
    tile: TileSize,
) -> tuple[DataFrame, Tiling]:
    """Return the entries and the tiling for a keyword search.

    A tile that holds a whole catalog computes term statistics locally, so it also needs the terms of entries that
    fail ``where``. These have a null ID and cannot be hits. Larger catalogs are tiled on the filtered entries.
    """
    entries = _apply_filter(index, where)
    if where is None:
        return entries, unfiltered
    excluded, _ = unfiltered.split(
        index.where(~where.eqNullSafe(True)).select("catalog_id", "word_count", "terms")
    )
    entries = union_by_name(entries, excluded)
    return entries, (
        Tiling(questions, entries, "catalog_id", tile)
        if unfiltered.is_sharded
        else unfiltered
    )


def _select_fusion_candidates(rankings: pa.Table, k: int) -> pa.Table:
    """Keep the rows of each query's top ``k`` entries by fused score, including ties, which Spark breaks later."""
    query_idx, entry_idx = (
        rankings[name]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
        for name in ("request_id", "weakness_id")
    )
    _, first_row, pair_idx = np.unique(
        query_idx * len(entry_idx) + entry_idx, return_index=True, return_inverse=True
    )
    fused_scores = np.bincount(
        pair_idx, 1 / (FUSION_OFFSET + rankings["rank"].to_numpy())
    )
    sort_order = np.lexsort((-fused_scores, query_idx[first_row]))
    sizes = np.bincount(query_idx[first_row])
    kth_scores = fused_scores[
        sort_order[sizes.cumsum() - sizes + np.minimum(sizes, max(k, 1)) - 1]
    ]
    return rankings.filter(
        fused_scores[pair_idx] >= kth_scores[query_idx] - 10.0**-SCORE_PLACES
    )


def _with_query_terms(
    questions: DataFrame, index: DataFrame, tiling: Tiling
) -> DataFrame:
    """Add query terms as ``wanted``, plus BM25 statistics for sharded catalogs, where a tile cannot compute them."""
    unsharded, sharded = tiling.split(questions)
    _, sharded_index = tiling.split(index)
    query_terms = F.sort_array(F.array_distinct(words("query_text")))
    return union_by_name(
        unsharded.withColumn("wanted", query_terms),
        _with_bm25_statistics(sharded, sharded_index),
    )


def _with_bm25_statistics(questions: DataFrame, index: DataFrame) -> DataFrame:
    """Add each query's terms, their document frequencies, and its catalog's size and mean document length.

    Joining queries to postings would approach a cross join because of common terms like "the". Only the term
    statistics are joined here, and the postings are summed inside tiles.
    """
    # Append an empty sentinel term to every text. Its statistics then describe the whole catalog.
    term = F.col("term")
    statistics = (
        index.select(
            "catalog_id",
            "word_count",
            F.explode(F.array_append("terms", "")).alias("term"),
        )
        .groupBy("catalog_id", "term")
        .agg(F.count("*").alias("holders"), F.avg("word_count").alias("mean_words"))
    )
    terms = questions.withColumn(
        "term", F.explode(F.array_union(words("query_text"), F.lit([""])))
    )
    terms = terms.withColumn("query_text", F.when(term == "", F.col("query_text")))
    return (
        balanced_join(terms, statistics, ["catalog_id", "term"], "inner")
        .groupBy("request_id", "catalog_id")
        .agg(
            F.max("query_text").alias("query_text"),
            F.max(F.when(term == "", F.col("holders"))).alias("catalog_size"),
            F.max(F.when(term == "", F.col("mean_words"))).alias("mean_words"),
            F.sort_array(
                F.collect_list(F.when(term != "", F.struct("term", "holders")))
            ).alias("known"),
        )
        .withColumns({"wanted": F.col("known.term"), "holders": F.col("known.holders")})
        .drop("known")
    )


def _apply_filter(index: DataFrame, where: Column | None) -> DataFrame:
    return index if where is None else index.where(where)
