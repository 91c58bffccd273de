"""Search plans. The search queries come from editor requests on the search route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawmill.jobs.catalog import merge_latest_snapshots, sync_silver
from flawmill.jobs.search import IvfIndex
from flawmill.models.encoder import TextEncoder
from flawmill.operators.catalog.coverage import get_samples_with_weakness
from flawmill.operators.catalog.silver import WEAKNESS_KEY
from flawmill.operators.intake.requests import get_search_queries
from flawmill.operators.search import ranking
from flawmill.operators.search.context import with_context
from flawmill.operators.search.entries import with_term_counts
from flawmill.plans import inputs
from flawmill.sources.scratch import materialize, scratch_folder

_HIT_COLUMNS = ["request_id", "rank", "weakness_id", "score"]


def search_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the search index: an embedding, word counts and display columns per non-deprecated weakness."""
    return inputs.build_stored_index(
        spark, data_dir, inputs.encoder(spark, data_dir)
    ).select(
        *WEAKNESS_KEY,
        "title",
        "description",
        "extended_description",
        "word_count",
        "distinct_words",
        "embedding",
    )


def search_index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest catalog releases and incrementally sync the stored index, embedding only changed entries."""
    tables, index = inputs.create_indexed_catalog(spark, data_dir)
    indexed_version = tables.silver.version()
    merge_latest_snapshots(inputs.fetches(spark, data_dir), tables)
    sync_silver(tables)
    index.sync(tables.silver)
    newly_embedded = (F.col("embedded_version") > indexed_version).alias(
        "newly_embedded"
    )
    return index.entries().select(
        *WEAKNESS_KEY, "title", "word_count", "embedding", newly_embedded
    )


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten weaknesses per query using exact nearest-neighbor search."""
    index, encoder = inputs.build_index_and_encoder(spark, data_dir, "search")
    hits = ranking.vector_search(_load_search_queries(spark, data_dir), index, encoder)
    return _add_display_columns(hits, inputs.silver(spark, data_dir), "title")


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten weaknesses per query by BM25 score."""
    term_counts = with_term_counts(inputs.build_silver_for_indexing(spark, data_dir))
    index = materialize(
        term_counts.select(*WEAKNESS_KEY, "word_count", "terms", "term_counts")
    )
    return ranking.keyword_search(_load_search_queries(spark, data_dir), index).select(
        *_HIT_COLUMNS
    )


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five weaknesses per query by fusing the keyword and vector rankings."""
    encoder = inputs.encoder(spark, data_dir)
    hits = ranking.hybrid_search(
        _load_search_queries(spark, data_dir),
        inputs.build_stored_index(spark, data_dir, encoder),
        encoder,
    )
    display_columns = [
        "title",
        "description",
        "extended_description",
        "potential_mitigations",
        "likelihood_of_exploit",
    ]
    return _add_display_columns(hits, inputs.silver(spark, data_dir), *display_columns)


def filtered_search(
    spark: SparkSession, data_dir: str, where: str = "likelihood_of_exploit = 'High'"
) -> DataFrame:
    """Run vector search over weaknesses matching ``where``, by default those with a high likelihood of exploit."""
    index, encoder = inputs.build_index_and_encoder(spark, data_dir, "search")
    hits = ranking.vector_search(
        _load_search_queries(spark, data_dir), index, encoder, where=F.expr(where)
    )
    return _add_display_columns(hits, inputs.silver(spark, data_dir), "title")


def routed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route queries containing a weakness ID to a direct lookup, and all others to hybrid search."""
    encoder = inputs.encoder(spark, data_dir)
    index = inputs.build_stored_index(spark, data_dir, encoder)
    hits = ranking.routed_search(_load_search_queries(spark, data_dir), index, encoder)
    return ranking.with_columns(hits, index, ["title", "description"]).select(
        "request_id",
        "rank",
        "search_mode",
        "weakness_id",
        "score",
        "title",
        "description",
    )


def retrieval_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each query's ten nearest weaknesses as Markdown context for a language model."""
    index, encoder = inputs.build_index_and_encoder(spark, data_dir, "search")
    contexts = with_context(
        _load_search_queries(spark, data_dir),
        index,
        inputs.silver(spark, data_dir),
        encoder,
    )
    return contexts.select(
        "request_id", F.size("weakness_ids").alias("hits"), "context"
    )


def retrieval_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate retrieval using each labeled sample's summary as the query and its weakness as the ground truth."""
    labeled_samples = get_samples_with_weakness(inputs.samples(spark, data_dir)).dropna(
        subset=["catalog_id", "summary"]
    )
    queries = labeled_samples.select(
        F.col("line_id").alias("request_id"),
        *WEAKNESS_KEY,
        F.col("summary").alias("query_text"),
    )
    return ranking.evaluate_retrieval(
        materialize(queries), *inputs.build_index_and_encoder(spark, data_dir)
    )


def index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings of all catalogs into a stored IVF index and return the cell assignments."""
    ivf_index, _ = _build_cell_index(spark, data_dir)
    return ivf_index.members.read().drop("embedding")


def approximate_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run approximate vector search across all catalogs, probing only the IVF cells nearest to each query."""
    ivf_index, encoder = _build_cell_index(spark, data_dir)
    return ivf_index.search(_load_search_queries(spark, data_dir), encoder)


def _load_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_search_queries(inputs.requests(spark, data_dir))


def _build_cell_index(
    spark: SparkSession, data_dir: str
) -> tuple[IvfIndex, TextEncoder]:
    index, encoder = inputs.build_index_and_encoder(spark, data_dir)
    ivf_index = IvfIndex(spark, scratch_folder(spark, "cells"))
    ivf_index.rebuild(index)
    return ivf_index, encoder


def _add_display_columns(
    hits: DataFrame, weaknesses: DataFrame, *columns: str
) -> DataFrame:
    return ranking.with_columns(hits, weaknesses, columns).select(
        *_HIT_COLUMNS, *columns
    )
