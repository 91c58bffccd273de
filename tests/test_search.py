"""Tests for search: exact ranking under skew, the persisted index, IVF cells and approximate search."""

import math
import shutil
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flawmill.jobs.catalog import CatalogTables, silver_table, sync_silver
from flawmill.jobs.search import IvfIndex, SearchIndex, migrate_silver
from flawmill.models.encoder import WordVectorEncoder
from flawmill.operators.catalog.silver import SILVER_SCHEMA
from flawmill.operators.intake.requests import get_search_queries
from flawmill.operators.search import context, ranking
from flawmill.operators.search.context import with_context
from flawmill.operators.search.entries import build_index_entries
from flawmill.operators.search.tiles import TileSize, Tiling, top_k_indices
from flawmill.plans import inputs, search, search_sql
from flawmill.sources.scratch import materialize
from flawmill.sources.store import save_table
from flawmill.sources.tables import read_table
from tests.samples import make_word_weights
from tests.support import (
    assert_same_rows,
    make_df,
    only,
    collect_rows,
    run_sql,
    shuffle_keys,
    collect_sorted_tuples,
)

HIT_COLUMNS = ["request_id", "rank", "weakness_id", "score"]


@pytest.fixture(scope="module")
def weights(spark):
    return make_df(
        spark,
        "model_weights",
        make_word_weights(sql=[1, 0], shell=[0, 1], safe=[-1, 0], k=[1, 1]),
    )


@pytest.fixture(scope="module")
def encoder(weights):
    return WordVectorEncoder(weights)


def make_silver_df(spark, texts_by_id: dict[str, str], **overrides):
    rows = [
        {
            "catalog_id": 1,
            "weakness_id": weakness_id,
            "title": text,
            "search_text": text,
            **overrides,
        }
        for weakness_id, text in texts_by_id.items()
    ]
    return make_df(spark, SILVER_SCHEMA, rows)


def make_queries_df(spark, *texts, catalog_id=1):
    rows = [
        {"request_id": i, "catalog_id": catalog_id, "query_text": text}
        for i, text in enumerate(texts)
    ]
    return make_df(
        spark, "request_id bigint, catalog_id bigint, query_text string", rows
    )


@pytest.mark.parametrize("broadcast_numbers", [0, 100])
def test_encoder_returns_normalized_embeddings_or_null(
    spark, weights, broadcast_numbers
):
    queries = make_queries_df(
        spark,
        "SQL,sql_sql shell shell;Shell-shell other",
        "sql safe",
        "other \N{KELVIN SIGN}",
        "",
        None,
    )
    embedded_df = WordVectorEncoder(weights, broadcast_numbers)(
        queries, "query_text", ["request_id"]
    )
    assert [
        vector
        for _, vector in collect_sorted_tuples(embedded_df, "request_id", "embedding")
    ] == [[0.6, 0.8], None, None, None, None]


def test_embedding_peak_memory_is_below_input_size_for_long_texts(
    spark, encoder, monkeypatch
):
    captured_funcs = []
    original_arrow_udf = F.arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda func, return_type: captured_funcs.append(func)
        or original_arrow_udf(func, return_type),
    )
    encoder(make_queries_df(spark, "sql"), "query_text", ["request_id"])
    texts = pa.array(
        ["sql " * 900 + "shell " * 1_200, None, "other " * 500, "", "safe"] * 1_000
    )
    tracemalloc.start()
    try:
        vectors = captured_funcs[0](texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert vectors.to_pylist() == [[0.6, 0.8], None, None, None, [-1.0, 0.0]] * 1_000
    assert peak_bytes < texts.nbytes / 2


@pytest.mark.parametrize(
    "width, values", [(9, 4), (1_500, 4), (1_500, 300), (1_500, 10**6)]
)
def test_top_k_indices_match_full_sort(width, values):
    rng = np.random.default_rng(0)
    scores = rng.integers(-values // 2, values // 2, (50, width)) * (
        1e-9 + rng.normal(0, 1e-19, (50, width))
    )
    for k, threshold in product((1, 4, 50), (-np.inf, 0.0)):
        top_indices = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :k]
        assert list(zip(*top_k_indices(scores, k, threshold))) == [
            (r, c)
            for r, row in enumerate(top_indices)
            for c in row
            if scores[r, c] > threshold
        ]


def test_tiled_search_matches_reference_sql(spark, data_dir, many_partitions):
    encoder = inputs.encoder(spark, data_dir)
    queries = get_search_queries(inputs.requests(spark, data_dir))
    index = build_index_entries(inputs.silver(spark, data_dir), encoder)
    tile_size = TileSize(questions=8, entries=7)
    vector_hits = ranking.vector_search(queries, index, encoder, tile=tile_size)
    keyword_hits = ranking.keyword_search(queries, index, tile=tile_size)
    assert_same_rows(
        vector_hits.select(*HIT_COLUMNS),
        only(run_sql(data_dir, search_sql.VECTOR_SEARCH), *HIT_COLUMNS),
    )
    assert_same_rows(
        keyword_hits.select(*HIT_COLUMNS), run_sql(data_dir, search_sql.KEYWORD_SEARCH)
    )
    hybrid_hits = ranking.hybrid_search(queries, index, encoder, tile=tile_size)
    assert_same_rows(
        hybrid_hits.select(*HIT_COLUMNS),
        only(run_sql(data_dir, search_sql.HYBRID_SEARCH), *HIT_COLUMNS),
    )


def test_ties_are_broken_by_lexicographically_smallest_id(spark, encoder):
    index = build_index_entries(
        make_silver_df(spark, {str(i): "sql" for i in range(8, 30)}), encoder
    )
    tile_size = TileSize(questions=1, entries=3)
    for hits in (
        ranking.vector_search(
            make_queries_df(spark, "sql"), index, encoder, 3, tile=tile_size
        ),
        ranking.keyword_search(make_queries_df(spark, "sql"), index, 3),
    ):
        assert collect_sorted_tuples(hits, "rank", "weakness_id") == [
            (1, "10"),
            (2, "11"),
            (3, "12"),
        ]


def test_top_k_results_are_merged_only_for_multi_shard_catalogs(spark, encoder):
    texts = {str(i): ["sql", "shell", "sql shell"][i % 3] for i in range(8, 30)}
    index = build_index_entries(make_silver_df(spark, texts), encoder)
    queries = make_queries_df(spark, "sql", "shell", "k")
    unsharded_hits, sharded_hits = (
        ranking.vector_search(queries, index, encoder, tile=TileSize(1, size))
        for size in (22, 21)
    )
    has_merge_step = [
        "Window" in hits._jdf.queryExecution().optimizedPlan().toString()
        for hits in (unsharded_hits, sharded_hits)
    ]
    assert has_merge_step == [False, True]
    assert len(expected := collect_rows(sharded_hits)) == 30
    assert_same_rows(unsharded_hits, expected)


@pytest.fixture(scope="module")
def uneven(spark, encoder):
    """Return queries and an index of large, small and textless catalogs, with nulls, empty text and duplicate IDs."""
    large_catalog = [
        (1, str(i), "sql " * (i % 4) + "shell " * (i % 7) + "other " * (i % 3))
        for i in range(60)
    ]
    small_catalog = [
        (2, str(i), "sql " * i + "shell k " * (8 - i) + "other " * (i * 5 % 8))
        for i in range(8)
    ]
    edge_cases = [
        (2, None, "sql sql"),
        (2, "8", None),
        (2, "9", ""),
        small_catalog[3],
        (3, "1", ""),
        (4, "1", None),
        (None, "1", "k"),
    ]
    entries = [
        {"catalog_id": c, "weakness_id": i, "title": t, "search_text": t}
        for c, i, t in large_catalog + small_catalog + edge_cases
    ]
    query_cases = product(
        [1, 2, 3, 4, 5, None],
        ["sql", "Shell other sql sql", "other", "k absent", "", None],
    )
    rows = [
        {"request_id": i, "catalog_id": c, "query_text": text}
        for i, (c, text) in enumerate(query_cases)
    ]
    queries = make_df(
        spark,
        "request_id bigint, catalog_id bigint, query_text string",
        [*rows, rows[7]],
    )
    return queries, materialize(
        build_index_entries(make_df(spark, SILVER_SCHEMA, entries), encoder)
    )


def test_hybrid_search_results_are_independent_of_tile_size(uneven, encoder):
    small_tile_hits, *larger_tile_hits = (
        ranking.hybrid_search(*uneven, encoder, 3, tile=TileSize(64, size))
        for size in (4, 20, 60)
    )
    assert len(expected := collect_rows(small_tile_hits)) == 27
    for hits in larger_tile_hits:
        assert_same_rows(hits, expected, tolerance=0)


def test_bm25_statistics_include_null_ids_and_exclude_null_text(spark, uneven):
    # Catalog 2 has 11 documents with 150 tokens in total, and 9 contain the term. The top hit has it in 7 of 12 tokens.
    expected_score = (
        math.log(1 + 2.5 / 9.5) * 2.2 * 7 / (7 + 1.2 * (0.25 + 0.75 * 12 / (150 / 11)))
    )
    for size in (4, 20):
        hits = ranking.keyword_search(
            make_queries_df(spark, "sql", catalog_id=2),
            uneven[1],
            1,
            tile=TileSize(64, size),
        )
        assert collect_sorted_tuples(hits, "weakness_id", "score") == [
            ("7", pytest.approx(expected_score, rel=1e-12))
        ]


def test_terms_are_shuffled_only_when_catalog_exceeds_tile_size(uneven, encoder):
    results = (
        ranking.hybrid_search(*uneven, encoder, tile=TileSize(64, size))
        for size in (60, 59)
    )
    assert [any("term" in key for key in shuffle_keys(hits)) for hits in results] == [
        False,
        True,
    ]


def test_tiles_prune_candidates_before_rank_fusion(spark, encoder, monkeypatch):
    captured_dfs, original_method = [], Tiling.winners
    monkeypatch.setattr(
        Tiling,
        "winners",
        lambda *args: captured_dfs.append(original_method(*args)) or captured_dfs[-1],
    )
    index = build_index_entries(
        make_silver_df(spark, {str(i): "sql" for i in range(10, 70)}), encoder
    )
    ranking.hybrid_search(make_queries_df(spark, "sql"), index, encoder, k=2)
    assert collect_sorted_tuples(captured_dfs[0], "weakness_id", "scorer") == [
        ("10", 0),
        ("10", 1),
        ("11", 0),
        ("11", 1),
    ]


def test_unmatched_queries_return_no_rows(spark, encoder):
    index = build_index_entries(
        make_silver_df(spark, {"1": "sql", "2": "unknown words"}), encoder
    )
    for queries in (
        make_queries_df(spark, None, "", "?!", "absent"),
        make_queries_df(spark, "sql", catalog_id=None),
        make_queries_df(spark, "sql", catalog_id=2),
    ):
        assert ranking.hybrid_search(queries, index, encoder).isEmpty()
    assert ranking.hybrid_search(
        make_queries_df(spark, "sql"), index.limit(0), encoder
    ).isEmpty()


def test_routed_search_looks_up_cwe_id_without_fallback(spark, encoder):
    index = build_index_entries(
        make_silver_df(
            spark, {"7": "sql", "007": "sql, not DEPRECATED", "8": "sql deprecated"}
        ),
        encoder,
    )
    hits = ranking.routed_search(
        make_queries_df(spark, "cwe-007 or CWE-7", "CWE-70 sql", "CWE- sql"),
        index,
        encoder,
    )
    assert collect_sorted_tuples(
        hits, "request_id", "rank", "search_mode", "weakness_id", "score"
    ) == [
        (0, 1, "id", "007", None),
        (2, 1, "hybrid", "7", 2 / 61),
        (2, 2, "hybrid", "8", 2 / 62),
    ]


def test_filtering_deprecated_titles_does_not_shuffle_terms(uneven, encoder):
    assert not any(
        "term" in key for key in shuffle_keys(ranking.routed_search(*uneven, encoder))
    )


def test_bm25_statistics_include_filtered_out_entries(uneven):
    # The predicate is false for some entries and null for others.
    predicate = F.when(F.col("weakness_id") > "2", F.col("weakness_id") < "6")
    columns = ["request_id", "weakness_id", "score"]
    assert (
        expected := collect_sorted_tuples(
            ranking.keyword_search(*uneven, 60).where(predicate), *columns
        )
    )
    for size in (4, 50, 60):
        assert (
            collect_sorted_tuples(
                ranking.keyword_search(*uneven, 60, predicate, TileSize(64, size)),
                *columns,
            )
            == expected
        )


def test_filter_matching_no_entries_returns_no_hits(uneven, encoder):
    assert ranking.hybrid_search(
        *uneven, encoder, where=F.col("title") == "absent"
    ).isEmpty()


def test_silver_filter_is_applied_before_ranking(spark, encoder, tmp_path):
    silver = make_silver_df(spark, {"1": "sql"}).union(
        make_silver_df(spark, {"2": "safe"}, likelihood_of_exploit="High")
    )
    index = SearchIndex(spark, str(tmp_path / "index"), encoder)
    index.rebuild(silver)
    hits = ranking.filtered_search(
        make_queries_df(spark, "sql"),
        index.entries(),
        silver,
        encoder,
        F.col("likelihood_of_exploit") == "High",
        k=1,
    )
    assert collect_sorted_tuples(hits, "weakness_id", "score") == [("2", -1.0)]


def test_context_omits_blank_values(spark, encoder):
    silver = make_silver_df(
        spark, {"1": " sql "}, description=" \n", alternative_terms="[]"
    )
    queries = make_queries_df(spark, "sql", None)
    contexts = with_context(
        queries, build_index_entries(silver, encoder), silver, encoder
    )
    heading = "### Related CWE Information\n\n"
    assert collect_sorted_tuples(contexts, "request_id", "weakness_ids", "context") == [
        (
            0,
            ["1"],
            heading
            + "**Document 1:**\n- Weakness Id: 1\n- Title:  sql \n- Alternative Terms: []\n\n",
        ),
        (1, [], heading),
    ]


def test_context_deduplicates_documents_shared_across_queries(
    spark, encoder, monkeypatch
):
    captured_dfs = []
    original_with_columns = context.with_columns
    monkeypatch.setattr(
        context,
        "with_columns",
        lambda *args: captured_dfs.append(original_with_columns(*args))
        or captured_dfs[-1],
    )
    silver = make_silver_df(spark, {"1": "sql", "2": "shell", "3": "k"})
    queries = make_queries_df(spark, *(f"sql {i}" for i in range(20)))
    contexts = with_context(
        queries, build_index_entries(silver, encoder), silver, encoder, k=2
    )
    assert collect_sorted_tuples(contexts, "weakness_ids") == [(["1", "3"],)] * 20
    assert collect_sorted_tuples(captured_dfs[0], "weakness_id") == [("1",), ("3",)]


@pytest.mark.parametrize("block", [1, 100])
def test_context_handles_edge_case_queries_and_stale_index(
    spark, encoder, many_partitions, monkeypatch, block
):
    monkeypatch.setattr(context, "BLOCK_QUESTIONS", block)
    index = build_index_entries(
        make_silver_df(spark, {"1": "sql", "2": "k", "3": "shell"}), encoder
    )
    # In silver, weakness 2 is missing, weakness 3 is duplicated, and ID 1 is reused by another catalog.
    silver = make_silver_df(spark, {"1": "a", "3": "c"}).union(
        make_silver_df(spark, {"3": "b"})
    )
    silver = silver.union(make_silver_df(spark, {"1": "other"}, catalog_id=2))
    query_cases = [(0, 1, "sql"), (0, 1, "sql"), (0, 1, "shell"), (None, 1, "sql")]
    query_cases += [
        (1, None, "sql"),
        (2, None, "sql"),
        (3, 2, "sql"),
        (4, 1, None),
        (5, 1, ""),
    ]
    rows = [
        {"request_id": i, "catalog_id": c, "query_text": text}
        for i, c, text in query_cases
    ]
    queries = make_df(
        spark, "request_id bigint, catalog_id bigint, query_text string", rows
    )
    expected_hits = {
        (1, "sql"): [(1, "1", "a"), (3, "3", "b"), (3, "3", "c")],
        (1, "shell"): [(1, "3", "b"), (1, "3", "c"), (3, "1", "a")],
    }

    def make_expected_row(row: dict) -> dict:
        hits = expected_hits.get((row["catalog_id"], row["query_text"]), [])
        sections = "".join(
            "**Document {}:**\n- Weakness Id: {}\n- Title: {}\n\n".format(*hit)
            for hit in hits
        )
        return {
            **row,
            "weakness_ids": [weakness_id for _, weakness_id, _ in hits],
            "context": context.CONTEXT_HEADING + sections,
        }

    assert_same_rows(
        with_context(queries, index, silver, encoder), map(make_expected_row, rows)
    )


def test_context_returns_no_rows_for_empty_input(spark, encoder):
    silver = make_silver_df(spark, {"1": "sql"})
    assert with_context(
        make_queries_df(spark), build_index_entries(silver, encoder), silver, encoder
    ).isEmpty()


@pytest.fixture
def indexed(spark, encoder, tmp_path):
    """Return catalog tables, their search index, and a function that overwrites bronze and syncs it to silver."""
    tables = CatalogTables(spark, str(tmp_path / "weaknesses"))
    index = SearchIndex(spark, str(tmp_path / "index"), encoder)

    def publish(**titles: str) -> None:
        rows = [
            {
                "catalog_id": 1,
                "weakness_id": weakness_id,
                "title": title,
                "alternative_terms": str(len(titles)),
            }
            for weakness_id, title in titles.items()
        ]
        tables.bronze.replace(make_df(spark, "weakness_bronze", rows))
        sync_silver(tables)

    publish(same="sql", edited="sql", gone="sql", retired="sql", back="sql")
    index.sync(tables.silver)
    return tables, index, publish


def test_sync_embeds_only_new_or_updated_texts(indexed):
    tables, index, publish = indexed
    publish(same="sql", edited="shell", retired="DEPRECATED: sql", new="shell")
    index.encoder = lambda df, text_col, key_cols: df.withColumn(
        "embedding", F.when(F.col(text_col).isNotNull(), F.lit([9.0]))
    )
    index.sync(tables.silver)
    assert collect_sorted_tuples(index.entries(), "weakness_id", "embedding") == [
        ("edited", [9.0]),
        ("new", [9.0]),
        ("same", [1.0, 0.0]),
    ]
    version = index.table.version()
    index.sync(tables.silver)
    assert index.table.version() == version


def test_index_handles_out_of_order_changes(indexed):
    tables, index, publish = indexed
    publish(same="sql", edited="k", gone="shell")
    publish(edited="shell", back="safe")
    changes = tables.silver.changes()
    for predicate in (
        "commit_version = 3",
        "change_type = 'update_preimage'",
        "commit_version = 2",
    ):
        index.apply(changes.where(predicate))
    assert collect_sorted_tuples(index.entries(), "weakness_id", "embedding") == [
        ("back", [-1.0, 0.0]),
        ("edited", [0.0, 1.0]),
    ]


def test_failed_sync_leaves_index_unchanged(indexed):
    tables, index, publish = indexed
    entries_before = collect_sorted_tuples(index.entries())
    publish(edited="shell")
    index.encoder = lambda df, text_col, key_cols: df.withColumn(
        "embedding", F.raise_error("encoder is down").cast("array<double>")
    )
    with pytest.raises(PySparkException, match="encoder is down"):
        index.sync(tables.silver)
    assert collect_sorted_tuples(index.entries()) == entries_before


def test_migration_replaces_legacy_silver_and_index(indexed):
    tables, index, publish = indexed
    publish(live="shell", old="DEPRECATED: sql")
    save_table(tables.bronze.read(), tables.silver.path)
    assert collect_sorted_tuples(migrate_silver(tables, index)) == [
        (1, "after", 2, 1, 0, 0, 0),
        (1, "before", 2, 2, 1, 2, 3),
    ]
    assert collect_sorted_tuples(index.entries(), "weakness_id") == [("live",)]


def test_missing_input_path_raises_without_data_loss(spark, indexed, tmp_path):
    tables, index, _ = indexed
    with pytest.raises(FileNotFoundError):
        index.sync(silver_table(spark, str(tmp_path / "typo")))
    with pytest.raises(FileNotFoundError):
        migrate_silver(
            CatalogTables(spark, str(tmp_path / "typo"), tables.silver.path), index
        )
    assert index.entries().count() == tables.silver.read().count() == 5


def test_expired_change_feed_triggers_index_rebuild(indexed):
    tables, index, publish = indexed
    publish(only="sql")
    publish(only="shell")
    for release in tables.silver.releases()[:-1]:
        shutil.rmtree(release.path)
    index.sync(tables.silver)
    assert collect_sorted_tuples(index.entries(), "weakness_id") == [("only",)]


def test_silver_reset_triggers_index_rebuild(indexed):
    tables, index, publish = indexed
    save_table(tables.bronze.read(), tables.silver.path)
    publish(only="sql")
    index.sync(tables.silver)
    assert collect_sorted_tuples(index.entries(), "weakness_id") == [("only",)]


@pytest.fixture(scope="module")
def embeddings(data_dir):
    entries = run_sql(data_dir, search_sql.SEARCH_INDEX_BUILD)
    return {
        (e["catalog_id"], e["weakness_id"]): np.array(e["embedding"])
        for e in entries
        if e["embedding"]
    }


def test_ivf_cells_approximate_converged_kmeans_clusters(spark, data_dir, embeddings):
    members = collect_rows(search.index_cells(spark, data_dir))
    assert sorted((m["catalog_id"], m["weakness_id"]) for m in members) == sorted(
        embeddings
    )
    vectors = np.array([embeddings[m["catalog_id"], m["weakness_id"]] for m in members])
    cell_ids, assignments, cell_sizes = np.unique(
        [m["cell"] for m in members], return_inverse=True, return_counts=True
    )
    num_distinct = len(np.unique(vectors, axis=0))
    k = math.ceil(math.sqrt(num_distinct))
    assert 0 <= cell_ids[0] and cell_ids[-1] < k <= 2 * len(cell_ids)
    assert (
        len(np.unique(np.column_stack([vectors, assignments]), axis=0)) == num_distinct
    )
    distances = np.array(
        [
            ((vectors - vectors[assignments == cell].mean(axis=0)) ** 2).sum(axis=1)
            for cell in range(len(cell_ids))
        ]
    )
    assigned_distances = distances[assignments, np.arange(len(assignments))]
    assert [m["distance"] for m in members] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert [m["cell_size"] for m in members] == list(cell_sizes[assignments])
    assert np.mean(assigned_distances > distances.min(axis=0) + 1e-6) <= 0.05


def test_ivf_cells_and_hits_match_with_and_without_centroid_broadcast(
    spark, encoder, tmp_path
):
    texts = {
        f"{a}{b}": "sql " * a + "shell " * b for a in range(1, 5) for b in range(1, 5)
    }
    results = []
    for broadcast_threshold in (0, 100):
        ivf_index = IvfIndex(
            spark, str(tmp_path / str(broadcast_threshold)), broadcast_threshold
        )
        ivf_index.rebuild(build_index_entries(make_silver_df(spark, texts), encoder))
        hits = ivf_index.search(
            make_queries_df(spark, "sql", "shell"), encoder, k=5, probes=1
        )
        results.append(
            (
                collect_sorted_tuples(ivf_index.members.read(), "weakness_id", "cell"),
                collect_sorted_tuples(hits, *HIT_COLUMNS[:3]),
            )
        )
    assert results[0] == results[1]
    assert {cell for _, cell in results[0][0]} == {0, 1, 2, 3} and len(
        results[0][1]
    ) == 10


def test_approximate_search_meets_recall_threshold(spark, data_dir, embeddings):
    queries = get_search_queries(read_table(spark, data_dir, "editor_requests"))
    embedded_df = inputs.encoder(spark, data_dir)(queries, "query_text", ["request_id"])
    query_vectors = {
        request_id: np.array(vector)
        for request_id, vector in collect_sorted_tuples(
            embedded_df, "request_id", "embedding"
        )
        if vector
    }
    hits = collect_sorted_tuples(search.approximate_vector_search(spark, data_dir))
    assert [hit[:2] for hit in hits] == [
        (request_id, rank) for request_id in query_vectors for rank in range(1, 11)
    ]
    assert len(
        {(request_id, *entry_key) for request_id, _, *entry_key, _ in hits}
    ) == len(hits)
    assert [hit[4] for hit in hits] == pytest.approx(
        [query_vectors[hit[0]] @ embeddings[hit[2:4]] for hit in hits]
    )
    embedding_matrix = np.array(list(embeddings.values()))
    tenth_best_scores = {
        request_id: np.sort(embedding_matrix @ vector)[-10]
        for request_id, vector in query_vectors.items()
    }
    assert np.mean([hit[4] >= tenth_best_scores[hit[0]] - 1e-6 for hit in hits]) >= 0.93


@pytest.mark.parametrize(
    "texts", [[], ["other"], ["sql", "sql", "shell", "safe", "k", "other"]]
)
def test_approximate_search_returns_all_embedded_entries_from_small_index(
    spark, encoder, tmp_path, texts
):
    IvfIndex(spark, str(tmp_path)).rebuild(
        build_index_entries(
            make_silver_df(spark, {str(i): t for i, t in enumerate(texts)}), encoder
        )
    )
    hits = IvfIndex(spark, str(tmp_path)).search(
        make_queries_df(spark, "sql", "other", catalog_id=None), encoder
    )
    assert collect_sorted_tuples(hits, "request_id", "weakness_id") == [
        (0, str(i)) for i, text in enumerate(texts) if text != "other"
    ]
