import math
import random

from pyspark.sql import functions as F

from flawmill.llm import top_k
from flawmill.llm.queries import nearest_embeddings
from flawmill.llm.queries_sql import NEAREST_EMBEDDINGS
from flawmill.llm.top_k import quantize, search_top_k
from tests.support import assert_same_rows, make_df, run_sql, collect_sorted_tuples


def make_vectors_df(spark, *rows: tuple):
    embeddings_df = make_df(
        spark,
        "vec_id long, embedding array<float>",
        [{"vec_id": i, "embedding": v} for i, v in rows],
    )
    conflicting_columns = {
        name: F.lit(name) for name in ("score", "rank", "tile", "terms")
    }
    return embeddings_df.coalesce(2).withColumns(
        {"vector": quantize(F.col("embedding"), 2), **conflicting_columns}
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        nearest_embeddings(spark, data_dir), run_sql(data_dir, NEAREST_EMBEDDINGS)
    )


def test_sparse_vectors_with_many_ties_in_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATE_ROWS", 25)
    monkeypatch.setattr(top_k, "QUERY_ROWS", 7)
    rng = random.Random(0)
    vectors = {
        i: {t: rng.choice([-1, 1, 2]) for t in rng.sample(range(30), i % 6)}
        for i in range(150)
    }
    vectors_df = make_df(
        spark,
        "vec_id long, vector map<int, int>",
        [{"vec_id": i, "vector": v} for i, v in vectors.items()],
    )
    expected = []
    for query_id, query_vector in vectors.items():
        neg_scores = [
            (-sum(query_vector.get(t, 0) * w for t, w in v.items()), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        expected += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(sorted(neg_scores)[:12], 1)
        ]
    assert (
        collect_sorted_tuples(
            search_top_k(vectors_df, vectors_df, k=12, tile_weights=200)
        )
        == expected
    )


def test_handles_invalid_duplicate_and_overflowing_vectors(spark):
    invalid_rows = [
        (7, None),
        (8, [1.0, None]),
        (9, [math.nan]),
        (10, [-math.inf]),
        (11, [1e30]),
        (None, [1.0]),
    ]
    query = (0, [2.0, -0.1])
    duplicate = (1, [0.5, 0.5, 9.0])
    candidates_df = make_vectors_df(
        spark, query, duplicate, duplicate, (2, []), (3, [4e18]), *invalid_rows
    )
    assert collect_sorted_tuples(
        search_top_k(make_vectors_df(spark, query, query, *invalid_rows), candidates_df)
    ) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 1, 3),
        (0, 3, 1, 3),
        (0, 4, 2, 0),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, (1, [1.0]))
    empty_df = make_vectors_df(spark)
    assert (
        search_top_k(vectors_df, empty_df).count()
        == search_top_k(empty_df, vectors_df).count()
        == 0
    )
