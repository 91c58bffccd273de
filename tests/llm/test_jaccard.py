import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flawmill.llm.components import connected_components
from flawmill.llm.jaccard import JaccardJoin
from flawmill.llm.queries import near_duplicate_components
from flawmill.llm.set_tiles import Tile
from flawmill.llm.skip_index import probe_lists
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, documents, edited, generate_text, read_docs
from tests.support import (
    assert_same_rows,
    make_df,
    only,
    collect_rows,
    collect_sorted_tuples,
)

TOKEN_SETS = st.lists(st.sets(st.integers(-5, 9), min_size=1), min_size=1, max_size=6)


def make_borderline_docs() -> list[tuple]:
    """Generate near-duplicate clusters, chains and small-vocabulary texts, with many pairs near any threshold."""
    texts = [
        edited(generate_text(group, 40), i, i % 5)
        for group in range(3)
        for i in range(45)
    ]
    texts += [generate_text(50 + i, 5 + i % 30, 3) for i in range(90)]
    chain_words = generate_text(7, 150).split()
    texts += [" ".join(chain_words[i : i + 40]) for i in range(0, 100, 2)]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts, 100))


@settings(deadline=None, database=None)
@given(TOKEN_SETS, TOKEN_SETS)
def test_pivot_based_overlaps_are_exact(left, right):
    def make_tile(token_sets):
        ones = np.ones(len(token_sets), int)
        return Tile.of(
            ones, ones, ones, pa.array([sorted(tokens) for tokens in token_sets])
        )

    assert make_tile(left).overlaps(make_tile(right)).tolist() == [
        [len(a & b) for b in right] for a in left
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-1, 1), st.integers(1, 6), st.integers(0, 8)),
        min_size=1,
        max_size=30,
    )
)
def test_block_skipping_returns_exact_candidate_pairs(entries):
    table = pa.table(
        dict(zip(("list", "size", "largest"), zip(*entries)))
        | {"family": range(len(entries))}
    )
    actual = {
        (row["family"], row["other"])
        for pairs in probe_lists(table)
        for row in pairs.to_pylist()
    }
    assert actual == {
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(entries), 2)
        if left[0] == right[0] and left[1] <= right[2] and right[1] <= left[2]
    }


def test_query_matches_brute_force(spark, data_dir):
    assert_same_rows(
        near_duplicate_components(spark, data_dir),
        brute_force.components(read_docs(data_dir), 3, 0.9),
    )


def test_edge_case_and_borderline_docs_with_small_tiles_and_split_posting_lists(spark):
    docs = EDGE_CASE_DOCS + make_borderline_docs()
    join = JaccardJoin(2, 0.75, pack_bytes=5000, tile_sets=4, list_entries=3)
    assert_same_rows(
        join.components(documents(spark, docs, clashing=True)),
        brute_force.components(docs, 2, 0.75),
    )


def test_components_are_unchanged_when_skipping_already_connected_sets(spark):
    docs = make_borderline_docs()
    components_df = JaccardJoin(3, 0.8, tile_sets=2).components(
        documents(spark, docs), count_links=False
    )
    assert_same_rows(
        components_df,
        only(
            brute_force.components(docs, 3, 0.8), "doc_id", "n_shingles", "component_id"
        ),
    )


def test_deduplicate_keeps_one_row_per_component_with_all_columns(spark):
    docs_df = documents(spark, EDGE_CASE_DOCS, clashing=True)
    duplicate_indices = {4, 6, 8, 9, 13}
    assert_same_rows(
        JaccardJoin().deduplicate(docs_df),
        [
            row
            for i, row in enumerate(collect_rows(docs_df))
            if i not in duplicate_indices
        ],
    )


def test_empty_input_has_no_components(spark):
    assert JaccardJoin().components(documents(spark, [])).count() == 0


def test_long_path_forms_single_component(spark):
    edges = [{"node": i, "root": i + 1} for i in range(20)] + [
        {"node": 31, "root": 30},
        {"node": 40, "root": 40},
    ]
    actual = collect_sorted_tuples(
        connected_components(make_df(spark, "node long, root long", edges))
    )
    assert actual == [(i, 0) for i in range(1, 21)] + [(31, 30)]
