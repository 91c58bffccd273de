import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flawmill.llm.queries import repeated_spans
from flawmill.llm.repeats import find_repeats, remove_repeats
from flawmill.llm.suffix_array import suffix_array
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, documents, edited, generate_text, read_docs
from tests.support import assert_same_rows, collect_rows, collect_sorted_tuples


def assert_finds_all_repeats(spark, docs, window, **options):
    repeats_df = find_repeats(documents(spark, docs, clashing=True), window, **options)
    assert_same_rows(
        repeats_df.withColumn("n_spans", F.size("removed")).drop("removed"),
        brute_force.repeats(docs, window),
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=12),
    st.integers(1, 9),
    st.lists(st.integers(0, 2), max_size=40),
)
def test_suffix_array_matches_naive_sort(pattern, repetitions, tail):
    text = pattern * repetitions + tail
    assert suffix_array(np.array(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_query_matches_brute_force(spark, tiny_dir):
    expected = brute_force.repeats(read_docs(tiny_dir), 50)
    for row in expected:
        row["kept_sha256"] = hashlib.sha256(row.pop("kept")).hexdigest()
    assert_same_rows(repeated_spans(spark, tiny_dir), expected)


@pytest.mark.parametrize(
    "docs",
    [EDGE_CASE_DOCS, [], [(1, None), (2, "")]],
    ids=["odd rows", "no rows", "no bytes"],
)
def test_handles_edge_cases_and_empty_input(spark, docs):
    assert_finds_all_repeats(spark, docs, 50, pack_bytes=2000)


@pytest.mark.parametrize("pack_bytes", [3_000, 100_000])
def test_finds_frequent_and_overlapping_repeats(spark, pack_bytes):
    shared_passage = generate_text(1, 30)
    base_text = generate_text(2, 60)
    texts = [
        f"{generate_text(100 + i, 6, 3)} {shared_passage} {generate_text(900 + i, 6, 3)}"
        for i in range(300)
    ]
    texts += [edited(base_text, i, i % 3) for i in range(200)] + [
        "na " * (20 + 150 * i) for i in range(12)
    ]
    random.Random(0).shuffle(texts)
    assert_finds_all_repeats(
        spark,
        [(i * 7 % 500, text) for i, text in enumerate(texts)],
        50,
        pack_bytes=pack_bytes,
    )


@pytest.mark.parametrize("window", [2, 13])
def test_custom_window_sizes_with_small_alphabet(spark, window):
    rng = random.Random(window)
    docs = [(i, "".join(rng.choices("a\0", k=rng.randrange(150)))) for i in range(80)]
    assert_finds_all_repeats(spark, docs, window, pack_bytes=1500)


def test_match_requires_full_window_in_one_earlier_document(spark):
    docs = [(1, "abcd"), (2, "efgh"), (3, "cdef abc"), (4, "-abcdefgh-wxyzwxyz-abcd")]
    removed = {
        row["doc_id"]: row["removed"]
        for row in collect_rows(find_repeats(documents(spark, docs), 4))
    }
    assert removed == {
        1: [],
        2: [],
        3: [],
        4: [{"start": 1, "length": 8}, {"start": 19, "length": 4}],
    }


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    docs_df = documents(
        spark,
        [(1, "é shared é"), (2, "a© shared èz"), (3, None), (4, "é shared é")],
        clashing=True,
    )
    deduplicated_df = remove_repeats(docs_df, 6)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "kept") == [
        (1, "é shared é", "kept"),
        (2, "az", "kept"),
        (3, None, "kept"),
        (4, "", "kept"),
    ]
