from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flawmill.llm import packs, tasks
from flawmill.llm.jaccard import JaccardJoin
from flawmill.llm.kernels import Groups
from flawmill.llm.lm_scoring import score_documents
from flawmill.llm.packs import (
    Packs,
    read_response_columns,
    hash_to_bucket,
    pack_numbers,
)
from flawmill.llm.repeats import find_repeats
from flawmill.llm.texts import numbers, split_words, word_hashes
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, documents, edited, generate_text
from tests.support import assert_same_rows, collect_sorted_tuples


@pytest.mark.parametrize("direct_buckets", [1024, 2], ids=["direct", "through relays"])
def test_responses_are_routed_to_requesting_pack(spark, monkeypatch, direct_buckets):
    monkeypatch.setattr(packs, "DIRECT_BUCKETS", direct_buckets)
    monkeypatch.setattr(tasks, "MOST_TASKS", 2)
    docs = [(i, generate_text(i, i, 200)) for i in range(60)]
    corpus = Packs(documents(spark, docs), pack_bytes=1000)
    n_buckets = corpus.buckets

    def build_requests(pack):
        words = split_words(pack.rows["text"])
        bucket = hash_to_bucket(word_hashes(words.vocabulary), n_buckets)
        return pa.table(
            {
                "bucket": bucket,
                "word": words.vocabulary,
                "count": np.bincount(words.ids),
            }
        ).sort_by("bucket")

    def sum_counts(requests):
        word_groups = Groups(
            numbers(requests["word"].combine_chunks().dictionary_encode().indices)
        )
        return pa.table(
            {
                "total": word_groups.reduce(np.add, numbers(requests["count"]))[
                    word_groups.ids
                ]
            }
        )

    def append_totals(pack, responses):
        return build_requests(pack).append_column(
            "total", read_response_columns(responses, "total")
        )

    totals_df = corpus.revisit(
        corpus.answer(corpus.ask(build_requests), sum_counts),
        append_totals,
        "word string, total long",
    )
    assert n_buckets > 9
    assert set(collect_sorted_tuples(totals_df)) == set(
        Counter(word for _, text in docs for word in text.split()).items()
    )


def test_pack_ids_are_unique_across_partitions():
    pack_ids = pack_numbers(0)
    assert max(islice(pack_ids, packs.PACKS_PER_PARTITION)) < next(pack_numbers(1))
    with pytest.raises(ValueError, match="repartition"):
        next(pack_ids)


@pytest.fixture
def relayed_docs(monkeypatch) -> list[tuple]:
    """Return edge-case and near-duplicate documents, and force the relay routing used for large corpora."""
    monkeypatch.setattr(packs, "DIRECT_BUCKETS", 2)
    monkeypatch.setattr(tasks, "MOST_TASKS", 2)
    return EDGE_CASE_DOCS + [
        (100 + i, edited(generate_text(20 + i % 7, 60), i, i % 4)) for i in range(70)
    ]


def test_repeats_match_brute_force_with_relay_routing(spark, relayed_docs):
    repeats_df = find_repeats(documents(spark, relayed_docs), 50, pack_bytes=1500)
    result_df = repeats_df.withColumn("n_spans", F.size("removed")).drop("removed")
    assert_same_rows(result_df, brute_force.repeats(relayed_docs, 50))


def test_components_match_brute_force_with_relay_routing(spark, relayed_docs):
    components_df = JaccardJoin(3, 0.8, pack_bytes=1500).components(
        documents(spark, relayed_docs)
    )
    assert_same_rows(components_df, brute_force.components(relayed_docs, 3, 0.8))


def test_token_counts_match_brute_force_with_relay_routing(spark, relayed_docs):
    scored_df = score_documents(
        documents(spark, relayed_docs),
        F.col("doc_id") == 101,
        table_bits=12,
        pack_bytes=1500,
    )
    expected = brute_force.unigram_scores(relayed_docs, lambda doc_id: doc_id == 101)
    assert_same_rows(scored_df.select(*expected[0]), expected)
