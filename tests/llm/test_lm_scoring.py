import random
import zlib
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flawmill.llm.context_mixing import ContextMixer, count_bits, initial_parameters
from flawmill.llm.lm_scoring import score_documents
from flawmill.llm.queries import language_model_scores
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text, read_docs
from tests.support import assert_same_rows, only, collect_rows

COMPARED_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def make_token_arrays(words: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    return (
        pa.array(words, pa.binary()),
        np.zeros(len(words), int),
        np.ones(len(words), int),
    )


def test_counts_are_exact_and_held_out_text_compresses_better_than_zlib(
    spark, tiny_dir
):
    docs = read_docs(tiny_dir)
    rows = collect_rows(language_model_scores(spark, tiny_dir))
    expected = brute_force.unigram_scores(
        docs, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1
    )
    assert_same_rows(only(rows, *COMPARED_COLUMNS), expected)
    held_out = [row for row in rows if row["held_out"]]
    text = " ".join(
        brute_force.ascii_lower(dict(docs)[row["doc_id"]]) for row in held_out
    ).encode()
    assert sum(
        row["bits_per_byte"] * row["n_bytes"] for row in held_out
    ) < 0.85 * 8 * len(zlib.compress(text, 9))


def test_training_excludes_held_out_text_and_shuffled_text_costs_more_bits(spark):
    def shuffle_chars(text):
        return "".join(random.Random(0).sample(text, len(text)))

    docs = [(i, generate_text(i, 200)) for i in range(60)] + [
        (i, shuffle_chars(generate_text(0, 200))) for i in range(60, 99)
    ]
    scored_df = score_documents(
        documents(spark, docs), F.col("doc_id") >= 50, table_bits=16, pack_bytes=20_000
    )
    bits_per_byte = {
        row["doc_id"]: row["bits_per_byte"] for row in collect_rows(scored_df)
    }
    assert (
        mean(bits_per_byte[i] for i in range(50, 60))
        < 2
        < 5
        < bits_per_byte[60]
        == bits_per_byte[98]
    )


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCS, []], ids=["odd rows", "no rows"])
def test_scoring_handles_edge_cases_and_empty_input(spark, docs):
    rows = collect_rows(
        score_documents(
            documents(spark, docs, clashing=True),
            F.col("doc_id") == 8,
            12,
            pack_bytes=500,
        )
    )
    assert_same_rows(
        only(rows, *COMPARED_COLUMNS),
        brute_force.unigram_scores(docs, lambda doc_id: doc_id == 8),
    )
    assert all(-np.inf < row["score"] < 0 for row in rows)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = collect_rows(
        score_documents(documents(spark, [(1, "two words")]), F.lit(True), table_bits=8)
    )
    assert (row["n_bytes"], row["train_tokens"], row["bits_per_byte"]) == (
        11,
        0,
        pytest.approx(8),
    )


def test_online_learning_improves_on_equal_weights():
    train_data, test_data = (
        make_token_arrays(generate_text(seed, 20_000).encode().split())
        for seed in (1, 2)
    )
    model = ContextMixer(count_bits(*train_data, 16), initial_parameters())
    baseline_bits = model.code_lengths(*test_data[:2]).sum()
    model.learn(*train_data)
    assert model.code_lengths(*test_data[:2]).sum() < 0.97 * baseline_bits


def test_token_probabilities_sum_to_one():
    train_tokens = [b"", b"a", b"b", b"ab", b"ba", b"a", b"a"]
    train_data = make_token_arrays(train_tokens * 3000)
    model = ContextMixer(count_bits(*train_data, 12), initial_parameters())
    model.learn(*train_data)
    alphabet = [bytes([value]) for value in range(256) if value != 0x20]
    candidates = [
        b"",
        *alphabet,
        *(prefix + byte for prefix in (b"a", b"b", b"ab", b"ba") for byte in alphabet),
    ]
    assert (
        0.999
        < np.exp2(-model.code_lengths(*make_token_arrays(candidates)[:2])).sum()
        < 1.00001
    )
