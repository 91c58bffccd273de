import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flawmill.llm.byte_bpe import (
    BpeCodec,
    encode_long_word,
    decode_tokens,
    encode_texts,
    read_ranks,
)
from flawmill.llm.queries import BPE_RANKS_FILE, byte_bpe_round_trip
from flawmill.llm.vocabularies import resolve_tokenizer_path
from tests.llm.brute_force import load_tiktoken_encoding
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text, read_docs
from tests.support import assert_same_rows, make_df, collect_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def library():
    return load_tiktoken_encoding(resolve_tokenizer_path(BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def codec():
    return BpeCodec(
        read_ranks(Path.from_uri(resolve_tokenizer_path(BPE_RANKS_FILE)).read_bytes())
    )


def test_query_matches_tiktoken(spark, tiny_dir, library):
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids := library.encode_ordinary(text)),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for doc_id, text in read_docs(tiny_dir)
    ]
    assert_same_rows(byte_bpe_round_trip(spark, tiny_dir), expected)


@settings(deadline=None, max_examples=15, database=None)
@given(
    texts=st.lists(
        st.text("aethn 's\n\t\r\x1c\x85  é日🙂09.!\0", max_size=40),
        min_size=20,
        max_size=30,
    )
)
def test_arbitrary_text_encoding_matches_tiktoken(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


def test_encodes_words_below_and_above_long_word_threshold(codec, library):
    texts = [
        generate_text(1, 2000).replace(" ", "")[:size] for size in (150, 1100, 9000)
    ] + ["a" * 101, "=" * 5001, " " * 3000]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


def test_merges_leftmost_lowest_rank_pair_first_even_if_it_creates_lower_rank_pair():
    ranks = {bytes([value]): value for value in range(256)} | {
        b"aaa": 256,
        b"aa": 257,
        b"xyz": 258,
    }
    expected = {
        "aaaa": [256, 97],
        "aaaaa": [256, 257],
        "xyz": [258],
        "xyzx": [120, 121, 122, 120],
    }
    assert BpeCodec(ranks, r"\S+").encode(pa.array(list(expected))).to_pylist() == list(
        expected.values()
    )
    assert [encode_long_word(word.encode(), ranks) for word in expected] == list(
        expected.values()
    )


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCS, []], ids=["odd rows", "no rows"])
def test_round_trip_handles_edge_cases_and_empty_input(spark, library, docs):
    ranks_path = resolve_tokenizer_path(BPE_RANKS_FILE)
    input_df = documents(spark, docs, clashing=True).withColumnRenamed(
        "kept", "token_ids"
    )
    rows = collect_rows(decode_tokens(encode_texts(input_df, ranks_path), ranks_path))
    assert [(row["doc_id"], row["token_ids"], row["decoded"]) for row in rows] == [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in docs
    ]


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [None, [], [64], [64, None], [64, 10**6]]
    input_df = make_df(
        spark,
        "n int, token_ids array<int>",
        [{"n": n, "token_ids": ids} for n, ids in enumerate(id_lists)],
    )
    decoded = collect_sorted_tuples(
        decode_tokens(input_df.coalesce(1), resolve_tokenizer_path(BPE_RANKS_FILE)),
        "n",
        "decoded",
    )
    assert [content for _, content in decoded] == [None, b"", b"a", None, None]
