import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from flawmill.llm.packing import PackingConfig, assemble_sequences, pack_documents
from flawmill.llm.queries import TRAINING_TOKENIZER, packed_sequences
from flawmill.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCS, documents, read_docs
from tests.support import make_df, collect_rows, collect_sorted_tuples


def reference_token_ids(
    texts: list[str | None], tokenizer_name: str = TRAINING_TOKENIZER
) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(
        str(Path.from_uri(resolve_tokenizer_path(tokenizer_name)))
    )
    tokenizer.encode_special_tokens = True
    return [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for text in texts
    ]


def group_contiguous_pieces(
    pieces: list[dict], key_col: str, start_col: str
) -> dict[int, list[dict]]:
    """Group pieces by ``key_col`` and assert that each group's ranges are contiguous from 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[start_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        assert [piece[start_col] for piece in group] == [
            0,
            *accumulate(piece["length"] for piece in group[:-1]),
        ]
    return groups


def assert_harmonic_packing(pieces: list[dict], capacity: int) -> None:
    for sequence in group_contiguous_pieces(pieces, "sequence_id", "offset").values():
        assert 0 < sum(piece["length"] for piece in sequence) <= capacity
        if size_class := sequence[0]["size_class"]:
            assert [capacity // piece["length"] for piece in sequence] == [
                size_class
            ] * size_class


def test_query_packs_each_token_once_with_little_padding(spark, tiny_dir):
    docs = read_docs(tiny_dir)
    pieces = collect_rows(packed_sequences(spark, tiny_dir))
    by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for (doc_id, _), ids in zip(docs, reference_token_ids([text for _, text in docs])):
        assert sum(piece["length"] for piece in by_doc[doc_id]) == len(ids)
        for piece in by_doc[doc_id]:
            assert piece["doc_tokens"] == len(ids)
            assert piece["ids_crc32"] == zlib.crc32(
                ids[piece["start"] :][: piece["length"]]
            )
    assert_harmonic_packing(pieces, 4096)
    assert sum(piece["length"] for piece in pieces) > 0.97 * 4096 * len(
        {piece["sequence_id"] for piece in pieces}
    )


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_reconstruct_token_ids_of_edge_case_texts(spark, name):
    texts = [text for _, text in EDGE_CASE_DOCS] + ["ΟΔΟΣ Σ e \u0301 a\u0301 's 'S x's"]
    docs_df = documents(spark, list(enumerate(texts)), clashing=True)
    pieces = collect_rows(
        pack_documents(
            docs_df, resolve_tokenizer_path(name), 2, PackingConfig(64, 8, 0.1)
        )
    )
    assert_harmonic_packing(pieces, 64)
    by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    reconstructed = [
        b"".join(piece["ids"] for piece in by_doc[doc_id])
        for doc_id in range(len(texts))
    ]
    assert reconstructed == [ids.tobytes() for ids in reference_token_ids(texts, name)]


@pytest.mark.parametrize(
    "docs",
    [[(1, "a"), (1, "a"), (None, "a"), (None, None)], []],
    ids=["repeated", "no rows"],
)
def test_every_row_is_packed(spark, docs):
    pieces = collect_rows(
        pack_documents(
            documents(spark, docs), resolve_tokenizer_path(TRAINING_TOKENIZER), 2
        )
    )
    assert Counter((piece["doc_id"], piece["length"]) for piece in pieces) == Counter(
        (i, 1 + bool(t)) for i, t in docs
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def serialize_ids(*ids):
        return np.array(ids, "<u4").tobytes()

    rows = [
        (0, 2, 8, serialize_ids(3)),
        (0, 0, 9, serialize_ids(1, 2)),
        (1, 0, 7, serialize_ids(4, 5)),
    ]
    columns = "sequence_id", "offset", "doc_id", "ids", "length"
    records = [dict(zip(columns, (*row, len(row[3]) // 4))) for row in rows]
    pieces_df = make_df(
        spark,
        "sequence_id long, offset long, doc_id long, ids binary, length long",
        records,
    )
    assert collect_sorted_tuples(
        assemble_sequences(pieces_df, pad_id=300, capacity=5)
    ) == [
        (0, 3, [9, 8], [0, 2], serialize_ids(1, 2, 3, 300, 300)),
        (1, 2, [7], [0], serialize_ids(4, 5)),
    ]
