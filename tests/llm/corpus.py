"""Synthetic documents for tests."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support import read_rows

# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CLASHING_NAMES = (
    "kept",
    "row",
    "pack",
    "others",
    "size",
    "score",
    "n_words",
    "failures",
    "rule",
    "document",
    "a.b",
)


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "ru", "sé", "ta", "vo", "wi", "zu"]
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def edited(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_text(
            rng.randrange(40), rng.randrange(2)
        ).split()
    return " ".join(words)


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "one"),
    (5, "ONE"),
    (6, generate_text(1, 80)),
    (6, generate_text(1, 80)),
    (6, generate_text(2, 80)),
    (7, generate_text(2, 80)),
    (None, generate_text(1, 80)),
    (None, generate_text(3, 80)),
    (None, None),
    (-(2**62), generate_text(4, 40)),
    (2**62, generate_text(4, 40)),
    (8, "İÉK é  no break\x00nul \x1c\x85 日本語 🙂🙂 it's <|endoftext|>  \n\n x\r\n"),
    (9, generate_text(5, 30_000)),
    (10, "ab" * 3000),
]


def documents(spark, docs: list[tuple], clashing: bool = False) -> DataFrame:
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
        "text": pa.array([text for _, text in docs], pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(docs), pa.string())
        for name in CLASHING_NAMES
        if clashing
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(2)


def read_docs(data_dir: str) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
