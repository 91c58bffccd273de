"""Text encoders for search."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.functions.arrays import bind
from flawmill.functions.text import normalize_words, words
from flawmill.models.weights import MAX_BROADCAST_ELEMENTS, collect_vectors
from flawmill.operators.relational import salted_join

# Bytes of text embedded per slice. Looking up and summing word vectors takes many times the text's size in memory.
SLICE_BYTES = 1 << 18


class TextEncoder(Protocol):
    def __call__(self, rows: DataFrame, text: str, key: Sequence[str]) -> DataFrame:
        """Add ``embedding``, an L2-normalized array of doubles, or null if ``text`` is null or cannot be encoded."""


class WordVectorEncoder:
    """Embeds text as the L2-normalized sum of its in-vocabulary word vectors.

    An embedding table of up to ``broadcast_numbers`` elements is broadcast to avoid a shuffle.
    A larger one stays a DataFrame and is joined.
    """

    def __init__(
        self, weights: DataFrame, broadcast_numbers: int = MAX_BROADCAST_ELEMENTS
    ) -> None:
        self.table = weights.where(F.col("weight_kind") == "word").select(
            F.col("weight_name").alias("word"), "weights"
        )
        collected = collect_vectors(weights, ["word"], broadcast_numbers)
        self.shared = None
        if collected:
            names, matrix = collected["word"]
            self.shared = weights.sparkSession.sparkContext.broadcast(
                (pa.array(names), matrix.T.copy())
            )

    def __call__(self, rows: DataFrame, text: str, key: Sequence[str]) -> DataFrame:
        if self.shared is None:
            return rows.join(self._embed_by_join(rows, text, key), list(key), "left")
        return rows.withColumn(
            "embedding", _embed_with_broadcast(normalize_words(text), self.shared)
        )

    def _embed_by_join(
        self, rows: DataFrame, text: str, key: Sequence[str]
    ) -> DataFrame:
        dimensions = self.table.select(F.size("weights")).first()[0]
        vector_sum = F.array(*[F.sum(F.col("weights")[i]) for i in range(dimensions)])
        l2_norm = F.sqrt(F.aggregate("total", F.lit(0.0), lambda acc, x: acc + x * x))
        normalized = bind(
            l2_norm,
            lambda norm: F.when(norm > 0, F.transform("total", lambda x: x / norm)),
        )
        occurrences = rows.select(*key, F.explode(words(text)).alias("word"))
        return (
            salted_join(occurrences, self.table, ["word"], "inner")
            .groupBy(*key)
            .agg(vector_sum.alias("total"))
            .select(*key, normalized.alias("embedding"))
        )


def _embed_with_broadcast(
    normalized_text: Column, broadcast_vectors: Broadcast
) -> Column:
    def embed_slice(texts):
        vocabulary, weights_by_dim = broadcast_vectors.value
        word_lists = pc.split_pattern(texts, " ")
        word_ids = pc.index_in(pc.list_flatten(word_lists), vocabulary)
        text_indices = (
            pc.list_parent_indices(word_lists).filter(word_ids.is_valid()).to_numpy()
        )
        known_ids = word_ids.drop_null().to_numpy().astype(np.intp)
        sums = np.stack(
            [
                np.bincount(text_indices, values[known_ids], len(texts))
                for values in weights_by_dim
            ],
            axis=1,
        )
        norms = np.linalg.norm(sums, axis=1)
        normalized = sums / np.where(norms > 0, norms, 1.0)[:, None]
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(weights_by_dim)
        return pa.ListArray.from_arrays(
            offsets, normalized.ravel(), mask=pa.array(norms == 0)
        )

    def embed(texts):
        end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
        splits = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
        return pa.concat_arrays(
            [
                embed_slice(texts[start:end])
                for start, end in pairwise([0, *splits, len(texts)])
            ]
        )

    return F.arrow_udf(embed, "array<double>")(normalized_text)
