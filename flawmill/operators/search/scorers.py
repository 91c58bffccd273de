"""Vector and BM25 scoring of a tile's queries against its entries."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flawmill.operators.search.tiles import to_matrix

# BM25 (Robertson and Zaragoza, 2009): term frequency saturation and document length normalization.
BM25_K1, BM25_B = 1.2, 0.75

# For a term in more than this fraction of the entries, adding a dense row is cheaper than indexing by posting.
_COMMON_TERM_FRACTION = 1 / 8


class CosineScorer:
    """Cosine similarity, computed as the dot product of unit-length embeddings."""

    floor = -np.inf
    question_columns = entry_columns = ("embedding",)

    def __init__(self, entries: pa.Table) -> None:
        self.embeddings = to_matrix(entries["embedding"])

    @staticmethod
    def prepare(questions: pa.Table, entries: pa.Table) -> pa.Table:
        return questions

    def __call__(self, questions: pa.Table, scores: np.ndarray) -> None:
        np.matmul(to_matrix(questions["embedding"]), self.embeddings.T, out=scores)


class EuclideanScorer(CosineScorer):
    """Ranks by Euclidean distance, with closer entries scoring higher. Vectors need not be normalized."""

    def __init__(self, entries: pa.Table) -> None:
        super().__init__(entries)
        self.bias = (self.embeddings**2).sum(axis=1) / 2

    def __call__(self, questions: pa.Table, scores: np.ndarray) -> None:
        super().__call__(questions, scores)
        scores -= self.bias


class BM25Scorer:
    """BM25 over a tile's postings. Queries must supply catalog statistics unless the tile holds the whole catalog."""

    floor = 0.0
    question_columns = ("catalog_size", "mean_words", "wanted", "holders")
    entry_columns = ("word_count", "terms", "term_counts")

    def __init__(self, entries: pa.Table) -> None:
        terms = entries["terms"].combine_chunks()
        encoded = terms.flatten().dictionary_encode()
        term_order = pc.sort_indices(encoded.indices).to_numpy()
        self.numbers = {
            term: term_id
            for term_id, term in enumerate(
                encoded.dictionary.to_numpy(zero_copy_only=False)
            )
        }
        self.bounds = np.concatenate(
            [[0], np.cumsum(np.bincount(encoded.indices.to_numpy()))]
        )
        self.holders = pc.list_parent_indices(terms).to_numpy()[term_order]
        self.counts = pc.list_flatten(entries["term_counts"]).to_numpy()[term_order]
        self.lengths = entries["word_count"].to_numpy()
        self.gains: dict[str, tuple] = {}

    @staticmethod
    def prepare(questions: pa.Table, entries: pa.Table) -> pa.Table:
        """Compute catalog statistics from the tile's entries if the queries lack them."""
        if not questions["catalog_size"].null_count:
            return questions
        lengths = entries["word_count"].filter(entries["terms"].is_valid())
        terms, doc_freqs = pc.value_counts(pc.list_flatten(entries["terms"])).flatten()
        query_terms = questions["wanted"].combine_chunks()
        return pa.table(
            {
                "request_id": questions["request_id"],
                "catalog_size": pa.repeat(len(lengths), len(query_terms)),
                "mean_words": pa.repeat(pc.mean(lengths), len(query_terms)),
                "wanted": query_terms,
                "holders": pa.ListArray.from_arrays(
                    query_terms.offsets,
                    doc_freqs.take(pc.index_in(query_terms.values, terms)),
                ),
            }
        )

    def __call__(self, questions: pa.Table, scores: np.ndarray) -> None:
        scores.fill(0.0)
        catalog_stats = (
            questions["catalog_size"][0].as_py(),
            questions["mean_words"][0].as_py(),
        )
        for row, terms, doc_freqs in zip(
            scores, questions["wanted"].to_pylist(), questions["holders"].to_pylist()
        ):
            for term, doc_freq in zip(terms, doc_freqs):
                if term in self.numbers:
                    entry_idx, term_scores = self.gains.get(term) or self._weigh(
                        term, doc_freq, *catalog_stats
                    )
                    row[entry_idx] += term_scores

    def _weigh(
        self, term: str, doc_freq: int, catalog_size: int, mean_doc_length: float
    ) -> tuple:
        """Compute and cache a term's BM25 contribution for the tile's entries that contain it."""
        idf = math.log(1 + (catalog_size - doc_freq + 0.5) / (doc_freq + 0.5))
        postings = slice(
            self.bounds[self.numbers[term]], self.bounds[self.numbers[term] + 1]
        )
        entry_idx = self.holders[postings]
        term_freqs = self.counts[postings]
        length_norm = (
            BM25_K1 * (1 - BM25_B)
            + BM25_K1 * BM25_B / mean_doc_length * self.lengths[entry_idx]
        )
        term_scores = idf * (BM25_K1 + 1) * term_freqs / (term_freqs + length_norm)
        if len(entry_idx) > _COMMON_TERM_FRACTION * len(self.lengths):
            entry_idx, term_scores = slice(None), np.bincount(
                entry_idx, term_scores, len(self.lengths)
            )
        self.gains[term] = entry_idx, term_scores
        return entry_idx, term_scores
