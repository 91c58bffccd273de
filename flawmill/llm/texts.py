"""Arrow text utilities. Words are dictionary-encoded so that each distinct word is processed only once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flawmill.llm.kernels import (
    bounded_slices,
    mix64,
    range_offsets,
    range_positions,
    range_sums,
)

# Bytes of text that a task processes per batch. A text longer than this is not split.
BATCH_BYTES = 4 << 20

# Size limit in bytes for an encoder's cache of words and their token ids.
WORD_CACHE_BYTES = 64 << 20

HASH_BATCH_BYTES = 1 << 16
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Dictionary-encoded words: the vocabulary, each occurrence's index into it and each text's word count."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, occurrences: pa.Array, counts: np.ndarray) -> Words:
        encoded = occurrences.dictionary_encode()
        return cls(encoded.dictionary, numbers(encoded.indices), counts)

    def total(self, word_values: pa.Array) -> np.ndarray:
        """Sum ``word_values``, given per vocabulary entry, over the words of each text."""
        return range_sums(numbers(word_values)[self.ids], self.counts)


def numbers(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return numbers(pc.binary_length(texts).fill_null(0)).astype(np.int64)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return numbers(pc.list_value_length(lists).fill_null(0)).astype(np.int64)


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(range_offsets(lengths), pa.int32()), values
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a byte array into consecutive Arrow binary values of the given lengths."""
    buffers = [
        None,
        pa.py_buffer(range_offsets(lengths)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def concat_bytes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Concatenate all texts into a single byte array."""
    chunked = pa.chunked_array(texts if isinstance(texts, pa.ChunkedArray) else [texts])
    values = chunked.cast(pa.large_binary()).fill_null(b"").combine_chunks()
    _, offsets, data = values.buffers()
    if not len(values) or data is None:
        return np.zeros(0, np.uint8)
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]


def text_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    return bounded_slices(byte_lengths(texts), batch_bytes)


def word_occurrences(
    texts: pa.Array | pa.ChunkedArray, lower: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return all words and each text's word count. ``lower`` lowercases A-Z only."""
    data = concat_bytes(texts)
    offsets = range_offsets(byte_lengths(texts))
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[offsets] = False
    is_start = in_word & ~prev_in_word[:-1]
    word_bytes = data[in_word]
    if lower:
        word_bytes += (word_bytes - np.uint8(ord("A")) < 26) * np.uint8(
            ord("a") - ord("A")
        )
    lengths = np.diff(np.flatnonzero(is_start[in_word]), append=len(word_bytes))
    return to_binary_array(word_bytes, lengths).view(pa.string()), np.diff(
        np.searchsorted(np.flatnonzero(is_start), offsets)
    )


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    return Words.of(*word_occurrences(texts, lower))


def word_hashes(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word from its length and its content, read in 8-byte chunks."""
    hashes = np.empty(len(words), np.uint64)
    for batch in bounded_slices(byte_lengths(words), HASH_BATCH_BYTES):
        lengths = byte_lengths(words[batch])
        data = np.pad(concat_bytes(words[batch]), (0, 8))
        u64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        counts = lengths // 8 + 1
        offsets = 8 * range_positions(0, counts)
        remaining = np.repeat(lengths, counts) - offsets
        chunks = (
            u64_view[np.repeat(range_offsets(lengths)[:-1], counts) + offsets]
            & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[batch] = np.add.reduceat(
            mix64(chunks ^ mix64(remaining + 1)), range_offsets(counts)[:-1]
        )
    return hashes


class WordEncoder:
    """Encodes texts to token ids word by word, calling ``encode`` only on cache misses."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._words, self._tokens = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def __call__(self, words: Words) -> pa.ListArray:
        if self._words.nbytes + self._tokens.nbytes > WORD_CACHE_BYTES:
            self._forget()
        vocabulary = words.vocabulary.cast(pa.string())
        vocab_idx = numbers(pc.index_in(self._words, vocabulary).fill_null(-1))
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
        uncached_words = vocabulary.filter(cache_idx < 0)
        if len(uncached_words):
            cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
            self._tokens = pa.concat_arrays(
                [self._tokens, self._encode(uncached_words)]
            )
            self._words = pa.concat_arrays([self._words, uncached_words])
        tokens = self._tokens.take(cache_idx).take(words.ids)
        return as_lists(
            tokens.flatten(), range_sums(list_lengths(tokens), words.counts)
        )
