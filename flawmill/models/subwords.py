"""Greedy longest-match subword tokenisation for source code, and batches of token IDs."""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa

START, END, UNKNOWN, CONTINUATION = "<s>", "</s>", "<unk>", "##"
MAX_TOKENS = 512

# Character class of each UTF-8 byte. _TAIL marks the continuation bytes of a multi-byte character.
_SYMBOL, _WORD, _SPACE, _TAIL = range(4)
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[list(f"{string.ascii_letters}{string.digits}_".encode())] = _WORD
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[0x80:0xC0] = _TAIL

_UNIT_CACHE_SIZE = 100_000


class SubwordTokenizer:
    """Splits code into subwords from ``vocabulary``, truncated to ``max_tokens`` including the start and end tokens.

    A token's ID is its index in the vocabulary.
    """

    def __init__(self, vocabulary: Iterable[str], max_tokens: int = MAX_TOKENS) -> None:
        if max_tokens < 2:
            raise ValueError("max_tokens must leave room for the start and end tokens")
        self.vocabulary = list(dict.fromkeys([*vocabulary, START, END, UNKNOWN]))
        self.ids = {token: token_id for token_id, token in enumerate(self.vocabulary)}
        self.room = max_tokens - 2
        self._longest = max(map(len, self.vocabulary))
        self._pieces_of: dict[str, list[int]] = {}

    def __call__(self, codes: Sequence[str]) -> TokenBatch:
        start_id, end_id = self.ids[START], self.ids[END]
        return TokenBatch.of(
            [
                np.concatenate([[start_id], ids[: self.room], [end_id]])
                for ids in self._pieces(codes)
            ]
        )

    def windows(self, codes: Sequence[str], overlap: int) -> list[list[np.ndarray]]:
        """Split each script into sliding windows that share ``overlap`` subwords, each with start and end tokens."""
        return [
            self._framed(ids, overlap, self.ids[START], self.ids[END])
            for ids in self._pieces(codes)
        ]

    def window_lines(
        self, codes: Sequence[str], overlap: int
    ) -> list[list[np.ndarray]]:
        """Return the 1-based line number of each token in :meth:`windows`, or 0 for the start and end tokens."""
        lines = [code.split("\n") for code in codes]
        counts = map(len, self._pieces(list(chain(*lines))))
        line_numbers = (
            np.repeat(np.arange(len(script)) + 1, list(islice(counts, len(script))))
            for script in lines
        )
        return [
            self._framed(subword_lines, overlap, 0, 0) for subword_lines in line_numbers
        ]

    def _framed(
        self, values: np.ndarray, overlap: int, prefix: int, suffix: int
    ) -> list[np.ndarray]:
        overlap = clamp_overlap(overlap, self.room)
        starts = range(0, max(len(values) - overlap, 1), self.room - overlap)
        return [
            np.concatenate([[prefix], values[start : start + self.room], [suffix]])
            for start in starts
        ]

    def _pieces(self, codes: Sequence[str]) -> list[np.ndarray]:
        """Return each script's subword IDs. Only pre-tokens missing from this task's cache are split in Python."""
        cache = self._pieces_of
        if len(cache) > _UNIT_CACHE_SIZE:
            cache.clear()
        pretokens, script_ends = pretokenize(codes)
        encoded = pretokens.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        subword_ids = [
            cache.get(pretoken) or cache.setdefault(pretoken, self._cut(pretoken))
            for pretoken in distinct
        ]
        ids_by_pretoken = pa.array(subword_ids, pa.large_list(pa.int64())).take(
            encoded.indices
        )
        return np.split(
            ids_by_pretoken.flatten().to_numpy(),
            ids_by_pretoken.offsets.to_numpy()[script_ends[:-1]],
        )

    def _cut(self, pretoken: str) -> list[int]:
        subword_ids, start = [], 0
        while start < len(pretoken):
            prefix = CONTINUATION if start else ""
            for end in range(min(len(pretoken), start + self._longest), start, -1):
                if (
                    subword_id := self.ids.get(prefix + pretoken[start:end])
                ) is not None:
                    break
            else:
                return [self.ids[UNKNOWN]]
            subword_ids.append(subword_id)
            start = end
        return subword_ids


def clamp_overlap(overlap: int, window_size: int) -> int:
    """Cap ``overlap`` at half of ``window_size``, so that each window covers enough new subwords."""
    if overlap < 0 or window_size < 1:
        raise ValueError(
            "windows need room for a piece, and an overlap that is not negative"
        )
    return min(overlap, window_size // 2)


def pretokenize(codes: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of all scripts as a flat array, and each script's end offset in it.

    A pre-token is a run of ASCII letters, digits and underscores, or any other single character. ASCII whitespace
    acts as a delimiter and is dropped.
    """
    encoded = [f" {code}".encode() for code in codes]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    classes = _BYTE_CLASSES.take(data)
    non_space = classes != _SPACE
    is_start = (classes == _SYMBOL) | (
        (classes == _WORD) & (np.roll(classes, 1) != _WORD)
    )
    offsets = np.flatnonzero(np.append(is_start[non_space], True))
    pretokens = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[non_space])
    )
    return pretokens, np.searchsorted(
        np.flatnonzero(is_start), np.cumsum(list(map(len, encoded)))
    )


class TokenBatch:
    """A ragged batch of token ``ids``, stored flat so that array operations need no padding or per-script loop."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids = ids
        self.sizes = sizes
        self.starts = np.cumsum(sizes) - sizes

    @classmethod
    def of(cls, scripts: Sequence[Sequence[int]]) -> TokenBatch:
        return cls(
            np.concatenate(scripts).astype(np.intp),
            np.fromiter(map(len, scripts), np.intp),
        )

    def scripts(self) -> list[np.ndarray]:
        return np.split(self.ids, self.starts[1:])

    def where(self, mask: np.ndarray) -> TokenBatch:
        return TokenBatch(self.ids[self.repeat(mask)], self.sizes[mask])

    def positions(self) -> np.ndarray:
        return np.arange(len(self.ids)) - self.repeat(self.starts)

    def reduce(
        self, token_values: np.ndarray, operation: np.ufunc = np.add
    ) -> np.ndarray:
        """Aggregate per-token values into one value per script, along the last axis."""
        return operation.reduceat(token_values, self.starts, axis=-1)

    def repeat(self, script_values: np.ndarray) -> np.ndarray:
        """Repeat each script's value once per token, along the last axis."""
        return np.repeat(script_values, self.sizes, axis=-1)

    def as_lists(self, token_values: np.ndarray | pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.append(self.starts, len(self.ids)).astype(np.int32), token_values
        )
