"""A bitwise context-mixing model of tokens, based on Mahoney's logistic mixing (2005).

A token is encoded as its bytes followed by a space; a lone space marks the end of a text. Each bit is predicted by
several counter tables, each indexed by the hash of one context: the last 1, 2, 3 or 5 bytes, or the full token prefix.
The context for a token's first byte is its lead byte, which encodes how the previous token ended.

Predictions are combined as a weighted sum of log-odds, with weights gated by the position in the token and by each
counter's observation count. An adaptive probability map then refines the sum. The weights and the map are trained
online on mini-batch errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from flawmill.llm.kernels import (
    bounded_slices,
    mix64,
    range_offsets,
    range_positions,
    range_sums,
)
from flawmill.llm.texts import byte_lengths, concat_bytes

CONTEXT_ORDERS = (1, 2, 3, 5)
NUM_PREDICTORS = len(CONTEXT_ORDERS) + 1

# Tokens never contain whitespace, so those byte values can serve as the token terminator and the lead bytes.
CLOSING_BYTE, FIRST_LEAD_BYTE = 0x20, 0x09

# Counter offset within a context for each byte value and bit position: a leading 1, then the bits through that position.
COUNTER_PATHS = ((256 + np.arange(256))[:, None] >> np.arange(7, -1, -1)).astype(
    np.int64
)
COUNTERS_PER_CONTEXT = 512

PRIOR_COUNT = np.float32(0.4)
DEPTHS, CONFIDENCES, MAP_STEPS = 8, 16, 24
NUM_WEIGHTS = NUM_PREDICTORS * DEPTHS * CONFIDENCES
NUM_PARAMETERS = NUM_WEIGHTS + 8 * MAP_STEPS
LEARNING_RATE = 0.05

# Batch sizes in bytes for context hashing, prediction and one training step.
SPELLED_BYTES = 1 << 18
PREDICTED_BYTES = 1 << 11
STEP_BYTES = 1 << 10


class ByteContexts(NamedTuple):
    """Token bytes, each with its position in the token (``depth``) and the base counter index of each context."""

    data: np.ndarray
    depth: np.ndarray
    contexts: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, leads: np.ndarray, table_bits: int) -> ByteContexts:
        lengths = byte_lengths(words) + 1
        data = np.insert(concat_bytes(words), np.cumsum(lengths - 1), CLOSING_BYTE)
        starts = range_offsets(lengths)[:-1]
        depth = range_positions(0, lengths)
        prev_bytes = np.roll(data, 1).astype(np.int64)
        prev_bytes[starts] = FIRST_LEAD_BYTE + leads
        history, hashes = np.zeros_like(prev_bytes), []
        for lag in range(max(CONTEXT_ORDERS)):
            history = history << 8 | np.roll(prev_bytes, lag) * (depth >= lag)
            if lag + 1 in CONTEXT_ORDERS:
                hashes.append(mix64(history))
        byte_hashes = mix64(depth << 8 | data)
        prefix_sums = np.cumsum(byte_hashes) - byte_hashes
        hashes.append(mix64(prefix_sums - np.repeat(prefix_sums[starts], lengths)))
        return cls(
            data,
            np.minimum(depth, DEPTHS - 1),
            (np.stack(hashes) >> 64 - table_bits << 1).astype(np.int64),
        )

    def part(self, span: slice) -> ByteContexts:
        return ByteContexts(self.data[span], self.depth[span], self.contexts[:, span])


class Prediction(NamedTuple):
    """Log-odds of each bit's observed value: per predictor, after mixing, and after refinement."""

    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    map_cells: np.ndarray
    refined: np.ndarray


def table_size(table_bits: int) -> int:
    return (2 << table_bits) + COUNTERS_PER_CONTEXT


def initial_parameters() -> np.ndarray:
    """Return uniform mixer weights and an identity probability map."""
    return np.where(
        np.arange(NUM_PARAMETERS) < NUM_WEIGHTS, 1 / NUM_PREDICTORS, 0
    ).astype(np.float32)


def count_bits(
    words: pa.Array, leads: np.ndarray, weights: np.ndarray, table_bits: int
) -> np.ndarray:
    """Build the counter tables, counting each token ``weights`` times. Counts are additive across tokens."""
    counters = np.zeros((NUM_PREDICTORS, table_size(table_bits)), np.float32)
    for batch, lengths, byte_contexts in _iter_byte_contexts(words, leads, table_bits):
        paths = COUNTER_PATHS[byte_contexts.data]
        bit_weights = np.repeat(weights[batch].astype(float), 8 * lengths)
        for table, contexts in zip(counters, byte_contexts.contexts):
            table += np.bincount(
                (contexts[:, None] + paths).ravel(), bit_weights, len(table)
            )
    return counters


class ContextMixer:
    """Context-mixing model with ``counters`` from all training tokens and ``parameters`` for the mixer and the map."""

    def __init__(self, counters: np.ndarray, parameters: np.ndarray) -> None:
        self.counters = counters
        self.parameters = parameters.astype(np.float32)
        self.table_bits = (counters.shape[1] - COUNTERS_PER_CONTEXT).bit_length() - 2
        self.squared_gradients = np.zeros(NUM_PARAMETERS)

    def code_lengths(self, words: pa.Array, leads: np.ndarray) -> np.ndarray:
        """Return the code length of each token in bits."""
        bits = np.zeros(len(words))
        for batch, lengths, byte_contexts in _iter_byte_contexts(
            words, leads, self.table_bits
        ):
            logits = (
                self._predict(byte_contexts.part(span), 0).refined
                for span in _batch_slices(byte_contexts, PREDICTED_BYTES)
            )
            nats = np.concatenate(
                [
                    (np.log1p(np.exp(-np.abs(x))) + np.maximum(-x, 0)).ravel()
                    for x in logits
                ]
            )
            bits[batch] = range_sums(nats, 8 * lengths, np.float64) / np.log(2)
        return bits

    def learn(self, words: pa.Array, leads: np.ndarray, weights: np.ndarray) -> None:
        """Run one AdaGrad pass over tokens already in the counters, with ``weights`` as their occurrence counts.

        Each bit's own count is excluded from its prediction (leave-one-out), so the mixer generalizes to unseen text.
        """
        for batch, lengths, byte_contexts in _iter_byte_contexts(
            words, leads, self.table_bits
        ):
            byte_weights = np.repeat(weights[batch].astype(np.float32), lengths)
            for span in _batch_slices(byte_contexts, STEP_BYTES):
                pred, half_weights = (
                    self._predict(byte_contexts.part(span), 1),
                    byte_weights[span, None] / 2,
                )
                mix_error, map_error = (
                    half_weights * (1 - np.tanh(logits / 2))
                    for logits in (pred.mixed, pred.refined)
                )
                gradient = np.bincount(
                    pred.gates.ravel(),
                    (pred.inputs * mix_error).ravel(),
                    NUM_PARAMETERS,
                )
                gradient += np.bincount(
                    pred.map_cells.ravel(),
                    (np.sign(pred.mixed) * map_error).ravel(),
                    NUM_PARAMETERS,
                )
                self.squared_gradients += gradient**2
                self.parameters += (
                    LEARNING_RATE * gradient / np.sqrt(self.squared_gradients + 1)
                )

    def _predict(self, byte_contexts: ByteContexts, held_out_count: int) -> Prediction:
        paths = COUNTER_PATHS[byte_contexts.data]
        match_counts, mismatch_counts = np.empty(
            (2, NUM_PREDICTORS, *paths.shape), np.float32
        )
        for predictor, table in enumerate(self.counters):
            indices = byte_contexts.contexts[predictor, :, None] + paths
            match_counts[predictor], mismatch_counts[predictor] = table.take(
                indices
            ), table.take(indices ^ 1)
        match_counts -= held_out_count
        inputs = np.log((match_counts + PRIOR_COUNT) / (mismatch_counts + PRIOR_COUNT))
        confidence = np.minimum(
            np.log(match_counts + mismatch_counts + 2), CONFIDENCES - 1
        ).astype(np.int64)
        gates = (
            confidence
            + (
                (np.arange(NUM_PREDICTORS)[:, None] * DEPTHS + byte_contexts.depth)
                * CONFIDENCES
            )[:, :, None]
        )
        mixed = (self.parameters.take(gates) * inputs).sum(axis=0)
        # The map is symmetric in the bit value, so the two probabilities still sum to 1.
        map_cells = (
            NUM_WEIGHTS
            + np.arange(8) * MAP_STEPS
            + np.minimum(2 * np.abs(mixed), MAP_STEPS - 1).astype(np.int64)
        )
        return Prediction(
            inputs,
            gates,
            mixed,
            map_cells,
            mixed + np.sign(mixed) * self.parameters.take(map_cells),
        )


def _iter_byte_contexts(
    words: pa.Array, leads: np.ndarray, table_bits: int
) -> Iterator[tuple[slice, np.ndarray, ByteContexts]]:
    lengths = byte_lengths(words) + 1
    for batch in bounded_slices(lengths, SPELLED_BYTES):
        yield batch, lengths[batch], ByteContexts.of(
            words[batch], leads[batch], table_bits
        )


def _batch_slices(byte_contexts: ByteContexts, batch_size: int) -> Iterator[slice]:
    return (
        slice(start, start + batch_size)
        for start in range(0, len(byte_contexts.data), batch_size)
    )
