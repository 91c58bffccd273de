"""The vulnerability detector interface used by the analysis jobs, and its built-in implementation."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flawmill.models.subwords import SubwordTokenizer, TokenBatch
from flawmill.models.weights import (
    MAX_BROADCAST_ELEMENTS,
    Vectors,
    collect_vectors,
    distribute_vectors,
)

# Attributions explain the loss -ln(p + LOSS_EPSILON), where p is the probability that the code is vulnerable.
LOSS_EPSILON = 1e-8


class Detector(ABC):
    """A code classifier where class 1 means vulnerable. Tasks call it on small batches of scripts.

    A script's results must not depend on the other scripts in its batch.
    """

    vocabulary: pa.Array
    token_vectors: np.ndarray
    mask_token = "<mask>"
    pad_token = "<pad>"

    def load(self) -> None:
        """Initialize the model in this task. An error here fails the job rather than an individual script."""

    @abstractmethod
    def tokenize(self, codes: Sequence[str]) -> TokenBatch:
        """Tokenize scripts, adding special tokens and truncating to the model's maximum input length."""

    @abstractmethod
    def windows(self, codes: Sequence[str], overlap: int) -> list[list[Sequence[int]]]:
        """Split each script into sliding windows that cover it fully and overlap by ``overlap`` tokens."""

    @abstractmethod
    def window_lines(
        self, codes: Sequence[str], overlap: int
    ) -> list[list[Sequence[int]]]:
        """Return the 1-based source line number of each token in :meth:`windows`, or 0 for special tokens."""

    @abstractmethod
    def logits(self, batch: TokenBatch, scale: float = 1.0) -> np.ndarray:
        """Return the class logits for each script, with all token embeddings multiplied by ``scale``."""

    @abstractmethod
    def attention(self, batch: TokenBatch) -> np.ndarray:
        """Return the classifier's attention weight for each token, averaged over heads and layers."""

    @abstractmethod
    def loss_gradient(
        self, batch: TokenBatch, baseline: np.ndarray, alphas: Sequence[float]
    ) -> np.ndarray:
        """Return the gradient of the loss with respect to each token embedding, averaged over ``alphas``.

        Embeddings are linearly interpolated between ``baseline`` at alpha 0 and the token's actual embedding at
        alpha 1.
        """


def margin(logits: np.ndarray) -> np.ndarray:
    """Return each script's one-vs-rest log-odds of being vulnerable, or infinity for a single-class detector."""
    if logits.shape[1] == 1:
        return np.full(len(logits), np.inf)
    return logits[:, 1] - np.logaddexp.reduce(np.delete(logits, 1, axis=1), axis=1)


def loss(logits: np.ndarray) -> np.ndarray:
    return -np.log(_sigmoid(margin(logits)) + LOSS_EPSILON)


def loss_slope(logits: np.ndarray) -> np.ndarray:
    """Return the derivative of the loss with respect to the :func:`margin`."""
    log_odds = margin(logits)
    return (
        -_sigmoid(log_odds) * _sigmoid(-log_odds) / (_sigmoid(log_odds) + LOSS_EPSILON)
    )


class AttentionPoolingDetector(Detector):
    """Sums token and position embeddings, applies multi-head attention pooling and classifies the result.

    The output depends on the input only through its dot products with the head and class vectors. These projections
    are precomputed per vocabulary token and position, as rows of attention scores followed by rows of class scores.
    """

    KINDS = ("token", "position", "head", "class")

    def __init__(self, vectors: Callable[[], dict[str, Vectors]]) -> None:
        self._vectors = vectors

    @classmethod
    def from_weights(
        cls, weights: DataFrame, broadcast_numbers: int = MAX_BROADCAST_ELEMENTS
    ) -> AttentionPoolingDetector:
        """Build a detector. Up to ``broadcast_numbers`` weights ship with the job; larger models load in tasks."""
        if (
            collected := collect_vectors(weights, cls.KINDS, broadcast_numbers)
        ) is None:
            return cls(distribute_vectors(weights, cls.KINDS))
        detector = cls(lambda: collected)
        detector.load()
        return detector

    def load(self) -> None:
        if self._vectors is None:
            return
        tokens, *others = map(self._vectors().get, self.KINDS)
        self.positions, self.heads, self.classes = (
            vectors.numbered() for vectors in others
        )
        self.tokenizer = SubwordTokenizer(tokens.names, len(self.positions))
        if missing := self.tokenizer.vocabulary[len(tokens.names) :]:
            raise ValueError(f"the model has no vectors for {missing}")
        self.vocabulary, self.token_vectors, self._vectors = (
            pa.array(tokens.names),
            tokens.matrix,
            None,
        )
        self._probes = np.vstack([self.heads, self.classes])
        self._of_token, self._of_position = (
            self._probes @ tokens.matrix.T,
            self._probes @ self.positions.T,
        )

    def tokenize(self, codes: Sequence[str]) -> TokenBatch:
        return self.tokenizer(codes)

    def windows(self, codes: Sequence[str], overlap: int) -> list[list[Sequence[int]]]:
        return self.tokenizer.windows(codes, overlap)

    def window_lines(
        self, codes: Sequence[str], overlap: int
    ) -> list[list[Sequence[int]]]:
        return self.tokenizer.window_lines(codes, overlap)

    def logits(self, batch: TokenBatch, scale: float = 1.0) -> np.ndarray:
        token_proj, position_proj = self._products(batch)
        weights, class_scores = self._attend(batch, scale * token_proj + position_proj)
        return batch.reduce(weights.mean(axis=0) * class_scores).T

    def attention(self, batch: TokenBatch) -> np.ndarray:
        return self._attend(batch, sum(self._products(batch)))[0].mean(axis=0)

    def loss_gradient(
        self, batch: TokenBatch, baseline: np.ndarray, alphas: Sequence[float]
    ) -> np.ndarray:
        # A token affects the margin directly through its class scores, and indirectly through its attention scores,
        # which shift each head's weight away from the other pooled tokens.
        token_proj, position_proj = self._products(batch)
        baseline_proj = (self._probes @ baseline)[:, None]
        start = position_proj + baseline_proj
        delta = token_proj - baseline_proj
        proj_grads = np.zeros_like(start)
        attention_grads, class_grads = np.split(proj_grads, [len(self.heads)])
        for alpha in alphas:
            weights, class_scores = self._attend(batch, start + alpha * delta)
            mean_weights = weights.mean(axis=0)
            logit_grads = batch.repeat(
                _logit_gradients(batch.reduce(mean_weights * class_scores).T).T
            )
            weight_grads = (logit_grads * class_scores).sum(axis=0) / len(self.heads)
            class_grads += mean_weights * logit_grads
            attention_grads += weights * (
                weight_grads - batch.repeat(batch.reduce(weights * weight_grads))
            )
        return np.einsum("pt,pd->td", proj_grads, self._probes / len(alphas))

    def _products(self, batch: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        return self._of_token.take(batch.ids, axis=1), self._of_position.take(
            batch.positions(), axis=1
        )

    def _attend(
        self, batch: TokenBatch, projections: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-head attention weights and the class scores for each token."""
        return (
            _softmax(batch, projections[: len(self.heads)]),
            projections[len(self.heads) :],
        )


def _logit_gradients(logits: np.ndarray) -> np.ndarray:
    """Return the derivative of the loss with respect to each logit."""
    other_logits = np.where(np.arange(logits.shape[1]) == 1, -np.inf, logits)
    other_probs = np.exp(
        other_logits - np.logaddexp.reduce(other_logits, axis=1, keepdims=True)
    )
    return loss_slope(logits)[:, None] * (np.isneginf(other_logits) - other_probs)


def _softmax(batch: TokenBatch, scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - batch.repeat(batch.reduce(scores, np.maximum)))
    weights *= batch.repeat(1 / batch.reduce(weights))
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -log_odds))
