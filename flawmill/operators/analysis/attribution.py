"""Token attribution by saliency, integrated gradients and attention, with one score array per script and method."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawmill.functions.arrays import min_max_scale
from flawmill.models.detector import Detector, loss
from flawmill.models.subwords import TokenBatch
from flawmill.operators.analysis.scoring import (
    LOGITS,
    TOKENS,
    DetectorOutput,
    riskiest_window,
    run_detector,
    run_detector_windowed,
    with_verdict,
)

METHODS = ["saliency", "ig", "attention"]
BASELINES = ("zero", "mask", "pad")
DEFAULT_IG_STEPS = 20

SALIENCY = DetectorOutput(
    "saliency array<double>",
    lambda detector, batch: _compute_l2_norms(
        batch, detector.loss_gradient(batch, _origin(detector, "zero"), [1.0])
    ),
)
ATTENTION = DetectorOutput(
    "attention array<double>",
    lambda detector, batch: batch.as_lists(detector.attention(batch)),
)


def integrated_gradients(
    name: str = "ig", steps: int = DEFAULT_IG_STEPS, baseline: str = "zero"
) -> DetectorOutput:
    """Build an integrated gradients output (Sundararajan et al., 2017) with a zero, mask or padding baseline."""
    if steps < 1 or baseline not in BASELINES:
        raise ValueError(f"steps must be positive and the baseline one of {BASELINES}")
    return DetectorOutput(
        f"{name} array<double>",
        lambda detector, batch: _compute_l2_norms(
            batch,
            _integrate_gradients(detector, batch, baseline, np.arange(steps) / steps),
        ),
    )


def convergence(
    steps: int = DEFAULT_IG_STEPS,
    max_steps: int = 320,
    atol: float = 0.001,
    rtol: float = 0.05,
) -> DetectorOutput:
    """Build a check that doubles each script's integration steps until its attributions sum to its loss delta."""

    def sum_signed_attributions(
        detector: Detector, batch: TokenBatch, alphas: np.ndarray
    ) -> np.ndarray:
        return batch.reduce(
            _integrate_gradients(detector, batch, "zero", alphas).sum(axis=1)
        )

    def compute(detector: Detector, batch: TokenBatch) -> pa.Array:
        loss_deltas = loss(detector.logits(batch)) - loss(
            detector.logits(batch, scale=0.0)
        )
        totals = sum_signed_attributions(detector, batch, np.arange(steps) / steps)
        n = steps
        steps_used = np.full(len(loss_deltas), steps, np.int32)
        while (
            unconverged := abs(totals - loss_deltas) > atol + rtol * abs(loss_deltas)
        ).any() and n < max_steps:
            # Doubling the steps reuses the points already evaluated, so only the midpoints are computed.
            totals[unconverged] = (
                totals[unconverged]
                + sum_signed_attributions(
                    detector, batch.where(unconverged), (np.arange(n) + 0.5) / n
                )
            ) / 2
            steps_used[unconverged] = n = 2 * n
        field_names = ["steps", "converged", "attribution_total", "loss_gap"]
        return pa.StructArray.from_arrays(
            [steps_used, ~unconverged, totals, loss_deltas], field_names
        )

    fields = (
        "steps: int, converged: boolean, attribution_total: double, loss_gap: double"
    )
    return DetectorOutput(f"convergence struct<{fields}>", compute)


def compute_attributions(
    scripts: DataFrame, detector: Detector, keep_code: bool = False, whole: bool = False
) -> DataFrame:
    """Compute each script's verdict, tokens and scores for all three methods, recording failures in ``error``.

    By default the code is truncated to the detector's input length. If ``whole`` is set, the tokens and scores of
    non-overlapping windows are concatenated, and the verdict comes from the riskiest window.
    """
    outputs = [TOKENS, LOGITS, SALIENCY, integrated_gradients(), ATTENTION]
    if not whole:
        return with_verdict(
            run_detector(
                scripts, detector, *outputs, keep_code=keep_code, record_failures=True
            )
        )
    merged = {name: F.flatten(name) for name in ("tokens", *METHODS)}
    merged["logits"] = F.element_at("logits", riskiest_window(F.col("logits")))
    return with_verdict(
        run_detector_windowed(
            scripts, detector, 0, *outputs, keep_code=keep_code
        ).withColumns(merged)
    )


def explode_tokens(attributions: DataFrame, *score_columns: str) -> DataFrame:
    """Return one row per token, with its 0-based position ``pos`` and its value from each score array."""
    zipped = F.arrays_zip(F.col("tokens").alias("token"), *score_columns)
    return attributions.select("request_id", F.posexplode(zipped)).select(
        "request_id", "pos", "col.*"
    )


def get_token_scores(attributions: DataFrame, method: str) -> DataFrame:
    """Return one row per token with the method's raw ``score`` and its per-script min-max ``normalized`` score."""
    scores = attributions.withColumns(
        {"score": F.col(method), "normalized": min_max_scale(F.col(method))}
    )
    return explode_tokens(scores, "score", "normalized")


def _origin(detector: Detector, baseline: str) -> np.ndarray:
    if baseline == "zero":
        return np.zeros(detector.token_vectors.shape[1])
    token_id = detector.vocabulary.index(
        detector.mask_token if baseline == "mask" else detector.pad_token
    ).as_py()
    if token_id < 0:
        raise ValueError(f"the detector has no {baseline} token")
    return detector.token_vectors[token_id]


def _integrate_gradients(
    detector: Detector, batch: TokenBatch, baseline: str, alphas: np.ndarray
) -> np.ndarray:
    """Return the mean gradient at the interpolation points ``alphas``, multiplied by (input - baseline)."""
    baseline_vector = _origin(detector, baseline)
    return detector.loss_gradient(batch, baseline_vector, alphas) * (
        detector.token_vectors.take(batch.ids, axis=0) - baseline_vector
    )


def _compute_l2_norms(batch: TokenBatch, vectors: np.ndarray) -> pa.Array:
    return batch.as_lists(np.sqrt(np.einsum("td,td->t", vectors, vectors)))
