"""Run detector inference over a DataFrame of scripts. Inference needs no shuffle, so key skew does not affect it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.models.detector import Detector
from flawmill.models.subwords import TokenBatch
from flawmill.operators.batches import CHUNK_ROWS, map_chunks

VULNERABLE, SAFE = "VULNERABLE", "SAFE"

# Number of tokens shared by adjacent windows, so that a statement on a boundary appears intact in one of them.
WINDOW_OVERLAP = 64


class DetectorOutput(NamedTuple):
    """An output column's DDL definition (name and type) and the function that computes it for a batch of scripts."""

    column: str
    compute: Callable[[Detector, TokenBatch], pa.Array]


TOKENS = DetectorOutput(
    "tokens array<string>",
    lambda detector, batch: batch.as_lists(detector.vocabulary.take(batch.ids)),
)
LOGITS = DetectorOutput(
    "logits array<double>",
    lambda detector, batch: pa.array(detector.logits(batch).tolist()),
)


def tokenize(scripts: DataFrame, detector: Detector) -> DataFrame:
    """Replace ``code`` with one row per detector input token, with its 0-based position ``pos``."""
    tokens = run_detector(scripts, detector, TOKENS)
    return tokens.select(
        *scripts.drop("code").columns, F.posexplode("tokens").alias("pos", "token")
    )


def run_detector(
    scripts: DataFrame,
    detector: Detector,
    *outputs: DetectorOutput,
    keep_code: bool = False,
    record_failures: bool = False,
) -> DataFrame:
    """Replace ``code`` with the requested ``outputs`` in one pass, truncating it to the detector's input length.

    Null code produces null outputs. A detector failure fails the job unless ``record_failures`` is set, in which
    case the script gets null outputs and the cause is recorded in ``error``.
    """
    if detector is None:
        raise ValueError("a detector is required")

    def compute_outputs(codes: list[str]) -> list[pa.Array]:
        batch = detector.tokenize(codes)
        return [output.compute(detector, batch) for output in outputs]

    schema = ", ".join(output.column for output in outputs)
    return map_chunks(
        scripts,
        "code",
        compute_outputs,
        schema,
        detector.load,
        keep_code,
        record_failures,
    )


def run_detector_windowed(
    scripts: DataFrame,
    detector: Detector,
    overlap: int,
    *outputs: DetectorOutput,
    keep_code: bool = False,
) -> DataFrame:
    """Like :func:`run_detector` without truncation: each output is an array of per-window values. Records failures."""

    def compute_outputs(codes: list[str]) -> list[pa.Array]:
        windows = detector.windows(codes, overlap)
        batches = batch_windows(windows)
        return [
            group_by_script(
                pa.concat_arrays([o.compute(detector, b) for b in batches]), windows
            )
            for o in outputs
        ]

    schema = ", ".join(
        "{} array<{}>".format(*output.column.split(maxsplit=1)) for output in outputs
    )
    return map_chunks(
        scripts,
        "code",
        compute_outputs,
        schema,
        detector.load,
        keep_code,
        record_failures=True,
    )


def batch_windows(windows: list[list[Sequence[int]]]) -> list[TokenBatch]:
    return [
        TokenBatch.of(chunk)
        for chunk in batched(chain.from_iterable(windows), CHUNK_ROWS)
    ]


def group_by_script(window_values: pa.Array, windows: list[list]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, windows)], dtype=np.int32), window_values
    )


def vulnerability_prob(logits: Column) -> Column:
    """Return the softmax probability of class 1, or of class 0 for a single-class detector."""
    return _softmax_probability(logits, F.coalesce(F.get(logits, 1), F.get(logits, 0)))


def with_verdict(results: DataFrame) -> DataFrame:
    """Replace ``logits`` with the prediction, its probabilities and the first two logits.

    Code is vulnerable only if the argmax is class 1. Ties go to the lowest class, so a tie with class 0 is safe.
    """
    logits = F.col("logits")
    verdict_columns = {
        "prediction": F.when(_is_vulnerable(logits), VULNERABLE).when(
            logits.isNotNull(), SAFE
        ),
        "vulnerability_prob": vulnerability_prob(logits),
        "confidence": _softmax_probability(logits, F.array_max(logits)),
        "logit_safe": F.get(logits, 0),
        "logit_vulnerable": F.get(logits, 1),
    }
    return results.withColumns(verdict_columns).drop("logits")


def score(
    scripts: DataFrame,
    detector: Detector,
    keep_code: bool = False,
    record_failures: bool = True,
) -> DataFrame:
    """Replace ``code`` with the detector's verdict. Supports batch and streaming DataFrames."""
    return with_verdict(
        run_detector(
            scripts,
            detector,
            LOGITS,
            keep_code=keep_code,
            record_failures=record_failures,
        )
    )


def riskiest_window(window_logits: Column) -> Column:
    """Return the 1-based index of the first window with the highest odds of class 1, preferring vulnerable ones."""

    def sort_key(logits: Column, index: Column) -> Column:
        odds_terms = F.transform(
            logits,
            lambda logit, i: F.when(i != 1, F.exp(logit - F.get(logits, 1))).otherwise(
                0.0
            ),
        )
        odds_against = F.aggregate(odds_terms, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(
            ~_is_vulnerable(logits), odds_against, (index + 1).alias("place")
        )

    return F.array_min(F.transform(window_logits, sort_key))["place"]


def score_in_windows(
    scripts: DataFrame, detector: Detector, overlap: int = WINDOW_OVERLAP
) -> DataFrame:
    """Score each script by its riskiest window, so that code beyond the detector's input length is covered.

    ``missed_by_opening`` flags vulnerable scripts that :func:`score` predicts as safe from the first window alone.
    """
    riskiest_logits = F.element_at("logits", F.col("riskiest_window"))
    scored = (
        run_detector_windowed(scripts, detector, overlap, LOGITS)
        .withColumn("riskiest_window", riskiest_window(F.col("logits")))
        .select(
            *scripts.drop("code").columns,
            F.size("logits").alias("windows"),
            "riskiest_window",
            (
                _is_vulnerable(riskiest_logits) & ~_is_vulnerable(F.col("logits")[0])
            ).alias("missed_by_opening"),
            riskiest_logits.alias("logits"),
            "error",
        )
    )
    return with_verdict(scored)


def evaluate_detector(samples: DataFrame, detector: Detector) -> DataFrame:
    """Compute the confusion matrix and metrics per split of a labelled dataset. Vulnerable is the positive class."""
    labelled = samples.where(F.col("code").isNotNull() & F.col("label").isin(0, 1))
    labelled = labelled.select(
        F.coalesce("split", F.lit("none")).alias("split"), "label", "code"
    )
    scored = score(labelled, detector, record_failures=False)
    predicted_positive = F.col("prediction") == VULNERABLE
    actual_positive = F.col("label") == 1
    tp = F.count_if(predicted_positive & actual_positive)
    fp = F.count_if(predicted_positive & ~actual_positive)
    tn = F.count_if(~predicted_positive & ~actual_positive)
    fn = F.count_if(~predicted_positive & actual_positive)
    return scored.groupBy("split").agg(
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        tn.alias("true_negatives"),
        fn.alias("false_negatives"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
        F.try_divide(tp + tn, tp + fp + tn + fn).alias("accuracy"),
    )


def _is_vulnerable(logits: Column) -> Column:
    return F.array_position(logits, F.array_max(logits)) == 2


def _softmax_probability(logits: Column, logit: Column) -> Column:
    return 1 / F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - logit))
