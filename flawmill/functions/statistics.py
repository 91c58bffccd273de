"""Row-wise correlation between array columns, vectorized over Arrow batches."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELDS = ["pearson", "spearman", "pearson_p", "spearman_p"]


def correlation(first: Column | str, second: Column | str) -> Column:
    """Return a struct of the Pearson and Spearman coefficients and their two-sided p-values.

    All four are null if either array is constant or there are fewer than three values.
    """
    return F.arrow_udf(_correlate, ", ".join(f"{name} double" for name in _FIELDS))(
        first, second
    )


def mean_spearman(*arrays: Column | str) -> Column:
    """Return the mean pairwise Spearman coefficient of the arrays, or null if it is undefined for any pair."""
    return F.arrow_udf(_mean_spearman, "double")(*arrays)


def _mean_spearman(*arrays):
    sizes = pc.list_value_length(arrays[0]).fill_null(0).to_numpy()
    row_ids = np.repeat(np.arange(len(sizes)), sizes)
    ranks = [
        _average_ranks(values.flatten().to_numpy(), row_ids, sizes) for values in arrays
    ]
    mean = np.mean(
        [_pearson(*pair, row_ids, sizes) for pair in combinations(ranks, 2)], axis=0
    )
    return pa.array(mean, mask=np.isnan(mean) | (sizes < 3))


def _correlate(first, second):
    sizes = pc.list_value_length(first).fill_null(0).to_numpy()
    row_ids = np.repeat(np.arange(len(sizes)), sizes)
    x = first.flatten().to_numpy()
    y = second.flatten().to_numpy()
    spearman = _pearson(
        _average_ranks(x, row_ids, sizes),
        _average_ranks(y, row_ids, sizes),
        row_ids,
        sizes,
    )
    # Detect constant arrays from the ranks, which are exact. Rounding error in the mean of raw values could hide them.
    undefined = np.isnan(spearman) | (sizes < 3)
    coefficients = [
        np.where(undefined, 0.0, r) for r in (_pearson(x, y, row_ids, sizes), spearman)
    ]
    p_values = [correlation_p_value(r, np.maximum(sizes, 3)) for r in coefficients]
    return pa.StructArray.from_arrays(
        [pa.array(v, mask=undefined) for v in coefficients + p_values], _FIELDS
    )


def _pearson(
    x: np.ndarray, y: np.ndarray, row_ids: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    def sum_by_row(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids, values, len(sizes))

    with np.errstate(invalid="ignore", divide="ignore"):
        dx = x - (sum_by_row(x) / sizes)[row_ids]
        dy = y - (sum_by_row(y) / sizes)[row_ids]
        return np.clip(
            sum_by_row(dx * dy)
            / np.sqrt(sum_by_row(dx * dx))
            / np.sqrt(sum_by_row(dy * dy)),
            -1.0,
            1.0,
        )


def _average_ranks(
    values: np.ndarray, row_ids: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Rank each value within its row's array, assigning the average rank to ties."""
    order = np.lexsort((values, row_ids))
    positions = np.arange(len(values)) - (np.cumsum(sizes) - sizes)[row_ids]
    tie_groups = (
        np.cumsum((positions == 0) | (values[order] != np.roll(values[order], 1))) - 1
    )
    ranks = np.empty(len(values))
    ranks[order] = (np.bincount(tie_groups, positions) / np.bincount(tie_groups))[
        tie_groups
    ]
    return ranks


def correlation_p_value(r: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Compute the two-sided p-value for coefficient ``r`` using Student's t with n - 2 degrees of freedom.

    The p-value equals the regularized incomplete beta function I(1 - r^2; (n - 2) / 2, 1 / 2).
    """
    a = (n - 2) / 2
    b = np.full(len(r), 0.5)
    x = (1 - r) * (1 + r)
    use_symmetry = x > (a + 1) / (a + b + 2)
    beta_cdf = _incomplete_beta(
        np.where(use_symmetry, r * r, x),
        np.where(use_symmetry, b, a),
        np.where(use_symmetry, a, b),
    )
    p = np.where(use_symmetry, 1 - beta_cdf, beta_cdf)
    return np.where((p < 1e-300) | (1 - np.abs(r) <= 1e-12), 0.0, p)


def _incomplete_beta(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evaluate the regularized incomplete beta function using its hypergeometric series (DLMF 8.17.8).

    The terms are positive and decreasing for x < (a+1)/(a+b+2).
    """
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    series = np.ones(len(x))
    term = np.ones(len(x))
    step = 0
    active_rows = np.arange(len(x))
    while len(active_rows):
        steps = step + np.arange(64)
        ratios = (
            x[active_rows, None]
            * ((a + b)[active_rows, None] + steps)
            / (a[active_rows, None] + 1 + steps)
        )
        terms = term[active_rows, None] * np.cumprod(ratios, axis=1)
        series[active_rows] += terms.sum(axis=1)
        term[active_rows] = terms[:, -1]
        active_rows = active_rows[terms[:, -1] > 1e-18 * series[active_rows]]
        step = step + 64
    with np.errstate(divide="ignore"):
        log_scale = (
            a * np.log(x)
            + b * np.log1p(-x)
            + log_gamma(a + b)
            - log_gamma(a + 1)
            - log_gamma(b)
        )
    return np.exp(log_scale) * series
