"""Suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

from __future__ import annotations

import numpy as np

from flawmill.llm.kernels import Groups, stable_argsort

PREFIXES_PER_COMPARISON = 1 << 14


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a non-negative integer sequence, in lexicographic suffix order."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.zeros(size + 3, np.int64)
    text[:size] = symbols
    text[:size] += 1

    # Sample every position not divisible by 3. The mod-1 half must end in a padded triple so that comparisons
    # cannot run into the mod-2 half; the empty suffix is added when needed to guarantee this.
    n_dummy = int(size % 3 == 1)
    mod1_positions = np.arange(1, size + n_dummy, 3)
    sample = np.concatenate([mod1_positions, np.arange(2, size, 3)])
    triples = Groups(text[sample], text[sample + 1], text[sample + 2])
    order = triples.order if len(triples) == len(sample) else suffix_array(triples.ids)
    sample = sample[order]
    is_mod1 = order < len(mod1_positions)

    # Each mod-0 suffix is one symbol followed by a sampled suffix.
    mod0 = sample[is_mod1] - 1
    mod0 = mod0[stable_argsort(text[mod0])]
    sample = sample[n_dummy:]
    is_mod1 = is_mod1[n_dummy:]
    mod1, mod2 = sample[is_mod1], sample[~is_mod1]

    # After advancing one symbol, mod-0 and mod-1 suffixes are both in the sample, while mod-0 and mod-2 suffixes
    # are both among the merged mod-0 and mod-1 suffixes.
    n_smaller_mod1 = _count_smaller(mod1, mod0, text, sample)
    n_smaller_mod2 = _count_smaller(
        mod2, mod0, text, _merge(mod1, mod0, n_smaller_mod1)
    )
    return _merge(sample, mod0, n_smaller_mod1 + n_smaller_mod2)


def prefix_change_mask(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the suffixes whose first ``length`` bytes differ from those of the previous suffix.

    Every suffix must be at least ``length`` bytes long.
    """
    mask = np.ones(len(suffixes), bool)
    if len(suffixes):
        prefixes = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
        for start in range(1, len(suffixes), PREFIXES_PER_COMPARISON):
            batch = prefixes[suffixes[start - 1 : start + PREFIXES_PER_COMPARISON]]
            mask[start : start + PREFIXES_PER_COMPARISON] = batch[1:] != batch[:-1]
    return mask


def _count_smaller(
    suffixes: np.ndarray, probes: np.ndarray, text: np.ndarray, successors: np.ndarray
) -> np.ndarray:
    """Count the sorted ``suffixes`` that are smaller than each probe, given the sorted ``successors`` of both."""
    rank = np.zeros(len(text), np.int64)
    rank[successors] = np.arange(1, len(successors) + 1)
    keys = text[:-1] * len(text) + rank[1:]
    return np.searchsorted(keys[suffixes], keys[probes])


def _merge(
    suffixes: np.ndarray, other_suffixes: np.ndarray, n_smaller: np.ndarray
) -> np.ndarray:
    merged = np.full(len(suffixes) + len(other_suffixes), -1)
    positions = n_smaller + np.arange(len(other_suffixes))
    merged[positions] = other_suffixes
    merged[merged < 0] = suffixes
    return merged
