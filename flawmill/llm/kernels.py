"""NumPy kernels used within a single task: ragged arrays, sorting, grouping and hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# SplitMix64 constants: the finaliser's (shift, multiplier) steps and the increment, the 64-bit golden ratio.
MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def range_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the end offset of the last range."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def range_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the range index of each element in consecutive ranges."""
    return np.repeat(np.arange(len(lengths)), lengths)


def range_positions(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges."""
    offsets = range_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def range_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum ``values`` over consecutive ranges. Empty ranges sum to 0."""
    sums = np.zeros(len(lengths), dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, range_offsets(lengths)[:-1][non_empty], dtype=dtype
    )
    return sums


def bounded_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into slices of similar total size. A slice may exceed ``target_size`` by less than its last item."""
    offsets = range_offsets(sizes)
    num_slices = max(1, -(-int(offsets[-1]) // target_size))
    bounds = np.unique(
        [
            *np.searchsorted(
                offsets[:-1], np.arange(num_slices) * (offsets[-1] / num_slices)
            ),
            len(sizes),
        ]
    )
    return map(slice, bounds[:-1].tolist(), bounds[1:].tolist())


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def stable_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows of non-negative integers, with the first column most significant.

    Uses a radix sort in which each digit packs as many columns as fit into a machine word alongside the row index,
    because NumPy's sort on plain integers is several times faster than its argsort.
    """
    row_indices = np.arange(len(columns[0]))
    row_bits = len(row_indices).bit_length()
    pending = [(column, int(column.max(initial=0)).bit_length()) for column in columns]
    order = None
    while pending:
        digit, digit_bits = pending.pop()
        while pending and row_bits + digit_bits + pending[-1][1] < 64:
            column, bits = pending.pop()
            digit = column.astype(np.int64) << digit_bits | digit.astype(
                np.int64, copy=False
            )
            digit_bits = digit_bits + bits
        digit = digit if order is None else digit[order]
        if row_bits + digit_bits < 64:
            digit_order = digit.astype(np.int64, copy=False) << row_bits | row_indices
            digit_order.sort()
            digit_order &= (1 << row_bits) - 1
        else:
            digit_order = np.argsort(digit, kind="stable")
        order = digit_order if order is None else order[digit_order]
    return order


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort 64-bit hashes. A fast presort on the high bits does most of the work."""
    order = stable_argsort(hashes >> len(hashes).bit_length() + 1)
    return order[np.argsort(hashes[order], kind="stable")]


class Groups:
    """Group rows by non-negative integer key columns, assigning group ids in sorted key order."""

    def __init__(self, *columns: np.ndarray) -> None:
        self.order = stable_argsort(*columns)
        is_start = run_start_mask(*(column[self.order] for column in columns))
        self.starts = np.flatnonzero(is_start)
        self.ids = np.empty(len(is_start), np.int64)
        self.ids[self.order] = np.cumsum(is_start) - 1

    def __len__(self) -> int:
        return len(self.starts)

    def firsts(self) -> np.ndarray:
        """Return the index of the first row in each group."""
        return self.order[self.starts]

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.order))

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        return operation.reduceat(values[self.order], self.starts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in MIX_STEPS:
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` values in O(log width) passes."""
    if width == 1:
        return values.astype(np.uint64) * np.uint64(GOLDEN_RATIO_64) + np.uint64(
            GOLDEN_RATIO_64
        )
    tail_width = 1 if width % 2 else width // 2
    head_hashes = rolling_hashes(values, width - tail_width)
    tail_hashes = rolling_hashes(values, 1) if width % 2 else head_hashes
    return (
        head_hashes[:-tail_width] * np.uint64(pow(GOLDEN_RATIO_64, tail_width, 1 << 64))
        + tail_hashes[width - tail_width :]
    )


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
