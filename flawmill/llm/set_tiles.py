"""Exact set overlaps, computed incrementally from those of a highly similar set (Wang et al., 2017).

A tile holds a bounded number of sets from one family. One set, the pivot, is stored in full, and the others are
delta-encoded as token insertions and deletions. Comparing two tiles needs only one full intersection, between their
pivots. All other overlaps are derived from that result and the deltas. Tasks emit one row per set, never one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawmill.llm.kernels import range_ids, run_start_mask
from flawmill.llm.tasks import map_batches, stored, task_count
from flawmill.llm.texts import as_lists, list_lengths, numbers

TILE_SETS, TILE_TOKENS = 512, 1 << 19
EDIT_BATCH_SIZE = 4096


class Tile(NamedTuple):
    """Sets described by ``nodes``, ``sizes`` and ``copies``, delta-encoded against a pivot.

    An edit inserts a token into a member (sign 1) or deletes one from it (sign -1).
    """

    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    pivot: np.ndarray
    edit_tokens: np.ndarray
    edit_members: np.ndarray
    edit_signs: np.ndarray

    @classmethod
    def of(
        cls,
        nodes: np.ndarray,
        sizes: np.ndarray,
        copies: np.ndarray,
        token_lists: pa.ListArray,
    ) -> Tile:
        tokens = token_lists.flatten().to_numpy()
        member_idx = range_ids(np.diff(token_lists.offsets.to_numpy()))
        distinct_tokens, token_idx, token_counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        pivot_member = np.bincount(
            member_idx, 2 * token_counts[token_idx] - len(nodes)
        ).argmax()
        in_pivot = np.zeros(len(distinct_tokens), bool)
        in_pivot[token_idx[member_idx == pivot_member]] = True
        pivot = distinct_tokens[in_pivot]
        is_shared = in_pivot[token_idx]
        is_missing = np.ones((len(nodes), len(pivot)), bool)
        is_missing[
            member_idx[is_shared], np.cumsum(in_pivot)[token_idx[is_shared]] - 1
        ] = False
        deletion_members, deletion_positions = np.nonzero(is_missing)
        edit_tokens = np.concatenate([tokens[~is_shared], pivot[deletion_positions]])
        edit_members = np.concatenate([member_idx[~is_shared], deletion_members])
        order = np.argsort(edit_tokens, kind="stable")
        edit_signs = np.where(order < len(edit_tokens) - len(deletion_positions), 1, -1)
        return cls(
            nodes,
            sizes,
            copies,
            pivot,
            edit_tokens[order],
            edit_members[order],
            edit_signs,
        )

    def gains_against(self, tokens: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the sorted set ``tokens``, minus the pivot's overlap with it."""
        deltas = self.edit_signs * _isin_sorted(self.edit_tokens, tokens)
        return np.bincount(self.edit_members, deltas, len(self.nodes)).astype(np.int64)

    def edit_matrix(self, tokens: np.ndarray) -> np.ndarray:
        """Build a member-by-token matrix of edit signs. ``tokens`` must be sorted."""
        matrix = np.zeros((len(self.nodes), len(tokens)), np.float32)
        mask = _isin_sorted(self.edit_tokens, tokens)
        matrix[
            self.edit_members[mask], np.searchsorted(tokens, self.edit_tokens[mask])
        ] = self.edit_signs[mask]
        return matrix

    def overlaps(self, other: Tile) -> np.ndarray:
        """Return the pairwise intersection sizes between the members of this tile and those of ``other``."""
        pivot_overlaps = _isin_sorted(
            self.pivot, other.pivot
        ).sum() + other.gains_against(self.pivot)
        overlaps = pivot_overlaps + self.gains_against(other.pivot)[:, None]
        shared_edit_tokens = np.unique(
            self.edit_tokens[_isin_sorted(self.edit_tokens, other.edit_tokens)]
        )
        for start in range(0, len(shared_edit_tokens), EDIT_BATCH_SIZE):
            tokens = shared_edit_tokens[start : start + EDIT_BATCH_SIZE]
            overlaps += (self.edit_matrix(tokens) @ other.edit_matrix(tokens).T).astype(
                np.int64
            )
        return overlaps


def build_tiles(sets: DataFrame, tile_sets: int = TILE_SETS) -> DataFrame:
    """Split each family's sets into tiles.

    Takes rows of (``family``, ``node``, ``size``, ``copies``, ``tokens``) and returns (``family``, ``tile``, ``sets``).
    """

    def split_into_tiles(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        family, nodes, sizes, copies = (
            numbers(batch[name]) for name in ("family", "node", "size", "copies")
        )
        weights = np.maximum(list_lengths(batch["tokens"]), TILE_TOKENS // tile_sets)
        offsets = np.cumsum(weights) - weights
        is_family_start = run_start_mask(family)
        tile_idx = (
            offsets - offsets[is_family_start][np.cumsum(is_family_start) - 1]
        ) // TILE_TOKENS
        starts = np.flatnonzero(run_start_mask(family, tile_idx))
        parts = map(slice, starts.tolist(), [*starts[1:].tolist(), len(batch)])
        tiles = [
            Tile.of(nodes[part], sizes[part], copies[part], batch["tokens"][part])
            for part in parts
        ]
        fields = [
            as_lists(np.concatenate(field), np.array([len(values) for values in field]))
            for field in zip(*tiles)
        ]
        yield pa.table(
            {
                "family": family[starts],
                "tile": nodes[starts],
                **dict(zip(Tile._fields, fields)),
            }
        )

    # Range partitioning spreads a large family across as many tasks as it needs.
    sorted_df = (
        sets.select("family", "node", "size", "copies", "tokens")
        .repartitionByRange(task_count(sets.sparkSession), "family", "node")
        .sortWithinPartitions("family", "node")
    )
    schema = ", ".join(
        ["family long, tile long", *(f"{name} array<long>" for name in Tile._fields)]
    )
    return stored(map_batches(sorted_df, split_into_tiles, schema)).select(
        "family", "tile", F.struct(*Tile._fields).alias("sets")
    )


def compare_tiles(tiles: DataFrame, pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare each (``left``, ``right``) tile pair and return one row per set that has a match within the pair.

    A row holds the set's ``node``, the smallest node reachable within the pair (``root``) and the number of matching
    sets in the other tile, counting their copies (``links``).
    """

    def compare_batch(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        tile_pairs = zip(
            _iter_tiles(batch["left_sets"]), _iter_tiles(batch["right_sets"])
        )
        nodes, roots, links = np.hstack(
            [
                rows
                for left, right in tile_pairs
                for rows in _find_links(left, right, threshold)
            ]
        )
        yield pa.table({"node": nodes, "root": roots, "links": links}).filter(links > 0)

    left_df, right_df = (
        tiles.select("tile", "sets").toDF(side, f"{side}_sets")
        for side in ("left", "right")
    )
    joined_df = (
        pairs.join(left_df, "left")
        .join(right_df, "right")
        .select("left_sets", "right_sets")
    )
    return map_batches(joined_df, compare_batch, "node long, root long, links long")


def _iter_tiles(column: pa.StructArray) -> Iterator[Tile]:
    fields = [
        np.split(numbers(lists.flatten()), np.cumsum(list_lengths(lists))[:-1])
        for lists in column.flatten()
    ]
    return map(Tile, *fields)


def _find_links(left: Tile, right: Tile, threshold: Fraction) -> Iterator[np.ndarray]:
    overlaps = left.overlaps(right)
    is_match = threshold.denominator * overlaps >= threshold.numerator * (
        left.sizes[:, None] + right.sizes - overlaps
    )
    is_same_tile = left.nodes[0] == right.nodes[0]
    if is_same_tile:
        np.fill_diagonal(is_match, True)
    left_roots, right_roots = left.nodes, right.nodes
    while True:
        right_roots = np.minimum(
            right_roots,
            np.where(is_match, left_roots[:, None], right_roots).min(axis=0),
        )
        new_left_roots = np.minimum(
            left_roots, np.where(is_match, right_roots, left_roots[:, None]).min(axis=1)
        )
        if np.array_equal(new_left_roots, left_roots):
            break
        left_roots = new_left_roots
    yield np.stack(
        [left.nodes, left_roots, is_match @ right.copies - is_same_tile * left.copies]
    )
    if not is_same_tile:
        yield np.stack([right.nodes, right_roots, left.copies @ is_match])


def _isin_sorted(tokens: np.ndarray, sorted_tokens: np.ndarray) -> np.ndarray:
    if not len(sorted_tokens):
        return np.zeros(len(tokens), bool)
    return (
        sorted_tokens.take(np.searchsorted(sorted_tokens, tokens), mode="clip")
        == tokens
    )
