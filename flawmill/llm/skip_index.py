"""Candidate generation using an inverted index with block skipping (Wang et al., 2017).

Matching sets share at least one prefix token. The later that token appears in a set, the lower the maximum size of a
partner that can still meet the similarity threshold. Each token's posting list is split into blocks by set size, and
each block is sorted by token position. A probe scans only the blocks within its size bound, and skips the rest of a
block at the first entry that fails the position filter.

Posting lists hold one entry per family of sets, with the family's loosest bounds, so near-duplicates do not make them
longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawmill.llm.kernels import (
    bounded_slices,
    range_ids,
    range_positions,
    run_start_mask,
)
from flawmill.llm.tasks import map_groups
from flawmill.llm.texts import numbers
from flawmill.operators.relational import LookupTable

# Longer posting lists are split into parts, and each pair of parts is probed as a separate unit of work.
POSTING_LIST_ENTRIES = 2048

PROBE_BATCH_SIZE = 1 << 19


def find_candidate_family_pairs(
    sets: DataFrame,
    threshold: Fraction,
    n_tasks: int,
    max_list_entries: int = POSTING_LIST_ENTRIES,
) -> DataFrame:
    """Return the (``family``, ``other``) pairs that may contain matching sets, with the smaller family id first.

    Each input set has a ``family``, a ``size``, the number of its tokens that also occur in another set (``n_shared``)
    and the ``prefix`` of those tokens in the global order. Posting lists are partitioned across ``n_tasks`` tasks.
    """
    postings = sets.select(
        "family", "size", "n_shared", F.posexplode("prefix").alias("position", "token")
    )
    scaled_max_overlap = (F.col("n_shared") - F.col("position")) * (
        threshold.numerator + threshold.denominator
    )
    max_partner_size = F.call_function(
        "div", scaled_max_overlap, F.lit(threshold.numerator)
    ) - F.col("size")
    bounds = F.min("size").alias("size"), F.max(max_partner_size).alias("largest")
    entries = postings.groupBy("token", "family").agg(*bounds)

    part_counts = entries.groupBy("token").agg(
        F.ceil(F.count("*") / max_list_entries).alias("parts")
    )
    n_parts = F.coalesce("parts", F.lit(1))
    own_part = F.pmod(F.xxhash64("family"), n_parts)
    other_part = F.col("other_part")
    posting_lists = (
        LookupTable(part_counts.where(F.col("parts") > 1), ["token"])
        .attach(entries)
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
        .withColumn(
            "list",
            F.xxhash64(
                "token", F.least(own_part, other_part), F.greatest(own_part, other_part)
            ),
        )
        .select("list", "family", "size", "largest")
    )
    bucketed_df = posting_lists.withColumn("bucket", F.pmod("list", F.lit(n_tasks)))
    return map_groups(
        bucketed_df, "bucket", n_tasks, probe_lists, "family long, other long"
    ).distinct()


def probe_lists(entries: pa.Table) -> Iterator[pa.Table]:
    """Yield family pairs from the same posting list where each entry's ``size`` is at most the other's ``largest``."""
    sorted_entries = entries.sort_by(
        [("list", "ascending"), ("size", "ascending"), ("largest", "descending")]
    )
    family, size, max_partner_size = (
        numbers(sorted_entries[name]) for name in ("family", "size", "largest")
    )
    stride = int(max(size.max(), max_partner_size.max())) + 1
    list_base = np.cumsum(run_start_mask(numbers(sorted_entries["list"]))) * stride
    is_block_start = run_start_mask(list_base + size)
    block = np.cumsum(is_block_start) - 1
    block_starts = np.flatnonzero(is_block_start)
    position_keys = block * stride + (stride - 1 - max_partner_size)
    block_counts = (
        np.searchsorted(
            (list_base + size)[block_starts], list_base + max_partner_size, "right"
        )
        - block
    )

    for probe, target_block in _expand_probe_ranges(
        np.arange(len(block)), block, block_counts
    ):
        stop = np.searchsorted(
            position_keys, target_block * stride + (stride - 1 - size[probe]), "right"
        )
        stop = np.where(target_block == block[probe], np.minimum(stop, probe), stop)
        for left, right in _expand_probe_ranges(
            probe, block_starts[target_block], stop - block_starts[target_block]
        ):
            families = family[left], family[right]
            pairs = pa.table(
                {"family": np.minimum(*families), "other": np.maximum(*families)}
            )
            yield pairs.group_by(["family", "other"], use_threads=False).aggregate([])


def _expand_probe_ranges(
    probes: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each probe with every index in its range, yielding batches of bounded size."""
    counts = np.maximum(counts, 0)
    for batch in bounded_slices(counts, PROBE_BATCH_SIZE):
        yield probes[batch][range_ids(counts[batch])], range_positions(
            starts[batch], counts[batch]
        )
