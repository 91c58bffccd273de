"""Exact Jaccard similarity self-join of documents on word shingles, with prefix filtering to prune comparisons.

1. Count shingles across the corpus and order them by ascending frequency. Documents with too many shingles found
   nowhere else cannot match and are pruned. Identical sets are deduplicated into one node.
2. Group sets whose prefixes end on the same common shingle into a family. Near-duplicates almost always share a
   family, but correctness does not depend on it.
3. Find candidate family pairs with :mod:`skip_index` and compute their overlaps with :mod:`set_tiles`.

Shingles are compared by 64-bit hash. For two sets of 1,000 shingles, about 1 in 10^13 comparisons has a collision.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawmill.llm.components import connected_components
from flawmill.llm.kernels import (
    Groups,
    argsort_hashes,
    mix64,
    range_offsets,
    range_ids,
    range_positions,
    stable_argsort,
    run_start_mask,
    rolling_hashes,
)
from flawmill.llm.packs import (
    PACK_BYTES,
    Pack,
    Packs,
    read_response_columns,
    hash_to_bucket,
    row_id_to_pack,
)
from flawmill.llm.set_tiles import TILE_SETS, build_tiles, compare_tiles
from flawmill.llm.skip_index import POSTING_LIST_ENTRIES, find_candidate_family_pairs
from flawmill.llm.tasks import select_documents, restored, stored
from flawmill.llm.texts import (
    as_lists,
    numbers,
    text_slices,
    word_hashes,
    word_occurrences,
)
from flawmill.operators.relational import latest_per_key, salted_join

SET_SCHEMA = """row long, doc_id long, size long, n_shared long, digest binary, family long, tokens array<long>,
    prefix array<long>"""

# Bytes of text per shingling batch, small enough to fit in the CPU cache.
SHINGLE_BATCH_BYTES = 1 << 18


class JaccardJoin:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``words`` words forms one shingle,
    and long texts are not truncated. Null or blank texts never match. Duplicate rows match like any other copies. Rows
    with a null id can match but never supply a component id. The remaining arguments only limit the work per task.
    """

    def __init__(
        self,
        words: int = 5,
        threshold: float = 0.8,
        pack_bytes: int = PACK_BYTES,
        tile_sets: int = TILE_SETS,
        list_entries: int = POSTING_LIST_ENTRIES,
    ) -> None:
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )
        self.words = words
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.pack_bytes = pack_bytes
        self.tile_sets = tile_sets
        self.list_entries = list_entries

    def components(self, docs: DataFrame, count_links: bool = True) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (smallest connected id) and ``n_links``.

        Counting links compares every pair of distinct near-duplicates, though the work is distributed across tasks.
        Without ``count_links``, sets already known to be connected are not compared. Other input columns are ignored.
        """
        assignments = self._judge(
            Packs(select_documents(docs), self.pack_bytes), count_links
        )
        component_id = F.col("leader.doc_id").alias("component_id")
        return assignments.select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            component_id,
            *["n_links"] * count_links,
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row with the smallest id from each component, with all columns unchanged."""
        df = select_documents(docs, with_others=True)
        packs = Packs(df, self.pack_bytes)
        duplicates = self._judge(packs, count_links=False).where(
            F.col("row") != F.col("leader.row")
        )

        def drop_duplicates(pack: Pack, duplicate_rows: pa.Table) -> pa.Table:
            return pack.rows.filter(
                ~np.isin(pack.row_ids(), numbers(duplicate_rows["row"]))
            )

        duplicates_by_pack = duplicates.select(
            row_id_to_pack(F.col("row")).alias("pack"), "row"
        )
        return restored(
            packs.revisit(duplicates_by_pack, drop_duplicates, df.schema), F.col("text")
        )

    def _judge(self, packs: Packs, count_links: bool) -> DataFrame:
        """Return every row with its component's representative (``leader``) and its link count (``n_links``)."""
        all_sets = self._shingle_sets(packs)
        sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
        candidates = all_sets.where(F.col("digest").isNotNull()).select(
            "row", "doc_id", "size", "digest"
        )
        node_aggs = (
            F.min("row").alias("node"),
            F.count("*").alias("copies"),
            F.min(sort_key).alias("first"),
        )
        num_partitions = max(all_sets.rdd.getNumPartitions(), 1)
        nodes = stored(
            candidates.groupBy("digest").agg(*node_aggs).coalesce(num_partitions)
        )
        sets = all_sets.where(F.col("family").isNotNull()).withColumnRenamed(
            "row", "node"
        )
        neighbours = self._neighbours(sets, packs.buckets)
        sets = sets.join(nodes.select("node", "copies"), "node")
        if count_links:
            links = self._all_links(sets, neighbours)
        else:
            links = self._spanning_links(
                sets, stored(neighbours.coalesce(num_partitions))
            )

        node_roots = _with_component_root(nodes, links).join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
        node_roots = stored(
            node_roots.withColumn("n_links", n_links).coalesce(num_partitions)
        )
        leaders = node_roots.groupBy("root").agg(F.min("first").alias("leader"))
        assignments = salted_join(
            node_roots.select("digest", "root", "n_links"), leaders, ["root"]
        ).drop("root")
        singletons = all_sets.where(F.col("digest").isNull()).select(
            *candidates.columns, sort_key.alias("leader")
        )
        return salted_join(candidates, assignments, ["digest"]).unionByName(
            singletons.withColumn("n_links", F.lit(0))
        )

    def _shingle_sets(self, packs: Packs) -> DataFrame:
        words = self.words
        threshold = self.threshold
        num_buckets = packs.buckets
        frequencies = packs.answer(
            packs.ask(lambda pack: _shingle_counts(pack, words, num_buckets)),
            _log_frequencies,
        )
        return stored(
            packs.revisit(
                frequencies,
                lambda *args: _build_shingle_sets(*args, words, threshold),
                SET_SCHEMA,
            )
        )

    def _neighbours(self, sets: DataFrame, num_tasks: int) -> DataFrame:
        """Return candidate (``family``, ``other``) pairs in both directions, plus each family paired with itself."""
        pairs = find_candidate_family_pairs(
            sets, self.threshold, num_tasks, self.list_entries
        )
        reversed_pair = F.struct(
            F.col("other").alias("family"), F.col("family").alias("other")
        )
        symmetric_pairs = pairs.select(
            F.inline(F.array(F.struct("family", "other"), reversed_pair))
        )
        return symmetric_pairs.union(
            sets.select("family", F.col("family").alias("other")).distinct()
        )

    def _all_links(self, sets: DataFrame, neighbours: DataFrame) -> DataFrame:
        tiles = build_tiles(sets, self.tile_sets)
        return self._compare(tiles, tiles, neighbours)

    def _spanning_links(self, sets: DataFrame, neighbours: DataFrame) -> DataFrame:
        """Return a subset of links sufficient to connect every component.

        First compare every tile with the first tile of each neighbouring family, which connects most of a large
        near-duplicate cluster. Then compare the sets in the remaining tiles with each other, skipping pairs that are
        already in the same dominant component (``bulk``).
        """
        tiles = build_tiles(sets, self.tile_sets)
        first_tiles = tiles.groupBy("family").agg(F.min("tile").alias("tile"))
        links = self._compare(tiles, first_tiles, neighbours)
        remaining = stored(
            tiles.join(first_tiles, "tile", "left_anti").select(
                "family", F.explode("sets.nodes").alias("node")
            )
        )
        if remaining.isEmpty():
            return links

        remaining = stored(_with_component_root(remaining, links))
        dominant_roots = latest_per_key(
            remaining.groupBy("family", "root").count(), ["family"], ["count", "root"]
        )
        with_dominant = salted_join(
            remaining,
            dominant_roots.select("family", F.col("root").alias("bulk")),
            ["family"],
        )
        dominant_root = F.when(F.col("root") == F.col("bulk"), F.col("bulk"))
        node_cohorts = stored(
            with_dominant.select(
                "node",
                "family",
                dominant_root.alias("bulk"),
                F.xxhash64("family", dominant_root).alias("cohort"),
            )
        )
        cohorts = node_cohorts.drop("node").distinct()
        unresolved_pairs = (
            neighbours.join(cohorts, "family")
            .join(cohorts.toDF("other", "other_bulk", "other_cohort"), "other")
            .where(F.coalesce(F.col("bulk") != F.col("other_bulk"), F.lit(True)))
            .select(
                F.col("cohort").alias("family"), F.col("other_cohort").alias("other")
            )
        )
        cohort_sets = sets.drop("family").join(
            node_cohorts.select("node", F.col("cohort").alias("family")), "node"
        )
        return links.union(self._all_links(cohort_sets, unresolved_pairs))

    def _compare(
        self, tiles: DataFrame, probes: DataFrame, neighbours: DataFrame
    ) -> DataFrame:
        """Find links between the tiles in ``probes`` and all tiles of their neighbouring families."""
        other_tiles = tiles.select(
            F.col("family").alias("other"), F.col("tile").alias("partner")
        )
        candidates = (
            probes.select("family", "tile")
            .join(neighbours, "family")
            .join(other_tiles, "other")
        )
        pairs = candidates.select(
            F.least("tile", "partner").alias("left"),
            F.greatest("tile", "partner").alias("right"),
        )
        return stored(compare_tiles(tiles, pairs.distinct(), self.threshold))


def _with_component_root(nodes: DataFrame, links: DataFrame) -> DataFrame:
    return nodes.join(connected_components(links), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _distinct_shingles(pack: Pack, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, row index) pairs, sorted by hash."""
    texts = pack.rows["text"]
    hashed_batches = [
        _hash_shingles(texts[batch], width)
        for batch in text_slices(texts, SHINGLE_BATCH_BYTES)
    ]
    hashes, counts = map(np.concatenate, zip(*hashed_batches))
    order = argsort_hashes(hashes)
    hashes = hashes[order]
    rows = range_ids(counts).astype(np.int32)[order]
    is_first = run_start_mask(hashes, rows)
    return hashes[is_first], rows[is_first]


def _hash_shingles(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    words, n_words = word_occurrences(texts, lower=True)
    padded_lengths = np.where(n_words > 0, np.maximum(n_words, width), 0)
    starts = range_offsets(padded_lengths)[:-1]
    counts = np.maximum(padded_lengths - width + 1, 0)
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[range_positions(starts, n_words)] = word_hashes(words)
    return mix64(rolling_hashes(padded, width)[range_positions(starts, counts)]), counts


def _shingle_counts(pack: Pack, width: int, num_buckets: int) -> pa.Table:
    """Count rows per shingle, keyed by a truncated hash. Overcounting only makes a prefix less selective."""
    hashes, _ = _distinct_shingles(pack, width)
    starts = np.flatnonzero(run_start_mask(hashes))
    distinct = hashes[starts]
    counts = np.diff(starts, append=len(hashes)).astype(np.uint32)
    return pa.table(
        {
            "bucket": hash_to_bucket(distinct, num_buckets),
            "shingle": distinct.astype(np.uint32),
            "rows": counts,
        }
    )


def _log_frequencies(questions: pa.Table) -> pa.Table:
    """Return floor(log2) of each shingle's document frequency; 0 means it occurs in a single row."""
    shingles = Groups(numbers(questions["shingle"]))
    totals = shingles.reduce(np.add, numbers(questions["rows"]).astype(np.int64))
    return pa.table({"frequency": np.log2(totals).astype(np.uint8)[shingles.ids]})


def _build_shingle_sets(
    pack: Pack, responses: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    """Build each row's shingle set.

    Candidate rows get a ``digest``. The pack's first row with each digest also gets a family, tokens and prefix.
    """
    hashes, rows = _distinct_shingles(pack, width)
    log_freq = read_response_columns(responses, "frequency")[0][
        np.cumsum(run_start_mask(hashes)) - 1
    ]
    row_ids = pack.row_ids()
    size = np.bincount(rows, minlength=len(pack.rows))
    n_shared = np.bincount(rows[log_freq > 0], minlength=len(size))
    min_overlap = -(-size * threshold.numerator // threshold.denominator)
    is_candidate = (size > 0) & (n_shared >= min_overlap)
    shared_indices = np.flatnonzero(is_candidate[rows] & (log_freq > 0))
    shared_indices = shared_indices[stable_argsort(rows[shared_indices])]
    tokens, rows, log_freq = (
        hashes[shared_indices].view(np.int64),
        rows[shared_indices],
        log_freq[shared_indices],
    )

    # A set containing a shingle found nowhere else has no exact duplicate, so its row id serves as the digest.
    digests = [None] * len(size)
    first_row_by_digest = {}
    offsets = range_offsets(n_shared * is_candidate)
    for row in np.flatnonzero(is_candidate).tolist():
        row_tokens = tokens[offsets[row] : offsets[row + 1]]
        digests[row] = (
            xxhash.xxh3_128_digest(row_tokens)
            if len(row_tokens) == size[row]
            else row_ids[row].tobytes()
        )
        first_row_by_digest.setdefault(digests[row], row)
    is_indexed = np.isin(np.arange(len(size)), list(first_row_by_digest.values()))
    tokens, rows, log_freq = (
        column[is_indexed[rows]] for column in (tokens, rows, log_freq)
    )

    lengths = n_shared * is_indexed
    prefix_lengths = (n_shared - min_overlap + 1) * is_indexed
    prefix = stable_argsort(rows, log_freq)[
        range_positions(range_offsets(lengths)[:-1], prefix_lengths)
    ]
    freq_group_starts = prefix[run_start_mask(rows[prefix], log_freq[prefix])][::-1]
    key_indices = freq_group_starts[run_start_mask(rows[freq_group_starts])]
    family = np.zeros(len(size), np.int64)
    family[rows[key_indices]] = tokens[key_indices] ^ np.log2(
        size[rows[key_indices]]
    ).astype(np.int64)
    return pa.table(
        {
            "row": row_ids,
            "doc_id": pack.rows["doc_id"],
            "size": size,
            "n_shared": n_shared,
            "digest": pa.array(digests, pa.binary()),
            "family": pa.array(family, mask=~is_indexed),
            "tokens": as_lists(tokens, lengths),
            "prefix": as_lists(tokens[prefix], prefix_lengths),
        }
    )
