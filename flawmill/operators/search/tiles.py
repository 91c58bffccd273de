"""An exact top-k join between queries (``questions``) and entries that never materializes their cross join.

Queries are scored only against entries in the same group, such as a catalog. A large group is split into tiles,
each pairing a block of queries with a shard of entries, so no task holds more than one tile regardless of skew.
A task scores its tile as a matrix, one batch of queries at a time, and keeps the top ``k`` entries per query.
When a query spans several tiles, Spark merges the per-tile results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flawmill.operators.catalog.silver import WEAKNESS_KEY
from flawmill.operators.relational import LookupTable, union_by_name, top_per_key
from flawmill.sources.scratch import materialize

# Compare scores at this many decimal places, so that floating-point error cannot reorder tied entries.
SCORE_PLACES = 9

# Number of queries scored against a tile's entries at once.
_QUERY_BATCH_SIZE = 64

# Maximum factor by which a query block may shrink or grow from its configured size.
_BLOCK_RANGE = 16.0

_SCORE_SCHEMA = "score double, rounded double, rank int, scorer byte"

# Filters a tile's final rankings down to the rows that the caller needs.
Shortlist = Callable[[pa.Table], pa.Table]


class Scorer(Protocol):
    """Scores queries against a tile's entries. An entry is a hit only if it scores above ``floor``."""

    floor: float
    question_columns: Sequence[str]
    entry_columns: Sequence[str]

    def __init__(self, entries: pa.Table) -> None: ...

    @staticmethod
    def prepare(questions: pa.Table, entries: pa.Table) -> pa.Table:
        """Fill in query columns derived from all of the tile's entries, including those that cannot be hits."""

    def __call__(self, questions: pa.Table, scores: np.ndarray) -> None:
        """Fill ``scores`` in place, with one row per query and one column per entry."""


class TileSize(NamedTuple):
    questions: int
    entries: int


TILE_SIZE = TileSize(questions=4_096, entries=32_768)


class Tiling:
    """A plan for splitting groups into tiles, based on the query and entry counts per value of the ``group`` column.

    Entries are identified by ``key``, and ties are broken by ascending key.
    """

    def __init__(
        self,
        questions: DataFrame,
        entries: DataFrame,
        group: str,
        size: TileSize = TILE_SIZE,
        key: Sequence[str] = WEAKNESS_KEY,
    ) -> None:
        tagged = union_by_name(
            questions.select(group, F.lit(1).alias("q")),
            entries.select(group, F.lit(1).alias("e")),
        )
        # Entries are replicated to every block, so scale the block size with the group's entry count.
        fill_ratio = F.count("e") / size.entries
        block_size = size.questions * F.least(
            F.greatest(fill_ratio, F.lit(1 / _BLOCK_RANGE)), F.lit(_BLOCK_RANGE)
        )
        tile_counts = tagged.groupBy(group).agg(
            F.greatest(F.ceil(F.count("q") / block_size), F.lit(1)).alias("blocks"),
            F.greatest(F.ceil(fill_ratio), F.lit(1)).alias("shards"),
        )
        large_groups = materialize(
            tile_counts.where(F.col("blocks") * F.col("shards") > 1)
        )
        self.group, self.key = group, list(key)
        self.large_groups = LookupTable(large_groups, [group])
        self.is_sharded = not (
            self.large_groups.is_empty
            or large_groups.where(F.col("shards") > 1).isEmpty()
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows of single-shard groups and the rows of multi-shard groups."""
        if not self.is_sharded:
            return df, df.limit(0)
        with_counts = self.large_groups.attach(df)
        is_unsharded = F.coalesce("shards", F.lit(1)) == 1
        return with_counts.where(is_unsharded).select(df.columns), with_counts.where(
            ~is_unsharded
        ).select(df.columns)

    def winners(
        self,
        questions: DataFrame,
        entries: DataFrame,
        scorers: Sequence[type[Scorer]],
        k: int,
        shortlist: Shortlist | None = None,
    ) -> DataFrame:
        """Return the top ``k`` entries per query, shard and scorer. The ``scorer`` column indexes into ``scorers``.

        ``rank`` is local to the shard. All scorers share one shuffle, pruned to the columns that they read.
        Results for single-shard groups are also filtered by ``shortlist``, if given.
        """
        group, key = self.group, self.key
        query_columns = dict.fromkeys(
            [
                "request_id",
                group,
                *(name for scorer in scorers for name in scorer.question_columns),
            ]
        )
        entry_columns = dict.fromkeys(
            [
                *key,
                group,
                *(name for scorer in scorers for name in scorer.entry_columns),
            ]
        )
        blocks = F.coalesce("blocks", F.lit(1))
        shards = F.coalesce("shards", F.lit(1))
        query_tiles = self.large_groups.attach(
            questions.where(F.col(group).isNotNull())
        ).select(
            *query_columns,
            *([(shards == 1).alias("is_final")] if shortlist else []),
            F.pmod(F.xxhash64("request_id"), blocks).alias("block"),
            F.explode(F.sequence(F.lit(0), shards - 1)).alias("shard"),
        )
        entry_tiles = self.large_groups.attach(entries).select(
            *entry_columns,
            F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"),
            F.pmod(F.xxhash64(*key), shards).alias("shard"),
        )

        def search(query_block: pa.Table, entry_shard: pa.Table) -> pa.Table:
            results = [
                search_tile(query_block, entry_shard, scorer, k, key)
                for scorer in scorers
            ]
            scorer_idx = np.repeat(
                np.arange(len(results), dtype=np.int8), [len(hits) for hits in results]
            )
            ranked = pa.concat_tables(results).append_column(
                "scorer", pa.array(scorer_idx)
            )
            return (
                shortlist(ranked)
                if shortlist and ranked.num_rows and query_block["is_final"][0].as_py()
                else ranked
            )

        key_schema = StructType(
            [questions.schema["request_id"], *[entries.schema[name] for name in key]]
        )
        return (
            query_tiles.groupBy(group, "block", "shard")
            .cogroup(entry_tiles.groupBy(group, "block", "shard"))
            .applyInArrow(
                search,
                StructType(
                    [*key_schema.toNullable(), *StructType.fromDDL(_SCORE_SCHEMA)]
                ),
            )
        )

    def rankings(
        self,
        questions: DataFrame,
        entries: DataFrame,
        scorers: Sequence[type[Scorer]],
        k: int,
        shortlist: Shortlist | None = None,
    ) -> DataFrame:
        """Return :meth:`best_matches` for each ``scorer``. Each query must belong to a single group.

        If no group has multiple shards, per-tile ranks are final and the merge shuffle is skipped.
        """
        ranked = self.winners(questions, entries, scorers, k, shortlist)
        if self.is_sharded and shortlist:
            # A shortlist leaves gaps in the ranks of single-shard groups, which the merge must preserve.
            final_rank = F.when(F.coalesce("shards", F.lit(1)) == 1, F.col("rank"))
            with_final_rank = self.large_groups.attach(ranked).withColumn(
                "final_rank", final_rank
            )
            merged = top_per_key(
                with_final_rank, ["request_id", "scorer"], ranking_order(self.key), k
            )
            ranked = merged.withColumn("rank", F.coalesce("final_rank", "rank"))
        elif self.is_sharded:
            ranked = top_per_key(
                ranked, ["request_id", "scorer"], ranking_order(self.key), k
            )
        return ranked.select("request_id", "rank", *self.key, "score", "scorer")

    def best_matches(
        self, questions: DataFrame, entries: DataFrame, scorer: type[Scorer], k: int
    ) -> DataFrame:
        """Return each query's top ``k`` entries across all its groups: ``request_id``, ``rank``, key and ``score``."""
        ranked = top_per_key(
            self.winners(questions, entries, [scorer], k),
            ["request_id"],
            ranking_order(self.key),
            k,
        )
        return ranked.select("request_id", "rank", *self.key, "score")


def ranking_order(key: Sequence[str] = WEAKNESS_KEY) -> list[Column | str]:
    """Return the sort order for hits: descending rounded score, with ties broken by ascending key."""
    return [F.desc("rounded"), *key]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length, non-null Arrow lists to a NumPy matrix with one row per list."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def top_k_indices(
    scores: np.ndarray, k: int, floor: float = -np.inf
) -> tuple[np.ndarray, np.ndarray]:
    """Return (rows, columns) of each row's top ``k`` rounded scores above ``floor``; ties go to the lower column."""
    num_rows, num_columns = scores.shape
    # The k-th largest of the column group maxima is a lower bound on the k-th largest score. It takes one
    # cheap pass to compute and prunes most candidates.
    num_groups = min(num_columns, max(16 * k, 512))
    maxima = (
        scores[:, : num_columns - num_columns % num_groups]
        .reshape(num_rows, -1, num_groups)
        .max(axis=1)
    )
    lower_bound = np.partition(maxima, -min(k, num_groups), axis=1)[
        :, -min(k, num_groups)
    ].round(SCORE_PLACES)
    flat_idx = np.flatnonzero(
        scores > np.maximum(lower_bound - 10.0**-SCORE_PLACES, floor)[:, None]
    )
    rows = flat_idx // num_columns
    rounded = scores.take(flat_idx).round(SCORE_PLACES)
    # Thousands of duplicate entries can tie at the bound. Only the first k per row need sorting.
    tied = np.flatnonzero(rounded == lower_bound[rows])
    candidates = np.concatenate(
        [
            np.flatnonzero(rounded > lower_bound[rows]),
            tied[_first_k_mask(rows[tied], k)],
        ]
    )
    ranked = candidates[np.lexsort((-rounded[candidates], rows[candidates]))]
    return np.divmod(flat_idx[ranked[_first_k_mask(rows[ranked], k)]], num_columns)


def _first_k_mask(rows: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the first ``k`` occurrences of each row index. ``rows`` must be sorted."""
    return rows != np.concatenate([np.full(k, -1), rows])[: len(rows)]


def search_tile(
    questions: pa.Table,
    entries: pa.Table,
    scorer_cls: type[Scorer],
    k: int,
    key: Sequence[str],
) -> pa.Table:
    """Return the top ``k`` entries per query, in query input order and then by rank."""
    questions = scorer_cls.prepare(questions, entries)
    # Drop rows with a null embedding here, because a Spark filter on that column would recompute it.
    questions = (
        questions.select(["request_id", *scorer_cls.question_columns])
        .drop_null()
        .combine_chunks()
    )
    entries = (
        entries.select([*key, *scorer_cls.entry_columns])
        .drop_null()
        .sort_by([(name, "ascending") for name in key])
    )
    batch_results = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    if questions.num_rows and entries.num_rows:
        scorer = scorer_cls(entries)
        score_buffer = np.empty((_QUERY_BATCH_SIZE, entries.num_rows))
        for start in range(0, questions.num_rows, _QUERY_BATCH_SIZE):
            scores = score_buffer[: questions.num_rows - start]
            scorer(questions.slice(start, _QUERY_BATCH_SIZE), scores)
            rows, columns = top_k_indices(scores, k, scorer.floor)
            batch_results.append((rows + start, columns, scores[rows, columns]))
    rows, columns, scores = map(np.concatenate, zip(*batch_results))
    return pa.table(
        {
            "request_id": questions["request_id"].take(rows),
            **{name: entries[name].take(columns) for name in key},
            "score": scores,
            "rounded": scores.round(SCORE_PLACES),
            "rank": (np.arange(len(rows)) - np.searchsorted(rows, rows) + 1).astype(
                np.int32
            ),
        }
    )
