"""Format search hits as Markdown context for a prompt."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flawmill.functions.text import is_blank
from flawmill.models.encoder import TextEncoder
from flawmill.operators.relational import LookupTable
from flawmill.operators.search.ranking import (
    find_nearest_entries,
    compute_per_distinct_query,
    with_columns,
)
from flawmill.sources.scratch import materialize

CONTEXT_HEADING = "### Related CWE Information\n\n"

# Target queries per block within a catalog. A block shares one copy of its hits' text; a task holds one at a time.
BLOCK_QUESTIONS = 1_024

_HIT_DETAILS_SCHEMA = (
    "shown array<struct<rank: bigint, weakness_id: string, lines: string>>"
)


def format_markdown_list(columns: Sequence[str]) -> Column:
    """Format each non-blank column as a Markdown list item."""
    lines = [
        F.when(
            ~is_blank(name),
            F.concat(F.lit(f"- {name.replace('_', ' ').title()}: "), name, F.lit("\n")),
        )
        for name in columns
    ]
    return F.concat_ws("", *lines)


def with_context(
    questions: DataFrame,
    index: DataFrame,
    silver: DataFrame,
    encoder: TextEncoder,
    k: int = 10,
) -> DataFrame:
    """Add the ``weakness_ids`` of each query's ``k`` nearest entries and their Markdown ``context``.

    Each hit is rendered from all of its silver columns except ``catalog_id`` and ``search_text``. Queries are
    deduplicated before searching, and context strings are assembled after the last shuffle.
    """
    details = silver.withColumn(
        "lines", format_markdown_list(silver.drop("catalog_id", "search_text").columns)
    )
    ranked_ids = F.sort_array(F.collect_list(F.struct("rank", "weakness_id")))[
        "weakness_id"
    ].alias("hits")

    def retrieve_hit_ids(queries: DataFrame) -> DataFrame:
        return (
            find_nearest_entries(queries, questions, index, encoder, k)
            .groupBy("request_id")
            .agg(ranked_ids)
        )

    def format_section(hit: Column) -> Column:
        section = F.concat(
            F.lit("**Document "),
            hit["rank"].cast("string"),
            F.lit(":**\n"),
            hit["lines"],
            F.lit("\n"),
        )
        return F.struct(
            hit["rank"].alias("rank"),
            hit["weakness_id"].alias("weakness_id"),
            section.alias("section"),
        )

    requests = questions.select(
        "catalog_id", "query_text", F.struct("*").alias("question")
    )
    enriched = _join_hit_details(
        materialize(compute_per_distinct_query(requests, retrieve_hit_ids, "left")),
        details,
    )
    return enriched.withColumn(
        "ranked", F.sort_array(F.transform("shown", format_section))
    ).select(
        "question.*",
        F.coalesce("ranked.weakness_id", F.array()).alias("weakness_ids"),
        F.concat_ws("", F.lit(CONTEXT_HEADING), "ranked.section").alias("context"),
    )


def _join_hit_details(results: DataFrame, details: DataFrame) -> DataFrame:
    """Replace each ``question``'s ``hits`` (IDs in rank order) with ``shown``, an array of rank, ID and lines.

    Queries in the same catalog share many hits, so they are cogrouped in blocks. A weakness's text is then
    shuffled once per block that references it instead of once per hit.
    """
    # Key on the hash so that queries with a null catalog are also split; a join on the ID would miss them.
    keyed = results.withColumn("catalog_hash", F.xxhash64("question.catalog_id"))
    block_counts = keyed.groupBy("catalog_hash").agg(
        F.ceil(F.count("*") / BLOCK_QUESTIONS).alias("blocks")
    )
    with_counts = LookupTable(
        block_counts.where(F.col("blocks") > 1), ["catalog_hash"]
    ).attach(keyed)
    block = F.pmod(F.xxhash64("question.request_id"), F.coalesce("blocks", F.lit(1)))

    query_blocks = with_counts.select(
        "question.catalog_id", block.alias("block"), "question", "hits"
    )
    hit_keys = with_counts.select(
        "question.catalog_id",
        block.alias("block"),
        F.explode("hits").alias("weakness_id"),
    )
    return (
        query_blocks.groupBy("catalog_id", "block")
        .cogroup(
            with_columns(hit_keys.distinct(), details, ["lines"]).groupBy(
                "catalog_id", "block"
            )
        )
        .applyInArrow(
            _join_block,
            StructType(
                [results.schema["question"], *StructType.fromDDL(_HIT_DETAILS_SCHEMA)]
            ),
        )
    )


def _join_block(questions: pa.Table, weaknesses: pa.Table) -> pa.Table:
    """Inner join a block's hits with its weaknesses and return one row per query."""
    query_idx = pc.list_parent_indices(questions["hits"]).to_numpy()
    rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) + 1
    hits = pa.table(
        {
            "asker": query_idx,
            "rank": rank,
            "weakness_id": pc.list_flatten(questions["hits"]),
        }
    )
    # Carry row indices through the join and fetch the text last, so that it is copied only once.
    row_lookup = pa.table(
        {"weakness_id": weaknesses["weakness_id"], "row": np.arange(len(weaknesses))}
    )
    joined = hits.join(
        row_lookup, "weakness_id", join_type="inner", use_threads=False
    ).sort_by("asker")
    query_idx, rank, ids, row_idx = (
        joined[name].combine_chunks()
        for name in ("asker", "rank", "weakness_id", "row")
    )
    lines = weaknesses["lines"].combine_chunks().take(row_idx)
    details = pa.StructArray.from_arrays(
        [rank, ids, lines], ["rank", "weakness_id", "lines"]
    )
    offsets = np.searchsorted(query_idx, np.arange(len(questions) + 1)).astype(np.int32)
    return pa.table(
        {
            "question": questions["question"],
            "shown": pa.ListArray.from_arrays(offsets, details),
        }
    )
