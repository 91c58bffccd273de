"""Build and incrementally update the search index entry for each active weakness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawmill.functions.arrays import run_lengths
from flawmill.functions.text import words
from flawmill.models.encoder import TextEncoder
from flawmill.operators.catalog.silver import WEAKNESS_KEY
from flawmill.operators.merge import COMMIT_VERSION, is_upsert, compact_changes

# An entry stores raw term counts rather than weights, so it stays valid when the rest of its catalog changes.
# The version columns record the silver versions at which the entry and its embedding were last written.
ENTRY_SCHEMA = """
    catalog_id bigint, weakness_id string, title string, description string, extended_description string,
    word_count bigint, distinct_words bigint, terms array<string>, term_counts array<int>,
    embedding array<double>, text_sha256 string, removed boolean,
    silver_version bigint, embedded_version bigint"""


def with_term_counts(silver: DataFrame) -> DataFrame:
    """Add the search text's distinct ``terms``, their ``term_counts``, and its total and distinct word counts."""
    return (
        silver.withColumn("words", F.sort_array(words("search_text")))
        .withColumns(
            {
                "terms": F.array_distinct("words"),
                "term_counts": run_lengths(F.col("words")),
            }
        )
        .withColumns(
            {
                "word_count": F.size("words").cast("bigint"),
                "distinct_words": F.size("terms").cast("bigint"),
            }
        )
        .drop("words")
    )


def build_index_entries(
    silver: DataFrame, encoder: TextEncoder, silver_version: int = 0
) -> DataFrame:
    """Build an index entry for every silver row."""
    version = F.lit(silver_version).cast("bigint")
    return with_term_counts(encoder(silver, "search_text", WEAKNESS_KEY)).withColumns(
        {
            "text_sha256": F.sha2("search_text", 256),
            "silver_version": version,
            "embedded_version": version,
            "removed": F.lit(False),
        }
    )


def build_entry_upserts(
    existing_entries: DataFrame, changes: DataFrame, encoder: TextEncoder
) -> DataFrame:
    """Build index upserts from silver changes, embedding only new or changed search text.

    A change applies only if it is newer than the existing entry, and a delete leaves a tombstone marked
    ``removed``. This makes out-of-order and duplicate changes safe.
    """
    before = F.struct(
        "text_sha256", "embedding", "silver_version", "embedded_version"
    ).alias("before")
    version = F.col(COMMIT_VERSION)
    needs_embedding = is_upsert() & ~F.col("text_sha256").eqNullSafe(
        F.col("before.text_sha256")
    )
    pending_changes = (
        compact_changes(changes, WEAKNESS_KEY)
        .join(existing_entries.select(*WEAKNESS_KEY, before), WEAKNESS_KEY, "left")
        .where(F.col("before").isNull() | (version > F.col("before.silver_version")))
        .withColumn("text_sha256", F.when(is_upsert(), F.sha2("search_text", 256)))
        .withColumn("new_text", F.when(needs_embedding, F.col("search_text")))
    )
    reuse_embedding = is_upsert() & F.col("new_text").isNull()
    return with_term_counts(
        encoder(pending_changes, "new_text", WEAKNESS_KEY)
    ).withColumns(
        {
            "embedding": F.when(reuse_embedding, F.col("before.embedding")).otherwise(
                F.col("embedding")
            ),
            "embedded_version": F.when(
                reuse_embedding, F.col("before.embedded_version")
            ).otherwise(version),
            "silver_version": version,
            "removed": ~is_upsert(),
        }
    )
