"""Streaming queries that keep the catalog tables and the search index up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flawmill.jobs.catalog import CatalogTables, apply_fetches
from flawmill.jobs.search import SearchIndex
from flawmill.sources.store import StoredTable
from flawmill.sources.tables import stream_files
from flawmill.streaming.runner import StreamOptions, for_each_batch


def start_catalog_refresh_stream(
    spark: SparkSession, source: str, tables: CatalogTables, options: StreamOptions
) -> StreamingQuery:
    """Run the end-to-end catalog refresh on each micro-batch of fetches from ``source``.

    The ledger table persists sync state across batches and records rejected snapshots. The first batch reconciles
    the entire silver table with bronze; later batches reconcile only the affected catalogs.
    """

    def refresh_catalogs(fetches: DataFrame) -> None:
        apply_fetches(fetches, tables, whole_silver=not tables.ledger.version())

    return for_each_batch(
        stream_files(spark, source, "catalog_fetches", options.files_per_batch),
        refresh_catalogs,
        options,
    )


def start_index_sync_stream(
    silver: StoredTable, index: SearchIndex, options: StreamOptions
) -> StreamingQuery:
    """Stream the silver change feed into the index, embedding only the search texts that changed.

    Table resets do not appear in the feed, so check for one at startup and in every batch, and rebuild if needed.
    """

    def sync_index(changes: DataFrame) -> None:
        if not index.rebuild_after_break(silver):
            index.apply(changes)

    index.rebuild_after_break(silver)
    return for_each_batch(
        silver.stream_changes(options.files_per_batch), sync_index, options
    )
