"""Persisted search indexes and the jobs that keep them in sync with silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawmill.jobs.catalog import CatalogTables, sync_silver
from flawmill.models.encoder import TextEncoder
from flawmill.models.weights import MAX_BROADCAST_ELEMENTS
from flawmill.operators.catalog.silver import (
    RETIRED_COLUMNS,
    WEAKNESS_KEY,
    audit_silver,
)
from flawmill.operators.merge import COMMIT_VERSION
from flawmill.operators.relational import LookupTable
from flawmill.operators.search.approximate import approximate_search
from flawmill.operators.search.cells import Centroids, fit_cells
from flawmill.operators.search.entries import (
    ENTRY_SCHEMA,
    build_entry_upserts,
    build_index_entries,
)
from flawmill.sources.scratch import checkpoint, materialize, short_lived_scratch
from flawmill.sources.store import StoredTable, count_matching_columns


class SearchIndex:
    """A search index stored at ``path``. Each update is a single write, so a failure leaves the old index usable."""

    def __init__(self, spark: SparkSession, path: str, encoder: TextEncoder) -> None:
        self.table = StoredTable(spark, path, ENTRY_SCHEMA, WEAKNESS_KEY)
        self.encoder = encoder

    def entries(self) -> DataFrame:
        return self.table.read().where(~F.col("removed")).drop("removed")

    def rebuild(self, silver: DataFrame, silver_version: int = 0) -> None:
        """Rebuild the index from ``silver``, a snapshot of the silver table at ``silver_version`` or later."""
        entries = build_index_entries(silver, self.encoder, silver_version)
        self.table.replace(
            entries, versions=self._version_table(silver_version, silver_version)
        )

    def apply(self, changes: DataFrame) -> None:
        """Apply silver change feed rows idempotently and in any order. Only the affected entries are joined."""
        base_version, seen_version = self._versions()
        changes = changes.where(F.col(COMMIT_VERSION) > base_version)
        if latest_version := changes.agg(F.max(COMMIT_VERSION)).first()[0]:
            existing = LookupTable(changes.select(*WEAKNESS_KEY), WEAKNESS_KEY).keep(
                self.table.read(around=changes)
            )
            versions = self._version_table(
                base_version, max(seen_version, latest_version)
            )
            self.table.upsert(
                build_entry_upserts(existing, changes, self.encoder), versions=versions
            )

    def sync(self, silver: StoredTable) -> None:
        """Sync incrementally from silver's change feed, or rebuild if the index is missing or the feed has a gap."""
        if not self.rebuild_after_break(silver):
            # Replay the last seen version, since a stream may have applied only part of it.
            self.apply(silver.changes(since=self._versions()[1]))

    def rebuild_after_break(self, silver: StoredTable) -> bool:
        """Rebuild the index if it is missing or cannot resume from silver's change feed. Return True if rebuilt."""
        version = silver.require().version()
        if self.table.version() and silver.changes_lead_on_from(self._versions()[1]):
            return False
        self.rebuild(silver.read(), version)
        return True

    def _versions(self) -> tuple[int, int]:
        """Return the silver version the index was built from and the latest version it has seen."""
        return (
            tuple(self.table.beside("versions").first())
            if self.table.version()
            else (0, 0)
        )

    def _version_table(self, base_version: int, seen_version: int) -> DataFrame:
        return self.table.spark.sql(
            "SELECT :built AS built, :seen AS seen",
            {"built": base_version, "seen": seen_version},
        )


class IvfIndex:
    """An inverted file (IVF) index for approximate search. Cell ``members`` and centroids are committed together."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        broadcast_numbers: int = MAX_BROADCAST_ELEMENTS,
    ) -> None:
        self.members = StoredTable(spark, location)
        self.broadcast_numbers = broadcast_numbers

    def rebuild(self, index: DataFrame) -> None:
        with short_lived_scratch(index.sparkSession):
            members, centroids = fit_cells(
                _filter_embedded(index.select(*WEAKNESS_KEY, "embedding")),
                self.broadcast_numbers,
            )
            self.members.replace(members, centres=centroids)

    def search(
        self,
        queries: DataFrame,
        encoder: TextEncoder,
        k: int = 10,
        probes: int | None = None,
    ) -> DataFrame:
        centroids = Centroids(self.members.beside("centres"), self.broadcast_numbers)
        embeddings = _filter_embedded(
            encoder(queries, "query_text", ["request_id"]).select(
                "request_id", "embedding"
            )
        )
        return approximate_search(
            embeddings, self.members.read(), centroids, k, probes=probes
        )


def migrate_silver(tables: CatalogTables, index: SearchIndex) -> DataFrame:
    """Migrate silver from the legacy schema and rebuild the index from the new table.

    Returns each catalog's audit ``before`` and ``after`` the migration. If the new table fails its audit, raises
    ``ValueError`` and leaves the existing index in place.
    """
    before = _audit_silver(tables, "before")
    sync_silver(tables)
    after = checkpoint(_audit_silver(tables, "after"))
    if not after.where(
        F.col("deprecated_rows") + F.col("empty_search_text") + F.col("retired_columns")
        > 0
    ).isEmpty():
        raise ValueError(f"{tables.silver.path} failed its audit")
    index.rebuild(tables.silver.read(), tables.silver.version())
    return before.unionByName(after)


def _audit_silver(tables: CatalogTables, stage: str) -> DataFrame:
    """Audit silver using its on-disk schema."""
    silver = tables.silver
    if silver.version():
        silver = StoredTable(
            silver.spark, silver.path, silver.stored_schema(), silver.key
        )
    counts = audit_silver(tables.bronze.read(), silver.read(), by=["catalog_id"])
    return counts.select(
        "catalog_id",
        F.lit(stage).alias("stage"),
        *counts.drop("catalog_id").columns,
        F.lit(count_matching_columns(silver.schema.names, RETIRED_COLUMNS)).alias(
            "retired_columns"
        ),
    )


def _filter_embedded(df: DataFrame) -> DataFrame:
    return materialize(df).where(F.col("embedding").isNotNull())
