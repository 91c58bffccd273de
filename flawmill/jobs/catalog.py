"""Catalog jobs that load publisher fetches into the bronze and silver tables."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawmill.functions.time import ReportWindow
from flawmill.jobs.together import run_concurrently
from flawmill.operators.catalog.alerts import build_sync_alerts
from flawmill.operators.catalog.silver import (
    RETIRED_COLUMNS,
    SILVER_SCHEMA,
    WEAKNESS_KEY,
    audit_silver,
    to_silver,
)
from flawmill.operators.catalog.snapshots import (
    filter_valid_records,
    compute_bronze_changes,
    compute_net_bronze_changes,
    get_catalog_ids,
    get_latest_snapshot_records,
    filter_by_catalogs,
)
from flawmill.operators.catalog.sync import FetchEvaluation, evaluate_fetches
from flawmill.operators.merge import diff_by_content
from flawmill.operators.relational import full_outer_join_all, repartition_small_scan
from flawmill.operators.reports.catalog import build_dashboard
from flawmill.sources.archives import extract_zip_xml, inspect_zips
from flawmill.sources.catalog_xml import shred_documents
from flawmill.sources.files import clean_path, scan_payloads
from flawmill.sources.landing import VERSION_KEY, write_snapshots, read_snapshots
from flawmill.sources.scratch import materialize, short_lived_scratch
from flawmill.sources.store import StoredTable, save_table, table_folder
from flawmill.sources.tables import SCHEMAS, read_files, scan_table
from flawmill.sources.xml_pieces import split_documents

log = logging.getLogger(__name__)

LEDGER_SCHEMA = """
    fetch_id bigint, catalog_id bigint, fetched_at timestamp, trigger_type string, last_modified string,
    version_id string, forced boolean, status string, reason string, masked_url string, reject_reason string,
    run_id string"""


def silver_location(bronze: str, silver: str = "") -> str:
    """Return ``silver`` if provided, otherwise the bronze location with a ``_silver`` suffix."""
    if silver and silver.strip():
        return clean_path(silver)
    return _sibling_location(bronze, "silver")


def silver_table(spark: SparkSession, location: str) -> StoredTable:
    return StoredTable(spark, location, SILVER_SCHEMA, WEAKNESS_KEY)


class CatalogTables:
    """The tables and landing store used by the catalog jobs. Locations default to siblings of bronze.

    The ledger has one row per evaluated fetch, including the reason if its snapshot was rejected. The latest
    completed row for each catalog is the sync state.
    """

    def __init__(self, spark: SparkSession, bronze: str, silver: str = "") -> None:
        self.bronze = StoredTable(
            spark, bronze, SCHEMAS["weakness_bronze"], WEAKNESS_KEY
        )
        self.silver = silver_table(spark, silver_location(bronze, silver))
        self.ledger = StoredTable(
            spark,
            _sibling_location(bronze, "ledger"),
            LEDGER_SCHEMA,
            ["fetch_id"],
            ["catalog_id"],
        )
        self.alerts = StoredTable(
            spark,
            _sibling_location(bronze, "alerts"),
            None,
            ["fetch_id"],
            ["catalog_id"],
        )
        self.landing = table_folder(spark, _sibling_location(bronze, "landing"))

    def overview(self) -> DataFrame:
        """Return each bronze row's title, description and lineage, left-joined to its silver search text."""
        lineage_cols = [
            "content_history_last_modified",
            "source_version_id",
            "ingested_at_utc",
        ]
        return (
            self.bronze.read()
            .select(*WEAKNESS_KEY, "title", "description", *lineage_cols)
            .join(
                self.silver.read().select(*WEAKNESS_KEY, "search_text"),
                WEAKNESS_KEY,
                "left",
            )
        )


def refresh_catalog(
    spark: SparkSession, source: str, bronze: str, silver: str = ""
) -> dict[str, int]:
    """Apply the new fetches at ``source`` to bronze and silver, and return the table counts.

    Missing tables are created.
    """
    tables = CatalogTables(spark, bronze, silver)
    apply_fetches(read_files(spark, source, "catalog_fetches"), tables)
    return report_counts(tables)


def apply_fetches(
    fetches: DataFrame, tables: CatalogTables, whole_silver: bool = True
) -> bool:
    """Validate, land, parse and merge fetches that are not in the ledger. Return False if there are none.

    The ledger is written last and all earlier steps are idempotent, so the next run completes an interrupted
    one. If ``whole_silver`` is False, only the fetched catalogs are compared with silver.
    """
    spark = fetches.sparkSession
    with short_lived_scratch(spark):
        evaluation = validate_new_fetches(fetches, tables, extract_zip_xml)
        if evaluation.fetches.isEmpty():
            if whole_silver and tables.bronze.version():
                sync_silver(tables)
            return False

        def merge_snapshots() -> DataFrame:
            parsed = materialize(shred_documents(evaluation.documents()))
            records = filter_valid_records(parsed)
            tables.bronze.apply(
                compute_net_bronze_changes(tables.bronze.read(around=records), records)
            )
            sync_silver(
                tables, None if whole_silver else get_catalog_ids(evaluation.fetches)
            )
            return parsed.select(
                "fetch_id", F.col("xml_error").alias("reject_reason")
            ).dropna()

        rejected, _, _ = run_concurrently(
            spark,
            merge_snapshots,
            lambda: write_snapshots(evaluation.documents(), tables.landing),
            lambda: tables.alerts.insert_new(build_sync_alerts(evaluation.fetches)),
        )
        record_fetches(evaluation.fetches.join(rejected, "fetch_id", "left"), tables)
    return True


def validate_new_fetches(
    fetches: DataFrame,
    tables: CatalogTables,
    unzip: Callable[[DataFrame], DataFrame] = inspect_zips,
) -> FetchEvaluation:
    """Validate the fetches that are not in the ledger yet, starting from the saved sync state."""
    return evaluate_fetches(
        fetches,
        tables.ledger.read(around=fetches) if tables.ledger.version() else None,
        unzip,
    )


def rebuild_catalog(
    spark: SparkSession, landing: str, bronze: str, silver: str = ""
) -> dict[str, int]:
    """Rebuild bronze entirely from the landing store, sync silver, and return the counts.

    Each landed version is merged once, in fetch order. Rejected files and their reasons are recorded in a
    sibling table of bronze with the ``_refused`` suffix.
    """
    tables = CatalogTables(spark, bronze, silver)
    with short_lived_scratch(spark):
        parsed = materialize(
            shred_documents(repartition_small_scan(read_snapshots(spark, landing)))
        )
        rejected = parsed.select(
            *VERSION_KEY, "fetch_id", F.col("xml_error").alias("reject_reason")
        ).dropna()
        rejected = save_table(rejected, _sibling_location(bronze, "refused"))
        records = filter_valid_records(parsed)
        tables.bronze.replace(
            compute_net_bronze_changes(tables.bronze.read().limit(0), records)
        )
        sync_silver(tables)
        return {
            "parsed_records": records.count(),
            "refused_files": rejected.count(),
            **report_counts(tables),
        }


def catalog_dashboard(
    spark: SparkSession, bronze: str, silver: str, window: ReportWindow
) -> DataFrame:
    """Return daily metrics for the current bronze and silver tables."""
    return build_dashboard(
        open_table(spark, bronze),
        open_table(spark, silver_location(bronze, silver)),
        window,
    )


def audit_catalogs(spark: SparkSession, bronze: str, silver: str = "") -> DataFrame:
    """Count each catalog's bronze rows, silver rows, and silver rows that must not be indexed."""
    return audit_silver(
        open_table(spark, bronze),
        open_table(spark, silver_location(bronze, silver)),
        ["catalog_id"],
    )


def open_table(
    spark: SparkSession, location: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Read a stored table by path, or any session catalog table by name, dropping the ``exclude`` columns."""
    table = StoredTable(spark, location)
    if not table.name:
        return table.read().drop(*exclude)
    if not spark.catalog.tableExists(table.name):
        table.require().register()
    return scan_table(spark, table.name, exclude)


def record_fetches(fetches: DataFrame, tables: CatalogTables) -> None:
    """Insert evaluated fetches into the ledger under a new run ID, advancing the sync state."""
    if "reject_reason" not in fetches.columns:
        fetches = fetches.withColumn("reject_reason", F.lit(None).cast("string"))
    tables.ledger.insert_new(fetches.withColumn("run_id", F.lit(uuid.uuid4().hex)))


def merge_xml(
    spark: SparkSession,
    xml_path: str,
    version_id: str,
    bronze: str,
    catalog_id: int = 1,
) -> dict[str, int]:
    """Merge XML snapshots into bronze, treating each catalog's files at ``xml_path`` as one full snapshot.

    Files in a partition directory such as ``catalog_id=7`` belong to that catalog; the rest default to ``catalog_id``.
    """
    if not (version_id or "").strip():
        raise ValueError("version_id must not be blank")
    path_catalog_id = F.regexp_extract("path", r"/catalog_id=(-?\d+)/", 1).try_cast(
        "bigint"
    )
    documents = scan_payloads(spark, xml_path).select(
        F.coalesce(path_catalog_id, F.lit(catalog_id)).alias("catalog_id"),
        F.lit(version_id).alias("version_id"),
        F.lit(datetime.now(timezone.utc)).alias("fetched_at"),
        F.col("content").alias("xml"),
    )
    return merge_documents(
        split_documents(documents).hint("rebalance"), CatalogTables(spark, bronze)
    )


def merge_landed(
    spark: SparkSession, version_id: str, bronze: str, catalog_id: int = 1
) -> dict[str, int]:
    """Replay a version from the landing store into bronze, for example to roll back to it."""
    tables = CatalogTables(spark, bronze)
    snapshots = read_snapshots(
        spark, tables.landing, catalog_id, clean_path(version_id, "version_id")
    )
    return merge_documents(snapshots, tables)


def merge_latest_snapshots(fetches: DataFrame, tables: CatalogTables) -> dict[str, int]:
    """Merge each catalog's latest usable snapshot into bronze, bypassing fetch evaluation."""
    with short_lived_scratch(fetches.sparkSession):
        return _merge_records(get_latest_snapshot_records(fetches), tables)


def merge_documents(documents: DataFrame, tables: CatalogTables) -> dict[str, int]:
    """Merge one snapshot per catalog into bronze by modification date, and return parsed and stored row counts.

    Raises ``ValueError`` and leaves bronze unchanged if a snapshot is malformed, is empty or has duplicate IDs.
    """
    with short_lived_scratch(documents.sparkSession):
        parsed = materialize(shred_documents(documents))
        duplicate_reason = F.when(F.count("*") > 1, "duplicate_id")
        errors = parsed.groupBy(*WEAKNESS_KEY).agg(
            F.coalesce(F.min("xml_error"), duplicate_reason).alias("reason")
        )
        if error := errors.dropna(subset="reason").first():
            raise ValueError(
                f"the snapshot of catalog {error.catalog_id} is refused: {error.reason}"
            )
        return _merge_records(filter_valid_records(parsed), tables)


def transform_silver(
    spark: SparkSession, bronze: str, silver: str = ""
) -> dict[str, int]:
    """Sync silver with bronze and return the table counts."""
    tables = CatalogTables(spark, bronze, silver)
    sync_silver(tables)
    return report_counts(tables)


def sync_silver(tables: CatalogTables, catalogs: DataFrame | None = None) -> None:
    """Merge content changes from bronze into silver, optionally restricted to ``catalogs``.

    The rows written by the merge form silver's change feed. A full sync first resets silver if it has retired columns.
    """
    tables.bronze.require()
    if catalogs is None:
        tables.silver.reset_if_retired(RETIRED_COLUMNS)
    bronze = tables.bronze.read(around=catalogs)
    silver = tables.silver.read(around=catalogs)
    if catalogs is not None:
        bronze = filter_by_catalogs(bronze, catalogs)
        silver = filter_by_catalogs(silver, catalogs)
    tables.silver.apply(diff_by_content(silver, to_silver(bronze), WEAKNESS_KEY))


def report_counts(tables: CatalogTables) -> dict[str, int]:
    """Audit bronze and silver, then log and return the counts."""
    counts = audit_silver(tables.bronze.read(), tables.silver.read()).first().asDict()
    log.info("%s and %s: %s", tables.bronze.path, tables.silver.path, counts)
    return counts


def _merge_records(records: DataFrame, tables: CatalogTables) -> dict[str, int]:
    tables.bronze.apply(
        compute_bronze_changes(tables.bronze.read(around=records), records)
    )
    parsed_count = F.count("*").alias("parsed_records")
    bronze_count = F.count("*").alias("bronze_count")
    counts = (
        full_outer_join_all(
            records.agg(parsed_count), tables.bronze.read().agg(bronze_count)
        )
        .first()
        .asDict()
    )
    log.info("merged into %s: %s", tables.bronze.path, counts)
    return counts


def _sibling_location(bronze: str, suffix: str) -> str:
    return f"{clean_path(bronze, 'bronze location').rstrip('/')}_{suffix}"
