"""Catalog queries covering fetched archives, the bronze and silver layers, and nested weakness fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawmill.functions.time import ReportWindow
from flawmill.jobs import catalog as jobs
from flawmill.operators.catalog import details, snapshots, sync
from flawmill.operators.catalog.alerts import build_sync_alerts
from flawmill.operators.catalog.coverage import compute_weakness_coverage
from flawmill.operators.catalog.silver import WEAKNESS_KEY
from flawmill.operators.merge import CHANGE_TYPE, INSERT, POSTIMAGE
from flawmill.plans import inputs
from flawmill.sources.archives import extract_zip_xml
from flawmill.sources.files import list_names
from flawmill.sources.landing import write_snapshots, landing_inventory
from flawmill.sources.scratch import scratch_database, scratch_folder
from flawmill.sources.tables import read_table, table_path


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full catalog job, and return the final bronze rows with their silver search text."""
    tables = inputs.create_catalog_tables(spark, data_dir)
    jobs.refresh_catalog(
        spark, table_path(data_dir, "catalog_fetches"), tables.bronze.path
    )
    return tables.overview()


def catalog_dashboard(
    spark: SparkSession, data_dir: str, window: ReportWindow = inputs.DEFAULT_WINDOW
) -> DataFrame:
    """Run the full catalog job on named tables, and report daily ingestion and bronze and silver row counts."""
    bronze_name = inputs.create_catalog_tables(
        spark, data_dir, f"{scratch_database(spark)}.weaknesses"
    ).bronze.name
    jobs.refresh_catalog(spark, table_path(data_dir, "catalog_fetches"), bronze_name)
    return jobs.catalog_dashboard(spark, bronze_name, "", window)


def catalog_sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sync status of each catalog fetch: completed, skipped as unchanged, or failed."""
    return _build_ledger(spark, data_dir).select(
        "fetch_id",
        "catalog_id",
        "version_id",
        "forced",
        "status",
        "reason",
        "masked_url",
    )


def catalog_sync_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog's last successfully synced version, which is the starting state for the next sync."""
    return sync.get_sync_state(_build_ledger(spark, data_dir)).drop("run_id")


def failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return an alert for each failed catalog sync."""
    alerts = _create_empty_tables(spark).alerts
    alerts.insert_new(
        build_sync_alerts(sync.evaluate_fetches(_read_fetches(spark, data_dir)).fetches)
    )
    return alerts.read()


def snapshot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each fetched zip, returning its XML member and a rejection reason if it is unsafe to merge."""
    return snapshots.validate_snapshots(_read_fetches(spark, data_dir))


def snapshot_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw XML of each synced catalog version to the landing zone, and return the landing inventory."""
    return landing_inventory(spark, _prepare_landing_dir(spark, data_dir))


def catalog_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze and silver from landed XML only, and read silver by table name with each row's source version."""
    landing_dir = _prepare_landing_dir(spark, data_dir)
    bronze_name = f"{scratch_database(spark)}.weaknesses"
    if any(name.startswith("catalog_id=") for name in list_names(spark, landing_dir)):
        jobs.rebuild_catalog(spark, landing_dir, bronze_name)
    else:
        tables = jobs.CatalogTables(spark, bronze_name)
        tables.bronze.replace(tables.bronze.read())
        jobs.sync_silver(tables)
    lineage = jobs.open_table(spark, bronze_name).select(
        *WEAKNESS_KEY, "source_version_id"
    )
    return jobs.open_table(
        spark, jobs.silver_location(bronze_name), exclude=["search_text"]
    ).join(lineage, WEAKNESS_KEY)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive releases of each catalog, including edits that left the modification date unchanged."""
    return snapshots.diff_snapshots(_load_snapshot_records(spark, data_dir))


def catalog_shred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid snapshot into one row per weakness, with cleaned text and the latest modification date."""
    return _load_snapshot_records(spark, data_dir).select(
        "fetch_id",
        "weakness_id",
        "catalog_id",
        "title",
        "description",
        "extended_description",
        "likelihood_of_exploit",
        snapshots.LAST_MODIFIED_COLUMN,
    )


def catalog_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nested fields of each parsed weakness as the five JSON columns stored in bronze."""
    return _load_snapshot_records(spark, data_dir).select(
        "fetch_id",
        "weakness_id",
        "alternative_terms",
        "potential_mitigations",
        "demonstrative_examples",
        "selected_observed_examples",
        "vulnerability_mapping_notes",
    )


def bronze_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each catalog's latest valid snapshot into bronze, and return every row with its merge action."""
    tables = inputs.create_catalog_tables(spark, data_dir)
    jobs.merge_latest_snapshots(inputs.fetches(spark, data_dir), tables)
    change_type = F.col(CHANGE_TYPE)
    merge_action = (
        F.when(change_type == INSERT, "inserted")
        .when(change_type == POSTIMAGE, "updated")
        .otherwise("kept")
    )
    return (
        tables.bronze.read()
        .join(
            tables.bronze.changes().select(*WEAKNESS_KEY, CHANGE_TYPE),
            WEAKNESS_KEY,
            "left",
        )
        .withColumn("merge_action", merge_action)
        .drop(CHANGE_TYPE)
    )


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job, and return the stored silver table: non-deprecated weaknesses with their search text."""
    tables = inputs.create_catalog_tables(spark, data_dir)
    jobs.transform_silver(spark, tables.bronze.path)
    return tables.silver.read()


def silver_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job, and report table row counts and the number of silver rows that must not be indexed."""
    tables = inputs.create_catalog_tables(spark, data_dir)
    jobs.sync_silver(tables)
    return jobs.audit_catalogs(spark, tables.bronze.path)


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver change feed produced by merging the latest catalog releases."""
    tables = inputs.create_catalog_tables(spark, data_dir)
    jobs.sync_silver(tables)
    pre_merge_version = tables.silver.version()
    jobs.merge_latest_snapshots(inputs.fetches(spark, data_dir), tables)
    jobs.sync_silver(tables)
    return tables.silver.changes(since=pre_merge_version + 1).select(
        *WEAKNESS_KEY, CHANGE_TYPE, *tables.silver.schema.names[2:]
    )


def weakness_alternate_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per alternate term for each weakness."""
    return details.explode_alternate_terms(inputs.bronze(spark, data_dir))


def weakness_mitigations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per mitigation for each weakness."""
    return details.explode_mitigations(inputs.bronze(spark, data_dir))


def weakness_demonstrative_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per demonstrative code example for each weakness."""
    return details.demonstrative_examples(inputs.bronze(spark, data_dir))


def weakness_observed_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per observed example (security advisory) for each weakness."""
    return details.explode_observed_examples(inputs.bronze(spark, data_dir))


def weakness_mapping_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guidance on when each weakness may be assigned to a finding, one row per reason."""
    return details.explode_mapping_notes(inputs.bronze(spark, data_dir))


def dataset_weakness_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled samples per weakness, and flag labels that reference deprecated or unknown IDs."""
    return compute_weakness_coverage(
        inputs.samples(spark, data_dir), inputs.bronze(spark, data_dir)
    )


def _create_empty_tables(spark: SparkSession) -> jobs.CatalogTables:
    return jobs.CatalogTables(spark, scratch_folder(spark, "catalog"))


def _build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _create_empty_tables(spark)
    jobs.record_fetches(
        jobs.validate_new_fetches(_read_fetches(spark, data_dir), tables).fetches,
        tables,
    )
    return tables.ledger.read()


def _load_snapshot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.snapshot_records(_read_fetches(spark, data_dir))


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_fetches")


def _prepare_landing_dir(spark: SparkSession, data_dir: str) -> str:
    landing_dir = scratch_folder(spark, "landing")
    write_snapshots(
        sync.evaluate_fetches(
            _read_fetches(spark, data_dir), unzip=extract_zip_xml
        ).documents(),
        landing_dir,
    )
    return landing_dir
