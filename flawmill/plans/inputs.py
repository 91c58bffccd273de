"""Shared inputs for the named queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from flawmill.functions.time import ReportWindow
from flawmill.jobs.catalog import CatalogTables, sync_silver
from flawmill.jobs.search import SearchIndex
from flawmill.models.detector import AttentionPoolingDetector
from flawmill.models.encoder import TextEncoder, WordVectorEncoder
from flawmill.operators.catalog.silver import WEAKNESS_KEY, to_silver
from flawmill.operators.intake.requests import get_accepted_scripts, filter_by_route
from flawmill.operators.relational import LookupTable, repartition_small_scan
from flawmill.sources.dataset import parse_samples
from flawmill.sources.files import join_path
from flawmill.sources.scratch import scratch_folder
from flawmill.sources.tables import read_table

# Use a fixed date, not the system clock, so reports are reproducible. Pass another window for a different period.
DEFAULT_WINDOW = ReportWindow(datetime(2026, 3, 1, tzinfo=timezone.utc))


def fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "catalog_fetches"))


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weakness_bronze")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_silver(bronze(spark, data_dir))


def build_silver_for_indexing(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_silver(repartition_small_scan(bronze(spark, data_dir)))


def create_catalog_tables(
    spark: SparkSession, data_dir: str, location: str = ""
) -> CatalogTables:
    """Create catalog tables seeded with a copy of the bronze table in ``data_dir``, leaving the source unchanged."""
    tables = CatalogTables(
        spark, location or join_path(scratch_folder(spark, "catalog"), "weaknesses")
    )
    tables.bronze.replace(bronze(spark, data_dir))
    return tables


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "editor_requests")


def scripts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return repartition_small_scan(
        get_accepted_scripts(requests(spark, data_dir), *columns)
    )


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_samples(
        repartition_small_scan(read_table(spark, data_dir, "dataset_lines"))
    )


def detector(spark: SparkSession, data_dir: str) -> AttentionPoolingDetector:
    return AttentionPoolingDetector.from_weights(
        read_table(spark, data_dir, "model_weights")
    )


def encoder(spark: SparkSession, data_dir: str) -> WordVectorEncoder:
    return WordVectorEncoder(read_table(spark, data_dir, "model_weights"))


def build_index_and_encoder(
    spark: SparkSession, data_dir: str, route: str = ""
) -> tuple[DataFrame, WordVectorEncoder]:
    """Return embedded silver rows and the encoder. The index is not stored, as semantic search reads it only once.

    If ``route`` is given, only the catalogs referenced by that route's requests are embedded.
    """
    text_encoder = encoder(spark, data_dir)
    silver_df = build_silver_for_indexing(spark, data_dir)
    if route:
        requested_catalogs = (
            filter_by_route(requests(spark, data_dir), route)
            .select("catalog_id")
            .distinct()
        )
        silver_df = LookupTable(requested_catalogs, ["catalog_id"]).keep(silver_df)
    return text_encoder(silver_df, "search_text", WEAKNESS_KEY), text_encoder


def build_stored_index(
    spark: SparkSession, data_dir: str, text_encoder: TextEncoder
) -> DataFrame:
    index = SearchIndex(spark, scratch_folder(spark, "index"), text_encoder)
    index.rebuild(build_silver_for_indexing(spark, data_dir))
    return index.entries()


def create_indexed_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[CatalogTables, SearchIndex]:
    """Create bronze and silver tables and a search index, all in sync with the bronze table in ``data_dir``."""
    tables = create_catalog_tables(spark, data_dir)
    sync_silver(tables)
    index = SearchIndex(spark, scratch_folder(spark, "index"), encoder(spark, data_dir))
    index.sync(tables.silver)
    return tables, index
