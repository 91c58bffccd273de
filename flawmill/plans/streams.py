"""Streaming queries. Each processes all available data in its source table and returns the stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawmill.functions.time import ReportWindow
from flawmill.jobs.catalog import merge_latest_snapshots, sync_silver
from flawmill.jobs.intake import WorkspaceStore
from flawmill.operators.catalog.silver import WEAKNESS_KEY
from flawmill.operators.intake.workspaces import FILE_METADATA_COLUMNS
from flawmill.operators.reports.cost import DAY_KEY
from flawmill.operators.reports.job_runs import RUN_KEY
from flawmill.plans import inputs
from flawmill.plans.inputs import DEFAULT_WINDOW
from flawmill.sources.scratch import scratch_folder
from flawmill.sources.tables import read_table, table_path
from flawmill.streaming import catalog, editor, telemetry
from flawmill.streaming.runner import StreamOptions


def stream_catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the bronze and silver tables as catalog fetches arrive."""
    tables = inputs.create_catalog_tables(spark, data_dir)
    catalog.start_catalog_refresh_stream(
        spark,
        table_path(data_dir, "catalog_fetches"),
        tables,
        _build_stream_options(spark),
    ).awaitTermination()
    return tables.overview()


def stream_index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest catalog releases and sync the search index from the silver change feed."""
    tables, index = inputs.create_indexed_catalog(spark, data_dir)
    merge_latest_snapshots(inputs.fetches(spark, data_dir), tables)
    sync_silver(tables)
    catalog.start_index_sync_stream(
        tables.silver, index, _build_stream_options(spark)
    ).awaitTermination()
    return index.entries().select(*WEAKNESS_KEY, "title", "word_count", "embedding")


def stream_script_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and score scripts as they arrive, storing the results for lookup by ticket ID."""
    source = table_path(data_dir, "editor_requests")
    target = scratch_folder(spark, "verdicts")
    editor.start_script_scoring_stream(
        spark,
        source,
        inputs.detector(spark, data_dir),
        target,
        _build_stream_options(spark),
    ).awaitTermination()
    return editor.read_verdicts(spark, target).drop("error")


def stream_workspace_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the workspace file store as uploads arrive, including out-of-order uploads."""
    store = WorkspaceStore(spark, scratch_folder(spark, "workspaces"))
    editor.start_upload_stream(
        spark,
        table_path(data_dir, "editor_requests"),
        store,
        _build_stream_options(spark),
    ).awaitTermination()
    return store.files.read().select(*FILE_METADATA_COLUMNS)


def stream_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each workspace's daily cost as usage records and corrections arrive."""
    source = table_path(data_dir, "billing_usage")
    prices = read_table(spark, data_dir, "list_prices")
    daily_costs = telemetry.follow_usage(
        spark,
        source,
        prices,
        scratch_folder(spark, "cost"),
        _build_stream_options(spark),
    ).result()
    amount_columns = [
        F.col(name).cast("double")
        for name in ("daily_cost_usd", "daily_usage_quantity")
    ]
    return daily_costs.select(*DAY_KEY, "usage_rows", *amount_columns)


def stream_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the state and duration of each job run as its period records arrive."""
    source = table_path(data_dir, "job_run_periods")
    runs = telemetry.follow_job_runs(
        spark, source, scratch_folder(spark, "runs"), _build_stream_options(spark)
    ).result()
    return runs.select(
        *RUN_KEY,
        "periods",
        "result_state",
        "run_start_time",
        "run_end_time",
        "run_duration_seconds",
    )


def stream_node_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each cluster's hourly utilization as node samples arrive."""
    source = table_path(data_dir, "node_samples")
    return telemetry.follow_node_samples(
        spark, source, scratch_folder(spark, "load"), _build_stream_options(spark)
    ).result()


def stream_ml_metrics(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Update the latest and best metrics of non-deleted ML runs as new values are logged."""
    source = table_path(data_dir, "ml_metrics")
    runs = read_table(spark, data_dir, "ml_runs")
    target = scratch_folder(spark, "metrics")
    return telemetry.follow_ml_metrics(
        spark, source, runs, window, target, _build_stream_options(spark)
    ).result()


def _build_stream_options(spark: SparkSession) -> StreamOptions:
    return StreamOptions(scratch_folder(spark, "checkpoint"))
