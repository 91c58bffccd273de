"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flawmill.sources.files import join_path, clean_path

_RUN_STATE = "life_cycle_state: string, result_state: string, state_message: string, output: string"

SCHEMAS = {
    "catalog_fetches": """
        fetch_id bigint, catalog_id bigint, fetched_at timestamp, trigger_type string, force_flag string,
        source_url string, etag string, last_modified string, error_type string, error_message string,
        payload binary""",
    "weakness_bronze": """
        catalog_id bigint, weakness_id string, title string, description string, extended_description string,
        alternative_terms string, potential_mitigations string, likelihood_of_exploit string,
        demonstrative_examples string, selected_observed_examples string, vulnerability_mapping_notes string,
        content_history_last_modified string, source_version_id string, ingested_at_utc string""",
    "editor_requests": f"""
        request_id bigint, received_at timestamp, route string, machine_id string, workspace_id string,
        file_name string, body binary, catalog_id bigint, query_text string, ticket_id string,
        job_run struct<run_id: string, {_RUN_STATE},
                       tasks: array<struct<task_key: string, task_run_id: string, {_RUN_STATE}>>>""",
    "dataset_lines": "line_id bigint, file_path string, catalog_id bigint, json_line string",
    "model_weights": "weight_kind string, weight_name string, weights array<double>",
    "resource_changes": """
        workspace_id string, resource_kind string, resource_id string, resource_name string,
        cluster_source string, change_time timestamp, delete_time timestamp""",
    "job_run_periods": """
        workspace_id string, job_id string, run_id string, run_name string, trigger_type string, run_type string,
        result_state string, termination_code string, period_start_time timestamp, period_end_time timestamp""",
    "billing_usage": """
        workspace_id string, usage_date date, usage_start_time timestamp, usage_end_time timestamp,
        sku_name string, cloud string, usage_unit string, usage_quantity decimal(18,6),
        billing_origin_product string""",
    "list_prices": """
        sku_name string, cloud string, usage_unit string, currency_code string, price_start_time timestamp,
        price_end_time timestamp,
        pricing struct<default: decimal(18,6), effective_list: struct<default: decimal(18,6)>>""",
    "node_samples": """
        cluster_id string, workspace_id string, instance_id string, start_time timestamp, end_time timestamp,
        cpu_user_percent double, mem_used_percent double, network_sent_bytes bigint,
        network_received_bytes bigint""",
    "ml_runs": """
        run_id string, workspace_id string, experiment_id string, run_name string, status string,
        created_by string, start_time timestamp, end_time timestamp, delete_time timestamp""",
    "ml_metrics": "run_id string, metric_name string, metric_value double, metric_time timestamp, metric_step bigint",
}


def table_path(data_dir: str, name: str) -> str:
    return join_path(clean_path(data_dir), f"{name}.parquet")


def read_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files using the schema of the input table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(clean_path(path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_files(spark, table_path(data_dir, name), name)


def stream_files(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet directory (or a single file) using the schema of the input table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a plain file path, but accepts a glob that matches only that file.
    return reader.parquet(re.sub(r"([^/*?{}]+\.parquet)$", r"{\1}", clean_path(path)))


def scan_table(
    spark: SparkSession,
    name: str,
    exclude: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Read a table or view from the session catalog, dropping the ``exclude`` columns. Set ``limit`` to preview it."""
    df = spark.table(name).drop(*exclude)
    return df if limit is None else df.limit(limit)
