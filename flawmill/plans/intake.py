"""Intake queries for uploads, scripts, tickets and the labelled dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flawmill.jobs import intake as jobs
from flawmill.operators.intake import requests, workspaces
from flawmill.operators.relational import repartition_small_scan
from flawmill.plans import inputs
from flawmill.sources.dataset import SAMPLE_COLUMNS
from flawmill.sources.scratch import checkpoint, scratch_folder
from flawmill.sources.store import save_table
from flawmill.sources.tables import read_table, table_path


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload's headers and archive, and report the rejection reason for invalid uploads."""
    return workspaces.validate_uploads(
        repartition_small_scan(inputs.requests(spark, data_dir))
    )


def upload_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files written by each accepted upload, including those overwritten by a later upload."""
    file_writes = _load_unpacked_uploads(spark, data_dir).dropna(subset="path")
    return file_writes.select(
        "request_id", "member_no", "path", "size", "content_sha256"
    )


def workspace_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the upload job, and return each stored file's size, checksum and the request that last wrote it."""
    files = jobs.load_uploads(
        spark,
        table_path(data_dir, "editor_requests"),
        scratch_folder(spark, "workspaces"),
    )
    return files.select(*workspaces.FILE_METADATA_COLUMNS)


def workspace_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each workspace's latest submitted script as its working copy, and return the file metadata."""
    store = jobs.WorkspaceStore(spark, scratch_folder(spark, "workspaces"))
    store.add_drafts(inputs.requests(spark, data_dir))
    return store.files.read().select(*workspaces.FILE_METADATA_COLUMNS)


def workspace_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files and subdirectories directly under each directory created by the uploads."""
    files = workspaces.get_latest_writes(
        _load_unpacked_uploads(spark, data_dir)
    ).select("path", "size", "last_modified")
    return workspaces.list_directories(checkpoint(files))


def script_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, decode and store each submitted script, along with the encoded parameter for its analysis run."""
    scripts = jobs.load_scripts(
        spark, table_path(data_dir, "editor_requests"), scratch_folder(spark, "scripts")
    )
    return scripts.drop("received_at", "catalog_id")


def ticket_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run status, tasks, and task output or failure reason for each ticket poll."""
    return requests.ticket_status(inputs.requests(spark, data_dir))


def dataset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lines of the labelled code dataset into a typed table, flagging corrupt records."""
    return save_table(
        inputs.samples(spark, data_dir), scratch_folder(spark, "dataset")
    ).select(*SAMPLE_COLUMNS)


def dataset_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's raw lines with an inferred schema, and report its fields and how often each is populated."""
    lines = repartition_small_scan(
        read_table(spark, data_dir, "dataset_lines").select("json_line")
    )
    return jobs.load_and_describe(lines, scratch_folder(spark, "dataset"))


def _load_unpacked_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return workspaces.unpack_uploads(
        repartition_small_scan(inputs.requests(spark, data_dir))
    )
