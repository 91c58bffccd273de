"""Ingestion jobs for workspace uploads, submitted scripts and the labelled dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flawmill.jobs.together import run_concurrently
from flawmill.operators.intake.fields import (
    build_field_report,
    infer_fields,
    build_schema,
)
from flawmill.operators.intake.requests import ingest_scripts
from flawmill.operators.intake.workspaces import (
    FILE_SCHEMA,
    list_directory,
    build_draft_writes,
    unpack_uploads,
    get_latest_writes,
)
from flawmill.operators.relational import repartition_small_scan
from flawmill.session import setting
from flawmill.sources.dataset import parse_objects, parse_samples, scan_lines
from flawmill.sources.files import join_path, clean_path
from flawmill.sources.scratch import materialize, short_lived_scratch
from flawmill.sources.store import StoredTable, save_table
from flawmill.sources.tables import read_files

_WORKSPACE_FROM_PATH_EXPR = "substring_index(path, '/', 2)"


class WorkspaceStore:
    """Tables for the current ``files`` by path, the paths ``written`` by each upload, and ``rejected`` uploads."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        root = clean_path(root, "store location")
        self.files = StoredTable(
            spark,
            join_path(root, "files"),
            FILE_SCHEMA,
            ["path"],
            [_WORKSPACE_FROM_PATH_EXPR],
        )
        self.written = StoredTable(
            spark,
            join_path(root, "written"),
            "request_id bigint, member_no int, path string",
            ["request_id", "member_no"],
        )
        self.rejected = StoredTable(
            spark,
            join_path(root, "rejected"),
            "request_id bigint, reject_reason string",
            ["request_id"],
        )

    def add_uploads(self, requests: DataFrame) -> None:
        """Unpack uploads into the store. Loading is idempotent and order-independent."""
        is_rejected = F.col("reject_reason").isNotNull()
        with short_lived_scratch(requests.sparkSession):
            unpacked = materialize(unpack_uploads(requests))
            run_concurrently(
                requests.sparkSession,
                lambda: self.files.upsert(
                    get_latest_writes(unpacked, self.files.read(around=unpacked))
                ),
                lambda: self.written.insert_new(unpacked.where(~is_rejected)),
                lambda: self.rejected.insert_new(unpacked.where(is_rejected)),
            )

    def add_drafts(self, requests: DataFrame) -> None:
        """Upsert each workspace's latest accepted script as its working copy."""
        self.files.upsert(
            get_latest_writes(build_draft_writes(requests), self.files.read())
        )


def load_uploads(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Load uploads from the editor requests at ``source`` into the workspace store, and return its files."""
    workspace_store = WorkspaceStore(spark, store)
    workspace_store.add_uploads(
        repartition_small_scan(read_files(spark, source, "editor_requests"))
    )
    return workspace_store.files.read()


def list_workspace(spark: SparkSession, store: str, directory: str = "") -> DataFrame:
    """List one directory of the workspace store."""
    return list_directory(
        WorkspaceStore(spark, store).files.require().read(), directory
    )


def load_scripts(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Insert new scripts from ``source`` into ``snippets`` or ``rejected``, and return the union of both tables."""
    scripts = ingest_scripts(read_files(spark, source, "editor_requests"))
    snippets, rejected = (
        StoredTable(
            spark, join_path(clean_path(store), name), scripts.schema, ["request_id"]
        )
        for name in ("snippets", "rejected")
    )
    is_rejected = F.col("reject_reason").isNotNull()
    run_concurrently(
        spark,
        lambda: snippets.insert_new(scripts.where(~is_rejected)),
        lambda: rejected.insert_new(scripts.where(is_rejected)),
    )
    return snippets.read().unionByName(rejected.read())


def load_dataset(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load the labelled code dataset from a directory of JSON Lines files into a typed table."""
    return save_table(parse_samples(scan_lines(spark, source)), target)


def load_json_lines(
    spark: SparkSession, source: str, target: str, schema: str = ""
) -> DataFrame:
    """Load a directory of arbitrary JSON Lines files into a table, inferring the schema if none is given."""
    lines = scan_lines(spark, source)
    return _save_json_objects(
        lines,
        StructType.fromDDL(schema) if schema else build_schema(infer_fields(lines)),
        target,
    )


def describe_json_lines(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load a directory of JSON Lines files with an inferred schema, and report how often each field is populated."""
    return load_and_describe(scan_lines(spark, source), target)


def load_and_describe(lines: DataFrame, target: str) -> DataFrame:
    """Load and profile a DataFrame of ``json_line`` values. See :func:`describe_json_lines`."""
    fields = infer_fields(lines)
    _save_json_objects(lines, build_schema(fields), target)
    return build_field_report(fields)


def _save_json_objects(lines: DataFrame, schema: StructType, target: str) -> DataFrame:
    # JSON field names may differ only by case.
    with setting(lines.sparkSession, "spark.sql.caseSensitive", "true"):
        return save_table(parse_objects(lines, schema), target)
