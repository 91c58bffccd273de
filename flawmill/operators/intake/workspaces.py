"""Validate and unpack workspace uploads (tar.gz archives of source files) and list the resulting file tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.functions.arrays import bind
from flawmill.functions.text import strip
from flawmill.operators.intake.requests import (
    ingest_scripts,
    missing_header_reason,
    filter_by_route,
)
from flawmill.operators.relational import latest_per_key, salted_join, union_by_name
from flawmill.sources.archives import explode_tarballs, inspect_tarballs

FILE_SCHEMA = """
    path string, folder string, request_id bigint, last_modified timestamp, member_no int, size bigint,
    content_sha256 string, content binary"""
FILE_METADATA_COLUMNS = [
    "path",
    "request_id",
    "last_modified",
    "size",
    "content_sha256",
]

# The file that holds a workspace's most recently submitted script.
DRAFT_NAME = "work.js"

# Sort order for resolving multiple writes to the same path (last write wins).
WRITE_ORDER = ["last_modified", "request_id", "member_no"]


def validate_uploads(requests: DataFrame) -> DataFrame:
    """Return each upload with its size and either its ``reject_reason`` or its regular file count."""
    inspected = inspect_tarballs(
        _prevalidate_uploads(requests).select(
            "request_id", "reject_reason", "body_bytes", "body"
        )
    )
    return inspected.withColumn(
        "reject_reason", _reject_reason(unreadable=F.col("regular_files").isNull())
    )


def unpack_uploads(requests: DataFrame) -> DataFrame:
    """Return one row per extracted file, and one row with a ``reject_reason`` per rejected upload."""
    members = explode_tarballs(_prevalidate_uploads(requests).drop("body_bytes"))
    relative_path = F.rtrim(F.ltrim(strip("member"), F.lit("./")), F.lit("/"))
    is_rejected = F.col("member").isNull()
    files = members.where(is_rejected | (relative_path != "")).withColumn(
        "reject_reason", _reject_reason(unreadable=is_rejected)
    )
    return _to_file_writes(files, relative_path)


def build_draft_writes(requests: DataFrame) -> DataFrame:
    """Convert each submitted script to a write to its workspace's draft file, in the :func:`unpack_uploads` schema."""
    scripts = ingest_scripts(requests).withColumns(
        {"member_no": F.lit(0), "content": F.col("code").cast("binary")}
    )
    return _to_file_writes(scripts, F.lit(DRAFT_NAME))


def get_latest_writes(
    unpacked: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Return the latest write for each path, skipping paths whose ``stored`` file is at least as recent."""
    writes = unpacked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    latest_writes = latest_per_key(writes, ["path"], WRITE_ORDER)
    if stored is None:
        return latest_writes
    stored_writes = stored.select("path", F.struct(*WRITE_ORDER).alias("stored_write"))
    return (
        latest_writes.join(stored_writes, "path", "left")
        .where(
            F.col("stored_write").isNull()
            | (F.struct(*WRITE_ORDER) > F.col("stored_write"))
        )
        .drop("stored_write")
    )


def list_directories(files: DataFrame) -> DataFrame:
    """List the immediate files and subdirectories of every directory, including the root."""
    parents = files.select(
        F.regexp_extract("path", "(?s)^(.*)/", 1).alias("parent")
    ).distinct()
    ancestors = bind(
        F.split("parent", "/"),
        lambda segments: F.transform(
            segments,
            lambda _, depth: F.array_join(F.slice(segments, 1, depth + 1), "/"),
        ),
    )
    subdirectories = (
        parents.where(F.col("parent") != "")
        .select(F.explode(ancestors).alias("ancestor"))
        .select(F.concat("ancestor", F.lit("/")).alias("path"))
    )
    return _build_listing(files, subdirectories)


def list_directory(files: DataFrame, directory: str) -> DataFrame:
    """List one directory. Surrounding whitespace and leading slashes are ignored; the trailing slash is optional."""
    prefix = directory.strip().lstrip("/")
    if prefix and not prefix.endswith("/"):
        prefix += "/"
    descendants = files.where(F.col("path").startswith(prefix))
    relative_path = F.substr("path", F.lit(len(prefix) + 1))
    subdirectories = descendants.where(relative_path.contains("/")).select(
        F.concat(
            F.lit(prefix), F.substring_index(relative_path, "/", 1), F.lit("/")
        ).alias("path")
    )
    return _build_listing(
        descendants.where(~relative_path.contains("/")), subdirectories
    )


def _to_file_writes(files: DataFrame, relative_path: Column) -> DataFrame:
    folder = strip(strip("workspace_id"), "/")
    path = F.concat_ws(
        "/", F.lit("workspaces"), F.nullif(folder, F.lit("")), relative_path
    )
    return files.select(
        F.when(F.col("reject_reason").isNull(), path).alias("path"),
        folder.alias("folder"),
        "request_id",
        F.col("received_at").alias("last_modified"),
        "member_no",
        F.octet_length("content").cast("bigint").alias("size"),
        F.sha2("content", 256).alias("content_sha256"),
        "content",
        "reject_reason",
    )


def _build_listing(files: DataFrame, subdirectories: DataFrame) -> DataFrame:
    """List files and subdirectories under their parent directories. Subdirectory paths must end in a slash."""
    is_directory = F.col("path").endswith("/")
    trimmed_path = F.left("path", F.length("path") - is_directory.cast("int"))
    name = F.substring_index(trimmed_path, "/", -1)
    entries = union_by_name(
        files.select("path", "size", "last_modified"), subdirectories.distinct()
    ).select(
        F.col("path").alias("full_path"),
        F.left("path", F.length(trimmed_path) - F.length(name)).alias("directory"),
        name.alias("name"),
        F.when(is_directory, "directory").otherwise("file").alias("entry_type"),
        "size",
        "last_modified",
    )
    counts = entries.groupBy("directory").agg(F.count("*").alias("entry_count"))
    return salted_join(entries, counts, ["directory"])


def _prevalidate_uploads(requests: DataFrame) -> DataFrame:
    """Run the upload checks that need no unpacking, and set ``body`` to null for rejected uploads."""
    is_gzip = F.substring("body", 1, 2).eqNullSafe(F.lit(b"\x1f\x8b"))
    reason = F.coalesce(
        missing_header_reason("machine_id", "workspace_id"),
        F.when(~is_gzip, "not_gzip"),
    )
    return filter_by_route(requests, "upload").select(
        "request_id",
        "received_at",
        "workspace_id",
        reason.alias("reject_reason"),
        F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint").alias("body_bytes"),
        F.when(reason.isNull(), F.col("body")).alias("body"),
    )


def _reject_reason(unreadable: Column) -> Column:
    return F.coalesce("reject_reason", F.when(unreadable, "bad_archive"))
