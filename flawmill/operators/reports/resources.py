"""Derive the current state of jobs and clusters from their change history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawmill.operators.relational import latest_per_key


def get_current_resources(changes: DataFrame) -> DataFrame:
    """Return the latest change record for each resource. The other columns break ties deterministically."""
    return latest_per_key(
        changes,
        ["workspace_id", "resource_kind", "resource_id"],
        ["change_time", "resource_name", "cluster_source", "delete_time"],
    )


def get_current_jobs(changes: DataFrame) -> DataFrame:
    return get_current_resources(changes.where(F.col("resource_kind") == "job")).select(
        "workspace_id",
        F.col("resource_id").alias("job_id"),
        F.col("resource_name").alias("job_name"),
    )


def get_current_clusters(changes: DataFrame) -> DataFrame:
    return get_current_resources(
        changes.where(F.col("resource_kind") == "cluster")
    ).select(
        "workspace_id",
        F.col("resource_id").alias("cluster_id"),
        F.col("resource_name").alias("cluster_name"),
        "cluster_source",
        F.col("delete_time").isNotNull().alias("is_deleted"),
    )
