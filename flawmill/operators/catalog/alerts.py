"""Alert records for the on-call channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawmill.functions.text import strip
from flawmill.functions.time import format_iso_time
from flawmill.operators.catalog.sync import FAILED


def build_alert_records(failures: DataFrame, source: str = "flawmill") -> DataFrame:
    """Add an ``alert_json`` column to failures from any component, defaulting a blank message to ``error_type``.

    The ``context`` and ``run_id`` columns are serialized into the JSON and dropped. An empty run ID is omitted.
    """
    message = F.coalesce(F.nullif(strip("error_message"), F.lit("")), "error_type")
    alert = F.struct(
        F.lit(source).alias("source"),
        "component",
        F.col("trigger_type").alias("trigger"),
        "error_type",
        "error_message",
        format_iso_time("occurred_at_utc").alias("occurred_at_utc"),
        "context",
        F.nullif("run_id", F.lit("")).alias("run_id"),
    )
    return (
        failures.withColumn("error_message", message)
        .withColumn("alert_json", F.to_json(alert, {"ignoreNullFields": "true"}))
        .drop("context", "run_id")
    )


def build_sync_alerts(evaluated_fetches: DataFrame) -> DataFrame:
    """Build one alert per failed fetch. A failed fetch never starts a run, so its alert has no run ID."""
    failures = evaluated_fetches.where(F.col("status") == FAILED).select(
        "fetch_id",
        "catalog_id",
        F.when(F.col("trigger_type") == "timer", "cwe_sync_timer")
        .otherwise("cwe_sync_manual")
        .alias("component"),
        "trigger_type",
        F.coalesce("error_type", "reason").alias("error_type"),
        "error_message",
        F.col("fetched_at").alias("occurred_at_utc"),
        "forced",
        F.struct(F.col("forced").alias("force")).alias("context"),
        F.lit("").alias("run_id"),
    )
    return build_alert_records(failures)
