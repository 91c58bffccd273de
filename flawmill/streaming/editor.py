"""Streaming queries that process code editor requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flawmill.jobs.intake import WorkspaceStore
from flawmill.models.detector import Detector
from flawmill.operators.analysis.scoring import score
from flawmill.operators.intake.requests import ingest_scripts
from flawmill.operators.relational import repartition_small_scan
from flawmill.sources.files import clean_path
from flawmill.sources.tables import stream_files
from flawmill.streaming.runner import StreamOptions, for_each_batch

VERDICT_SCHEMA = """
    request_id bigint, ticket_id string, reject_reason string, prediction string, vulnerability_prob double,
    confidence double, error string"""


def start_script_scoring_stream(
    spark: SparkSession,
    source: str,
    detector: Detector,
    target: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Score each incoming script and append its verdict or rejection to ``target`` with exactly-once semantics."""
    scripts = ingest_scripts(
        stream_files(spark, source, "editor_requests", options.files_per_batch)
    )
    verdicts = score(
        repartition_small_scan(
            scripts.select("request_id", "ticket_id", "reject_reason", "code")
        ),
        detector,
    )
    # A Bloom filter on ticket_id lets point lookups skip row groups that do not contain the ticket.
    bloom_options = {
        "parquet.bloom.filter.enabled#ticket_id": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
    return (
        options.writer(verdicts)
        .format("parquet")
        .options(**bloom_options)
        .start(clean_path(target))
    )


def read_verdicts(
    spark: SparkSession, target: str, ticket_id: str | None = None
) -> DataFrame:
    """Read the verdicts written so far by the script scoring stream, optionally filtered by ``ticket_id``."""
    verdicts = spark.read.schema(VERDICT_SCHEMA).parquet(clean_path(target))
    return (
        verdicts
        if ticket_id is None
        else verdicts.where(F.col("ticket_id") == ticket_id)
    )


def start_upload_stream(
    spark: SparkSession, source: str, store: WorkspaceStore, options: StreamOptions
) -> StreamingQuery:
    """Extract incoming uploads into the workspace store. A late-arriving upload never overwrites a newer file."""
    requests = stream_files(spark, source, "editor_requests", options.files_per_batch)
    return for_each_batch(
        requests,
        lambda batch_df: store.add_uploads(repartition_small_scan(batch_df)),
        options,
    )
