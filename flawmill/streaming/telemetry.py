"""Streaming queries that keep the platform's summary tables up to date.

Each reuses the aggregation of its batch report, so the two stay consistent. Corrections and late-arriving rows are
always included. Each function returns the running query and its target table.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flawmill.functions.time import ReportWindow
from flawmill.operators.reports.compute import HOUR_KEY, hourly_load
from flawmill.operators.reports.cost import DAY_KEY, compute_daily_cost, with_usage_cost
from flawmill.operators.reports.job_runs import RUN_KEY, rollup_runs
from flawmill.operators.reports.ml_metrics import (
    BUCKET_KEY,
    filter_live_runs,
    filter_by_runs,
    filter_recent_metrics,
    summarize_metrics,
)
from flawmill.sources.store import StoredTable
from flawmill.sources.tables import stream_files
from flawmill.streaming.runner import StreamOptions, upsert_aggregates


class StreamingTable(NamedTuple):
    query: StreamingQuery
    table: StoredTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def follow_usage(
    spark: SparkSession,
    source: str,
    prices: DataFrame,
    target: str,
    options: StreamOptions,
) -> StreamingTable:
    """Start a stream that aggregates cost and usage quantity per workspace and day."""
    usage = stream_files(spark, source, "billing_usage", options.files_per_batch)
    return _start_streaming_table(
        compute_daily_cost(with_usage_cost(usage, prices)), DAY_KEY, target, options
    )


def follow_job_runs(
    spark: SparkSession, source: str, target: str, options: StreamOptions
) -> StreamingTable:
    """Start a stream that tracks the state and duration of every job run."""
    periods = stream_files(spark, source, "job_run_periods", options.files_per_batch)
    return _start_streaming_table(rollup_runs(periods), RUN_KEY, target, options)


def follow_node_samples(
    spark: SparkSession, source: str, target: str, options: StreamOptions
) -> StreamingTable:
    """Start a stream that aggregates load per cluster and hour."""
    samples = stream_files(spark, source, "node_samples", options.files_per_batch)
    return _start_streaming_table(hourly_load(samples), HOUR_KEY, target, options)


def follow_ml_metrics(
    spark: SparkSession,
    source: str,
    runs: DataFrame,
    window: ReportWindow,
    target: str,
    options: StreamOptions,
) -> StreamingTable:
    """Start a stream that tracks the latest and best values of the standard metrics for live runs."""
    metrics = filter_recent_metrics(
        stream_files(spark, source, "ml_metrics", options.files_per_batch), window
    )
    return _start_streaming_table(
        filter_by_runs(summarize_metrics(metrics), filter_live_runs(runs, window)),
        BUCKET_KEY,
        target,
        options,
    )


def _start_streaming_table(
    aggregates: DataFrame, key: Sequence[str], target: str, options: StreamOptions
) -> StreamingTable:
    """Start upserting ``aggregates`` into the table at ``target``.

    Micro-batches contain mostly recent rows, so the table is partitioned by its date or timestamp key columns, if any.
    """
    time_cols = [
        name
        for name, dtype in aggregates.select(*key).dtypes
        if dtype in ("date", "timestamp")
    ]
    table = StoredTable(
        aggregates.sparkSession, target, aggregates.schema, key, time_cols
    )
    return StreamingTable(upsert_aggregates(aggregates, table, options), table)
