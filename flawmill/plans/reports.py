"""Dashboard reports. Each covers ``window``, which defaults to the 30 days before 2026-03-01."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawmill.functions.time import ReportWindow
from flawmill.operators.reports import (
    catalog,
    compute,
    cost,
    job_runs,
    ml_metrics,
    ml_runs,
    operations,
    resources,
)
from flawmill.plans import inputs
from flawmill.plans.inputs import DEFAULT_WINDOW
from flawmill.sources.tables import read_table


def layer_counts(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the bronze and silver row counts and their difference."""
    return catalog.count_layer_rows(
        inputs.bronze(spark, data_dir), inputs.silver(spark, data_dir), window
    )


def ingest_trend(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count bronze rows and distinct source versions by last ingest date."""
    return catalog.compute_ingest_trend(inputs.bronze(spark, data_dir), window)


def deprecated_ratio(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the percentage of deprecated weaknesses per ingest date."""
    return catalog.compute_deprecated_ratio(inputs.bronze(spark, data_dir), window)


def search_text_quality(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the percentage of non-deprecated weaknesses whose search text would be blank, per ingest date."""
    return catalog.compute_search_text_quality(inputs.bronze(spark, data_dir), window)


def current_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each job and cluster."""
    return resources.get_current_resources(
        read_table(spark, data_dir, "resource_changes")
    )


def catalog_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs monitored by the run reports: the main sync job and jobs whose current name mentions the catalog."""
    return job_runs.select_jobs(_read_current_jobs(spark, data_dir))


def job_run_rollup(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Aggregate hourly periods into one row per recent job run."""
    return job_runs.rollup_recent_runs(_read_run_periods(spark, data_dir), window)


def catalog_job_runs(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return all recent catalog job runs, including unfinished runs."""
    return job_runs.rollup_recent_runs(
        _read_run_periods(spark, data_dir), window, catalog_jobs(spark, data_dir)
    )


def latest_run_per_job(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the latest finished run of each catalog job."""
    return job_runs.latest_run_per_job(
        catalog_jobs(spark, data_dir), _read_run_periods(spark, data_dir), window
    )


def latest_run_overall(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the latest finished run across all catalog jobs, or a placeholder row if there is none."""
    return job_runs.get_latest_run_overall(
        catalog_jobs(spark, data_dir), _read_run_periods(spark, data_dir), window
    )


def job_reliability(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return each job's success rate, mean duration and failure count since its last success."""
    return job_runs.compute_job_reliability(
        _read_current_jobs(spark, data_dir), job_run_rollup(spark, data_dir, window)
    )


def approximate_run_durations(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Estimate the p50, p95 and p99 run duration of each job."""
    return job_runs.estimate_run_durations(job_run_rollup(spark, data_dir, window))


def priced_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usage record with its cost and the list price effective at its end time."""
    return cost.with_usage_cost(*_read_billing_tables(spark, data_dir)).select(
        "workspace_id",
        "usage_date",
        "usage_end_time",
        *cost.PRICE_KEY,
        "billing_origin_product",
        F.col("usage_quantity").cast("double"),
        "price_start_time",
        F.col("unit_list_price").cast("double"),
        "currency_code",
        F.col("cost").cast("double"),
    )


def daily_cost_report(
    spark: SparkSession,
    data_dir: str,
    window: ReportWindow = DEFAULT_WINDOW,
    workspace: cost.Workspace | None = None,
) -> DataFrame:
    """Return daily, running and total cost per workspace, or for a single ``workspace`` with its name and URL."""
    return cost.build_cost_report(
        *_read_billing_tables(spark, data_dir), window, workspace
    )


def cost_by_product(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Aggregate cost and count unpriced usage records by workspace, product and currency."""
    return cost.compute_cost_by_product(*_read_billing_tables(spark, data_dir), window)


def compute_status(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Summarize cluster inventory, overall utilization and telemetry freshness."""
    return compute.compute_status(
        _read_current_clusters(spark, data_dir),
        read_table(spark, data_dir, "node_samples"),
        window,
    )


def cluster_utilization(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return utilization and telemetry freshness per cluster, to identify idle or non-reporting clusters."""
    return compute.compute_cluster_utilization(
        _read_current_clusters(spark, data_dir),
        read_table(spark, data_dir, "node_samples"),
        window,
    )


def approximate_active_compute(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Estimate the number of distinct clusters and instances used by each workspace."""
    return compute.estimate_active_compute(
        read_table(spark, data_dir, "node_samples"), window
    )


def ml_metric_history(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return recent metric values of non-deleted ML runs with their standard buckets, for plotting learning curves."""
    runs, metrics = _read_ml_tables(spark, data_dir)
    return ml_metrics.classify_metrics(
        ml_metrics.filter_live_run_metrics(metrics, runs, window)
    )


def ml_size_candidates(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the scored training set size candidates of non-deleted ML runs, for auditing inferred sizes."""
    return ml_metrics.score_size_candidates(
        ml_metric_history(spark, data_dir, window)
    ).drop("metric_step", "bucket")


def ml_metric_summary(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the latest and best value of each standard metric per non-deleted ML run."""
    runs, metrics = _read_ml_tables(spark, data_dir)
    summary = ml_metrics.summarize_metrics(
        ml_metrics.filter_recent_metrics(metrics, window)
    )
    return ml_metrics.filter_by_runs(summary, ml_metrics.filter_live_runs(runs, window))


def ml_training_size(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Infer the training set size of each non-deleted ML run based on its metric names."""
    runs, metrics = _read_ml_tables(spark, data_dir)
    sizes = ml_metrics.infer_training_sizes(
        ml_metrics.score_size_candidates(
            ml_metrics.filter_recent_metrics(metrics, window)
        )
    )
    return ml_metrics.filter_by_runs(sizes, ml_metrics.filter_live_runs(runs, window))


def ml_runs_report(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return each non-deleted ML run with its latest, best and primary metrics and its training set size."""
    return ml_runs.ml_runs_report(*_read_ml_tables(spark, data_dir), window)


def training_size_report(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Summarize training set sizes across non-deleted ML runs."""
    return ml_runs.build_training_size_report(*_read_ml_tables(spark, data_dir), window)


def experiment_leaderboard(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the top three non-deleted runs per ML experiment and primary metric."""
    return ml_runs.build_experiment_leaderboard(
        *_read_ml_tables(spark, data_dir), window
    )


def workspace_daily_operations(
    spark: SparkSession, data_dir: str, window: ReportWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Summarize cost, job runs, node utilization and ML runs per workspace and day."""
    return operations.summarize_daily_operations(
        cost.with_usage_cost(*_read_billing_tables(spark, data_dir)),
        _read_run_periods(spark, data_dir),
        read_table(spark, data_dir, "node_samples"),
        read_table(spark, data_dir, "ml_runs"),
        window,
    )


def _read_current_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return resources.get_current_jobs(read_table(spark, data_dir, "resource_changes"))


def _read_current_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return resources.get_current_clusters(
        read_table(spark, data_dir, "resource_changes")
    )


def _read_run_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_run_periods")


def _read_billing_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "billing_usage"), read_table(
        spark, data_dir, "list_prices"
    )


def _read_ml_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ml_runs"), read_table(
        spark, data_dir, "ml_metrics"
    )
