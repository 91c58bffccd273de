"""Daily workspace summary across billing, jobs, nodes and ML runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from flawmill.functions.time import ReportWindow, utc_date
from flawmill.operators.relational import full_outer_join_all
from flawmill.operators.reports.cost import compute_daily_cost
from flawmill.operators.reports.job_runs import rollup_recent_runs
from flawmill.operators.reports.ml_metrics import filter_live_runs


def summarize_daily_operations(
    priced_usage: DataFrame,
    periods: DataFrame,
    samples: DataFrame,
    ml_runs: DataFrame,
    window: ReportWindow,
) -> DataFrame:
    """Return one row per workspace and UTC day with any activity. Each source is aggregated by day before the join."""
    daily_cost = compute_daily_cost(
        priced_usage.where(window.covers_date("usage_date"))
    ).select(
        "workspace_id",
        F.col("usage_date").alias("activity_date"),
        F.col("daily_cost_usd").cast("double"),
    )
    job_stats = _group_by_day(
        rollup_recent_runs(periods, window), "run_start_time"
    ).agg(
        F.count("*").alias("job_runs"),
        F.count_if(F.col("result_state") == "FAILED").alias("failed_job_runs"),
    )
    node_stats = _group_by_day(
        samples.where(window.covers("start_time")), "start_time"
    ).agg(
        F.count("*").alias("node_samples"),
        F.count_distinct("cluster_id").alias("active_clusters"),
        F.avg("cpu_user_percent").alias("avg_cpu_user_percent"),
    )
    ml_stats = _group_by_day(filter_live_runs(ml_runs, window), "start_time").agg(
        F.count("*").alias("ml_runs")
    )
    return full_outer_join_all(
        daily_cost,
        job_stats,
        node_stats,
        ml_stats,
        key=["workspace_id", "activity_date"],
    ).fillna(
        0, ["job_runs", "failed_job_runs", "node_samples", "active_clusters", "ml_runs"]
    )


def _group_by_day(df: DataFrame, time_column: str) -> GroupedData:
    return df.groupBy("workspace_id", utc_date(time_column).alias("activity_date"))
