"""Reports on job runs, which the platform records as periods of at most an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawmill.functions.time import ReportWindow, seconds_between
from flawmill.operators.relational import (
    LookupTable,
    enrich,
    latest_overall,
    latest_per_key,
    salted_join,
    full_outer_join_all,
)
from flawmill.sources.scratch import checkpoint

JOB_KEY = ["workspace_id", "job_id"]
RUN_KEY = [*JOB_KEY, "run_id"]
NOT_AVAILABLE = "N/A"


def select_jobs(
    jobs: DataFrame, keyword: str = "cwe", include_id: str = "1001"
) -> DataFrame:
    """Return jobs whose current name contains ``keyword`` (case-insensitive) or whose ID is ``include_id``."""
    return jobs.where(
        F.lower("job_name").contains(keyword.lower()) | (F.col("job_id") == include_id)
    )


def rollup_runs(periods: DataFrame) -> DataFrame:
    """Aggregate periods into one row per run. Supports batch and streaming input.

    Each string attribute takes its maximum value across periods, not its latest, and the duration excludes
    gaps between periods.
    """
    attributes = [
        "run_name",
        "trigger_type",
        "run_type",
        "result_state",
        "termination_code",
    ]
    return periods.groupBy(*RUN_KEY).agg(
        *[F.max(name).alias(name) for name in attributes],
        F.min("period_start_time").alias("run_start_time"),
        F.max("period_end_time").alias("run_end_time"),
        F.sum(seconds_between("period_start_time", "period_end_time")).alias(
            "run_duration_seconds"
        ),
        F.count("*").alias("periods"),
    )


def rollup_recent_runs(
    periods: DataFrame, window: ReportWindow, jobs: DataFrame | None = None
) -> DataFrame:
    """Apply :func:`rollup_runs` to periods that start within the window, optionally filtered to ``jobs``."""
    recent = periods.where(window.covers("period_start_time"))
    return rollup_runs(
        recent
        if jobs is None
        else LookupTable(jobs.select(*JOB_KEY), JOB_KEY).keep(recent)
    )


def latest_run_per_job(
    jobs: DataFrame, periods: DataFrame, window: ReportWindow
) -> DataFrame:
    """Return the latest finished run for each job in ``jobs``, newest first."""
    return _build_run_report(_get_latest_runs(jobs, periods, window), window).orderBy(
        F.desc("latest_time_utc"), *JOB_KEY
    )


def get_latest_run_overall(
    jobs: DataFrame, periods: DataFrame, window: ReportWindow
) -> DataFrame:
    """Return exactly one row with the latest finished run across ``jobs``, or placeholders if there is none."""
    latest_run = latest_overall(
        _get_latest_runs(jobs, periods, window), ["run_end_time", "run_id", *JOB_KEY]
    )
    placeholders = {
        **dict.fromkeys([*RUN_KEY, "run_name"], NOT_AVAILABLE),
        "result_state": "NO_DATA",
    }
    return _build_run_report(
        full_outer_join_all(latest_run).fillna(placeholders), window
    )


def compute_job_reliability(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each job's success rate, mean duration and number of failures since its last success."""
    runs = checkpoint(
        runs.select(*RUN_KEY, "result_state", "run_end_time", "run_duration_seconds")
    )
    is_finished = F.col("result_state").isNotNull()
    is_successful = F.col("result_state") == "SUCCEEDED"
    last_success = F.max(F.when(is_successful, F.col("run_end_time"))).alias(
        "last_success_time"
    )
    job_stats = runs.groupBy(*JOB_KEY).agg(
        F.count("*").alias("runs"),
        F.count_if(is_finished).alias("finished_runs"),
        F.count_if(is_successful).alias("succeeded_runs"),
        F.try_divide(F.count_if(is_successful), F.count_if(is_finished)).alias(
            "success_rate"
        ),
        F.avg(F.when(is_finished, F.col("run_duration_seconds"))).alias(
            "mean_duration_seconds"
        ),
        last_success,
    )
    failures_since_success = salted_join(
        runs.where(~is_successful).select(*RUN_KEY, "run_end_time"),
        job_stats.select(*JOB_KEY, "last_success_time"),
        JOB_KEY,
        "inner",
        F.col("run_end_time") > F.col("last_success_time"),
    )
    failure_streaks = failures_since_success.groupBy(*JOB_KEY).agg(
        F.count("*").alias("streak")
    )
    total_failures = F.col("finished_runs") - F.col("succeeded_runs")
    return enrich(job_stats, failure_streaks, jobs, key=JOB_KEY).select(
        *JOB_KEY,
        F.coalesce("job_name", F.lit(NOT_AVAILABLE)).alias("job_name"),
        *job_stats.columns[len(JOB_KEY) :],
        F.when(F.col("last_success_time").isNull(), total_failures)
        .otherwise(F.coalesce("streak", F.lit(0)))
        .alias("failures_since_success"),
    )


def estimate_run_durations(runs: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate p50, p95 and p99 durations of finished runs per job, with a relative rank error of ``1 / accuracy``."""
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    estimates = F.percentile_approx(
        "run_duration_seconds", list(quantiles.values()), accuracy
    )
    return (
        runs.dropna(subset=["result_state", "run_duration_seconds"])
        .groupBy(*JOB_KEY)
        .agg(
            F.count("*").alias("runs"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def _get_latest_runs(
    jobs: DataFrame, periods: DataFrame, window: ReportWindow
) -> DataFrame:
    jobs = checkpoint(jobs)
    finished_runs = rollup_recent_runs(periods, window, jobs).where(
        F.col("result_state").isNotNull()
    )
    return latest_per_key(finished_runs, JOB_KEY, ["run_end_time", "run_id"]).join(
        jobs, JOB_KEY
    )


def _build_run_report(runs: DataFrame, window: ReportWindow) -> DataFrame:
    return runs.select(
        *JOB_KEY,
        F.coalesce("job_name", F.lit(NOT_AVAILABLE)).alias("job_name"),
        "run_id",
        "run_name",
        F.col("result_state").alias("latest_result_state"),
        "trigger_type",
        "run_type",
        "termination_code",
        "run_duration_seconds",
        *window.both_zones(F.col("run_start_time"), "run_start_time"),
        *window.both_zones(F.col("run_end_time"), "latest_time"),
        *window.generated_at(),
    )
