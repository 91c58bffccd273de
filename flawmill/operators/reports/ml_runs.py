"""Reports on recent ML runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.functions.time import ReportWindow, seconds_between
from flawmill.operators.relational import (
    enrich,
    summarize_distinct_values,
    full_outer_join_all,
    top_per_key,
)
from flawmill.operators.reports.ml_metrics import (
    METRIC_NAMES_BY_BUCKET,
    HIGHER_IS_BETTER,
    prune_metric_values,
    filter_live_runs,
    filter_by_runs,
    filter_recent_metrics,
    score_size_candidates,
    summarize_metrics,
    infer_training_sizes,
)

# A run's primary metric is the first of these buckets with a non-null latest value.
PRIMARY_BUCKETS = [
    "test_r2",
    "val_r2",
    "training_r2",
    "test_score",
    "val_score",
    "training_score",
    "test_rmse",
    "val_rmse",
    "training_rmse",
]


def pivot_metrics(summary: DataFrame) -> DataFrame:
    """Pivot a metric summary to one row per run, with each bucket's latest and best value."""
    columns = []
    for bucket in METRIC_NAMES_BY_BUCKET:
        in_bucket = F.col("bucket") == bucket
        best_suffix = "max" if bucket in HIGHER_IS_BETTER else "min"
        columns.append(
            F.max(F.when(in_bucket, F.col("latest_value"))).alias(f"{bucket}_latest")
        )
        columns.append(
            F.max(F.when(in_bucket, F.col("best_value"))).alias(
                f"{bucket}_{best_suffix}"
            )
        )
    return summary.groupBy("run_id").agg(*columns)


def ml_runs_report(
    runs: DataFrame, metrics: DataFrame, window: ReportWindow
) -> DataFrame:
    """Report each live run's standard metrics, primary metric and training size, most recently active first."""
    metrics = prune_metric_values(filter_recent_metrics(metrics, window))
    standard_metrics = pivot_metrics(summarize_metrics(metrics))
    sizes = infer_training_sizes(score_size_candidates(metrics))
    metric_names = summarize_distinct_values(metrics, "metric_name", by=["run_id"])
    has_size = F.col("training_data_count").isNotNull()
    report = enrich(
        filter_live_runs(runs, window),
        standard_metrics,
        sizes,
        metric_names,
        key=["run_id"],
    ).select(
        "workspace_id",
        "experiment_id",
        "run_id",
        "run_name",
        "status",
        "created_by",
        *window.both_zones(F.col("start_time"), "run_start_time"),
        *window.both_zones(F.col("end_time"), "run_end_time"),
        seconds_between("start_time", "end_time").alias("run_duration_seconds"),
        *standard_metrics.drop("run_id").columns,
        F.lit("regression").alias("model_family"),
        *_primary_metric(),
        "training_data_count",
        F.when(has_size, "metrics_history")
        .otherwise("not_found")
        .alias("training_data_count_source"),
        "training_data_count_key",
        *window.both_zones(F.col("observed_at"), "training_data_count_observed_at"),
        F.col("profile").alias("metric_keys_detected"),
        *window.generated_at(),
    )
    return report.orderBy(
        F.coalesce("run_end_time_utc", "run_start_time_utc").desc(), F.desc("run_id")
    )


def build_training_size_report(
    runs: DataFrame, metrics: DataFrame, window: ReportWindow
) -> DataFrame:
    """Return exactly one row with training size statistics, the latest run with a size, and candidate metric names."""
    runs = filter_live_runs(runs, window)
    candidates = score_size_candidates(
        prune_metric_values(filter_recent_metrics(metrics, window))
    )
    enriched_runs = enrich(runs, infer_training_sizes(candidates), key=["run_id"])
    size = F.col("training_data_count")
    size_stats = enriched_runs.agg(
        F.count("*").alias("total_runs_30d"),
        F.sum(size.isNotNull().cast("int")).alias("runs_with_training_data_count"),
        F.max(size).alias("max_training_data_count"),
        F.min(size).alias("min_training_data_count"),
        F.round(F.avg(size), 2).alias("avg_training_data_count"),
        F.max_by(
            F.struct(*enriched_runs.columns),
            F.when(
                size.isNotNull(),
                F.struct(F.coalesce("end_time", "start_time"), "run_id"),
            ),
        ).alias("latest"),
    )
    metric_names = summarize_distinct_values(
        filter_by_runs(candidates.select("run_id", "metric_name").distinct(), runs),
        "metric_name",
    )
    latest_run = F.col("latest")
    return full_outer_join_all(size_stats, metric_names).select(
        *size_stats.drop("latest").columns,
        *[
            latest_run[name].alias(f"latest_{name}")
            for name in ("workspace_id", "experiment_id", "run_id", "run_name")
        ],
        latest_run["status"].alias("latest_run_status"),
        latest_run["training_data_count"].alias("latest_training_data_count"),
        latest_run["training_data_count_key"].alias("latest_training_data_key"),
        *window.both_zones(latest_run["start_time"], "latest_run_start_time"),
        *window.both_zones(latest_run["end_time"], "latest_run_end_time"),
        *window.both_zones(latest_run["observed_at"], "latest_metric_time"),
        F.col("profile").alias("metric_like_keys_30d"),
        *window.generated_at(),
    )


def build_experiment_leaderboard(
    runs: DataFrame, metrics: DataFrame, window: ReportWindow, k: int = 3
) -> DataFrame:
    """Return the top ``k`` live runs per experiment, ranked separately for each primary metric."""
    metrics = prune_metric_values(filter_recent_metrics(metrics, window))
    value = F.col("primary_metric_latest")
    primary_metrics = pivot_metrics(summarize_metrics(metrics)).select(
        "run_id", *_primary_metric()
    )
    eligible_runs = enrich(
        filter_live_runs(runs, window).join(
            primary_metrics.where(value.isNotNull() & ~F.isnan(value)), "run_id"
        ),
        infer_training_sizes(score_size_candidates(metrics)),
        key=["run_id"],
    )
    group_key = ["workspace_id", "experiment_id", "primary_metric_name"]
    higher_is_better = F.col("primary_metric_name").isin(
        [METRIC_NAMES_BY_BUCKET[bucket][0] for bucket in HIGHER_IS_BETTER]
    )
    ranking_score = F.when(higher_is_better, value).otherwise(-value)
    return top_per_key(
        eligible_runs, group_key, [ranking_score.desc(), F.desc("run_id")], k
    ).select(
        *group_key,
        "rank",
        "run_id",
        "run_name",
        "primary_metric_latest",
        "training_data_count",
    )


def _primary_metric() -> list[Column]:
    latest = {
        METRIC_NAMES_BY_BUCKET[bucket][0]: F.col(f"{bucket}_latest")
        for bucket in PRIMARY_BUCKETS
    }
    return [
        F.coalesce(
            *[F.when(value.isNotNull(), name) for name, value in latest.items()]
        ).alias("primary_metric_name"),
        F.coalesce(*latest.values()).alias("primary_metric_latest"),
    ]
