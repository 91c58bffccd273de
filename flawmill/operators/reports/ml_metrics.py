"""Derive model quality and training set size from ML run metrics with free-form names.

The reports pre-aggregate the metric history before joining it to the runs table, so a run that logs many values
does not become a hot join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.functions.time import ReportWindow
from flawmill.operators.relational import balanced_join, top_per_key
from flawmill.sources.scratch import materialize

BUCKET_KEY = ["run_id", "bucket"]

# Maps each standard metric bucket (one measure on one data split) to its accepted metric names.
# The first name is the canonical one.
METRIC_NAMES_BY_BUCKET = {
    "training_score": ["training_score"],
    "val_score": ["val_score"],
    "test_score": ["test_score"],
    "training_r2": ["training_r2_score", "r2_score_x_train"],
    "val_r2": ["val_r2_score", "r2_score_x_val"],
    "test_r2": ["test_r2_score", "r2_score_x_test"],
    "training_rmse": ["training_root_mean_squared_error"],
    "val_rmse": ["val_root_mean_squared_error"],
    "test_rmse": ["test_root_mean_squared_error"],
    "training_mse": ["training_mean_squared_error", "mean_squared_error_x_train"],
    "val_mse": ["val_mean_squared_error", "mean_squared_error_x_val"],
    "test_mse": ["test_mean_squared_error", "mean_squared_error_x_test"],
    "training_mae": ["training_mean_absolute_error"],
    "val_mae": ["val_mean_absolute_error"],
    "test_mae": ["test_mean_absolute_error"],
}
HIGHER_IS_BETTER = [
    bucket for bucket in METRIC_NAMES_BY_BUCKET if bucket.endswith(("_score", "_r2"))
]

# Metric names that explicitly identify a training set size.
TRAINING_SIZE_METRIC_NAMES = [
    "training_example_count",
    "training_sample_count",
    "training_row_count",
    "training_rows",
    "train_example_count",
    "train_sample_count",
    "train_row_count",
    "train_rows",
    "dataset_row_count",
    "dataset_rows",
    "num_train_rows",
    "num_train_samples",
]

# Regex fragments for metric names that suggest a training set size: dataset, unit and quantity terms.
_DATA = "(train|dataset)"
_UNIT = "(example|sample|row|record)"
_AMOUNT = "(count|num|size)"


def filter_live_runs(runs: DataFrame, window: ReportWindow) -> DataFrame:
    """Return live runs: those that are not deleted and started within the window."""
    return runs.where(F.col("delete_time").isNull() & window.covers("start_time"))


def filter_recent_metrics(metrics: DataFrame, window: ReportWindow) -> DataFrame:
    """Return metric values logged within the window, with lowercased metric names."""
    return metrics.where(window.covers("metric_time")).withColumn(
        "metric_name", F.lower("metric_name")
    )


def prune_metric_values(metrics: DataFrame) -> DataFrame:
    """Keep only the latest, maximum and minimum values and the latest plausible training size per run and metric.

    The result is computed in one scan and materialized, so a report that reuses it reads the history only once.
    """
    value = F.col("metric_value")
    point = F.struct("metric_time", "metric_step", "metric_value")
    latest_size = F.max_by(
        point,
        F.when(_is_plausible_size(value), F.struct("metric_time", "metric_value")),
    )
    candidates = [
        F.max(point),
        F.max_by(point, value),
        F.min_by(point, value),
        latest_size,
    ]
    per_metric = metrics.groupBy("run_id", "metric_name").agg(
        F.array_distinct(F.array(*candidates)).alias("points")
    )
    return materialize(
        per_metric.select("run_id", "metric_name", F.inline(F.array_compact("points")))
    )


def filter_by_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep rows whose ``run_id`` is in ``runs``. The input should already be reduced to a few rows per run."""
    return df.join(runs, "run_id", "left_semi")


def filter_live_run_metrics(
    metrics: DataFrame, runs: DataFrame, window: ReportWindow
) -> DataFrame:
    """Return the unaggregated metric values that live runs logged within the window."""
    live_run_ids = filter_live_runs(runs, window).select("run_id")
    return balanced_join(
        filter_recent_metrics(metrics, window), live_run_ids, ["run_id"], "left_semi"
    )


def classify_metrics(metrics: DataFrame) -> DataFrame:
    """Add the ``bucket`` for each lowercased metric name, or null for non-standard metrics."""
    bucket = F.coalesce(
        *[
            F.when(F.col("metric_name").isin(aliases), name)
            for name, aliases in METRIC_NAMES_BY_BUCKET.items()
        ]
    )
    return metrics.withColumn("bucket", bucket)


def summarize_metrics(metrics: DataFrame) -> DataFrame:
    """Compute the value count, latest value and best value per run and bucket. Supports batch and streaming input.

    The latest value is chosen by time, then step, then value, regardless of arrival order. NaN sorts above all numbers.
    """
    is_standard = F.col("metric_name").isin(
        [name for names in METRIC_NAMES_BY_BUCKET.values() for name in names]
    )
    best_value = F.when(
        F.col("bucket").isin(HIGHER_IS_BETTER), F.max("metric_value")
    ).otherwise(F.min("metric_value"))
    return (
        classify_metrics(metrics.where(is_standard))
        .groupBy(*BUCKET_KEY)
        .agg(
            F.count("*").alias("points"),
            F.max(F.struct("metric_time", "metric_step", "metric_value"))[
                "metric_value"
            ].alias("latest_value"),
            best_value.alias("best_value"),
        )
    )


def score_size_candidates(metrics: DataFrame) -> DataFrame:
    """Return plausible training set sizes, with a ``candidate_score`` for how strongly the metric name matches."""
    name = F.col("metric_name")
    value = F.col("metric_value")
    score = (
        F.when(name.isin(TRAINING_SIZE_METRIC_NAMES), 220)
        .when(name.rlike(f"(?s){_DATA}.*{_UNIT}.*{_AMOUNT}"), 170)
        .when(name.rlike(f"(?s){_UNIT}.*{_AMOUNT}.*{_DATA}"), 160)
        .when(name.rlike(f"(?s){_DATA}.*{_UNIT}"), 130)
        .otherwise(70)
    )
    is_candidate = _is_plausible_size(value) & name.rlike(f"{_DATA}|{_UNIT}")
    return metrics.where(is_candidate).withColumn("candidate_score", score)


def infer_training_sizes(candidates: DataFrame, min_score: int = 0) -> DataFrame:
    """Select the highest-scoring training size candidate for each run.

    Even ``training_score`` is a weak candidate; set ``min_score`` above 70 to exclude such false positives.
    """
    order_by = [
        F.desc("candidate_score"),
        F.desc("metric_time"),
        F.desc("metric_value"),
        "metric_name",
    ]
    return top_per_key(
        candidates.where(F.col("candidate_score") >= min_score), ["run_id"], order_by, 1
    ).select(
        "run_id",
        F.col("metric_value").alias("training_data_count"),
        F.col("metric_name").alias("training_data_count_key"),
        F.col("metric_time").alias("observed_at"),
        "candidate_score",
    )


def _is_plausible_size(value: Column) -> Column:
    return (value > 0) & (value < 1e15)
