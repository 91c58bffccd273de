"""Tests for report edge cases: empty input, ties, boundary values and approximation error bounds."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from flawmill.functions.time import ReportWindow, parse_iso_time
from flawmill.operators.reports import (
    catalog,
    compute,
    cost,
    job_runs,
    ml_metrics,
    ml_runs,
    resources,
)
from flawmill.plans import discover_queries, reports, reports_sql
from tests.support import at, make_df, collect_rows, run_sql, collect_sorted_tuples

WINDOW = ReportWindow(at("2026-03-01"))
DAY = at("2026-02-10")


def at_hour(hours: float) -> datetime:
    return DAY + timedelta(hours=hours)


def test_parse_iso_time_accepts_only_iso_timestamps(spark):
    valid_inputs = {
        "2026-02-01T03:04:05": "2026-02-01T03:04:05",
        "2026-02-01 03:04:05.25Z": "2026-02-01T03:04:05.25",
        "2026-02-01T03:04:05+09:00": "2026-01-31T18:04:05",
        "2026-02-01T03:04-0130": "2026-02-01T04:34:00",
        "2026-02-01T03:04": "2026-02-01T03:04:00",
    }
    invalid_inputs = [
        None,
        "",
        "n/a",
        "2026",
        "2026-02-01",
        "03:04:05",
        "2026-02-31T00:00:00Z",
        "2026-02-01T25:00:00",
        "now",
    ]
    df = make_df(
        spark,
        "text string",
        [{"text": text} for text in [*valid_inputs, *invalid_inputs]],
    )
    parsed = dict(
        collect_sorted_tuples(
            df.select("text", parse_iso_time(F.col("text")).alias("time"))
        )
    )
    assert parsed == {
        **{text: at(timestamp) for text, timestamp in valid_inputs.items()},
        **dict.fromkeys(invalid_inputs),
    }


def test_deprecated_ratio_splits_days_at_local_midnight_and_rounds_half_up(spark):
    timestamps = [
        "2026-01-29T23:59:59.999999Z",
        "2026-01-30T15:00:00Z",
        "2026-01-30T14:59:59Z",
        *["2026-01-30T00:00:00Z"] * 31,
    ]
    rows = [
        {"ingested_at_utc": timestamp, "title": "DEPRECATED: x" if i == 2 else None}
        for i, timestamp in enumerate(timestamps)
    ]
    assert collect_sorted_tuples(
        catalog.compute_deprecated_ratio(
            make_df(spark, "weakness_bronze", rows), WINDOW
        )
    ) == [
        (date(2026, 1, 30), date(2026, 1, 30), 32, 1, 3.13),
        (date(2026, 1, 30), date(2026, 1, 31), 1, 0, 0.0),
    ]


def test_report_window_rejects_naive_datetime():
    with pytest.raises(ValueError):
        ReportWindow(datetime(2026, 3, 1))


def make_job_change(job_id: str, name: str | None, hour: int = 0) -> dict:
    return {
        "workspace_id": "w",
        "resource_kind": "job",
        "resource_id": job_id,
        "resource_name": name,
        "change_time": at_hour(hour),
    }


def make_run_period(
    job_id: str,
    run_id: str,
    start_hour: float,
    end_hour: float | None,
    state: str | None,
) -> dict:
    timestamps = {
        "period_start_time": at_hour(start_hour),
        "period_end_time": None if end_hour is None else at_hour(end_hour),
    }
    return {
        "workspace_id": "w",
        "job_id": job_id,
        "run_id": run_id,
        "result_state": state,
        **timestamps,
    }


def test_latest_run_uses_current_job_names_and_lexicographic_order(spark):
    changes = [
        make_job_change("1", "cwe"),
        make_job_change("1", "renamed", 1),
        make_job_change("2", None),
        make_job_change("2", "my CWE"),
        make_job_change("1001", None),
    ]
    periods = [
        make_run_period("1", "1", 0, 9, "SUCCEEDED"),
        make_run_period("2", "10", 0, 4, "FAILED"),
        make_run_period("2", "9", 0, 1, "SUCCEEDED"),
        make_run_period("2", "9", 3, 4, "FAILED"),
        make_run_period("2", "11", 5, 6, None),
        make_run_period("1001", "1", 7, None, "FAILED"),
    ]
    jobs = job_runs.select_jobs(
        resources.get_current_jobs(make_df(spark, "resource_changes", changes))
    )
    report = collect_rows(
        job_runs.latest_run_per_job(
            jobs, make_df(spark, "job_run_periods", periods), WINDOW
        )
    )
    assert [
        (
            r["job_name"],
            r["run_id"],
            r["latest_result_state"],
            r["run_duration_seconds"],
        )
        for r in report
    ] == [
        ("my CWE", "9", "SUCCEEDED", 7200),
        ("N/A", "1", "FAILED", None),
    ]


def test_job_reliability_counts_failures_since_last_success(spark):
    periods = [
        make_run_period("1", str(i), 0, end_hour, state)
        for i, (end_hour, state) in enumerate(
            [
                (1, "FAILED"),
                (2, "SUCCEEDED"),
                (2, "FAILED"),
                (3, "SKIPPED"),
                (None, "FAILED"),
                (4, None),
            ]
        )
    ]
    periods += [
        make_run_period("2", "1", 0, None, "SUCCEEDED"),
        make_run_period("2", "2", 0, None, "FAILED"),
        make_run_period("3", "1", 0, 1, None),
    ]
    runs = job_runs.rollup_runs(make_df(spark, "job_run_periods", periods))
    report = job_runs.compute_job_reliability(
        resources.get_current_jobs(make_df(spark, "resource_changes", [])), runs
    )
    assert collect_sorted_tuples(
        report, "job_id", "success_rate", "failures_since_success"
    ) == [
        ("1", 0.2, 1),
        ("2", 0.5, 1),
        ("3", None, 0),
    ]


def test_summary_reports_return_one_row_for_empty_input(spark):
    changes, samples, runs = (
        make_df(spark, name, [])
        for name in ("resource_changes", "node_samples", "ml_runs")
    )
    [latest_run] = collect_rows(
        job_runs.get_latest_run_overall(
            resources.get_current_jobs(changes),
            make_df(spark, "job_run_periods", []),
            WINDOW,
        )
    )
    assert list(latest_run.values())[:8] == [*["N/A"] * 5, "NO_DATA", None, None]
    assert latest_run["generated_at_kst"] == at("2026-03-01T09:00")
    [status] = collect_rows(
        compute.compute_status(resources.get_current_clusters(changes), samples, WINDOW)
    )
    assert list(status.values())[:14] == [
        0,
        None,
        None,
        0,
        0,
        0,
        0,
        *[None] * 6,
        "NO_DATA",
    ]
    [size_report] = collect_rows(
        ml_runs.build_training_size_report(
            runs, make_df(spark, "ml_metrics", []), WINDOW
        )
    )
    assert list(size_report.values())[:19] == [0, *[None] * 17, ""]


@pytest.mark.parametrize(
    "end, freshness",
    [("2026-02-28T22:00:00", "HEALTHY"), ("2026-02-28T21:59:59", "STALE")],
)
def test_compute_status_freshness_and_last_hour_boundaries(spark, end, freshness):
    samples = [
        {"cluster_id": "a", "instance_id": "i", "start_time": DAY, "end_time": at(end)},
        {
            "cluster_id": "b",
            "start_time": at("2026-01-01"),
            "end_time": at("2026-02-28T23:00:00"),
        },
    ]
    clusters = resources.get_current_clusters(make_df(spark, "resource_changes", []))
    status = compute.compute_status(
        clusters, make_df(spark, "node_samples", samples), WINDOW
    )
    columns = [
        "active_clusters_30d",
        "active_clusters_last_hour",
        "active_instances_last_hour",
        "telemetry_freshness",
    ]
    assert collect_sorted_tuples(status, *columns) == [(1, 1, 0, freshness)]


@pytest.fixture
def billing(spark):
    sku = {"cloud": "c", "sku_name": "s", "usage_unit": "U"}
    prices = [
        {
            **sku,
            "price_start_time": at_hour(0),
            "price_end_time": at_hour(2),
            "pricing": {"default": Decimal("0.00005")},
        },
        {
            **sku,
            "price_start_time": at_hour(2),
            "pricing": {
                "default": Decimal(9),
                "effective_list": {"default": Decimal(2)},
            },
        },
        {**sku, "price_start_time": at_hour(3), "currency_code": "EUR"},
    ]
    usage = [
        {
            **sku,
            "workspace_id": workspace_id,
            "usage_date": date(2026, 2, day),
            "usage_end_time": at_hour(hour),
            "usage_quantity": Decimal(quantity),
        }
        for workspace_id, day, hour, quantity in [
            ("w", 1, -1, 1),
            ("w", 2, 1, -1),
            ("w", 3, 2, 1),
            ("other", 4, 3, 1),
        ]
    ]
    return make_df(spark, "billing_usage", usage), make_df(spark, "list_prices", prices)


@pytest.mark.parametrize("broadcast_rows", [1, 100])
def test_price_intervals_are_half_open_and_may_overlap(billing, broadcast_rows):
    priced_usage = cost.with_usage_cost(*billing, broadcast_rows).select(
        F.day("usage_date").alias("day"), "currency_code", "cost"
    )
    assert collect_sorted_tuples(priced_usage) == [
        (1, "USD", 0),
        (2, "USD", Decimal("-0.00005")),
        (3, "USD", 2),
        (4, "EUR", 0),
        (4, "USD", 2),
    ]


def test_cost_report_for_one_workspace(billing):
    report = cost.build_cost_report(
        *billing, WINDOW, cost.Workspace("w", "Lab", "https://lab.example")
    )
    assert report.select(
        "workspace_name", "daily_cost_usd", "running_cost_usd", "total_cost_usd_30d"
    ).collect() == [
        ("Lab", 0.0, 0.0, 1.9999),
        ("Lab", -0.0001, -0.0001, 1.9999),
        ("Lab", 2.0, 1.9999, 1.9999),
    ]


def make_recent_metrics_df(spark, *points: tuple):
    rows = [
        {
            "run_id": "r",
            "metric_name": name,
            "metric_value": value,
            "metric_time": at_hour(hour),
            "metric_step": step,
        }
        for name, value, hour, step in points
    ]
    return ml_metrics.filter_recent_metrics(make_df(spark, "ml_metrics", rows), WINDOW)


def test_summarize_metrics_returns_latest_and_best_values(spark):
    metrics = make_recent_metrics_df(
        spark,
        ("VAL_R2_SCORE", 0.5, 1, 1),
        ("r2_score_X_val", 0.9, 1, None),
        ("test_mean_absolute_error", math.nan, 0, 0),
        ("test_mean_absolute_error", 3.0, 0, 0),
        ("test_mean_absolute_error", None, 1, 0),
        (" val_score", 1.0, 0, 0),
    )
    assert collect_sorted_tuples(ml_metrics.summarize_metrics(metrics)) == [
        ("r", "test_mae", 3, None, 3.0),
        ("r", "val_r2", 2, 0.5, 0.9),
    ]


def test_pruned_metrics_give_same_results_as_full_history(spark):
    choice = random.Random(3).choice
    names = ["val_r2_score", "r2_score_x_val", "val_mean_squared_error", "train_rows"]
    edge_values = [None, -1.0, 2e15]
    history = [
        (
            choice(names),
            choice([*edge_values, *range(9)]),
            choice(range(3)),
            choice([None, 0, 1]),
        )
        for _ in range(300)
    ]
    full_df = make_recent_metrics_df(spark, *history)
    pruned_df = ml_metrics.prune_metric_values(full_df)
    assert pruned_df.count() <= 4 * len(names)
    for transform in (
        ml_metrics.summarize_metrics,
        lambda df: ml_metrics.infer_training_sizes(
            ml_metrics.score_size_candidates(df)
        ),
    ):
        assert collect_sorted_tuples(
            transform(pruned_df).drop("points")
        ) == collect_sorted_tuples(transform(full_df).drop("points"))


def test_size_candidates_are_scored_by_name(spark):
    expected_scores = {
        "train_rows": 220,
        "my_dataset_record_num": 170,
        "row_count_train": 160,
        "train_records": 130,
        "training_score": 70,
    }
    invalid_points = [
        ("train_rows", value, 0, 0)
        for value in (0.0, -1.0, 1e15, math.nan, math.inf, None)
    ]
    candidates = ml_metrics.score_size_candidates(
        make_recent_metrics_df(
            spark,
            *[(name, 5.0, 0, 0) for name in [*expected_scores, "loss"]],
            *invalid_points,
        )
    )
    assert collect_sorted_tuples(
        candidates, "metric_name", "candidate_score"
    ) == sorted(expected_scores.items())
    low_score_df = candidates.where("candidate_score = 70")
    assert (
        ml_metrics.infer_training_sizes(low_score_df).count(),
        ml_metrics.infer_training_sizes(low_score_df, min_score=100).count(),
    ) == (1, 0)


def test_duration_quantiles_are_within_rank_error_bounds(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        f"""SELECT workspace_id, job_id, list_sort(list(run_duration_seconds)) AS durations
            FROM ({reports_sql.JOB_RUN_ROLLUP})
            WHERE result_state IS NOT NULL AND run_duration_seconds IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        (row["workspace_id"], row["job_id"]): row
        for row in collect_rows(reports.approximate_run_durations(spark, data_dir))
    }
    assert len(estimates) == len(exact_rows)
    for job in exact_rows:
        row, num_runs = estimates[job["workspace_id"], job["job_id"]], len(
            job["durations"]
        )
        assert row["runs"] == num_runs
        for percentile in (50, 95, 99):
            min_rank = max((percentile - 1) * num_runs // 100, 1)
            max_rank = math.ceil((percentile + 1) * num_runs / 100)
            assert (
                row[f"p{percentile}_seconds"]
                in job["durations"][min_rank - 1 : max_rank]
            )


def test_approximate_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    instance_id = F.when(F.col("id") > 1, F.col("id").cast("string")).when(
        F.col("id") == 1, ""
    )
    samples = spark.range(100_002).select(
        F.least("id", F.lit(2)).alias("workspace_id"),
        (F.col("id") % 700).alias("cluster_id"),
        instance_id.alias("instance_id"),
        F.lit(DAY).alias("start_time"),
    )
    columns = ["workspace_id", "active_clusters", "active_instances"]
    estimates = collect_sorted_tuples(
        compute.estimate_active_compute(samples, WINDOW), *columns
    )
    assert estimates == [
        (0, 1, 0),
        (1, 1, 1),
        (2, 700, pytest.approx(100_000, rel=0.03)),
    ]
    assert (
        collect_sorted_tuples(
            compute.estimate_active_compute(
                samples.union(samples).repartition(3), WINDOW
            ),
            *columns,
        )
        == estimates
    )


def test_active_compute_is_exact_for_small_workspaces(spark, data_dir):
    exact_sql = """SELECT workspace_id, count(*), count(DISTINCT cluster_id), count(DISTINCT instance_id) FROM node_samples
               WHERE start_time >= TIMESTAMPTZ '2026-01-30 00:00:00+00' GROUP BY 1 ORDER BY 1"""
    assert collect_sorted_tuples(
        reports.approximate_active_compute(spark, data_dir)
    ) == [tuple(row.values()) for row in run_sql(data_dir, exact_sql)]


@pytest.mark.parametrize(
    "query",
    [q for q in discover_queries().values() if q.__module__ == reports.__name__],
    ids=lambda q: q.__name__,
)
def test_report_plans_have_no_python_udfs_or_cross_joins(
    spark, tiny_dir, many_partitions, query
):
    plan = query(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [
        operator
        for operator in ("Python", "InArrow", "Cartesian", "NestedLoop")
        if operator in plan
    ]


def test_job_filter_is_applied_before_aggregating_run_periods(
    spark, tiny_dir, many_partitions
):
    plan = (
        reports.latest_run_per_job(spark, tiny_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.index("partial_max(run_name") < plan.index("LeftSemi, BuildRight")
