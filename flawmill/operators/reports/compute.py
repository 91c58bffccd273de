"""Reports on clusters and node utilization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.functions.time import ReportWindow, utc_hour
from flawmill.operators.relational import full_outer_join_all

CLUSTER_KEY = ["workspace_id", "cluster_id"]
HOUR_KEY = [*CLUSTER_KEY, "hour_start"]
GIB = 1024**3
STALE_AFTER_HOURS = 2

# Theta sketches retain 2^14 hashes: they are exact up to that cardinality, with a 0.8% standard error above it.
SKETCH_BITS = 14


def count_clusters(clusters: DataFrame) -> DataFrame:
    """Count all clusters, non-deleted clusters and non-deleted job clusters. The last two are null for empty input."""
    not_deleted = ~F.col("is_deleted")
    is_job_cluster = F.upper("cluster_source").eqNullSafe("JOB")
    return clusters.agg(
        F.count("*").alias("clusters_known"),
        F.sum(not_deleted.cast("int")).alias("clusters_not_deleted"),
        F.sum((not_deleted & is_job_cluster).cast("int")).alias(
            "job_clusters_not_deleted"
        ),
    )


def compute_node_utilization(samples: DataFrame, window: ReportWindow) -> DataFrame:
    """Summarize active clusters and nodes, average utilization and network traffic over the window in one row.

    Active clusters and nodes are also counted for the last hour. Samples are pre-aggregated by cluster and node in
    a single scan, and the exact distinct counts run on that result.
    """
    in_window = F.col("in_window")
    last_hour = F.col("last_hour")
    node_stats = (
        samples.withColumn("in_window", window.covers("start_time"))
        .withColumn("last_hour", F.col("end_time") >= window.hours_ago(1))
        .where(in_window | last_hour)
        .groupBy("cluster_id", "instance_id", "in_window", "last_hour")
        .agg(
            F.sum("cpu_user_percent").alias("cpu_sum"),
            F.count("cpu_user_percent").alias("cpu_count"),
            F.sum("mem_used_percent").alias("mem_sum"),
            F.count("mem_used_percent").alias("mem_count"),
            _sum_gib("network_sent_bytes").alias("sent"),
            _sum_gib("network_received_bytes").alias("received"),
            F.max("end_time").alias("end_time"),
        )
    )

    def when_in_window(name: str) -> Column:
        return F.when(in_window, F.col(name))

    def compute_mean(name: str) -> Column:
        return F.round(
            F.try_divide(
                F.sum(when_in_window(f"{name}_sum")),
                F.sum(when_in_window(f"{name}_count")),
            ),
            2,
        )

    return node_stats.agg(
        F.count_distinct(when_in_window("cluster_id")).alias("active_clusters_30d"),
        F.count_distinct(when_in_window("instance_id")).alias("active_instances_30d"),
        F.count_distinct(F.when(last_hour, F.col("cluster_id"))).alias(
            "active_clusters_last_hour"
        ),
        F.count_distinct(F.when(last_hour, F.col("instance_id"))).alias(
            "active_instances_last_hour"
        ),
        compute_mean("cpu").alias("avg_cpu_user_percent_30d"),
        compute_mean("mem").alias("avg_mem_used_percent_30d"),
        F.round(F.sum(when_in_window("sent")), 3).alias("network_sent_gb_30d"),
        F.round(F.sum(when_in_window("received")), 3).alias("network_received_gb_30d"),
        F.max(when_in_window("end_time")).alias("last_observed"),
    )


def compute_status(
    clusters: DataFrame, samples: DataFrame, window: ReportWindow
) -> DataFrame:
    """Return exactly one row with cluster counts, node utilization and telemetry freshness."""
    status = full_outer_join_all(
        count_clusters(clusters), compute_node_utilization(samples, window)
    )
    return status.select(
        "*",
        *window.both_zones(F.col("last_observed"), "last_observed"),
        _freshness_status(window),
        *window.generated_at(),
    ).drop("last_observed")


def compute_cluster_utilization(
    clusters: DataFrame, samples: DataFrame, window: ReportWindow
) -> DataFrame:
    """Compute utilization and freshness per cluster, including clusters that appear in only one of the inputs."""
    utilization = (
        samples.where(window.covers("start_time"))
        .groupBy(*CLUSTER_KEY)
        .agg(
            F.count("*").alias("samples"),
            F.count_distinct("instance_id").alias("instances"),
            *_mean_load(),
            _sum_gib("network_sent_bytes").alias("network_sent_gb"),
            _sum_gib("network_received_bytes").alias("network_received_gb"),
            F.max("end_time").alias("last_observed"),
        )
    )
    return (
        clusters.select(*CLUSTER_KEY, "cluster_name", "is_deleted")
        .join(utilization, CLUSTER_KEY, "full")
        .fillna(0, ["samples", "instances"])
        .select("*", _freshness_status(window))
    )


def hourly_load(samples: DataFrame) -> DataFrame:
    """Aggregate utilization per cluster and UTC hour. Supports batch and streaming input."""
    return samples.groupBy(
        *CLUSTER_KEY, utc_hour("start_time").alias("hour_start")
    ).agg(
        F.count("*").alias("samples"),
        *_mean_load(),
        F.sum("network_sent_bytes").alias("network_sent_bytes"),
        F.sum("network_received_bytes").alias("network_received_bytes"),
        F.max("end_time").alias("last_observed"),
    )


def estimate_active_compute(samples: DataFrame, window: ReportWindow) -> DataFrame:
    """Estimate distinct cluster and node counts per workspace. Row order and duplicates do not affect the estimates."""

    def estimate_distinct(name: str) -> Column:
        # Hash each value first, because theta sketches ignore empty strings.
        value_hash = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        return F.theta_sketch_estimate(F.theta_sketch_agg(value_hash, SKETCH_BITS))

    return (
        samples.where(window.covers("start_time"))
        .groupBy("workspace_id")
        .agg(
            F.count("*").alias("samples"),
            estimate_distinct("cluster_id").alias("active_clusters"),
            estimate_distinct("instance_id").alias("active_instances"),
        )
    )


def _mean_load() -> list[Column]:
    return [
        F.avg(name).alias(f"avg_{name}")
        for name in ("cpu_user_percent", "mem_used_percent")
    ]


def _sum_gib(byte_column: str) -> Column:
    # Sum as doubles, because total traffic across all nodes can overflow a 64-bit integer.
    return F.sum(F.col(byte_column).cast("double")) / GIB


def _freshness_status(window: ReportWindow) -> Column:
    last_observed = F.col("last_observed")
    return (
        F.when(last_observed.isNull(), "NO_DATA")
        .when(last_observed < window.hours_ago(STALE_AFTER_HOURS), "STALE")
        .otherwise("HEALTHY")
        .alias("telemetry_freshness")
    )
