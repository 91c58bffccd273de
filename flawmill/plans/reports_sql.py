"""DuckDB SQL for the dashboard reports over the default window. Timestamps are returned as timezone-naive UTC."""

from flawmill.operators.reports.ml_metrics import TRAINING_SIZE_METRIC_NAMES
from flawmill.plans.catalog_sql import IS_DEPRECATED, SEARCH_TEXT

_NOW = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"
_START = "TIMESTAMPTZ '2026-01-30 00:00:00+00'"
_START_DATE = "DATE '2026-01-30'"


def _utc_and_kst_sql(timestamp: str, prefix: str) -> str:
    return f"timezone('UTC', {timestamp}) AS {prefix}_utc, timezone('UTC', {timestamp}) + INTERVAL 9 HOUR AS {prefix}_kst"


def _rounded_percent_sql(numerator: str, denominator: str, scale: int) -> str:
    return f"((2 * {100 * 10**scale} * {numerator} + {denominator}) // (2 * {denominator})) / {10**scale}"


_GENERATED_AT_COLUMNS = _utc_and_kst_sql(_NOW, "generated_at")

_INGESTS = rf"""
WITH spelled AS (
    SELECT *, regexp_extract(ingested_at_utc,
        '^(\d\d\d\d-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?$',
        ['minute', 'second', 'zone']) AS part
    FROM weakness_bronze)
SELECT *, try_cast(part.minute || coalesce(nullif(part.second, ''), ':00') || coalesce(nullif(part.zone, ''), 'Z')
                   AS TIMESTAMPTZ) AS written,
       timezone('UTC', written)::DATE AS utc_day, (timezone('UTC', written) + INTERVAL 9 HOUR)::DATE AS kst_day
FROM spelled WHERE written >= {_START}"""

LAYER_COUNTS = f"""
SELECT {_GENERATED_AT_COLUMNS}, count(*) AS bronze_count, count(*) FILTER (NOT {IS_DEPRECATED}) AS silver_count,
       bronze_count - silver_count AS count_gap
FROM weakness_bronze"""

INGEST_TREND = f"""
SELECT utc_day AS ingest_date_utc, kst_day AS ingest_date_kst, count(*) AS ingested_rows,
       count(DISTINCT source_version_id) AS distinct_source_versions, {_utc_and_kst_sql("max(written)", "latest_ingest_time")}
FROM ({_INGESTS}) GROUP BY 1, 2 ORDER BY 1, 2"""

DEPRECATED_RATIO = f"""
SELECT utc_day AS metric_date_utc, kst_day AS metric_date_kst, count(*) AS total_rows,
       count(*) FILTER ({IS_DEPRECATED}) AS deprecated_rows,
       {_rounded_percent_sql("deprecated_rows", "total_rows", 2)} AS deprecated_ratio_pct
FROM ({_INGESTS}) GROUP BY 1, 2 ORDER BY 1, 2"""

SEARCH_TEXT_QUALITY = f"""
SELECT utc_day AS metric_date_utc, kst_day AS metric_date_kst, count(*) AS evaluated_rows,
       count(*) FILTER (coalesce({SEARCH_TEXT}, '') = '') AS empty_search_text_rows,
       {_rounded_percent_sql("empty_search_text_rows", "evaluated_rows", 4)} AS empty_search_text_ratio_pct
FROM ({_INGESTS}) WHERE NOT {IS_DEPRECATED} GROUP BY 1, 2 ORDER BY 1, 2"""

CURRENT_RESOURCES = """
SELECT DISTINCT ON (workspace_id, resource_kind, resource_id)
       * REPLACE (timezone('UTC', change_time) AS change_time, timezone('UTC', delete_time) AS delete_time)
FROM resource_changes
ORDER BY change_time DESC, resource_name DESC NULLS LAST, cluster_source DESC NULLS LAST, delete_time DESC NULLS LAST"""

_JOBS = f"""
SELECT workspace_id, resource_id AS job_id, resource_name AS job_name
FROM ({CURRENT_RESOURCES}) WHERE resource_kind = 'job'"""

_CLUSTERS = f"SELECT *, resource_id AS cluster_id FROM ({CURRENT_RESOURCES}) WHERE resource_kind = 'cluster'"

CATALOG_JOBS_SQL = (
    f"FROM ({_JOBS}) WHERE contains(lower(job_name), 'cwe') OR job_id = '1001'"
)

JOB_RUN_ROLLUP_TEMPLATE = """
SELECT workspace_id, job_id, run_id,
       max(COLUMNS(['run_name', 'trigger_type', 'run_type', 'result_state', 'termination_code'])),
       timezone('UTC', min(period_start_time)) AS run_start_time, timezone('UTC', max(period_end_time)) AS run_end_time,
       sum(floor(epoch(period_end_time)) - floor(epoch(period_start_time)))::BIGINT AS run_duration_seconds,
       count(*) AS periods
FROM job_run_periods WHERE {condition} GROUP BY ALL"""

JOB_RUN_ROLLUP = JOB_RUN_ROLLUP_TEMPLATE.format(
    condition=f"period_start_time >= {_START}"
)

CATALOG_JOB_RUNS = f"FROM ({JOB_RUN_ROLLUP}) SEMI JOIN ({CATALOG_JOBS_SQL}) USING (workspace_id, job_id)"

LATEST_RUN_PER_JOB = f"""
SELECT DISTINCT ON (workspace_id, job_id)
       workspace_id, job_id, coalesce(job_name, 'N/A') AS job_name, run_id, run_name,
       result_state AS latest_result_state, trigger_type, run_type, termination_code, run_duration_seconds,
       run_start_time AS run_start_time_utc, run_start_time + INTERVAL 9 HOUR AS run_start_time_kst,
       run_end_time AS latest_time_utc, run_end_time + INTERVAL 9 HOUR AS latest_time_kst, {_GENERATED_AT_COLUMNS}
FROM ({JOB_RUN_ROLLUP}) JOIN ({CATALOG_JOBS_SQL}) USING (workspace_id, job_id)
WHERE result_state IS NOT NULL ORDER BY run_end_time DESC NULLS LAST, run_id DESC"""

LATEST_RUN_OVERALL = f"""
WITH choices AS (
    SELECT * REPLACE (coalesce(run_name, 'N/A') AS run_name), false AS placeholder FROM ({LATEST_RUN_PER_JOB})
    UNION ALL BY NAME
    SELECT 'N/A' AS workspace_id, 'N/A' AS job_id, 'N/A' AS job_name, 'N/A' AS run_id, 'N/A' AS run_name,
           'NO_DATA' AS latest_result_state, {_GENERATED_AT_COLUMNS}, true AS placeholder)
SELECT * EXCLUDE (placeholder) FROM choices
ORDER BY placeholder, latest_time_utc DESC NULLS LAST, run_id DESC, workspace_id DESC, job_id DESC LIMIT 1"""

JOB_RELIABILITY = f"""
WITH history AS (
    SELECT *, max(run_end_time) FILTER (result_state = 'SUCCEEDED') OVER (PARTITION BY workspace_id, job_id) AS success
    FROM ({JOB_RUN_ROLLUP}))
SELECT workspace_id, job_id, coalesce(job_name, 'N/A') AS job_name, count(*) AS runs,
       count(result_state) AS finished_runs, count(*) FILTER (result_state = 'SUCCEEDED') AS succeeded_runs,
       succeeded_runs / nullif(finished_runs, 0) AS success_rate,
       avg(run_duration_seconds) FILTER (result_state IS NOT NULL) AS mean_duration_seconds,
       max(success) AS last_success_time,
       count(*) FILTER (result_state <> 'SUCCEEDED' AND (success IS NULL OR run_end_time > success))
           AS failures_since_success
FROM history LEFT JOIN ({_JOBS}) USING (workspace_id, job_id) GROUP BY 1, 2, 3"""

# Priced usage with amounts kept as exact decimals.
EXACT_USAGE = """
SELECT u.workspace_id, u.usage_date, timezone('UTC', u.usage_end_time) AS usage_end_time, u.cloud, u.sku_name,
       u.usage_unit, u.billing_origin_product, u.usage_quantity,
       timezone('UTC', p.price_start_time) AS price_start_time,
       coalesce(p.pricing['effective_list']['default'], p.pricing['default']) AS unit_list_price,
       coalesce(p.currency_code, 'USD') AS currency_code,
       u.usage_quantity::DECIMAL(20, 6) * coalesce(unit_list_price, 0) AS cost
FROM billing_usage u LEFT JOIN list_prices p
  ON (p.cloud, p.sku_name, p.usage_unit) = (u.cloud, u.sku_name, u.usage_unit)
 AND p.price_start_time <= u.usage_end_time AND u.usage_end_time < coalesce(p.price_end_time, 'infinity')"""

PRICED_USAGE = f"""
SELECT * REPLACE (usage_quantity::DOUBLE AS usage_quantity, unit_list_price::DOUBLE AS unit_list_price,
                  cost::VARCHAR::DOUBLE AS cost)
FROM ({EXACT_USAGE})"""

DAILY_COST_REPORT = f"""
WITH days AS (
    SELECT workspace_id, usage_date, round(sum(cost), 4) AS cost, round(sum(usage_quantity), 4) AS quantity,
           max(currency_code) AS currency_code
    FROM ({EXACT_USAGE}) WHERE workspace_id IS NOT NULL AND usage_date >= {_START_DATE} GROUP BY ALL)
SELECT workspace_id, usage_date AS usage_date_utc, usage_date AS usage_date_kst,
       usage_date::TIMESTAMP AS usage_time_utc, usage_date + INTERVAL 9 HOUR AS usage_time_kst,
       cost::DOUBLE AS daily_cost_usd,
       (sum(cost) OVER (PARTITION BY workspace_id ORDER BY usage_date))::DOUBLE AS running_cost_usd,
       (sum(cost) OVER (PARTITION BY workspace_id))::DOUBLE AS total_cost_usd_30d,
       quantity::DOUBLE AS daily_usage_quantity, currency_code
FROM days ORDER BY usage_date, workspace_id"""

COST_BY_PRODUCT = f"""
SELECT coalesce(workspace_id, 'N/A') AS workspace_id, coalesce(billing_origin_product, 'N/A') AS product, currency_code,
       count(*) AS usage_rows, count(*) - count(unit_list_price) AS unpriced_rows,
       round(sum(coalesce(cost, 0)), 4)::DOUBLE AS cost
FROM ({EXACT_USAGE}) WHERE usage_date >= {_START_DATE} GROUP BY 1, 2, 3"""

_FRESHNESS = f"""
CASE WHEN max(end_time) >= {_NOW} - INTERVAL 2 HOUR THEN 'HEALTHY' WHEN count(end_time) > 0 THEN 'STALE'
     ELSE 'NO_DATA' END AS telemetry_freshness"""

COMPUTE_STATUS = f"""
WITH clusters AS ({_CLUSTERS}), last_hour AS (FROM node_samples WHERE end_time >= {_NOW} - INTERVAL 1 HOUR)
SELECT (SELECT count(*) FROM clusters) AS clusters_known,
       (SELECT sum(if(delete_time IS NULL, 1, 0))::BIGINT FROM clusters) AS clusters_not_deleted,
       (SELECT sum(if(delete_time IS NULL AND cluster_source ILIKE 'job', 1, 0))::BIGINT FROM clusters)
           AS job_clusters_not_deleted,
       count(DISTINCT cluster_id) AS active_clusters_30d, count(DISTINCT instance_id) AS active_instances_30d,
       (SELECT count(DISTINCT cluster_id) FROM last_hour) AS active_clusters_last_hour,
       (SELECT count(DISTINCT instance_id) FROM last_hour) AS active_instances_last_hour,
       round(avg(cpu_user_percent), 2) AS avg_cpu_user_percent_30d,
       round(avg(mem_used_percent), 2) AS avg_mem_used_percent_30d,
       round(sum(network_sent_bytes) / 2 ** 30, 3) AS network_sent_gb_30d,
       round(sum(network_received_bytes) / 2 ** 30, 3) AS network_received_gb_30d,
       {_utc_and_kst_sql("max(end_time)", "last_observed")}, {_FRESHNESS}, {_GENERATED_AT_COLUMNS}
FROM node_samples WHERE start_time >= {_START}"""

CLUSTER_UTILIZATION = f"""
WITH clusters AS (
    SELECT workspace_id, cluster_id, resource_name AS cluster_name, delete_time IS NOT NULL AS is_deleted
    FROM ({_CLUSTERS}))
SELECT workspace_id, cluster_id, cluster_name, is_deleted, count(start_time) AS samples,
       count(DISTINCT instance_id) AS instances,
       avg(cpu_user_percent) AS avg_cpu_user_percent, avg(mem_used_percent) AS avg_mem_used_percent,
       sum(network_sent_bytes) / 2 ** 30 AS network_sent_gb,
       sum(network_received_bytes) / 2 ** 30 AS network_received_gb,
       timezone('UTC', max(end_time)) AS last_observed, {_FRESHNESS}
FROM clusters FULL JOIN (FROM node_samples WHERE start_time >= {_START}) USING (workspace_id, cluster_id)
GROUP BY 1, 2, 3, 4"""

_ACTIVE_RUNS = f"FROM ml_runs WHERE delete_time IS NULL AND start_time >= {_START}"

_METRICS = f"""
SELECT run_id, lower(metric_name) AS name, metric_value AS value, metric_time, metric_step
FROM ml_metrics SEMI JOIN ({_ACTIVE_RUNS}) USING (run_id) WHERE metric_time >= {_START}"""

ML_METRIC_HISTORY = f"""
WITH splits(p, s) AS (VALUES ('training', 'train'), ('val', 'val'), ('test', 'test')),
buckets AS (
    SELECT p || unnest(['_score', '_r2', '_r2', '_rmse', '_mse', '_mse', '_mae']) AS bucket,
           unnest([p || '_score', p || '_r2_score', 'r2_score_x_' || s, p || '_root_mean_squared_error',
                   p || '_mean_squared_error', 'mean_squared_error_x_' || s, p || '_mean_absolute_error']) AS name
    FROM splits)
SELECT run_id, name AS metric_name, value AS metric_value, timezone('UTC', metric_time) AS metric_time, metric_step,
       bucket
FROM ({_METRICS}) LEFT JOIN buckets USING (name)"""

ML_METRIC_SUMMARY = f"""
SELECT run_id, bucket, count(*) AS points,
       last(metric_value ORDER BY metric_time, metric_step NULLS FIRST, metric_value NULLS FIRST) AS latest_value,
       if(regexp_matches(bucket, 'score|r2'), max(metric_value), min(metric_value)) AS best_value
FROM ({ML_METRIC_HISTORY}) WHERE bucket IS NOT NULL GROUP BY 1, 2"""

_SIZE_CANDIDATES = f"""
SELECT run_id, value AS training_data_count, name AS training_data_count_key,
       timezone('UTC', metric_time) AS observed_at,
       CASE WHEN name IN {TRAINING_SIZE_METRIC_NAMES} THEN 220
            WHEN regexp_matches(name, '(train|dataset).*(example|sample|row|record).*(count|num|size)', 's') THEN 170
            WHEN regexp_matches(name, '(example|sample|row|record).*(count|num|size).*(train|dataset)', 's') THEN 160
            WHEN regexp_matches(name, '(train|dataset).*(example|sample|row|record)', 's') THEN 130
            ELSE 70 END AS candidate_score
FROM ({_METRICS})
WHERE value > 0 AND value < 1e15 AND regexp_matches(name, 'train|dataset|example|sample|row|record')"""

ML_SIZE_CANDIDATES = f"""
SELECT run_id, training_data_count_key AS metric_name, training_data_count AS metric_value,
       observed_at AS metric_time, candidate_score
FROM ({_SIZE_CANDIDATES})"""

ML_TRAINING_SIZE = f"""
SELECT DISTINCT ON (run_id) * FROM ({_SIZE_CANDIDATES})
ORDER BY candidate_score DESC, observed_at DESC, training_data_count DESC, training_data_count_key"""

_METRIC_COLUMNS = ", ".join(
    f"any_value(latest_value) FILTER (bucket = '{split}_{metric}') AS {split}_{metric}_latest, "
    f"any_value(best_value) FILTER (bucket = '{split}_{metric}') AS {split}_{metric}_{best_agg}"
    for metric, best_agg in [
        ("score", "max"),
        ("r2", "max"),
        ("rmse", "min"),
        ("mse", "min"),
        ("mae", "min"),
    ]
    for split in ["training", "val", "test"]
)

ML_RUNS_REPORT = f"""
WITH summary AS ({ML_METRIC_SUMMARY}),
wide AS (SELECT run_id, {_METRIC_COLUMNS} FROM summary GROUP BY run_id),
headline AS (
    SELECT DISTINCT ON (run_id) run_id, bucket, latest_value,
           list_position(['test_r2', 'val_r2', 'training_r2', 'test_score', 'val_score', 'training_score',
                          'test_rmse', 'val_rmse', 'training_rmse'], bucket) AS preference
    FROM summary WHERE preference > 0 AND latest_value IS NOT NULL ORDER BY preference),
names AS (
    SELECT run_id, array_to_string(list_sort(list(DISTINCT name))[:50], ', ') AS keys FROM ({_METRICS}) GROUP BY 1)
SELECT workspace_id, experiment_id, run_id, run_name, status, created_by,
       {_utc_and_kst_sql("start_time", "run_start_time")}, {_utc_and_kst_sql("end_time", "run_end_time")},
       (floor(epoch(end_time)) - floor(epoch(start_time)))::BIGINT AS run_duration_seconds,
       wide.* EXCLUDE (run_id), 'regression' AS model_family,
       replace(replace(bucket, 'r2', 'r2_score'), 'rmse', 'root_mean_squared_error') AS primary_metric_name,
       latest_value AS primary_metric_latest, training_data_count,
       if(training_data_count IS NULL, 'not_found', 'metrics_history') AS training_data_count_source,
       training_data_count_key, observed_at AS training_data_count_observed_at_utc,
       observed_at + INTERVAL 9 HOUR AS training_data_count_observed_at_kst, keys AS metric_keys_detected, {_GENERATED_AT_COLUMNS}
FROM ({_ACTIVE_RUNS}) LEFT JOIN wide USING (run_id) LEFT JOIN headline USING (run_id)
     LEFT JOIN ({ML_TRAINING_SIZE}) USING (run_id) LEFT JOIN names USING (run_id)
ORDER BY coalesce(end_time, start_time) DESC, run_id DESC"""

TRAINING_SIZE_REPORT = f"""
WITH sized AS (FROM ({_ACTIVE_RUNS}) LEFT JOIN ({ML_TRAINING_SIZE}) USING (run_id)),
totals AS (
    SELECT count(*) AS total_runs_30d,
           if(count(*) > 0, count(training_data_count), NULL) AS runs_with_training_data_count,
           max(training_data_count) AS max_training_data_count, min(training_data_count) AS min_training_data_count,
           round(avg(training_data_count), 2) AS avg_training_data_count,
           last(sized ORDER BY coalesce(end_time, start_time), run_id) FILTER (training_data_count IS NOT NULL) AS run
    FROM sized)
SELECT * EXCLUDE (run), run.workspace_id AS latest_workspace_id, run.experiment_id AS latest_experiment_id,
       run.run_id AS latest_run_id, run.run_name AS latest_run_name, run.status AS latest_run_status,
       run.training_data_count AS latest_training_data_count, run.training_data_count_key AS latest_training_data_key,
       {_utc_and_kst_sql("run.start_time", "latest_run_start_time")}, {_utc_and_kst_sql("run.end_time", "latest_run_end_time")},
       run.observed_at AS latest_metric_time_utc, run.observed_at + INTERVAL 9 HOUR AS latest_metric_time_kst,
       (SELECT coalesce(array_to_string(list_sort(list(DISTINCT training_data_count_key))[:50], ', '), '')
        FROM ({_SIZE_CANDIDATES})) AS metric_like_keys_30d,
       {_GENERATED_AT_COLUMNS}
FROM totals"""

EXPERIMENT_LEADERBOARD = f"""
SELECT workspace_id, experiment_id, primary_metric_name,
       (row_number() OVER (PARTITION BY workspace_id, experiment_id, primary_metric_name
                           ORDER BY primary_metric_latest * if(primary_metric_name LIKE '%error', 1, -1),
                                    run_id DESC))::INT AS rank,
       run_id, run_name, primary_metric_latest, training_data_count
FROM ({ML_RUNS_REPORT}) WHERE NOT isnan(primary_metric_latest) QUALIFY rank <= 3"""

WORKSPACE_DAILY_OPERATIONS = f"""
WITH activity AS (
    SELECT workspace_id, usage_date_utc AS activity_date, daily_cost_usd FROM ({DAILY_COST_REPORT})
    UNION ALL BY NAME
    SELECT workspace_id, run_start_time::DATE AS activity_date, job_id, result_state FROM ({JOB_RUN_ROLLUP})
    UNION ALL BY NAME
    SELECT workspace_id, timezone('UTC', start_time)::DATE AS activity_date, cluster_id, cpu_user_percent
    FROM node_samples
    UNION ALL BY NAME
    SELECT workspace_id, timezone('UTC', start_time)::DATE AS activity_date, experiment_id FROM ({_ACTIVE_RUNS}))
SELECT workspace_id, activity_date, max(daily_cost_usd) AS daily_cost_usd, count(job_id) AS job_runs,
       count(*) FILTER (result_state = 'FAILED') AS failed_job_runs, count(cluster_id) AS node_samples,
       count(DISTINCT cluster_id) AS active_clusters, avg(cpu_user_percent) AS avg_cpu_user_percent,
       count(experiment_id) AS ml_runs
FROM activity WHERE activity_date >= {_START_DATE} GROUP BY ALL"""
