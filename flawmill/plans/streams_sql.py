"""DuckDB SQL for the expected output of the streaming queries after all available data is processed."""

from flawmill.plans.analysis_sql import SCORE_SCRIPTS
from flawmill.plans.intake_sql import SCRIPT_INTAKE
from flawmill.plans.reports_sql import (
    EXACT_USAGE,
    ML_METRIC_SUMMARY,
    JOB_RUN_ROLLUP_TEMPLATE,
)

STREAM_SCRIPT_SCORING = f"""
SELECT request_id, ticket_id, reject_reason, prediction, vulnerability_prob, confidence
FROM ({SCRIPT_INTAKE}) LEFT JOIN ({SCORE_SCRIPTS}) USING (request_id)"""

STREAM_DAILY_COST = f"""
SELECT workspace_id, usage_date, count(*) AS usage_rows, round(sum(cost), 4)::DOUBLE AS daily_cost_usd,
       round(sum(usage_quantity), 4)::DOUBLE AS daily_usage_quantity
FROM ({EXACT_USAGE}) WHERE workspace_id IS NOT NULL GROUP BY ALL"""

STREAM_JOB_RUNS = f"""
SELECT workspace_id, job_id, run_id, periods, result_state, run_start_time, run_end_time, run_duration_seconds
FROM ({JOB_RUN_ROLLUP_TEMPLATE.format(condition="true")})"""

STREAM_NODE_UTILIZATION = """
SELECT workspace_id, cluster_id, date_trunc('hour', timezone('UTC', start_time)) AS hour_start, count(*) AS samples,
       avg(cpu_user_percent) AS avg_cpu_user_percent, avg(mem_used_percent) AS avg_mem_used_percent,
       sum(network_sent_bytes)::BIGINT AS network_sent_bytes,
       sum(network_received_bytes)::BIGINT AS network_received_bytes,
       timezone('UTC', max(end_time)) AS last_observed
FROM node_samples GROUP BY ALL"""

STREAM_ML_METRICS = ML_METRIC_SUMMARY
