"""DuckDB SQL versions of the intake queries that do not need an archive reader."""

SCRIPT_INTAKE = """
WITH decoded AS (
    SELECT *, coalesce(body, ''::BLOB) AS bytes, try(decode(bytes)) AS text,
           CASE WHEN machine_id IS NULL THEN 'missing_machine_id'
                WHEN workspace_id IS NULL THEN 'missing_workspace_id'
                WHEN file_name IS NULL THEN 'missing_file_name'
                WHEN text IS NULL THEN 'bad_utf8' END AS reject_reason
    FROM editor_requests WHERE route = 'scripts')
SELECT request_id, ticket_id, workspace_id, file_name, reject_reason,
       if(reject_reason IS NULL, text, NULL) AS code,
       length(code) AS code_chars,
       if(reject_reason IS NULL, base64(bytes), NULL) AS code_base64
FROM decoded"""

WORKSPACE_DRAFTS = rf"""
WITH drafts AS (
    SELECT *, regexp_replace(s.workspace_id, '^[\s\pZ]*/*|/*[\s\pZ]*$', '', 'g') AS folder
    FROM ({SCRIPT_INTAKE}) s JOIN editor_requests USING (request_id) WHERE reject_reason IS NULL)
SELECT DISTINCT ON (folder) concat_ws('/', 'workspaces', nullif(folder, ''), 'work.js') AS path, request_id,
       timezone('UTC', received_at) AS last_modified, strlen(code) AS size, sha256(code) AS content_sha256
FROM drafts ORDER BY received_at DESC, request_id DESC"""

TICKET_STATUS = """
WITH runs AS (
    SELECT ticket_id, arg_max(job_run, request_id) AS run FROM editor_requests
    WHERE route = 'scripts' AND job_run IS NOT NULL GROUP BY ticket_id),
polls AS (
    SELECT request_id, ticket_id, run,
           CASE WHEN run IS NULL THEN 'NOT_FOUND'
                WHEN run.life_cycle_state IS NULL
                  OR run.life_cycle_state NOT IN ('TERMINATED', 'SKIPPED', 'INTERNAL_ERROR') THEN 'RUNNING'
                WHEN run.result_state IN ('SUCCESS', 'FAILED') THEN run.result_state
                ELSE 'UNKNOWN' END AS status,
           unnest(if(len(run.tasks) > 0, generate_series(1, len(run.tasks)), [0]))::INT AS task_no
    FROM editor_requests LEFT JOIN runs USING (ticket_id) WHERE route = 'ticket'),
tasks AS (
    SELECT *, run.tasks[task_no] AS task, task_no > 0 AND coalesce(run.tasks[task_no].task_run_id, '') = '' AS lost
    FROM polls)
SELECT request_id, task_no, ticket_id, status, run.run_id,
       if(status = 'FAILED', run.state_message, NULL) AS reason,
       task.task_key, task.life_cycle_state AS task_life_cycle_state, task.result_state AS task_result_state,
       task.state_message AS task_state_message,
       if(status = 'SUCCESS' AND NOT lost, if(task_no = 0, run.output, task.output), NULL) AS output,
       if(status = 'SUCCESS' AND lost, 'Missing task run_id', NULL) AS error
FROM tasks"""

# Parsed dataset samples, with their line ID, catalog ID and referenced weakness ID.
SAMPLES = r"""
WITH objects AS (
    SELECT line_id, catalog_id, if(try(json_type(json_line)) = 'OBJECT', json_line, NULL) AS o
    FROM dataset_lines WHERE NOT regexp_full_match(json_line, '[ \t\n\v\f\r]*'))
SELECT line_id, catalog_id,
       o->>'$.sample_id' AS sample_id, o->>'$.repo' AS repo, o->>'$.code' AS code,
       if(json_type(o, '$.label') LIKE '%BIGINT', try_cast(o->>'$.label' AS BIGINT), NULL) AS label,
       o->>'$.cwe_id' AS cwe_id, o->>'$.summary' AS summary, o->>'$.split' AS split,
       if(json_type(o, '$.reviewed') = 'BOOLEAN', (o->>'$.reviewed') = 'true', NULL) AS reviewed,
       o->>'$.meta.path' AS path,
       if(json_type(o, '$.meta.stars') LIKE '%BIGINT', try_cast(o->>'$.meta.stars' AS BIGINT), NULL) AS stars,
       o IS NULL AS is_corrupt,
       nullif(regexp_extract(cwe_id, '(?i)CWE-([0-9]+)', 1), '') AS weakness_id
FROM objects"""

DATASET_LOAD = f"SELECT * EXCLUDE (line_id, catalog_id, weakness_id) FROM ({SAMPLES})"
