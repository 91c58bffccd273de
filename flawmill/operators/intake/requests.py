"""Script submissions, ticket polls and search queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.functions.text import null_to_empty
from flawmill.operators.relational import balanced_join, latest_per_key

# Lifecycle states in which a remote run has finished.
TERMINAL_STATES = ("TERMINATED", "SKIPPED", "INTERNAL_ERROR")


def filter_by_route(requests: DataFrame, route: str) -> DataFrame:
    return requests.where(F.col("route") == route)


def missing_header_reason(*headers: str) -> Column:
    """Return ``missing_<header>`` for the first null header. An empty header counts as present."""
    return F.coalesce(
        *[F.when(F.col(header).isNull(), f"missing_{header}") for header in headers]
    )


def ingest_scripts(requests: DataFrame) -> DataFrame:
    """Return each submitted script with its decoded ``code`` if accepted, or its ``reject_reason`` otherwise.

    ``code_base64`` is the encoded code passed to a remote run; :func:`decode_parameter` decodes it.
    """
    body = F.coalesce("body", F.lit(b""))
    text = body.cast("string")
    reason = F.coalesce(
        missing_header_reason("machine_id", "workspace_id", "file_name"),
        F.when(~F.is_valid_utf8(text), "bad_utf8"),
    )
    is_accepted = F.col("reject_reason").isNull()
    return (
        filter_by_route(requests, "scripts")
        .withColumn("reject_reason", reason)
        .select(
            "request_id",
            "received_at",
            "catalog_id",
            "ticket_id",
            "workspace_id",
            "file_name",
            "reject_reason",
            F.when(is_accepted, text).alias("code"),
            F.when(is_accepted, F.length(text).cast("bigint")).alias("code_chars"),
            F.when(is_accepted, F.replace(F.base64(body), F.lit("\r\n"))).alias(
                "code_base64"
            ),
        )
    )


def get_accepted_scripts(requests: DataFrame, *columns: str) -> DataFrame:
    """Return ``request_id``, ``code`` and any additional ``columns`` for the accepted scripts."""
    return (
        ingest_scripts(requests)
        .where(F.col("reject_reason").isNull())
        .select("request_id", "code", *columns)
    )


def decode_parameter(encoded: Column | str) -> Column:
    """Decode a base64 run parameter to source code. Return null for invalid base64 or invalid UTF-8."""
    return F.try_validate_utf8(F.try_to_binary(encoded, F.lit("base64")).cast("string"))


def get_search_queries(requests: DataFrame) -> DataFrame:
    return filter_by_route(requests, "search").select(
        "request_id", "catalog_id", "query_text"
    )


def ticket_status(requests: DataFrame) -> DataFrame:
    """Resolve each poll's status from the latest submission with its ticket ID, with one row per task in the run."""
    submissions = filter_by_route(requests, "scripts").dropna(
        subset=["ticket_id", "job_run"]
    )
    runs = latest_per_key(submissions, ["ticket_id"], ["request_id"]).select(
        "ticket_id", "job_run"
    )
    run, task = F.col("job_run"), F.col("task")
    status = (
        F.when(run.isNull(), "NOT_FOUND")
        .when(~null_to_empty(run["life_cycle_state"]).isin(*TERMINAL_STATES), "RUNNING")
        .when(run["result_state"].isin("SUCCESS", "FAILED"), run["result_state"])
        .otherwise("UNKNOWN")
    )
    is_success = F.col("status") == "SUCCESS"
    is_task = F.col("pos").isNotNull()
    is_missing_task_run_id = is_task & (null_to_empty(task["task_run_id"]) == "")
    return (
        balanced_join(
            filter_by_route(requests, "ticket").select("request_id", "ticket_id"),
            runs,
            ["ticket_id"],
        )
        .select(
            "*",
            status.alias("status"),
            F.posexplode_outer(run["tasks"]).alias("pos", "task"),
        )
        .select(
            "request_id",
            F.coalesce(F.col("pos") + 1, F.lit(0)).alias("task_no"),
            "ticket_id",
            "status",
            run["run_id"].alias("run_id"),
            F.when(F.col("status") == "FAILED", run["state_message"]).alias("reason"),
            task["task_key"].alias("task_key"),
            *[
                task[name].alias(f"task_{name}")
                for name in ("life_cycle_state", "result_state", "state_message")
            ],
            F.when(
                is_success & ~is_missing_task_run_id,
                F.when(is_task, task["output"]).otherwise(run["output"]),
            ).alias("output"),
            F.when(is_success & is_missing_task_run_id, "Missing task run_id").alias(
                "error"
            ),
        )
    )
