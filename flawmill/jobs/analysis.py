"""Analysis jobs that score scripts, compute attributions, generate explanations and persist the results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawmill.models.detector import Detector
from flawmill.models.encoder import TextEncoder
from flawmill.models.language import LanguageModel
from flawmill.operators.analysis.agreement import attribution_summary
from flawmill.operators.analysis.attribution import compute_attributions
from flawmill.operators.analysis.findings import (
    build_verdict_question,
    generate_verdict_questions,
    scan_files,
    with_answers,
    with_prompts,
)
from flawmill.operators.analysis.importance import with_highlighting
from flawmill.operators.analysis.lines import flag_vulnerable_lines
from flawmill.operators.analysis.scoring import score, score_in_windows
from flawmill.operators.intake.requests import decode_parameter
from flawmill.operators.relational import repartition_by_unique_key
from flawmill.sources.scratch import materialize, scratch_folder, short_lived_scratch
from flawmill.sources.store import StoredTable, hash_partition_id, save_table

log = logging.getLogger(__name__)

ANSWER_SCHEMA = "request_id bigint, prediction string, weakness_ids array<string>, answer string, error string"
SUBMISSION_SCHEMA = """
    request_id bigint, ticket_id string, reject_reason string, code_sha256 string, prediction string,
    vulnerability_prob double, flagged_lines array<int>, weakness_ids array<string>, user_message string,
    answer string, error string"""

# Approximate number of answers per committed batch. An interrupted job loses at most one batch.
ANSWERS_PER_COMMIT = 20_000


def score_scripts(
    scripts: DataFrame, detector: Detector, target: str, whole: bool = False
) -> DataFrame:
    """Score each script, write the predictions to the ``target`` table and return them.

    Only the beginning of each script is scored unless ``whole`` is true.
    """
    return save_table(
        (score_in_windows if whole else score)(scripts, detector),
        target,
        _report_failures,
    )


def analyze_scripts(
    scripts: DataFrame, detector: Detector, target: str, whole: bool = False
) -> DataFrame:
    """Save each script's prediction, tokens, three token attribution scores and highlighted code; return a summary."""
    attributions = compute_attributions(scripts, detector, keep_code=True, whole=whole)
    attributions = attributions.withColumn(
        "code_chars", F.length("code").cast("bigint")
    )
    return attribution_summary(
        save_table(
            with_highlighting(attributions).drop("code"), target, _report_failures
        )
    )


def scan_workspaces(files: DataFrame, detector: Detector, target: str) -> DataFrame:
    """Scan the JavaScript files in a workspace store, write the findings to the ``target`` table and return them."""
    return save_table(scan_files(files, detector), target, _report_failures)


def explain_scripts(
    scripts: DataFrame,
    detector: Detector,
    index: DataFrame,
    silver: DataFrame,
    encoder: TextEncoder,
    model: LanguageModel | None,
    target: str,
) -> DataFrame:
    """Upsert the language model's explanation of each prediction into the ``target`` table and return the table.

    Model calls are slow and cost money, so reruns only process scripts that have no answer yet.
    Without a model, the answer falls back to the prediction followed by the retrieved weaknesses.
    """
    spark = scripts.sparkSession
    answers_table = StoredTable(spark, target, ANSWER_SCHEMA, ["request_id"])
    fallback_answer = F.concat(
        F.lit("The detector rates this code as "),
        F.lower("prediction"),
        F.lit(".\n\n"),
        "context",
    )
    with short_lived_scratch(spark):
        unanswered_df = scripts.join(
            answers_table.read().where(F.col("answer").isNotNull()),
            "request_id",
            "left_anti",
        )
        questions = materialize(
            generate_verdict_questions(unanswered_df, detector, record_failures=True)
        )
        _report_failures(questions, answers_table.read())
        prompts = with_prompts(questions, index, silver, encoder)
        if model is None:
            answers_table.upsert(prompts.withColumn("answer", fallback_answer))
        else:
            _generate_answers_in_batches(
                prompts.drop("context", "query_text"), model, answers_table
            )
    return answers_table.read()


def analyze_submissions(
    runs: DataFrame,
    detector: Detector,
    index: DataFrame,
    silver: DataFrame,
    encoder: TextEncoder,
    model: LanguageModel | None,
    target: str,
) -> DataFrame:
    """Analyze ticket submissions end to end and return the ``target`` table.

    Decodes and scores each script, flags vulnerable lines, retrieves weaknesses and generates an explanation.

    ``runs`` must have ``request_id``, ``ticket_id``, ``catalog_id``, a nullable ``reject_reason`` and ``code_base64``.
    Runs whose code is not base64-encoded UTF-8 are rejected as bad_parameter. Rerunning the job only processes
    runs that are new, previously failed or, if ``model`` is given, are still missing an answer.
    """
    spark = runs.sparkSession
    results = submission_table(runs.sparkSession, target)
    needs_answer = (
        F.lit(model is not None)
        & F.col("user_message").isNotNull()
        & F.col("answer").isNull()
    )
    completed_df = results.read(around=runs).where(
        F.col("error").isNull() & ~needs_answer
    )
    decoded_df = (
        runs.join(completed_df, "request_id", "left_anti")
        .withColumn(
            "code",
            F.when(F.col("reject_reason").isNull(), decode_parameter("code_base64")),
        )
        .withColumn(
            "reject_reason",
            F.coalesce(
                "reject_reason", F.when(F.col("code").isNull(), "bad_parameter")
            ),
        )
        .select("request_id", "ticket_id", "catalog_id", "reject_reason", "code")
    )
    derived_columns = {
        "code_sha256": F.sha2("code", 256),
        "flagged_lines": F.col("flagged.line_no"),
        "query_text": build_verdict_question(),
    }
    with short_lived_scratch(spark):
        scored_df = materialize(
            flag_vulnerable_lines(decoded_df, detector, record_failures=True)
            .withColumns(derived_columns)
            .drop("code")
        )
        _report_failures(scored_df, results.read(around=runs))
        prompts = with_prompts(scored_df, index, silver, encoder).drop(
            "context", "query_text"
        )
        prompts = prompts.withColumn(
            "weakness_ids",
            F.when(F.col("prediction").isNotNull(), F.col("weakness_ids")),
        )
        if model is None:
            results.upsert(prompts.withColumn("answer", F.lit(None).cast("string")))
        else:
            _generate_answers_in_batches(prompts, model, results)
    return results.read()


def submission_table(spark: SparkSession, location: str) -> StoredTable:
    return StoredTable(
        spark, location, SUBMISSION_SCHEMA, ["request_id"], ["ticket_id"]
    )


def ticket_results(spark: SparkSession, target: str, ticket_id: str) -> DataFrame:
    """Look up the stored analysis results for a ticket."""
    ticket_df = spark.sql("SELECT :ticket AS ticket_id", {"ticket": ticket_id})
    return (
        submission_table(spark, target)
        .require()
        .read(around=ticket_df)
        .where(F.col("ticket_id") == ticket_id)
    )


def _report_failures(results: DataFrame, earlier: DataFrame | None = None) -> None:
    """Log a warning if any scripts failed scoring.

    Raise ``ValueError`` instead if neither ``results`` nor ``earlier`` has a prediction, which points to a model fault.
    """
    failed_count, sample_error, scored_count = results.agg(
        F.count("error"), F.min("error"), F.count("prediction")
    ).first()
    if (
        failed_count
        and not scored_count
        and (earlier is None or earlier.dropna(subset="prediction").isEmpty())
    ):
        raise ValueError(
            f"the detector failed on all {failed_count} scripts, for example with {sample_error}"
        )
    if failed_count:
        log.warning(
            "the detector failed on %d scripts, for example with %s",
            failed_count,
            sample_error,
        )


def _generate_answers_in_batches(
    prompts: DataFrame, model: LanguageModel, table: StoredTable
) -> None:
    """Generate and upsert answers in batches, aligned with the table's partitions so each upsert rewrites only a few.

    Failed prompts are stored with their error. Raise ``ValueError`` if prompts failed and the table has no answers.
    """
    spark = prompts.sparkSession
    staged_df = materialize(prompts)
    num_batches = 1 << (staged_df.count() // ANSWERS_PER_COMMIT).bit_length()
    if num_batches > 1:
        staging_path = scratch_folder(spark, "parts")
        batched_df = staged_df.withColumn(
            "part", hash_partition_id(table.partition_by, num_batches)
        )
        batched_df.hint("rebalance", "part").write.partitionBy("part").parquet(
            staging_path
        )
        staged_df = spark.read.parquet(staging_path)
    for batch_id in range(num_batches):
        batch_prompts = (
            staged_df.where(F.col("part") == batch_id) if num_batches > 1 else staged_df
        )
        table.upsert(
            with_answers(repartition_by_unique_key(batch_prompts, "request_id"), model)
        )
    answer_count, sample_error = (
        table.read()
        .dropna(subset="prediction")
        .agg(F.count("answer"), F.min("error"))
        .first()
    )
    if sample_error and not answer_count:
        raise ValueError(
            f"the language model failed on every prompt, for example with {sample_error}"
        )
