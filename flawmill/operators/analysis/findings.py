"""Rank verdicts per workspace, link them to the weakness catalog and generate explanations."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.models.detector import Detector
from flawmill.models.encoder import TextEncoder
from flawmill.models.language import (
    MAX_ANSWER_TOKENS,
    SAFE_QUESTION,
    SYSTEM_MESSAGE,
    TEMPERATURE,
    VULNERABLE_QUESTION,
    LanguageModel,
)
from flawmill.operators.analysis.scoring import SAFE, VULNERABLE, score
from flawmill.operators.batches import describe_error, map_chunks
from flawmill.operators.catalog.silver import WEAKNESS_KEY
from flawmill.operators.relational import union_by_name
from flawmill.operators.search.context import with_context
from flawmill.operators.search.ranking import vector_search
from flawmill.operators.sequences import with_position
from flawmill.sources.scratch import checkpoint, materialize


def scan_files(files: DataFrame, detector: Detector, suffix: str = ".js") -> DataFrame:
    """Score the stored files that end in ``suffix``, and rank the vulnerable ones by risk within each folder.

    Files that are not valid UTF-8 are marked ``UNREADABLE``. Detector failures are recorded in ``error``.
    """
    code = F.try_validate_utf8(F.col("content").cast("string"))
    scripts = files.where(F.lower("path").endswith(suffix)).select(
        "path", "folder", code.alias("code")
    )
    unreadable_label = F.when(F.col("error").isNull(), "UNREADABLE")
    verdicts = checkpoint(
        score(scripts, detector).select(
            "path",
            "folder",
            F.coalesce("prediction", unreadable_label).alias("prediction"),
            "vulnerability_prob",
            "error",
        )
    )
    is_vulnerable = F.col("prediction").eqNullSafe(VULNERABLE)
    risk_order = [F.round("vulnerability_prob", 9).desc(), "path"]
    ranked = with_position(verdicts.where(is_vulnerable), ["folder"], risk_order)
    return union_by_name(
        ranked.select(*verdicts.columns, F.col("position").alias("priority")),
        verdicts.where(~is_vulnerable),
    )


def build_verdict_question() -> Column:
    """Build the question for the ``prediction``, followed by the ``code``. Null if the prediction is null."""
    prediction = F.col("prediction")
    question = F.when(prediction == VULNERABLE, VULNERABLE_QUESTION).when(
        prediction == SAFE, SAFE_QUESTION
    )
    return F.concat(question, F.lit("\n"), "code")


def generate_verdict_questions(
    scripts: DataFrame, detector: Detector, record_failures: bool = False
) -> DataFrame:
    """Score the scripts, and replace ``code`` with ``query_text``, the question about the verdict."""
    return score(
        scripts, detector, keep_code=True, record_failures=record_failures
    ).select(
        *scripts.drop("code").columns,
        "prediction",
        "vulnerability_prob",
        build_verdict_question().alias("query_text"),
        "error",
    )


def with_prompts(
    questions: DataFrame,
    index: DataFrame,
    silver: DataFrame,
    encoder: TextEncoder,
    k: int = 10,
) -> DataFrame:
    """Add the ``k`` nearest ``weakness_ids``, and a ``user_message`` with the retrieved context and the question."""
    augmented = with_context(questions, index, silver, encoder, k)
    return augmented.withColumn("user_message", F.concat("context", "query_text"))


def explanation_prompts(
    scripts: DataFrame,
    detector: Detector,
    index: DataFrame,
    silver: DataFrame,
    encoder: TextEncoder,
    k: int = 10,
) -> DataFrame:
    """Build a chat prompt to explain each script's verdict, with the ``k`` nearest weaknesses as context."""
    return with_prompts(
        materialize(generate_verdict_questions(scripts, detector)),
        index,
        silver,
        encoder,
        k,
    ).select(
        "request_id",
        "prediction",
        F.col("query_text").alias("question"),
        "weakness_ids",
        F.lit(SYSTEM_MESSAGE).alias("system_message"),
        "user_message",
        F.lit(MAX_ANSWER_TOKENS).alias("max_tokens"),
        F.lit(TEMPERATURE).alias("temperature"),
    )


def with_answers(prompts: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the model's ``answer`` to each ``user_message``, sending the prompts in batches.

    A failed prompt gets a null answer, with the cause in ``error``. The input must already have that column.
    """

    def generate_answers(messages: list[str]) -> list[pa.Array]:
        chats = [
            [
                {"role": "system", "content": SYSTEM_MESSAGE},
                {"role": "user", "content": m},
            ]
            for m in messages
        ]
        responses = model.answer(chats, MAX_ANSWER_TOKENS, TEMPERATURE)
        results = [
            (None, describe_error(r)) if isinstance(r, Exception) else (r, None)
            for r in responses
        ]
        return [pa.array(values, pa.string()) for values in zip(*results)]

    inputs = prompts.withColumnRenamed("error", "earlier_error")
    answered = map_chunks(
        inputs,
        "user_message",
        generate_answers,
        "answer string, refusal string",
        model.load,
        True,
        True,
    )
    error = F.coalesce("earlier_error", "refusal", "error")
    return answered.withColumn("error", error).drop("earlier_error", "refusal")


def count_recurring_weaknesses(
    scripts: DataFrame, detector: Detector, index: DataFrame, encoder: TextEncoder
) -> DataFrame:
    """Count vulnerable scripts by workspace and nearest weakness."""
    findings = materialize(
        generate_verdict_questions(scripts, detector).where(
            F.col("prediction") == VULNERABLE
        )
    )
    nearest = vector_search(findings, index, encoder, k=1).select(
        "request_id", "weakness_id"
    )
    totals = (
        findings.join(nearest, "request_id")
        .groupBy("workspace_id", *WEAKNESS_KEY)
        .agg(
            F.count("*").alias("findings"),
            F.count_distinct("file_name").alias("files"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
            F.max("vulnerability_prob").alias("max_vulnerability_prob"),
        )
    )
    return totals.join(index.select(*WEAKNESS_KEY, "title"), WEAKNESS_KEY).select(
        "workspace_id",
        *WEAKNESS_KEY,
        "title",
        *totals.drop("workspace_id", *WEAKNESS_KEY).columns,
    )
