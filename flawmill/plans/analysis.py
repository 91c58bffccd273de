"""Analysis queries. Unless noted otherwise, each runs the pretrained detector on all accepted scripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flawmill.jobs import analysis as jobs
from flawmill.jobs import training
from flawmill.models.language import LanguageModel
from flawmill.operators.analysis import (
    agreement,
    attribution,
    findings,
    importance,
    lines,
    scoring,
)
from flawmill.operators.analysis.attribution import ATTENTION, SALIENCY
from flawmill.operators.analysis.scoring import LOGITS, TOKENS
from flawmill.operators.catalog.coverage import get_samples_with_weakness
from flawmill.operators.intake.requests import ingest_scripts
from flawmill.operators.intake.workspaces import unpack_uploads, get_latest_writes
from flawmill.operators.relational import repartition_small_scan
from flawmill.plans import inputs
from flawmill.sources.scratch import materialize, scratch_folder

_IG = attribution.integrated_gradients()
_ALL_METHODS = (SALIENCY, _IG, ATTENTION)


def tokenize_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each script into the detector's subword tokens, one row per token."""
    return scoring.tokenize(
        inputs.scripts(spark, data_dir), inputs.detector(spark, data_dir)
    )


def score_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each script as vulnerable or safe, and store the predictions."""
    output_dir = scratch_folder(spark, "verdicts")
    return jobs.score_scripts(
        inputs.scripts(spark, data_dir), inputs.detector(spark, data_dir), output_dir
    ).drop("error")


def score_whole_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each full script using overlapping windows, and show what truncation at the token limit misses."""
    scripts = inputs.scripts(spark, data_dir)
    detector = inputs.detector(spark, data_dir)
    return jobs.score_scripts(
        scripts, detector, scratch_folder(spark, "verdicts"), whole=True
    ).drop("error")


def gradient_saliency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each token by gradient saliency: the prediction's sensitivity to small changes in its embedding."""
    return attribution.get_token_scores(
        _run_detector_on_scripts(spark, data_dir, TOKENS, SALIENCY), "saliency"
    )


def integrated_gradients(
    spark: SparkSession,
    data_dir: str,
    steps: int = attribution.DEFAULT_IG_STEPS,
    baseline: str = "zero",
) -> DataFrame:
    """Score each token by integrated gradients, the primary attribution method."""
    ig_output = attribution.integrated_gradients("ig", steps, baseline)
    return attribution.get_token_scores(
        _run_detector_on_scripts(spark, data_dir, TOKENS, ig_output), "ig"
    )


def integrated_gradients_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute integrated gradients with mask and pad baselines to measure sensitivity to the baseline."""
    ig_outputs = [
        attribution.integrated_gradients(f"{name}_score", baseline=name)
        for name in ("mask", "pad")
    ]
    return attribution.explode_tokens(
        _run_detector_on_scripts(spark, data_dir, TOKENS, *ig_outputs),
        "mask_score",
        "pad_score",
    )


def integrated_gradients_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of steps integrated gradients needs to converge for each script."""
    return _run_detector_on_scripts(spark, data_dir, attribution.convergence()).select(
        "request_id", "convergence.*"
    )


def attention_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each token by its attention weight in the detector."""
    return attribution.get_token_scores(
        _run_detector_on_scripts(spark, data_dir, TOKENS, ATTENTION), "attention"
    )


def token_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an importance score and severity band for each distinct token in each script."""
    return importance.compute_token_importance(
        _run_detector_on_scripts(spark, data_dir, TOKENS, _IG, ATTENTION)
    )


def token_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate token importance across all scripts by predicted class (vulnerable or safe)."""
    attributions = scoring.with_verdict(
        _run_detector_on_scripts(spark, data_dir, TOKENS, LOGITS, _IG, ATTENTION)
    )
    return importance.build_token_risk_profile(attributions)


def highlight_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each script as escaped HTML, with words highlighted by their importance to the prediction."""
    attributions = _run_detector_on_scripts(
        spark, data_dir, TOKENS, _IG, ATTENTION, keep_code=True
    )
    return importance.with_highlighting(attributions).select(
        "request_id", "html", "spans"
    )


def top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring tokens per script and attribution method."""
    return agreement.top_tokens(
        _run_detector_on_scripts(spark, data_dir, TOKENS, *_ALL_METHODS)
    )


def top_token_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the overlap between the attribution methods' top five tokens for each script."""
    return agreement.top_token_overlap(
        _run_detector_on_scripts(spark, data_dir, TOKENS, *_ALL_METHODS)
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of normalised token scores per script and attribution method."""
    return agreement.score_histogram(
        _run_detector_on_scripts(spark, data_dir, *_ALL_METHODS)
    )


def method_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between attribution methods, and their significance, for each script."""
    return agreement.method_correlation(
        _run_detector_on_scripts(spark, data_dir, *_ALL_METHODS)
    )


def attribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the full analysis of each script, and return its prediction, top tokens and method agreement."""
    output_dir = scratch_folder(spark, "attributions")
    return jobs.analyze_scripts(
        inputs.scripts(spark, data_dir), inputs.detector(spark, data_dir), output_dir
    )


def workspace_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the latest JavaScript files in each uploaded workspace, rank them by risk and store the findings."""
    files = get_latest_writes(
        unpack_uploads(repartition_small_scan(inputs.requests(spark, data_dir)))
    )
    output_dir = scratch_folder(spark, "findings")
    return jobs.scan_workspaces(
        files, inputs.detector(spark, data_dir), output_dir
    ).drop("error")


def explanation_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a grounded prompt for each script that asks a language model to explain the prediction."""
    return findings.explanation_prompts(*_load_prompt_inputs(spark, data_dir))


def explain_findings(
    spark: SparkSession, data_dir: str, model: LanguageModel | None = None
) -> DataFrame:
    """Generate and store an explanation of each prediction, falling back to catalog text if ``model`` is None."""
    return jobs.explain_scripts(
        *_load_prompt_inputs(spark, data_dir), model, scratch_folder(spark, "answers")
    )


def line_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines flagged as vulnerable in each script, with the likely weakness, advisories and mitigations."""
    return lines.build_line_findings(*_load_prompt_inputs(spark, data_dir))


def analyze_submissions(
    spark: SparkSession, data_dir: str, model: LanguageModel | None = None
) -> DataFrame:
    """Decode and classify each submission, locate risky code, search the stored index and prompt a language model."""
    submissions = repartition_small_scan(
        ingest_scripts(inputs.requests(spark, data_dir)).drop("code")
    )
    encoder = inputs.encoder(spark, data_dir)
    output_dir = scratch_folder(spark, "submissions")
    retrieval_inputs = (
        inputs.build_stored_index(spark, data_dir, encoder),
        inputs.silver(spark, data_dir),
        encoder,
    )
    return jobs.analyze_submissions(
        submissions,
        inputs.detector(spark, data_dir),
        *retrieval_inputs,
        model,
        output_dir,
    ).drop("error")


def recurring_weaknesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recurring weaknesses per editor workspace."""
    scripts = inputs.scripts(
        spark, data_dir, "catalog_id", "workspace_id", "file_name", "received_at"
    )
    return findings.count_recurring_weaknesses(
        scripts,
        inputs.detector(spark, data_dir),
        *inputs.build_index_and_encoder(spark, data_dir, "scripts"),
    )


def detector_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the pretrained detector on the labelled code dataset."""
    return scoring.evaluate_detector(
        inputs.samples(spark, data_dir), inputs.detector(spark, data_dir)
    )


def train_vulnerability_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a detector on the labelled dataset, and score the test split with the saved model."""
    samples = materialize(
        inputs.samples(spark, data_dir).select("line_id", "split", "label", "code")
    )
    model_dir = scratch_folder(spark, "vulnerability-model")
    training.train_vulnerability_model(samples, model_dir)
    test_samples = training.filter_split(samples, "test").select(
        "line_id", "label", "code"
    )
    return training.predict_vulnerability(test_samples, model_dir).drop("code")


def train_weakness_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier that predicts the weakness in vulnerable code, and apply it to the test split."""
    samples = get_samples_with_weakness(inputs.samples(spark, data_dir))
    model_dir = scratch_folder(spark, "weakness-model")
    training.train_weakness_model(samples, model_dir)
    test_samples = training.filter_split(samples, "test").select(
        "line_id", "weakness_id", "code"
    )
    return training.predict_weakness(test_samples, model_dir)


def _run_detector_on_scripts(
    spark: SparkSession,
    data_dir: str,
    *outputs: scoring.DetectorOutput,
    keep_code: bool = False,
) -> DataFrame:
    scripts = inputs.scripts(spark, data_dir)
    detector = inputs.detector(spark, data_dir)
    return scoring.run_detector(scripts, detector, *outputs, keep_code=keep_code)


def _load_prompt_inputs(spark: SparkSession, data_dir: str) -> tuple:
    """Load the scripts, detector, index, silver rows and encoder needed to build prompts."""
    index, encoder = inputs.build_index_and_encoder(spark, data_dir, "scripts")
    scripts = inputs.scripts(spark, data_dir, "catalog_id")
    return (
        scripts,
        inputs.detector(spark, data_dir),
        index,
        inputs.silver(spark, data_dir),
        encoder,
    )
